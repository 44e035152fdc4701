"""Tests that fact history scales by adding partitions rather than increasing their size."""

import datetime as dt

from pyspark.sql.functions import spark_partition_id

from quarterline.operators import joins
from quarterline.operators.elements import get_last_fact_values
from quarterline.plans.fact_tables import value_runs
from tests.tables import build_arrow_table


def elements(spark, n_rows):
    version_key = ("AAA", "2025", "TW1", dt.datetime(2025, 5, 2))
    rows = [(*version_key, pos, f"N{pos}", "C", None, "1") for pos in range(n_rows)]
    return spark.createDataFrame(build_arrow_table("xbrl_elements", rows))


def test_value_runs_partition_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = (
        value_runs(elements(spark, 3_000)).select(spark_partition_id(), "*").collect()
    )
    sizes = [
        sum(row[0] == partition for row in rows)
        for partition in {row[0] for row in rows}
    ]
    assert sum(sizes) == 3_000 and max(sizes) < 200


def test_last_fact_values_plan_has_no_map_side_sort(spark, capsys):
    get_last_fact_values(elements(spark, 10)).explain()
    assert "Sort" not in capsys.readouterr().out.rpartition("Exchange")[2]
