"""Test that the concept rollup scales partition count, not partition size, with fact volume."""

import datetime as dt
from collections import Counter

from pyspark.sql.functions import spark_partition_id

from quarterline.operators import joins
from quarterline.reports.consistency import roll_up_concepts
from quarterline.sources.inputs import SCHEMAS


def test_rollup_explodes_and_sums_facts_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    facts = [(f"N{n}_CurrentYtd", f"N{n}", "CurrentYtd", str(n)) for n in range(5)]
    stored_at = dt.datetime(2025, 5, 2)
    documents = [
        (key, f"T{key}", "2025", "TW1", None, facts, stored_at) for key in range(600)
    ]
    totals = roll_up_concepts(
        spark.createDataFrame(documents, SCHEMAS["filing_docs"]),
        spark.createDataFrame(
            [("Total", f"N{n}", 1) for n in range(5)], SCHEMAS["concept_links"]
        ),
    )
    rows = totals.withColumn("task", spark_partition_id()).collect()
    assert [row.computed_amount for row in rows] == [10] * 600
    assert max(Counter(row.task for row in rows).values()) < 45
