"""Tests for document assembly from the element log: shuffles, partitioning and edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from quarterline.operators import joins
from quarterline.operators.elements import assemble_documents
from quarterline.sources.inputs import SCHEMAS
from tests.tables import NO_BROADCAST_CONF, build_arrow_table, settings

EARLIER = dt.datetime(2025, 5, 1)
LATER = dt.datetime(2025, 5, 9)


def log(spark, rows):
    """Build one quarter's element log from (ticker, received_at, pos, tag, context_ref, text)."""
    full_rows = [
        (ticker, "2025", "TW1", *element, None, text) for ticker, *element, text in rows
    ]
    return spark.createDataFrame(
        build_arrow_table("xbrl_elements", full_rows), SCHEMAS["xbrl_elements"]
    )


def test_facts_and_versions_are_each_shuffled_once(spark, capsys):
    rows = [
        ("AAA", ts, pos, f"N{pos}", "C", "1")
        for ts in (EARLIER, LATER)
        for pos in range(5)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        documents_df = assemble_documents(log(spark, rows))
        documents_df.collect()
    documents_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning") == 2


def test_partition_count_scales_with_element_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = [
        (f"T{n}", LATER, pos, f"N{pos}", "C", "1")
        for n in range(1_000)
        for pos in range(3)
    ]
    documents_df = assemble_documents(log(spark, rows))
    sizes = dict(
        documents_df.groupBy(spark_partition_id()).agg(F.sum(size("facts"))).collect()
    )
    assert sum(sizes.values()) == 3_000 and max(sizes.values()) < 200


@pytest.mark.parametrize("changed", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize("rows_per_task", [2, joins.ROWS_PER_TASK])
def test_edge_case_results_match_across_query_plans(
    spark, monkeypatch, changed, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    # Synthetic data: duplicate rows, keys and positions, and nulls in every field.
    rows = [
        *[("AAA", EARLIER, 1, "Superseded", "C", "0")] * 3,
        *[("AAA", LATER, 1, "{urn:a}Cash", "C", "1")] * 3,
        ("AAA", LATER, 2, "{urn:b}Cash", "C", " 2 "),
        ("AAA", LATER, None, "Cash", "C", "3"),
        ("AAA", LATER, 3, "Note", "C", None),
        ("AAA", LATER, 4, "A", "B_C", "4"),
        ("AAA", LATER, 4, "A_B", "C", "5"),
        ("AAA", LATER, 5, None, "C", "6"),
        ("AAA", None, 6, "Undated", "C", "7"),
        ("BARE", EARLIER, 1, "Cash", "C", "8"),
        *[("BARE", LATER, 1, "unit", None, "9"), ("BARE", LATER, 2, "unit", "", "9")]
        * 2,
        ("SMALL", LATER, 1, "Cash", "C", "10"),
        *[("UNDATED", None, 1, "Cash", "C", "11"), (None, LATER, 1, "Cash", "C", "12")]
        * 3,
    ]
    with settings(spark, changed):
        documents = (
            assemble_documents(log(spark, rows)).drop("tahun", "triwulan").collect()
        )
    facts = [
        ("A_B_C", "A_B", "C", "5"),
        ("Cash_C", "Cash", "C", "2"),
        ("Note_C", "Note", "C", ""),
    ]
    assert sorted(documents) == [
        ("AAA", LATER, facts),
        ("BARE", LATER, []),
        ("SMALL", LATER, [("Cash_C", "Cash", "C", "10")]),
    ]
