"""Test that query plans scale and that the large-data code paths return correct results."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from quarterline.catalog import discover_queries
from quarterline.functions.periods import Period
from quarterline.operators import elements, joins
from quarterline.plans import fact_tables
from quarterline.plans.extract import create_seeded_warehouse
from quarterline.reports import versions
from tests.expected import compute_expected_rows
from tests.tables import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    build_arrow_table,
    assert_same_rows,
    settings,
)

QUERIES = discover_queries()
REPORTS = [name for name, query in QUERIES.items() if ".reports." in query.__module__]
WITH_LOOKUPS = [
    "quarterly_filings_etl",
    "build_filing_docs",
    "concept_rollup",
    "fact_key_collisions",
    "fact_unit_conflicts",
    "fact_value_history",
    "peer_percentiles",
    "refiling_changes",
    "shared_archive_groups",
    "stream_intraday_bars",
    "stream_price_alerts",
    "ticker_run_report",
    "ticks_bar_reconciliation",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("new_files", "file_bytes"),
        ("download_manifest", "file_bytes|facts"),
        ("financial_ratios", "fact_name|context_ref|file_info"),
        ("metric_growth", "fact_name|context_ref|file_info"),
        ("fact_key_drift", "fact_value"),
        ("filing_timeliness", "element_text|tag"),
        ("daily_returns", "open_price|volume"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, plan_of, name, unread):
    schemas = re.findall("ReadSchema: .*", plan_of(QUERIES[name](spark, awkward_dir)))
    assert schemas and not re.search(unread, "".join(schemas))


def test_period_filter_prunes_partitions(spark, awkward_dir, plan_of):
    documents = create_seeded_warehouse(spark, awkward_dir).documents().read()
    plan = plan_of(documents.filter(Period("2025", "TW1").matches()))
    assert re.search(r"PartitionFilters: .*= 2025.*= TW1", plan)


def test_results_match_when_rules_exceed_inline_limit(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("quarterline.operators.metrics._MAX_LISTED_RULES", 3)
    query = QUERIES["metric_rule_coverage"]
    assert_same_rows(
        query(spark, awkward_dir), compute_expected_rows(query, awkward_dir)
    )


def test_results_match_with_small_archive_batches(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "quarterline.operators.archives._UNPACKED_BYTES_PER_BATCH", 10_000
    )
    query = QUERIES["xbrl_facts"]
    assert_same_rows(
        query(spark, awkward_dir), compute_expected_rows(query, awkward_dir)
    )


@pytest.mark.parametrize("name", WITH_LOOKUPS)
def test_results_match_with_broadcast_joins_disabled(spark, awkward_dir, name):
    expected = compute_expected_rows(QUERIES[name], awkward_dir)
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (elements, "assemble_documents"),
        (fact_tables, "value_runs"),
        (versions, "diff_versions"),
    ],
)
def test_join_distributes_large_version_across_partitions(
    spark, monkeypatch, module, job
):
    def lookup_join_spy(*args):
        joined = joins.lookup_join(*args)
        partition_sizes.update(joined.groupBy(spark_partition_id()).count().collect())
        return joined

    partition_sizes = {}
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(module, "lookup_join", lookup_join_spy)
    rows = [
        (
            "AAA",
            "2025",
            "TW1",
            dt.datetime(2025, 5, 2 - (pos == 0)),
            pos,
            f"N{pos}",
            "C",
            None,
            "1",
        )
        for pos in range(3_000)
    ]
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        getattr(module, job)(
            spark.createDataFrame(build_arrow_table("xbrl_elements", rows))
        )
    assert max(partition_sizes.values()) < 1_000 < sum(partition_sizes.values())
