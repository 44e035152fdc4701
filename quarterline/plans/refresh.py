"""Incrementally refresh published metrics with late filings and re-filings between quarterly runs.

A refresh logs the changes, publishes them, and only then marks the versions as published. If it
is interrupted, the next run reprocesses the same filings without logging duplicate changes.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from quarterline.functions.numbers import AMOUNT_TYPE
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    timestamp_ntz_literal,
    has_valid_filing_key,
)
from quarterline.operators.elements import (
    VERSION,
    documents_of_versions,
    element_facts,
    count_version_rows,
)
from quarterline.operators.metrics import may_match_rule_key, metric_amounts
from quarterline.sources.files import staged
from quarterline.sources.tables import AppendTable, VersionedTable
from quarterline.sources.warehouse import FILING_COLUMNS, Sources, Warehouse

logger = logging.getLogger(__name__)

ISSUER_PERIOD = ["emiten", *PERIOD_KEY]
FIGURE_KEY = [*ISSUER_PERIOD, "metric"]
_FIGURE_COLUMNS = (
    "emiten string, tahun string, triwulan string, metric string, sector string"
)


def refreshed_amounts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of latest-version amounts, partitioned by period and sorted by issuer."""
    return warehouse.store(
        "refreshed_amounts", f"{_FIGURE_COLUMNS}, amount {AMOUNT_TYPE}", PERIOD_KEY
    )


def published_versions(warehouse: Warehouse) -> AppendTable:
    """Return the log of filing versions whose amounts have been published."""
    return warehouse.log(
        "published_versions", f"{FILING_COLUMNS}, received_at timestamp_ntz"
    )


def metric_changes(warehouse: Warehouse) -> AppendTable:
    """Return the change log for published amounts, with each source version's timestamp."""
    change_columns = (
        f"old_amount {AMOUNT_TYPE}, new_amount {AMOUNT_TYPE}, received_at timestamp_ntz"
    )
    return warehouse.log("metric_changes", f"{_FIGURE_COLUMNS}, {change_columns}")


def _find_unpublished_versions(versions: DataFrame, published: DataFrame) -> DataFrame:
    latest_received = versions.groupBy(*FILING_KEY).agg(
        F.max("received_at").alias("received_at")
    )
    latest_published = published.groupBy(*FILING_KEY).agg(
        F.max("received_at").alias("published_at")
    )
    joined = latest_received.join(latest_published, list(FILING_KEY), "left")
    return joined.filter("published_at IS NULL OR received_at > published_at").select(
        *VERSION
    )


def _diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    old_renamed = old.withColumnsRenamed(
        {"sector": "old_sector", "amount": "old_amount"}
    )
    return (
        old_renamed.join(
            new.withColumnRenamed("amount", "new_amount"), FIGURE_KEY, "full"
        )
        .filter(~col("old_amount").eqNullSafe(col("new_amount")))
        .withColumn("sector", coalesce("sector", "old_sector"))
    )


def refresh_metrics(
    warehouse: Warehouse, sources: Sources, received_before: dt.datetime | None = None
) -> int:
    """Recompute filings with a newer, unpublished version and return the number of changes logged.

    Only affected periods are rewritten; nothing is written if there are no new versions. Facts no
    rule uses, and facts and changes older than the earliest new version, are filtered out on read.
    """
    spark = warehouse.spark
    table = refreshed_amounts(warehouse)
    change_log = metric_changes(warehouse)
    elements = sources.read(spark, "xbrl_elements").filter(has_valid_filing_key())
    if received_before:
        elements = elements.filter(
            col("received_at") < timestamp_ntz_literal(received_before)
        )
    with (
        staged(count_version_rows(elements)) as row_counts,
        staged(
            _find_unpublished_versions(row_counts, published_versions(warehouse).read())
        ) as versions,
    ):
        scope_aggs = collect_set(struct(*PERIOD_KEY)), F.min("received_at")
        periods, since = versions.agg(*scope_aggs).first()
        if not periods:
            return 0
        partition_filter = table.in_partitions(periods)
        time_filter = (
            col("received_at") >= timestamp_ntz_literal(since) if since else lit(False)
        )
        sector_map = sources.read(spark, "sector_map")
        rules = sources.read(spark, "metric_rules")
        facts = element_facts(elements.filter(partition_filter & time_filter))
        rule_facts = facts.filter(may_match_rule_key(col("fact_key"), rules))
        assembled = documents_of_versions(
            rule_facts, versions, row_counts.filter(partition_filter & time_filter)
        )
        documents = assembled.withColumns(
            {"processed_at": col("received_at"), "doc_id": lit(0)}
        )
        amounts = metric_amounts(documents, sector_map, rules).withColumnRenamed(
            "ticker", "emiten"
        )
        filings = versions.withColumnRenamed("ticker", "emiten")
        existing = table.read().filter(partition_filter)
        with staged(amounts.select(*table.columns)) as new_amounts:
            old_amounts = existing.join(filings, ISSUER_PERIOD, "left_semi")
            changes = _diff_metrics(old_amounts, new_amounts).join(
                filings, ISSUER_PERIOD
            )
            logged_changes = change_log.read().filter(time_filter)
            new_changes = changes.join(
                logged_changes, [*FIGURE_KEY, "received_at"], "left_anti"
            )
            n_changes = change_log.append(new_changes)
            unchanged = existing.join(filings, ISSUER_PERIOD, "left_anti")
            table.replace_partitions(
                unchanged.unionByName(new_amounts), sort_by=["emiten", "metric"]
            )
        n_filings = published_versions(warehouse).append(versions)
    logger.info(
        "refreshed %d filings, in which %d figures changed", n_filings, n_changes
    )
    return n_changes


def published_metrics_refresh(
    spark: SparkSession, data_dir: str, first_run: dt.datetime = dt.datetime(2025, 5, 2)
) -> DataFrame:
    """Publish filings received before `first_run`, then refresh and return the metric changes."""
    warehouse = Warehouse.scratch(spark)
    sources = Sources.in_folder(data_dir)
    refresh_metrics(warehouse, sources, received_before=first_run)
    refresh_metrics(warehouse, sources)
    return (
        metric_changes(warehouse)
        .read()
        .filter(col("received_at") >= timestamp_ntz_literal(first_run))
    )
