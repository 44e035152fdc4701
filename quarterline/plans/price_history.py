"""Deduplicated daily price history, partitioned by month, with feed corrections applied."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from quarterline.functions.periods import month_label
from quarterline.functions.prices import (
    BAR_KEY,
    PRICE_COLUMNS,
    parse_bar_date,
    is_finite,
    is_positive_finite,
)
from quarterline.operators.bars import (
    MEASURES,
    STORAGE_ORDER,
    get_latest_downloads,
    classify_downloads,
    with_bar_id,
    cast_bar_columns,
    with_default_actions,
)
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.upsert import (
    ReplaceRule,
    UpsertCounts,
    replace_if_greater,
    upsert,
)
from quarterline.plans.daily_bars import appended_bars_table
from quarterline.sources.inputs import SCHEMAS
from quarterline.sources.tables import Table, VersionedTable
from quarterline.sources.warehouse import MEASURE_COLUMNS, Sources, Warehouse

logger = logging.getLogger(__name__)

# Relative tolerance for comparing close prices, since older bars were stored as 32-bit floats.
CLOSE_TOLERANCE = 1e-6


class CompactionReport(NamedTuple):
    """Row counts for a compaction: read, kept, removed as duplicates and lacking a valid date."""

    read: int
    kept: int
    removed: int
    undated: int


def price_history(warehouse: Warehouse) -> VersionedTable:
    """Return the price history table, with one bar per ticker and date.

    `correction` is insert or update for bars merged from a download.
    """
    return warehouse.store(
        "price_history",
        f"ticker string, bar_date date, bar_id string, {MEASURE_COLUMNS}, month_label string, "
        "n_copies bigint, n_closes bigint, stored_at timestamp_ntz, correction string",
        ["month_label"],
    )


def undated_bars(warehouse: Warehouse) -> Table:
    """Return the table of raw stored bars whose date is missing or invalid."""
    return warehouse.table("undated_bars", SCHEMAS["stored_bars"])


def compact_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the most recently stored row.

    `n_copies` counts the rows per key, and `n_closes` their distinct finite close prices.
    """
    close = col("close_price")
    latest = get_latest_per_key(
        bars,
        BAR_KEY,
        STORAGE_ORDER,
        [*STORAGE_ORDER, *MEASURES],
        n_copies=count("*"),
        n_closes=count_distinct(when(is_finite(close), close)),
    )
    return with_default_actions(latest).withColumn(
        "month_label", month_label(col("bar_date"))
    )


def compact(warehouse: Warehouse, sources: Sources) -> CompactionReport:
    """Deduplicate the stored and appended bars and upsert them into the price history.

    Existing bars with the same or a newer version are kept, so compaction is idempotent and never
    reverts a correction.
    """
    bars = (
        appended_bars_table(warehouse)
        .read()
        .select(*BAR_KEY, *STORAGE_ORDER, *MEASURES)
    )
    n_undated = 0
    if sources.stored_bars:
        stored = sources.read(warehouse.spark, "stored_bars")
        is_undated = parse_bar_date(col("bar_date")).isNull()
        n_undated = undated_bars(warehouse).overwrite(stored.filter(is_undated))
        bars = bars.unionByName(cast_bar_columns(stored.filter(~is_undated)))

    metrics = Observation()
    compacted = (
        compact_bars(bars)
        .withColumn("correction", lit(None).cast("string"))
        .observe(metrics, count("*").alias("kept"), F.sum("n_copies").alias("dated"))
    )
    upsert(
        price_history(warehouse), compacted, BAR_KEY, replace_if_greater(*STORAGE_ORDER)
    )
    n_kept = metrics.get["kept"]
    n_dated = metrics.get["dated"] or 0
    report = CompactionReport(n_dated + n_undated, n_kept, n_dated - n_kept, n_undated)
    logger.info("compacted the bars: %s", report)
    return report


def bars_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by reruns and return one bar per ticker and date."""
    warehouse = Warehouse.scratch(spark)
    compact(warehouse, Sources.in_folder(data_dir))
    return price_history(warehouse).read().drop("stored_at", "correction")


def _is_correction(new: Column, old: Column) -> Column:
    deviation = F.abs(old["close_price"] - new["close_price"])
    same_close = deviation <= new["close_price"] * CLOSE_TOLERANCE
    is_unchanged = coalesce(same_close & (old["volume"] == new["volume"]), lit(False))
    return (new["stored_at"] > old["stored_at"]) & ~is_unchanged


def merge_corrections(warehouse: Warehouse, downloads: DataFrame) -> UpsertCounts:
    """Insert bars missing from the history and update those corrected by a later download.

    Only usable downloads with a valid close are considered. A download corrects a bar if it was
    fetched after the bar was stored and differs in volume or close. Month partitions without
    changes are not rewritten.
    """
    candidates = classify_downloads(downloads).filter(
        is_positive_finite(col("close_price"))
    )
    bars = with_bar_id(get_latest_downloads(candidates)).withColumns(
        {
            "month_label": month_label(col("bar_date")),
            "n_copies": lit(1).cast("long"),
            "n_closes": lit(1).cast("long"),
            "stored_at": col("fetched_at"),
        }
    )
    rule = ReplaceRule(("stored_at", "close_price", "volume"), _is_correction)
    counts = upsert(
        price_history(warehouse), bars, BAR_KEY, rule, action_column="correction"
    )
    logger.info("merged the downloads: %s", counts)
    return counts


def bars_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge downloads into the history and return each bar with its action: insert, update or keep."""
    warehouse = Warehouse.scratch(spark)
    sources = Sources.in_folder(data_dir)
    compact(warehouse, sources)
    merge_corrections(warehouse, sources.read(spark, "bar_downloads"))
    action = coalesce("correction", lit("keep")).alias("action")
    return (
        price_history(warehouse)
        .read()
        .select(*BAR_KEY, action, *PRICE_COLUMNS, "volume")
    )
