"""Daily price bar ingestion and backfill of missed runs.

Bars that predate this warehouse remain in `Sources.stored_bars`; new bars are appended to the
`bars` table. A (ticker, date) key that exists in either is never appended again.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quarterline.functions.periods import timestamp_ntz_literal, month_label
from quarterline.functions.prices import BAR_KEY, parse_bar_date
from quarterline.operators.bars import (
    FETCH_ORDER,
    MEASURES,
    get_latest_downloads,
    classify_downloads,
    with_bar_id,
)
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.files import materialize
from quarterline.sources.tables import AppendTable
from quarterline.sources.tickers import read_tickers
from quarterline.sources.warehouse import MEASURE_COLUMNS, Sources, Warehouse

logger = logging.getLogger(__name__)

DAILY_RUN_DATE = dt.date(2025, 6, 30)


class DailyReport(NamedTuple):
    """Number of bars appended by a daily run and the outcome for each listed ticker."""

    appended: int
    outcomes: DataFrame


def appended_bars_table(warehouse: Warehouse) -> AppendTable:
    """Return the table of bars appended by daily runs, partitioned by run month."""
    return warehouse.log(
        "bars",
        f"bar_id string, ticker string, bar_date date, download_id bigint, {MEASURE_COLUMNS}, "
        "stored_at timestamp_ntz, month_label string",
        ["month_label"],
    )


def skipped_tickers(warehouse: Warehouse) -> AppendTable:
    """Return the table of listed tickers that had no usable bar in a daily run."""
    return warehouse.log(
        "skipped_tickers", "run_date date, ticker string, outcome string"
    )


def _read_stored_days(
    warehouse: Warehouse, sources: Sources, downloads: DataFrame
) -> DataFrame:
    """Read the distinct stored (ticker, date) keys from the earliest downloaded bar date onward.

    The date filter is pushed down to the Parquet scans to avoid reading years of older history.
    """
    min_bar_date = downloads.agg(F.min("bar_date")).first()[0] or dt.date.max
    stored_days = (
        appended_bars_table(warehouse)
        .read()
        .filter(col("bar_date") >= min_bar_date)
        .select(*BAR_KEY)
    )
    if sources.stored_bars:
        history = sources.read(warehouse.spark, "stored_bars")
        recent = history.filter(col("bar_date") >= min_bar_date.isoformat())
        stored_days = stored_days.union(
            recent.select("ticker", parse_bar_date(col("bar_date")))
        )
    return stored_days.distinct()


def classify_ticker_outcomes(
    tickers: DataFrame, downloads: DataFrame, stored_days: DataFrame, run_date: dt.date
) -> DataFrame:
    """Return each ticker's latest bar fetched by the end of the run date, with its `outcome`.

    The outcome is the first match among no_data, rejected (null volume) and already_stored, and
    defaults to appended. Only appended bars get a `month_label` and a `bar_id`.
    """
    next_day = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    candidates = classify_downloads(downloads).filter(
        col("bar_date").isNotNull()
        & (col("fetched_at") < timestamp_ntz_literal(next_day))
    )
    order_by = ["bar_date", *FETCH_ORDER]
    latest = get_latest_per_key(
        candidates, ["ticker"], order_by, [*order_by, *MEASURES]
    )
    outcome = (
        when(col("bar_date").isNull(), "no_data")
        .when(col("volume").isNull(), "rejected")
        .when(col("is_stored"), "already_stored")
        .otherwise("appended")
    )
    classified = (
        with_bar_id(tickers.join(latest, "ticker", "left"))
        .join(stored_days.withColumn("is_stored", lit(True)), list(BAR_KEY), "left")
        .withColumn("outcome", outcome)
    )
    is_new = col("outcome") == "appended"
    return classified.select(
        "ticker",
        "outcome",
        "bar_date",
        *MEASURES,
        when(is_new, month_label(lit(run_date))).alias("month_label"),
        when(is_new, col("bar_id")).alias("bar_id"),
        *FETCH_ORDER,
    )


def run_daily_etl(
    warehouse: Warehouse, sources: Sources, run_date: dt.date
) -> DailyReport:
    """Append each listed ticker's latest bar to the run month's partition.

    Tickers without a usable bar are recorded as skipped and do not fail the run. Nothing is
    written if there are no tickers or no new bars, for example on a retry.
    """
    spark = warehouse.spark
    tickers = read_tickers(spark, sources.path("ticker_lists"), headed=True)
    downloads = sources.read(spark, "bar_downloads")
    stored_days = _read_stored_days(warehouse, sources, downloads)
    outcomes = materialize(
        classify_ticker_outcomes(tickers, downloads, stored_days, run_date)
    )

    new_bars = outcomes.filter(col("outcome") == "appended")
    if new_bars.isEmpty():
        logger.warning("there is no new bar on %s; nothing is written", run_date)
        return DailyReport(0, outcomes)
    skipped = outcomes.filter(col("outcome").isin("no_data", "rejected"))
    n_skipped = skipped_tickers(warehouse).append(
        skipped.withColumn("run_date", lit(run_date)), write_id=run_date.isoformat()
    )
    n_bars = appended_bars_table(warehouse).append(
        new_bars.withColumnRenamed("fetched_at", "stored_at")
    )
    logger.info(
        "appended %d bars on %s; %d tickers have none", n_bars, run_date, n_skipped
    )
    return DailyReport(n_bars, outcomes)


def daily_bars_etl(
    spark: SparkSession, data_dir: str, run_date: dt.date = DAILY_RUN_DATE
) -> DataFrame:
    """Run the ETL for one date and return each listed ticker's latest bar and outcome."""
    report = run_daily_etl(
        Warehouse.scratch(spark), Sources.in_folder(data_dir), run_date
    )
    return report.outcomes.drop(*FETCH_ORDER)


def catch_up(warehouse: Warehouse, sources: Sources) -> dict[str, int]:
    """Backfill listed tickers' missing bars from the downloads and return row counts by month.

    Bars are partitioned by fetch month, matching where the daily run would have written them.
    """
    spark = warehouse.spark
    table = appended_bars_table(warehouse)
    tickers = read_tickers(spark, sources.path("ticker_lists"), headed=True)
    downloads = sources.read(spark, "bar_downloads")
    missing = (
        get_latest_downloads(classify_downloads(downloads))
        .join(
            _read_stored_days(warehouse, sources, downloads), list(BAR_KEY), "left_anti"
        )
        .join(tickers, "ticker", "left_semi")
        .withColumnRenamed("fetched_at", "stored_at")
        .withColumn("month_label", month_label(col("stored_at")))
    )
    new_bars = materialize(with_bar_id(missing))
    counts_by_month = dict(sorted(new_bars.groupBy("month_label").count().collect()))
    if counts_by_month:
        table.append(new_bars)
    logger.info("bars appended per month: %s", counts_by_month or "none")
    return counts_by_month


def daily_bars_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill twice (the second run is a no-op) and read back the appended bars."""
    warehouse = Warehouse.scratch(spark)
    sources = Sources.in_folder(data_dir)
    catch_up(warehouse, sources)
    catch_up(warehouse, sources)
    return (
        appended_bars_table(warehouse)
        .read()
        .select(*BAR_KEY, "download_id", *MEASURES, "month_label")
    )
