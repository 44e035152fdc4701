"""Streaming jobs for current daily bars, five-minute bars and price alerts."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, hour, lead, struct, when
from pyspark.sql.streaming import DataStreamWriter

from quarterline.functions.periods import floor_to_interval, month_label
from quarterline.functions.prices import BAR_KEY
from quarterline.operators.bars import (
    FETCH_ORDER,
    ticker_day_window,
    closes,
    read_dated_bars,
    is_usable,
    get_latest_downloads,
    classify_downloads,
)
from quarterline.operators.joins import join_as_of_day, fits_broadcast, lookup_join
from quarterline.operators.newest import get_earliest_per_key
from quarterline.operators.trades import (
    TRADE_ORDER,
    aggregate_ohlcv,
    trade_day,
    filter_valid_trades,
)
from quarterline.operators.upsert import amend, replace_if_greater, replace_if_less
from quarterline.plans.validation import FAILED_DOWNLOAD_COLUMNS
from quarterline.sources.files import materialize, staged
from quarterline.sources.tables import AppendTable, KeyedTable
from quarterline.sources.warehouse import MEASURE_COLUMNS, Warehouse
from quarterline.streaming.running import for_each_batch, replay

BAR_MINUTES = 5
INTERVAL_KEY = ["ticker", "bar_start", "trade_date"]
ALERT_THRESHOLD_PERCENT = 5
TICKER_DAY = ("ticker", "trade_date")
ALERT_KEY = (*TICKER_DAY, "direction")


def current_bars(warehouse: Warehouse) -> KeyedTable:
    """Return the table of the latest download per ticker and day, partitioned by month."""
    return warehouse.keyed(
        "current_bars",
        f"ticker string, bar_date date, download_id bigint, {MEASURE_COLUMNS}, "
        "month_label string, fetched_at timestamp_ntz",
        ["month_label"],
        BAR_KEY,
    )


def unusable_downloads(warehouse: Warehouse) -> AppendTable:
    """Return the table of streamed downloads that are not valid bars, with their statuses."""
    return warehouse.log("unusable_downloads", FAILED_DOWNLOAD_COLUMNS)


def upsert_bars(downloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert one bar per ticker and day, keeping the latest fetch regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unusable_downloads(warehouse).append(batch_df.filter(~is_usable()), batch_id)
        bars = get_latest_downloads(batch_df).withColumn(
            "month_label", month_label(col("bar_date"))
        )
        amend(current_bars(warehouse), bars, replace_if_greater(*FETCH_ORDER))

    return for_each_batch(
        classify_downloads(downloads), warehouse, "upsert_bars", process_batch
    )


def stream_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay downloads, including duplicate, early and revised ones, and return the final bars."""
    warehouse = Warehouse.scratch(spark)
    replay(upsert_bars, warehouse, data_dir, "bar_downloads")
    return current_bars(warehouse).read().drop("fetched_at")


def intraday_bars(warehouse: Warehouse) -> KeyedTable:
    """Return the table of five-minute bars, partitioned by trade date."""
    return warehouse.keyed(
        "intraday_bars",
        "ticker string, bar_start timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, n_trades bigint, trade_date date",
        ["trade_date"],
        INTERVAL_KEY,
    )


def trade_log(warehouse: Warehouse) -> AppendTable:
    """Return the log of each batch's valid trades, partitioned by trade date and hour."""
    return warehouse.log(
        "trade_log",
        "trade_id bigint, ticker string, traded_at timestamp_ntz, price double, quantity bigint, "
        "bar_start timestamp_ntz, trade_date date, hour int",
        ["trade_date", "hour"],
    )


def build_intraday_bars(ticks: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Aggregate trades into five-minute bars, upserting a bar whenever it receives a trade.

    Resent trades are deduplicated and late trades are never dropped. This requires the full trade
    history, which is stored in a table to avoid unbounded streaming state. Each batch reads only
    the affected hourly partitions, and recomputes and writes only the affected intervals.
    """
    log_table = trade_log(warehouse)
    bars_table = intraday_bars(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not log_table.append(batch_df.distinct(), batch_id):
            return
        observation = Observation()
        hours = collect_set(struct(*log_table.partition_by)).alias("hours")
        intervals = (
            batch_df.select(*INTERVAL_KEY, "hour")
            .distinct()
            .observe(observation, hours)
        )
        with staged(intervals.drop("hour")) as affected_keys:
            history_df = log_table.read_partitions(observation.get["hours"])
            trades = lookup_join(
                history_df, affected_keys, INTERVAL_KEY, ["trade_id"], "left_semi"
            )
            bars_table.amend(aggregate_ohlcv(trades.distinct(), INTERVAL_KEY))

    traded_at = col("traded_at")
    trades = filter_valid_trades(ticks).withColumns(
        {
            "bar_start": floor_to_interval(traded_at, BAR_MINUTES),
            "trade_date": trade_day(),
            "hour": hour(traded_at),
        }
    )
    return for_each_batch(trades, warehouse, "intraday_bars", process_batch)


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trades, including duplicate and late ones, and return the final five-minute bars."""
    warehouse = Warehouse.scratch(spark)
    replay(build_intraday_bars, warehouse, data_dir, "trade_ticks")
    return intraday_bars(warehouse).read().drop("trade_date")


def price_alerts(warehouse: Warehouse) -> KeyedTable:
    """Return the price alerts table, partitioned by trade date.

    It holds the earliest trade that breached the threshold per ticker, day and direction.
    """
    return warehouse.keyed(
        "price_alerts",
        "ticker string, trade_date date, direction string, trade_id bigint, "
        "traded_at timestamp_ntz, price double, previous_close double",
        ["trade_date"],
        ALERT_KEY,
    )


def build_close_intervals(bars: DataFrame) -> DataFrame:
    """Return each valid close with `next_date`, the last day on which it is the previous close.

    The result is materialized once so that each micro-batch reads only the closes still in effect.
    """
    intervals = closes(bars).withColumn(
        "next_date", lead("bar_date").over(ticker_day_window())
    )
    return materialize(intervals.select(*BAR_KEY, "close_price", "next_date"))


def get_previous_closes(trades: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the previous close per ticker and `trade_date` in `trades`, with no lookback limit."""
    min_date = trades.agg(F.min("trade_date")).scalar()
    close_history = spans.filter(
        col("next_date").isNull() | (col("next_date") >= min_date)
    ).select(
        "ticker",
        col("bar_date").alias("known_on"),
        struct("bar_date", "close_price").alias("state"),
    )
    joined_df = join_as_of_day(
        trades.select(*TICKER_DAY).distinct(), "trade_date", close_history
    )
    return joined_df.select(
        *TICKER_DAY, col("state.close_price").alias("previous_close")
    )


def find_alerts(trades: DataFrame, previous_closes: DataFrame) -> DataFrame:
    """Find the earliest trade over 5% from the previous close per ticker, day and direction."""
    scaled_price = 100 * col("price")
    prev_close = col("previous_close")
    direction = when(
        scaled_price > (100 + ALERT_THRESHOLD_PERCENT) * prev_close, "up"
    ).when(scaled_price < (100 - ALERT_THRESHOLD_PERCENT) * prev_close, "down")
    # Salting cannot spread duplicates of a trade, so deduplicate before any shuffle by ticker.
    trades = trades if fits_broadcast(previous_closes) else trades.distinct()
    joined_df = lookup_join(trades, previous_closes, TICKER_DAY, ["trade_id"])
    breaches = joined_df.withColumn("direction", direction).dropna(subset="direction")
    return get_earliest_per_key(
        breaches, ALERT_KEY, TRADE_ORDER, [*TRADE_ORDER, "price", "previous_close"]
    )


def raise_alerts(
    ticks: DataFrame, warehouse: Warehouse, spans: DataFrame
) -> DataStreamWriter:
    """Upsert one alert per ticker, day and direction; a late-arriving earlier trade replaces it.

    Duplicates do not change which trade is earliest, so no streaming state is needed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(get_previous_closes(batch_df, spans)) as previous_closes:
            alerts = find_alerts(batch_df, previous_closes)
            amend(price_alerts(warehouse), alerts, replace_if_less(*TRADE_ORDER))

    trades = filter_valid_trades(ticks).withColumn("trade_date", trade_day())
    return for_each_batch(trades, warehouse, "price_alerts", process_batch)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trades against the stored closing prices and return the final alerts."""
    warehouse = Warehouse.scratch(spark)
    job = partial(
        raise_alerts, spans=build_close_intervals(read_dated_bars(spark, data_dir))
    )
    replay(job, warehouse, data_dir, "trade_ticks")
    return price_alerts(warehouse).read()
