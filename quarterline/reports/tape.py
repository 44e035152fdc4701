"""Trade tick reports: daily OHLCV bars, bar reconciliation and the most active tickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit, try_sum, when

from quarterline.functions.prices import BAR_KEY, is_positive_finite
from quarterline.operators.bars import read_dated_bars, get_latest_bars
from quarterline.operators.joins import lookup_join
from quarterline.operators.trades import deduplicate_trades, aggregate_ohlcv, trade_day
from quarterline.sources.inputs import read_input

# Share of a day's rows a busy ticker must exceed; at most 1 / BUSY_TICKER_THRESHOLD can qualify.
BUSY_TICKER_THRESHOLD = 0.00375
# Keeps the sketch's error below 0.05 percent of a day's row count.
SKETCH_COUNTERS = 10_000


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Compute OHLCV and the volume-weighted average price per ticker and trade date."""
    vwap = F.sum(col("price") * col("quantity")) / try_sum("quantity")
    keys = ["ticker", trade_day().alias("bar_date")]
    return aggregate_ohlcv(deduplicate_trades(ticks), keys, vwap.alias("vwap"))


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from valid, deduplicated trades."""
    return build_daily_bars(read_input(spark, data_dir, "trade_ticks"))


def reconcile_trades_with_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the trade count, volume and trades outside the bar's range per ticker and trade date.

    Trades are pre-aggregated by price before the join, and bars are read only from the earliest
    trade date onward. Ticker-days that are still large are spread across tasks by price.
    """
    decimal_quantity = col("quantity").cast("decimal(19,0)")
    price_levels = (
        deduplicate_trades(ticks)
        .groupBy("ticker", trade_day().alias("bar_date"), "price")
        .agg(count("*").alias("n_trades"), F.sum(decimal_quantity).alias("quantity"))
    )
    recent_bars = bars.filter(col("bar_date") >= ticks.agg(F.min(trade_day())).scalar())
    bar_ranges = get_latest_bars(
        recent_bars, ["low_price", "high_price", "volume"]
    ).withColumn("has_bar", lit(True))
    low = col("low_price")
    high = col("high_price")
    n_outside = col("n_outside")
    outside_count = when(col("price").between(low, high), 0).otherwise(col("n_trades"))
    status = (
        when(col("has_bar").isNull(), "no_bar")
        .when(n_outside.isNull(), "bad_bar")
        .when(n_outside > 0, "outside_range")
        .otherwise("ok")
    )
    return (
        lookup_join(price_levels, bar_ranges, BAR_KEY, ["price"], "left")
        .groupBy(*BAR_KEY, "has_bar")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("quantity").try_cast("long").alias("tape_volume"),
            F.max("volume").alias("bar_volume"),
            F.sum(
                when(is_positive_finite(low) & is_positive_finite(high), outside_count)
            ).alias("n_outside"),
        )
        .withColumn("status", status)
        .drop("has_bar")
    )


def ticks_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trade ticks with stored bars. Status is no_bar, bad_bar, outside_range or ok."""
    return reconcile_trades_with_bars(
        read_input(spark, data_dir, "trade_ticks"), read_dated_bars(spark, data_dir)
    )


def estimate_busiest_tickers(ticks: DataFrame) -> DataFrame:
    """Return each day's busiest tickers with approximate row counts and the exact daily total.

    Each task emits one frequent-items sketch per day, regardless of ticker cardinality.
    """
    top_tickers = call_function(
        "approx_top_k",
        col("ticker"),
        lit(int(1 / BUSY_TICKER_THRESHOLD) + 50),
        lit(SKETCH_COUNTERS),
    )
    return (
        ticks.groupBy(trade_day().alias("trade_date"))
        .agg(count("*").alias("n_day_rows"), top_tickers.alias("heaviest"))
        .select(
            "trade_date",
            "n_day_rows",
            inline("heaviest").alias("ticker", "approx_rows"),
        )
        .filter(col("approx_rows") > col("n_day_rows") * BUSY_TICKER_THRESHOLD)
        .select("trade_date", "ticker", "n_day_rows", "approx_rows")
    )


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent tickers in each day's feed, including duplicate and invalid rows."""
    return estimate_busiest_tickers(read_input(spark, data_dir, "trade_ticks"))
