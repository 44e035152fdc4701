"""Trade validation, deduplication and OHLCV aggregation for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, try_sum

from quarterline.functions.prices import is_positive_finite

TRADE_ORDER = ("traded_at", "trade_id")
TRADE_FIELDS = ("trade_id", "ticker", "traded_at", "price", "quantity")


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return trades with a finite positive price and a positive quantity, including duplicates."""
    return ticks.filter(
        is_positive_finite(col("price")) & (col("quantity") > 0)
    ).select(*TRADE_FIELDS)


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return the distinct valid trades.

    Resent trades are exact duplicates, so the shuffle is distributed by individual trade.
    """
    return filter_valid_trades(ticks).distinct()


def trade_day() -> Column:
    """Return the trade's calendar date, based on event time rather than arrival time."""
    return col("traded_at").cast("date")


def aggregate_ohlcv(
    trades: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Aggregate trades by key into OHLC prices, volume, `n_trades` and any extra aggregates.

    Volume is null on 64-bit overflow, so a few extreme trades cannot permanently block a stream.
    """
    order = struct(*TRADE_ORDER)
    return trades.groupBy(*keys).agg(
        min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order).alias("close_price"),
        try_sum("quantity").alias("volume"),
        count("*").alias("n_trades"),
        *extra_aggs,
    )
