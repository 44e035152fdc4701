"""Daily price bars: validate feed downloads and read a history that contains duplicates.

Every function that sorts a ticker's bars first deduplicates them to one per day by aggregation. A
ticker's window is therefore bounded by the number of days, however many duplicates were stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lit, when

from quarterline.functions.prices import (
    BAR_KEY,
    PRICE_COLUMNS,
    parse_bar_date,
    bar_id,
    is_positive_finite,
    symbol_ticker,
    positive_finite_or_default,
)
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.inputs import read_input

STORAGE_ORDER = ("stored_at", "bar_id")
FETCH_ORDER = ("fetched_at", "download_id")
CORPORATE_ACTIONS = ("dividends", "stock_splits")
MEASURES = (*PRICE_COLUMNS, "volume", *CORPORATE_ACTIONS)
# Column names used by the price feed and the published bars, in the same order as MEASURES.
MEASURE_NAMES = ("Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits")

# A split-adjusted daily price ratio outside this range is treated as a bad tick.
PLAUSIBLE_GROWTH_RANGE = (0.5, 2.0)


def cast_bar_columns(stored_bars: DataFrame) -> DataFrame:
    """Parse `bar_date` as a date (null if invalid) and cast the measures to 64-bit types."""
    measure_casts = {
        name: col(name).cast("long" if name == "volume" else "double")
        for name in MEASURES
    }
    return stored_bars.withColumns(
        {"bar_date": parse_bar_date(col("bar_date")), **measure_casts}
    )


def read_dated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bars that have a valid date, including duplicates."""
    bars = cast_bar_columns(read_input(spark, data_dir, "stored_bars"))
    return bars.filter(col("bar_date").isNotNull())


def get_latest_bars(bars: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the most recently stored bar for each ticker and day."""
    return get_latest_per_key(bars, BAR_KEY, STORAGE_ORDER, columns)


def closes(bars: DataFrame) -> DataFrame:
    """Return the latest bar's `close_price` for each ticker and day, dropping invalid prices.

    `split` is the day's split factor (default 1); `dividend` is its payout per share (default 0).
    """
    latest_bars = get_latest_bars(bars, ["close_price", *CORPORATE_ACTIONS])
    return latest_bars.filter(is_positive_finite(col("close_price"))).select(
        *BAR_KEY,
        "close_price",
        positive_finite_or_default(col("stock_splits"), 1.0).alias("split"),
        positive_finite_or_default(col("dividends"), 0.0).alias("dividend"),
    )


def ticker_day_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def with_growth(daily_closes: DataFrame) -> DataFrame:
    """Add `growth`: the split-adjusted close divided by the ticker's previous close."""
    prev_close = lag("close_price").over(ticker_day_window())
    return daily_closes.withColumn(
        "growth", col("close_price") * col("split") / prev_close
    )


def get_plausible_growths(daily_closes: DataFrame) -> DataFrame:
    """Return ticker, date and growth for bars within `PLAUSIBLE_GROWTH_RANGE`."""
    plausible = with_growth(daily_closes).filter(
        col("growth").between(*PLAUSIBLE_GROWTH_RANGE)
    )
    return plausible.select(*BAR_KEY, "growth")


def with_default_actions(bars: DataFrame) -> DataFrame:
    """Fill null dividends and splits with 0, meaning no corporate action."""
    return bars.withColumns(
        {name: coalesce(name, lit(0.0)) for name in CORPORATE_ACTIONS}
    )


def classify_downloads(downloads: DataFrame) -> DataFrame:
    """Add `ticker`, corporate action defaults and a validation `status` to feed downloads.

    The status is the first match among bad_symbol, no_data and no_volume, otherwise ok.
    """
    status = (
        when(col("ticker").isNull(), "bad_symbol")
        .when(col("bar_date").isNull(), "no_data")
        .when(col("volume").isNull(), "no_volume")
        .otherwise("ok")
    )
    normalized = with_default_actions(downloads).withColumn(
        "ticker", symbol_ticker(col("symbol"))
    )
    return normalized.withColumn("status", status)


def is_usable() -> Column:
    """Return true for a classified download that can be stored as a bar."""
    return col("status") == "ok"


def get_latest_downloads(classified: DataFrame) -> DataFrame:
    """Return the most recently fetched usable download for each ticker and day."""
    return get_latest_per_key(
        classified.filter(is_usable()), BAR_KEY, FETCH_ORDER, [*FETCH_ORDER, *MEASURES]
    )


def with_bar_id(bars: DataFrame) -> DataFrame:
    """Add a deterministic `bar_id` derived from the ticker and date."""
    return bars.withColumn("bar_id", bar_id(col("ticker"), col("bar_date")))
