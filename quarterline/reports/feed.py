"""Data quality reports for the price feed: stored price spikes and revised bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    least,
    product,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from quarterline.functions.prices import BAR_KEY, PRICE_COLUMNS
from quarterline.operators.bars import (
    FETCH_ORDER,
    PLAUSIBLE_GROWTH_RANGE,
    ticker_day_window,
    closes,
    read_dated_bars,
    is_usable,
    classify_downloads,
)
from quarterline.sources.inputs import read_input

# Number of bars on each side of a close in its centered rolling median window.
NEARBY_BARS = 5


def find_spikes(daily_closes: DataFrame) -> DataFrame:
    """Find closes that jump implausibly and immediately revert, after adjusting for splits.

    The move from the previous close to the next must be plausible. A spike must also be an outlier
    against the rolling median, which avoids flagging a valid close between two spikes.
    `expected_close` is the geometric mean of the adjacent closes, on that day's share basis.
    """
    min_growth, max_growth = PLAUSIBLE_GROWTH_RANGE
    level, prev_level, next_level, nearby_levels = map(
        col, ("level", "before", "after", "nearby")
    )
    mid_index = (size(nearby_levels) - 1) / 2
    median = (
        nearby_levels[floor(mid_index).cast("int")]
        + nearby_levels[ceil(mid_index).cast("int")]
    ) / 2
    direction = when(
        level > max_growth * greatest(prev_level, next_level, median), "up"
    ).when(level < min_growth * least(prev_level, next_level, median), "down")
    centered_window = ticker_day_window().rowsBetween(-NEARBY_BARS, NEARBY_BARS)
    return (
        daily_closes.withColumn("shares", product("split").over(ticker_day_window()))
        .withColumn("level", col("close_price") * col("shares"))
        .withColumn("before", lag(level).over(ticker_day_window()))
        .withColumn("after", lead(level).over(ticker_day_window()))
        .withColumn("nearby", sort_array(collect_list(level).over(centered_window)))
        .filter(
            next_level.between(min_growth * prev_level, max_growth * prev_level)
            & direction.isNotNull()
        )
        .select(
            *BAR_KEY,
            direction.alias("direction"),
            "close_price",
            try_divide(sqrt(prev_level * next_level), "shares").alias("expected_close"),
        )
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored closes that pass row-level validation but are outliers against nearby days."""
    return find_spikes(closes(read_dated_bars(spark, data_dir)))


def count_revisions(downloads: DataFrame) -> DataFrame:
    """Count the downloaded, late, refetched and revised bars for each trading day.

    A bar is late if it was first fetched after its trading day, and revised if any price or the
    volume differs between its first and last fetch.
    """
    fetch = struct(*FETCH_ORDER, struct(*PRICE_COLUMNS, "volume").alias("values"))
    first_fetch = col("first_fetch")
    last_fetch = col("last_fetch")
    return (
        classify_downloads(downloads)
        .filter(is_usable())
        .groupBy(*BAR_KEY)
        .agg(F.min(fetch).alias("first_fetch"), F.max(fetch).alias("last_fetch"))
        .groupBy("bar_date")
        .agg(
            count("*").alias("n_bars"),
            count_if(first_fetch["fetched_at"].cast("date") > col("bar_date")).alias(
                "n_late"
            ),
            count_if(first_fetch["download_id"] != last_fetch["download_id"]).alias(
                "n_refetched"
            ),
            count_if(first_fetch["values"] != last_fetch["values"]).alias("n_revised"),
        )
    )


def download_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the feed revises its bars, to show whether the daily run is too early."""
    return count_revisions(read_input(spark, data_dir, "bar_downloads"))
