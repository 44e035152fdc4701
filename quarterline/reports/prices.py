"""Per-ticker price history reports: rollups, returns, adjustments, trends and gaps."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    element_at,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    product,
    size,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from quarterline.functions.periods import month_label
from quarterline.functions.prices import (
    BAR_KEY,
    PRICE_COLUMNS,
    has_valid_prices,
    positive_finite_or_default,
)
from quarterline.operators.bars import (
    MEASURE_NAMES,
    MEASURES,
    ticker_day_window,
    closes,
    read_dated_bars,
    get_latest_bars,
    with_growth,
)

ROLLING_BARS = 20
EMA_SPANS = (12, 26)


def unpivot_bars(bars: DataFrame) -> DataFrame:
    """Unpivot bars to one `fact_name` and `amount` row per ticker, day and non-null measure."""
    measures = [
        col(c).cast("double").alias(name) for c, name in zip(MEASURES, MEASURE_NAMES)
    ]
    unpivoted = get_latest_bars(bars, MEASURES).unpivot(
        list(BAR_KEY), measures, "fact_name", "amount"
    )
    return unpivoted.where(col("amount").isNotNull())


def bar_fields_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price bars in the same long format as filing facts."""
    return unpivot_bars(read_dated_bars(spark, data_dir))


def roll_up_months(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars with valid OHLC prices by ticker and month, without split adjustment."""
    valid_bars = get_latest_bars(bars, [*PRICE_COLUMNS, "volume", "dividends"]).where(
        has_valid_prices()
    )
    return (
        valid_bars.groupBy("ticker", trunc("bar_date", "month").alias("month_label"))
        .agg(
            min_by("open_price", "bar_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "bar_date").alias("close_price"),
            F.sum(greatest("volume", lit(0))).alias("volume"),
            F.sum(positive_finite_or_default(col("dividends"), 0.0)).alias("dividends"),
            count("*").alias("n_days"),
        )
        .withColumn("month_label", month_label(col("month_label")))
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly bars built from deduplicated daily bars."""
    return roll_up_months(read_dated_bars(spark, data_dir))


def compute_returns(daily_closes: DataFrame) -> DataFrame:
    """Compute the return since each ticker's previous close, with and without dividends."""
    close = col("close_price")

    def compute_return(end_value: Column) -> Column:
        return end_value * col("split") / lag(close).over(ticker_day_window()) - 1

    return daily_closes.select(
        *BAR_KEY,
        close,
        lag("bar_date").over(ticker_day_window()).alias("previous_date"),
        compute_return(close).alias("price_return"),
        compute_return(close + col("dividend")).alias("total_return"),
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's daily price return and total return, adjusted for splits."""
    return compute_returns(closes(read_dated_bars(spark, data_dir)))


def _adjust_for_later_factors(amount: Column, factor: Column) -> Column:
    """Divide a per-share amount by the product of `factor` over the ticker's later days."""
    descending_window = Window.partitionBy("ticker").orderBy(desc("bar_date"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return try_divide(
        amount, coalesce(product(factor).over(later_days_window), lit(1.0))
    )


def back_adjust_closes(daily_closes: DataFrame) -> DataFrame:
    """Back-adjust closes to the ticker's last day, for splits alone and for splits and dividends."""
    close = col("close_price")
    split_adjusted = _adjust_for_later_factors(close, col("split"))
    return daily_closes.select(
        *BAR_KEY,
        close,
        split_adjusted.alias("split_adjusted_close"),
        _adjust_for_later_factors(split_adjusted, 1 + col("dividend") / close).alias(
            "adjusted_close"
        ),
    )


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closes adjusted for splits and dividends, so they are comparable over time."""
    return back_adjust_closes(closes(read_dated_bars(spark, data_dir)))


def compute_dividend_yields(daily_closes: DataFrame) -> DataFrame:
    """Compute each ticker's trailing twelve-month dividends and yield as of its last close.

    Dividends are adjusted for later splits, so all are on the current share basis.
    """
    last_date = F.max("bar_date").over(Window.partitionBy("ticker"))
    derived_columns = {
        "dividend": _adjust_for_later_factors(col("dividend"), col("split")),
        "as_of": last_date,
    }
    return (
        daily_closes.withColumns(derived_columns)
        .where(col("bar_date") > add_months("as_of", -12))
        .groupBy("ticker", "as_of")
        .agg(
            max_by("close_price", "bar_date").alias("close_price"),
            count_if(col("dividend") > 0).alias("n_payouts"),
            F.sum("dividend").alias("dividends"),
        )
        .withColumn("dividend_yield", col("dividends") / col("close_price"))
    )


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's trailing twelve-month dividends as a fraction of its price."""
    return compute_dividend_yields(closes(read_dated_bars(spark, data_dir)))


def compute_rolling_stats(
    daily_closes: DataFrame, n_bars: int = ROLLING_BARS
) -> DataFrame:
    """Compute the rolling mean, maximum and minimum close and the standard deviation of growth over
    `n_bars` bars. Each statistic is null until its window is full."""
    window = ticker_day_window().rowsBetween(1 - n_bars, 0)
    row_number = F.row_number().over(ticker_day_window())
    close_aggs = {"mean_close": avg, "max_close": F.max, "min_close": F.min}
    return with_growth(daily_closes).select(
        *BAR_KEY,
        "close_price",
        *(
            when(row_number >= n_bars, agg_func("close_price").over(window)).alias(name)
            for name, agg_func in close_aggs.items()
        ),
        when(row_number > n_bars, stddev_samp("growth").over(window)).alias(
            "volatility"
        ),
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's 20-bar moving average, range and volatility."""
    return compute_rolling_stats(closes(read_dated_bars(spark, data_dir)))


def find_drawdowns(daily_closes: DataFrame) -> DataFrame:
    """Find each ticker's lowest split-adjusted trough-to-peak ratio, with peak and trough dates."""
    cumulative_window = ticker_day_window().rowsBetween(Window.unboundedPreceding, 0)
    level, peak = col("level"), col("peak")
    drawdown = struct(
        try_divide(level, peak["level"]).alias("trough_ratio"),
        peak["bar_date"].alias("peak_date"),
        col("bar_date").alias("trough_date"),
    )
    return (
        daily_closes.withColumn(
            "level", col("close_price") * product("split").over(cumulative_window)
        )
        .withColumn("peak", F.max(struct(level, "bar_date")).over(cumulative_window))
        .groupBy("ticker")
        .agg(count("*").alias("n_bars"), F.min(drawdown).alias("deepest"))
        .select("ticker", "n_bars", "deepest.*")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's maximum drawdown; a `trough_ratio` of 0.6 is a 40% decline."""
    return find_drawdowns(closes(read_dated_bars(spark, data_dir)))


def compute_emas(
    daily_closes: DataFrame, spans: tuple[int, ...] = EMA_SPANS
) -> DataFrame:
    """Compute exponential moving averages `ema_<span>`, seeded with each ticker's first close.

    An EMA is recursive, so no window function can express it. Spark sorts the rows by ticker and
    date, and pandas processes them batch by batch. When a ticker spans batches, its last averages
    seed the next batch, so memory usage does not grow with the history.
    """

    def add_ema_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seed_row = None
        for batch in batches:
            for span in spans:
                ema_col = f"ema_{span}"
                ema_input = batch[["ticker"]].assign(**{ema_col: batch["close_price"]})
                if seed_row is not None:
                    ema_input = pd.concat(
                        [seed_row[["ticker", ema_col]], ema_input], ignore_index=True
                    )
                ewm_window = ema_input.groupby("ticker", sort=False)[ema_col].ewm(
                    span=span, adjust=False
                )
                batch[ema_col] = ewm_window.mean().to_numpy()[
                    len(ema_input) - len(batch) :
                ]
            seed_row = batch.tail(1)
            yield batch

    ema_fields_ddl = "".join(f", ema_{span} double" for span in spans)
    return (
        daily_closes.select(*BAR_KEY, "close_price")
        .repartition("ticker")
        .sortWithinPartitions(*BAR_KEY)
        .mapInPandas(
            add_ema_columns,
            f"ticker string, bar_date date, close_price double{ema_fields_ddl}",
        )
    )


def ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fast and slow exponential moving averages over each ticker's full history."""
    return compute_emas(closes(read_dated_bars(spark, data_dir)))


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Find ranges of missing trading days after each ticker's first bar.

    A trading day is any date on which some ticker has a bar. This calendar is small, so it is
    indexed and broadcast; gaps then appear as jumps in a ticker's day index.
    """
    ticker_days = bars.select(*BAR_KEY).distinct()
    dates = col("dates")
    day_index = col("place")
    calendar = (
        bars.agg(sort_array(collect_set("bar_date")).alias("dates"))
        .select(dates, posexplode(dates).alias("place", "bar_date"))
        .select(
            "bar_date",
            (size(dates) - day_index).alias("days_left"),
            get(dates, day_index - 1).alias("day_before"),
            get(dates, day_index + 1).alias("from_date"),
            element_at(dates, -1).alias("last_day"),
        )
    )
    next_days_left = lead("days_left", 1, 0).over(ticker_day_window())
    return (
        ticker_days.join(broadcast(calendar), "bar_date")
        .select(
            "ticker",
            "from_date",
            coalesce(lead("day_before").over(ticker_day_window()), "last_day").alias(
                "to_date"
            ),
            (col("days_left") - next_days_left - 1).cast("long").alias("n_missing"),
            (next_days_left == 0).alias("ongoing"),
        )
        .where(col("n_missing") > 0)
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trading days on which a ticker has no stored bar, due to halts or missed runs."""
    return find_missing_days(read_dated_bars(spark, data_dir))
