"""Point-in-time backtest of a value strategy using monthly price-to-book portfolios."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    product,
    struct,
    trunc,
    try_divide,
    when,
)

from quarterline.functions.facts import EQUITY, SHARES
from quarterline.functions.periods import PERIOD_KEY
from quarterline.operators.bars import (
    PLAUSIBLE_GROWTH_RANGE,
    closes,
    read_dated_bars,
    with_growth,
)
from quarterline.operators.documents import (
    PROCESSING_ORDER,
    read_filing_documents,
    with_amount_columns,
)
from quarterline.operators.joins import join_as_of_day
from quarterline.operators.ordering import rank_distinct_values
from quarterline.sources.files import materialize

N_PORTFOLIOS = 5
TICKER_MONTH = ["ticker", "month_start"]


def _aggregate_monthly(daily_closes: DataFrame) -> DataFrame:
    """Return the last close and compounded plausible daily growth per ticker and month."""
    plausible_growth = when(
        col("growth").between(*PLAUSIBLE_GROWTH_RANGE), col("growth")
    )
    return (
        with_growth(daily_closes)
        .groupBy("ticker", trunc("bar_date", "month").alias("month_start"))
        .agg(
            max_by("close_price", "bar_date").alias("close"),
            product(plausible_growth).alias("growth"),
        )
    )


def _members(monthly_prices: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the tickers that can be valued before each trading month, with sort key `order`."""
    fundamentals = (
        with_amount_columns(documents, {"shares": SHARES, "equity": EQUITY})
        .groupBy("ticker", col("processed_at").cast("date").alias("known_on"))
        .agg(
            F.max(struct(*PERIOD_KEY, *PROCESSING_ORDER, "shares", "equity")).alias(
                "state"
            )
        )
    )
    calendar = broadcast(monthly_prices.select("month_start").distinct())
    prior_closes = monthly_prices.select(
        "ticker", add_months("month_start", 1).alias("month_start"), "close"
    )
    shares = col("state.shares").cast("double")
    equity = col("state.equity").cast("double")
    price_to_book = try_divide(col("close") * shares, equity).alias("price_to_book")
    return (
        join_as_of_day(
            prior_closes.join(calendar, "month_start", "left_semi"),
            "month_start",
            fundamentals,
        )
        .filter((shares > 0) & (equity > 0))
        .select(*TICKER_MONTH, struct(price_to_book, "ticker").alias("order"))
    )


def backtest_value_strategy(
    daily_closes: DataFrame, documents: DataFrame, n_portfolios: int = N_PORTFOLIOS
) -> DataFrame:
    """Compute mean and cumulative growth per month and portfolio; portfolio 1 is the cheapest.

    To avoid look-ahead bias, each month's ranking uses the previous month's last close and the
    latest filing processed before the month starts.
    """
    monthly_prices = materialize(_aggregate_monthly(daily_closes))
    cumulative_window = Window.partitionBy("portfolio").orderBy("month_start")
    return (
        rank_distinct_values(
            _members(monthly_prices, documents), ["month_start"], "order"
        )
        .withColumn(
            "portfolio", expr(f"int(1 + {n_portfolios} * rows_before DIV group_rows)")
        )
        .join(monthly_prices, TICKER_MONTH, "left")
        .groupBy("month_start", "portfolio")
        .agg(
            count("*").alias("n_tickers"),
            avg(coalesce("growth", lit(1.0))).alias("mean_growth"),
        )
        .withColumn("total_growth", product("mean_growth").over(cumulative_window))
    )


def value_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the growth of five price-to-book portfolios, rebalanced monthly."""
    return backtest_value_strategy(
        closes(read_dated_bars(spark, data_dir)), read_filing_documents(spark, data_dir)
    )
