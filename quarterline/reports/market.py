"""Market reports: top movers, sector indices, betas, valuations and price reactions to filings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    lit,
    max_by,
    product,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from quarterline.functions.facts import EQUITY, SHARES
from quarterline.functions.numbers import ratio
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY
from quarterline.functions.prices import BAR_KEY
from quarterline.operators.bars import (
    closes,
    read_dated_bars,
    get_plausible_growths,
    with_growth,
)
from quarterline.operators.documents import (
    PROCESSING_ORDER,
    read_filing_documents,
    with_amount_columns,
)
from quarterline.operators.joins import join_as_of_day
from quarterline.operators.metrics import with_sector
from quarterline.operators.ordering import top_n_per_group
from quarterline.sources.inputs import read_input

N_MOVERS = 10
INDEX_BASE = 100
MIN_BETA_DAYS = 20
REACTION_DAYS = 7


def rank_movers(daily_closes: DataFrame) -> DataFrame:
    """Rank each day's top ten gainers and top ten losers, breaking ties by ascending ticker."""
    growth = col("growth")
    movers = (
        with_growth(daily_closes)
        .filter(growth != 1)
        .withColumn("side", when(growth > 1, "gainer").otherwise("loser"))
    )
    sort_keys = [when(growth > 1, -growth).otherwise(growth), col("ticker")]
    return top_n_per_group(movers, ["bar_date", "side"], sort_keys, N_MOVERS).select(
        "bar_date", "side", "place", "ticker", "close_price", growth
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trading day's biggest gainers and losers, adjusted for splits."""
    return rank_movers(closes(read_dated_bars(spark, data_dir)))


def compute_sector_index(daily_closes: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Compute advancer and decliner counts, mean growth and the index level per sector and day."""
    growth = col("growth")
    daily_stats = (
        with_sector(get_plausible_growths(daily_closes), sector_map)
        .groupBy("sector", "bar_date")
        .agg(
            count("*").alias("n_tickers"),
            count_if(growth > 1).alias("n_up"),
            count_if(growth < 1).alias("n_down"),
            avg(growth).alias("mean_growth"),
        )
    )
    cumulative_growth = product("mean_growth").over(
        Window.partitionBy("sector").orderBy("bar_date")
    )
    return daily_stats.withColumn("index_level", INDEX_BASE * cumulative_growth)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a daily equal-weighted price index per sector (base 100), excluding implausible moves."""
    return compute_sector_index(
        closes(read_dated_bars(spark, data_dir)),
        read_input(spark, data_dir, "sector_map"),
    )


def estimate_betas(daily_closes: DataFrame) -> DataFrame:
    """Estimate beta and correlation against mean market growth for tickers with enough history.

    The market series has only one row per day, so it is broadcast.
    """
    daily_growth = get_plausible_growths(daily_closes)
    market_growth = daily_growth.groupBy("bar_date").agg(avg("growth").alias("market"))
    covariance = covar_pop("growth", "market")
    variance = var_pop("market")
    return (
        daily_growth.join(broadcast(market_growth), "bar_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            try_divide(covariance, variance).alias("beta"),
            try_divide(covariance, sqrt(variance * var_pop("growth"))).alias(
                "correlation"
            ),
        )
        .filter(col("n_days") >= MIN_BETA_DAYS)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's beta against the equal-weighted market."""
    return estimate_betas(closes(read_dated_bars(spark, data_dir)))


def compute_daily_valuations(
    daily_closes: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute daily market cap and price to book from the latest filing stored before each day."""
    fact_keys = {"shares": SHARES, "equity": EQUITY}
    fundamentals = (
        with_amount_columns(documents, fact_keys)
        .groupBy("ticker", col("processed_at").cast("date").alias("known_on"))
        .agg(F.max(struct(*PERIOD_KEY, *PROCESSING_ORDER, *fact_keys)).alias("state"))
    )
    enriched_closes = join_as_of_day(
        daily_closes.select(*BAR_KEY, "close_price"), "bar_date", fundamentals
    )
    shares = col("state.shares")
    market_cap = when(shares > 0, col("close_price") * shares.cast("double"))
    return enriched_closes.select(
        *BAR_KEY,
        "close_price",
        "state.doc_id",
        "state.tahun",
        "state.triwulan",
        market_cap.alias("market_cap"),
        ratio(market_cap, col("state.equity")).alias("price_to_book"),
    )


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each issuer's daily point-in-time valuation, using only documents already stored."""
    return compute_daily_valuations(
        closes(read_dated_bars(spark, data_dir)), read_filing_documents(spark, data_dir)
    )


def compute_price_reactions(daily_closes: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute each filing's split-adjusted price factor, from the last close in the week before it
    was first processed to the last close in the week after.

    Each filing is exploded into 15 dates for an equi-join, to avoid joining all its ticker's bars.
    """
    event_date = col("event_date")
    bar_date = col("bar_date")
    events = documents.groupBy(*FILING_KEY).agg(
        F.min("processed_at").cast("date").alias("event_date")
    )
    event_window_days = events.withColumn(
        "offset", explode(sequence(lit(-REACTION_DAYS), lit(REACTION_DAYS)))
    ).withColumn("bar_date", date_add(event_date, "offset"))
    pre_event_date = when(bar_date < event_date, bar_date)
    post_event_date = when(bar_date >= event_date, bar_date)
    price_ratio = max_by("close_price", post_event_date) / max_by(
        "close_price", pre_event_date
    )
    return (
        event_window_days.join(daily_closes, list(BAR_KEY))
        .groupBy(*FILING_KEY, "event_date")
        .agg(
            F.max(pre_event_date).alias("base_date"),
            F.max(post_event_date).alias("end_date"),
            count(post_event_date).alias("n_bars"),
            (price_ratio * product(when(bar_date >= event_date, col("split")))).alias(
                "price_factor"
            ),
        )
        .dropna(subset=["base_date", "end_date"])
    )


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price move in the week after each filing arrived; a factor of 1 means no change."""
    return compute_price_reactions(
        closes(read_dated_bars(spark, data_dir)), read_filing_documents(spark, data_dir)
    )
