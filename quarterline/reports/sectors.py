"""Sector totals, rankings and peer comparisons.

The data is skewed: one sector has most issuers, so these reports never sort a sector's filings in
a single task. Tables with one to ten rows per period and sector stay small and are broadcast.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from quarterline.functions.facts import ASSETS, PROFIT, REVENUE
from quarterline.functions.numbers import ratio, sum_amounts
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY, quarter_index
from quarterline.operators.documents import get_latest_amounts, read_filing_documents
from quarterline.operators.joins import lookup_join
from quarterline.operators.metrics import with_sector
from quarterline.operators.ordering import rank_distinct_values, top_n_per_group
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

PEER_GROUP_KEY = [*PERIOD_KEY, "sector"]
N_LEADERS = 10


def aggregate_by_sector(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Aggregate by period and sector, with an `all` sector rollup: filing count, total assets,
    net profit, loss count, and the Herfindahl index of positive assets."""
    filings = get_latest_amounts(documents, {"assets": ASSETS, "profit": PROFIT})
    assets, profit = col("assets"), col("profit")
    positive_assets = when(assets > 0, assets.cast("double"))
    return (
        with_sector(filings, sector_map)
        .groupingSets([PEER_GROUP_KEY, list(PERIOD_KEY)], *PEER_GROUP_KEY)
        .agg(
            count("*").alias("n_filings"),
            sum_amounts(assets).alias("total_assets"),
            sum_amounts(profit).alias("net_profit"),
            count_if(profit < 0).alias("n_losses"),
            (
                F.sum(positive_assets * positive_assets)
                / F.pow(F.sum(positive_assets), 2)
            ).alias("concentration"),
        )
        .fillna("all", ["sector"])
    )


def sector_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets, profit and concentration by quarter and sector, including market totals."""
    return aggregate_by_sector(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )


def rank_leaders(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return the ten largest issuers per period and sector, with asset share and previous rank.

    The previous quarter's rank can fall outside the top ten. To avoid a full ranking, it is
    computed for the leaders only, by counting the issuers ranked at or above each of them.
    """
    assets = col("total_assets")
    group_keys = ["quarter", "sector"]
    filings = get_latest_amounts(documents, {"total_assets": ASSETS}).filter(assets > 0)
    candidates = materialize(
        with_sector(filings, sector_map).withColumn("quarter", quarter_index())
    )
    leaders = top_n_per_group(
        candidates, group_keys, [assets.desc(), col("ticker")], N_LEADERS
    )
    totals = candidates.groupBy(*group_keys).agg(
        sum_amounts(assets).alias("sector_assets")
    )

    lagged = candidates.withColumn("quarter", col("quarter") + 1)
    lagged_leaders = lagged.join(
        broadcast(leaders), [*group_keys, "ticker"], "left_semi"
    ).select(*group_keys, col("ticker").alias("leader"), assets.alias("leader_assets"))
    ranks_at_or_above = (assets > col("leader_assets")) | (
        (assets == col("leader_assets")) & (col("ticker") <= col("leader"))
    )
    previous_ranks = (
        lagged.join(broadcast(lagged_leaders), group_keys)
        .groupBy(*group_keys, col("leader").alias("ticker"))
        .agg(count_if(ranks_at_or_above).alias("previous_place"))
    )
    return (
        leaders.join(broadcast(totals), group_keys)
        .join(broadcast(previous_ranks), [*group_keys, "ticker"], "left")
        .select(
            *PEER_GROUP_KEY,
            "place",
            col("ticker").alias("emiten"),
            assets,
            ratio(assets, col("sector_assets")).alias("asset_share"),
            "previous_place",
        )
    )


def sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top issuers by total assets for each sector and quarter."""
    return rank_leaders(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )


def with_peer_stats(df: DataFrame, value_col: str) -> DataFrame:
    """Add `n_peers`, `peer_percentile` and the exact `peer_median` of a column per peer group.

    Rows are aggregated by value first, so ties share a percentile and cause no skew.
    """
    counts = df.groupBy(*PEER_GROUP_KEY, value_col).agg(count("*").alias("n_equal"))
    ranked = rank_distinct_values(counts, PEER_GROUP_KEY, value_col, col("n_equal"))
    n_preceding = col("rows_before")
    n_peers = col("group_rows")
    spans_median = (2 * n_preceding <= n_peers) & (
        2 * (n_preceding + col("n_equal")) >= n_peers
    )
    medians = (
        ranked.filter(spans_median)
        .groupBy(*PEER_GROUP_KEY)
        .agg(avg(value_col).alias("peer_median"))
    )
    percentiles = ranked.select(
        *PEER_GROUP_KEY,
        value_col,
        n_peers.alias("n_peers"),
        coalesce(try_divide(n_preceding, n_peers - 1), lit(0.0)).alias(
            "peer_percentile"
        ),
    )
    joined = lookup_join(df, percentiles, [*PEER_GROUP_KEY, value_col], ["ticker"])
    return joined.join(broadcast(medians), PEER_GROUP_KEY).select(
        *df.columns, "n_peers", "peer_percentile", "peer_median"
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each filing's net margin percentile within its sector and quarter."""
    filings = get_latest_amounts(
        read_filing_documents(spark, data_dir), {"profit": PROFIT, "revenue": REVENUE}
    )
    margins = with_sector(filings, read_input(spark, data_dir, "sector_map")).select(
        *FILING_KEY, "sector", ratio(col("profit"), col("revenue")).alias("net_margin")
    )
    return with_peer_stats(materialize(margins.dropna()), "net_margin")
