"""Score filings for anomalies to prioritize manual review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    hypot,
    lit,
    log10,
    median,
    struct,
    when,
)

from quarterline.functions.facts import ASSETS, EQUITY, LIABILITIES, PROFIT, REVENUE
from quarterline.functions.numbers import binned_median, clip, ratio
from quarterline.functions.periods import FILING_KEY, quarter_number
from quarterline.operators.documents import get_latest_amounts, read_filing_documents
from quarterline.operators.metrics import with_sector
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

TOTAL_FACT_KEYS = {
    "assets": ASSETS,
    "liabilities": LIABILITIES,
    "equity": EQUITY,
    "revenue": REVENUE,
    "profit": PROFIT,
}
# Size alone is not anomalous within a sector, so these are scored only against issuer history.
SIZE_FEATURES = ("log_assets", "log_revenue")
MIN_HISTORY = 3
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
# Lower bound on sigma for near-constant features such as the balance gap.
MIN_SIGMA = 0.01
# Medians are computed from binned counts. Values beyond this limit are clipped to the outermost
# bins, which does not affect the median unless most values fall there.
_MEDIAN_CLIP_LIMIT = 1_000.0


def _build_feature_columns() -> dict[str, Column]:
    assets, liabilities, equity, revenue, profit = (
        col(name).cast("double") for name in TOTAL_FACT_KEYS
    )
    annualized_revenue = revenue * 4 / quarter_number()
    return {
        "log_assets": log10(assets),
        "log_revenue": log10(annualized_revenue),
        "log_turnover": log10(ratio(annualized_revenue, assets)),
        "leverage": ratio(liabilities, assets),
        "net_margin": ratio(profit, revenue),
        "balance_gap": ratio(assets - liabilities - equity, assets),
    }


def _clipped_median(value: Column) -> Column:
    return binned_median(clip(value, -_MEDIAN_CLIP_LIMIT, _MEDIAN_CLIP_LIMIT))


def _robust_sigma(deviation_col: str) -> Column:
    return greatest(_clipped_median(col(deviation_col)) * MAD_TO_SIGMA, lit(MIN_SIGMA))


def score_filings(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Compute each filing's robust z-scores against its issuer's history and its sector.

    Each feature is compared with the issuer's median, scaled by the sector's typical within-issuer
    variation, and with the sector median. `history_score` and `sector_score` are the maximum
    z-scores across features. `anomaly_score` is the maximum root mean square of a feature's two
    z-scores, and `main_figure` names that feature. A filing with no usable features has
    `n_figures` 0 and null scores.
    """
    features = _build_feature_columns()
    value = col("value")
    group_cols = ["sector", "figure"]
    filings = with_sector(
        get_latest_amounts(documents, TOTAL_FACT_KEYS), sector_map
    ).withColumns(features)
    issuer_window = Window.partitionBy("ticker", "figure")
    issuer_median = when(
        count(value).over(issuer_window) >= MIN_HISTORY,
        median(value).over(issuer_window),
    )
    feature_values = materialize(
        filings.unpivot(
            [*FILING_KEY, "sector"], list(features), "figure", "value"
        ).withColumn("from_history", F.abs(value - issuer_median))
    )

    # Both aggregates have one row per sector and feature, so they are small enough to broadcast.
    sector_medians = feature_values.groupBy(*group_cols).agg(
        _clipped_median(value).alias("centre")
    )
    sector_deviation = when(
        ~col("figure").isin(*SIZE_FEATURES), F.abs(value - col("centre"))
    )
    deviations = feature_values.join(broadcast(sector_medians), group_cols).withColumn(
        "from_sector", sector_deviation
    )
    sigmas = deviations.groupBy(*group_cols).agg(
        _robust_sigma("from_history").alias("history_sigma"),
        _robust_sigma("from_sector").alias("sector_sigma"),
    )
    history_z = col("from_history") / col("history_sigma")
    sector_z = col("from_sector") / col("sector_sigma")
    combined_z = coalesce(hypot(history_z, sector_z) / 2**0.5, history_z, sector_z)
    scored_feature = when(
        combined_z.isNotNull(), struct(combined_z.alias("score"), "figure")
    )
    return (
        deviations.join(broadcast(sigmas), group_cols)
        .groupBy(*FILING_KEY, "sector")
        .agg(
            count(combined_z).alias("n_figures"),
            F.max(history_z).alias("history_score"),
            F.max(sector_z).alias("sector_score"),
            F.max(scored_feature)["score"].alias("anomaly_score"),
            F.max(scored_feature)["figure"].alias("main_figure"),
        )
    )


def filing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for every filing. Higher scores should be reviewed first."""
    return score_filings(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )
