"""Classify issuers into sectors based on the facts they report."""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    log,
    log1p,
    struct,
    substring,
)

from quarterline.operators.documents import get_latest_fact_keys, read_filing_documents
from quarterline.operators.joins import lookup_join
from quarterline.operators.metrics import OTHER_SECTOR, resolve_formula_sector
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

logger = logging.getLogger(__name__)

# Pseudo-count of issuers used to shrink a key's per-sector rate toward its market-wide rate.
SMOOTHING = 1.0
# Tickers whose last character sorts before this one are held out as the test set.
HOLD_OUT_BELOW = "H"


def build_issuer_features(documents: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return one row per ticker and reported `fact_key` (null for a filing with no facts), with
    the ticker's `known_sector`, if any, and a `held_out` flag."""
    fact_keys = get_latest_fact_keys(documents).select(
        "ticker", explode_outer("keys").alias("fact_key")
    )
    issuer_keys = fact_keys.distinct()
    labels = sector_map.filter(col("sector").isNotNull()).select(
        col("emiten").alias("ticker"),
        resolve_formula_sector(col("sector")).alias("known_sector"),
    )
    is_held_out = col("known_sector").isNotNull() & (
        substring("ticker", -1, 1) < HOLD_OUT_BELOW
    )
    return issuer_keys.join(labels, "ticker", "left").withColumn(
        "held_out", is_held_out
    )


def _to_fixed_point(weight: Column) -> Column:
    """Cast a weight to decimal so that sums are deterministic regardless of row order."""
    return weight.cast("decimal(18,9)")


def _compute_key_weights(
    training: DataFrame, sector_sizes: dict[str, int]
) -> DataFrame:
    """Compute, per key and sector, the log probability of absence (`lacks`) and the log odds of
    presence (`uses`). All keys are included, with no minimum frequency."""
    grouped = training.dropna(subset="fact_key").groupBy("fact_key")
    market_rate = (count("*") + 0.5) / (sum(sector_sizes.values()) + 1)

    def compute_sector_weights(sector: str) -> Column:
        n_issuers = count_if(col("known_sector") == sector)
        rate = (n_issuers + SMOOTHING * market_rate) / (
            sector_sizes[sector] + SMOOTHING
        )
        log_prob_absent = _to_fixed_point(log1p(-rate))
        log_odds = _to_fixed_point(log(rate / (1 - rate)))
        return struct(log_prob_absent.alias("lacks"), log_odds.alias("uses")).alias(
            sector
        )

    return materialize(grouped.agg(*map(compute_sector_weights, sector_sizes)))


def predict_sectors(issuer_features: DataFrame) -> DataFrame:
    """Return each ticker's `predicted_sector`, using Bernoulli naive Bayes on fact key presence."""
    issuer_cols = ["ticker", "known_sector", "held_out"]
    training = issuer_features.filter(
        col("known_sector").isNotNull() & ~col("held_out")
    )
    sector_sizes = dict(
        training.groupBy("known_sector").agg(count_distinct("ticker")).collect()
    )
    if not sector_sizes:
        return issuer_features.select(
            *issuer_cols, lit(OTHER_SECTOR).alias("predicted_sector")
        ).distinct()
    weights = _compute_key_weights(training, sector_sizes)
    log_prob_all_absent = weights.agg(
        *(F.sum(f"{sector}.lacks").alias(sector) for sector in sector_sizes)
    ).first()

    def score_sector(sector: str) -> Column:
        intercept = math.log(sector_sizes[sector]) + float(
            log_prob_all_absent[sector] or 0
        )
        score = intercept + coalesce(F.sum(f"{sector}.uses"), lit(0))
        return struct(score.alias("score"), lit(sector).alias("sector"))

    predicted_sector = array_max(array(*map(score_sector, sector_sizes)))["sector"]
    weighted_features = lookup_join(
        issuer_features, weights, ["fact_key"], ["ticker"], "left"
    )
    return weighted_features.groupBy(*issuer_cols).agg(
        predicted_sector.alias("predicted_sector")
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the held-out tickers, or None if there are none."""
    is_correct = col("predicted_sector") == col("known_sector")
    return predictions.filter("held_out").agg(avg(is_correct.cast("double"))).first()[0]


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for every issuer, mapped or not, so the right formulas can be applied."""
    issuer_features = build_issuer_features(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
    )
    predictions = materialize(predict_sectors(materialize(issuer_features)))
    logger.info(
        "sector accuracy on the held-out tickers: %s", held_out_accuracy(predictions)
    )
    return predictions
