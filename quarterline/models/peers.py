"""Cluster issuers into peer groups by size, leverage and margin."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, log10, stddev_pop

from quarterline.functions.facts import ASSETS, LIABILITIES, PROFIT, REVENUE
from quarterline.functions.numbers import clip, ratio
from quarterline.functions.periods import PERIOD_KEY
from quarterline.operators.documents import (
    PROCESSING_ORDER,
    read_filing_documents,
    with_amount_columns,
)
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.files import cached, materialize

FEATURES = ("log_assets", "leverage", "net_margin")
N_CLUSTERS = 8
SEEDS = (1, 2, 3, 4, 5)
# K-means has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def get_latest_profiles(documents: DataFrame) -> DataFrame:
    """Compute features from each ticker's latest document, dropping rows with a null feature."""
    fact_keys = {
        "assets": ASSETS,
        "liabilities": LIABILITIES,
        "revenue": REVENUE,
        "profit": PROFIT,
    }
    assets, liabilities, revenue, profit = map(col, fact_keys)
    latest = get_latest_per_key(
        with_amount_columns(documents, fact_keys),
        ["ticker"],
        [*PERIOD_KEY, *PROCESSING_ORDER],
        list(fact_keys),
    )
    return latest.select(
        "ticker",
        log10(assets).alias("log_assets"),
        clip(ratio(liabilities, assets), 0.0, 2.0).alias("leverage"),
        clip(ratio(profit, revenue), -1.0, 1.0).alias("net_margin"),
    ).dropna()


def _fit_kmeans(points: DataFrame) -> KMeansModel:
    """Fit k-means, trying each seed until no cluster is empty or the training cost is near zero."""
    kmeans = KMeans(
        k=N_CLUSTERS, tol=TOLERANCE, maxIter=MAX_ITERATIONS, predictionCol="cluster_no"
    )
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes) or model.summary.trainingCost < TOLERANCE**2:
            break
    return model


def cluster_profiles(profiles: DataFrame) -> DataFrame:
    """Add `cluster_no` by running k-means on features scaled to unit standard deviation."""
    profiles = materialize(profiles)
    stddevs = profiles.agg(*(stddev_pop(name).alias(name) for name in FEATURES)).first()
    scaled_features = [col(name) / stddevs[name] for name in FEATURES if stddevs[name]]
    if not scaled_features:
        return profiles.withColumn("cluster_no", lit(0))
    points = profiles.withColumn("features", array_to_vector(array(*scaled_features)))
    # Initial centroids are sampled by row position, so fix the order for reproducible clusters.
    with cached(
        points.repartition("ticker").sortWithinPartitions("ticker")
    ) as sorted_points:
        model = _fit_kmeans(sorted_points)
    return model.transform(points).drop("features")


def issuer_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster issuers into eight peer groups, regardless of their official sector."""
    return cluster_profiles(get_latest_profiles(read_filing_documents(spark, data_dir)))
