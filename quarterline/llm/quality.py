"""Score document quality from text features and site-level priors.

A logistic regression on text statistics gives each document's log likelihood ratio. The rate of
good documents is then estimated for the corpus, for each host, and for each first path segment of
a host. Each level is shrunk toward its parent by a beta prior whose strength is fitted from the
between-site variance (empirical Bayes). A site with few documents stays close to its parent's
rate, while one with many approaches its own observed rate. That rate is the prior that is combined
with the document's likelihood ratio.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract,
    tanh,
    when,
    xxhash64,
)

from quarterline.llm.arrays import Ragged, slices
from quarterline.llm.corpus import deduplicate_by_id, read_corpus_table
from quarterline.llm.steps import keeps_only_result, materialise
from quarterline.llm.words import split_words
from quarterline.operators.joins import lookup_join

MAX_TRAINING_ROWS = 50_000

# Byte classes whose proportions are used as features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_RIDGE_PENALTY = 1.0
# Bounds on beta prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e6
_PROBABILITY_EPSILON = 1e-6
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*/?([^/?#]*)"
)


def _extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute byte class, word repetition, word length and word count features for each text."""
    text_bytes = Ragged.of_binary(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(chars.encode())] = class_id
    flat_idx = (
        np.repeat(np.arange(len(texts)) * n_classes, text_bytes.lengths)
        + byte_to_class[text_bytes.values]
    )
    class_counts = np.bincount(flat_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )

    words = split_words(texts)
    text_idx, _, term_freq = words.counted()
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, text_idx, term_freq)
    repeats_previous = np.append(np.diff(words.codes.values, prepend=-1) == 0, False)
    repeats_previous[words.codes.offsets] = False
    n_bytes = np.maximum(text_bytes.lengths, 1)
    n_words = np.maximum(words.codes.lengths, 1)
    repeat_counts = [
        words.codes.sums(repeats_previous[:-1]),
        np.maximum(max_term_freq - 1, 0),
        words.codes.lengths - np.bincount(text_idx, minlength=len(texts)),
    ]
    ratios = np.column_stack(
        [class_counts / n_bytes[:, None], *(n / n_words for n in repeat_counts)]
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log(n_bytes / n_words), np.log(n_words)]
    )


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        features = _extract_text_features(batch["text"]).astype(np.float32)
        feature_vectors = Ragged(
            features.ravel(), np.arange(len(batch) + 1) * features.shape[1]
        )
        yield batch.drop_columns("text").append_column(
            "features", feature_vectors.to_list()
        )


@dataclass(frozen=True)
class TextModel:
    """A linear model of the log likelihood ratio of good to bad, given a text's features."""

    weights: tuple[float, ...] = ()
    bias: float = 0.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "TextModel":
        """Fit ridge logistic regression by Newton's method and subtract the prior log odds."""
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-2
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        penalty = np.diag([_RIDGE_PENALTY] * len(mean) + [_PROBABILITY_EPSILON])
        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            predicted = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = (design.T * (predicted * (1 - predicted))) @ design + penalty
            step = np.linalg.solve(
                hessian, design.T @ (predicted - labels) + penalty @ coefs
            )
            coefs -= step
            if np.abs(step).max() < 1e-8:
                break
        weights = coefs[:-1] / scale
        prior_odds = labels.mean() / (1 - labels.mean())
        return cls(
            tuple(weights.tolist()),
            float(coefs[-1] - weights @ mean - math.log(prior_odds)),
        )

    def evidence(self, features: Column) -> Column:
        """Return the log likelihood ratio for a feature array column."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, lit(self.bias))


def _fit_text_model(
    features_df: DataFrame, n_labelled: int, max_rows: int
) -> TextModel:
    """Fit on labelled rows sampled by id hash. Return a zero model if the labels do not vary."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(max(n_labelled, 1)))
    eligible_df = features_df.filter("label IS NOT NULL AND has_words").filter(
        hash_bucket < max_rows
    )
    sample_df = eligible_df.orderBy(hash_bucket, "doc_id").limit(max_rows)
    training_table = sample_df.select("features", "label").toArrow()
    labels = training_table["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        return TextModel()
    features = training_table["features"].combine_chunks().flatten().to_numpy()
    return TextModel.fit(features.astype(np.float64).reshape(len(labels), -1), labels)


def _compute_posterior(prior: Column, log_likelihood_ratio: Column) -> Column:
    clipped_prior = least(
        greatest(prior, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return (
        1 + tanh((log(clipped_prior / (1 - clipped_prior)) + log_likelihood_ratio) / 2)
    ) / 2


def _estimate_prior_strength(
    group_stats_df: DataFrame, n: Column, n_good: Column, parent_rate: Column
) -> float:
    """Estimate the beta prior's strength, as a document pseudo-count, by the method of moments.

    Under a beta prior of strength s, a count's variance is 1 + (n - 1) / (s + 1) times the
    binomial variance.
    """
    binomial_variance = parent_rate * (1 - parent_rate)
    observed_variance = (n_good - n * parent_rate) ** 2 / n
    moments_df = group_stats_df.filter(n > 1).agg(
        F.sum(observed_variance - binomial_variance), F.sum((n - 1) * binomial_variance)
    )
    excess_variance, max_excess_variance = moments_df.first()
    if not excess_variance or excess_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _smooth_rate(
    n: Column, n_good: Column, parent_rate: Column, strength: float
) -> Column:
    return (n_good + strength * parent_rate) / (n + strength)


def _with_site_priors(votes_df: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`, the smoothed leave-one-out means of `vote`."""
    path_stats_df = materialise(
        votes_df.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("vote").alias("good")
        )
    )
    host_stats_df = path_stats_df.groupBy("host").agg(
        F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    )
    n, n_good, host_n, host_n_good, vote = map(
        col, ("n", "good", "host_n", "host_good", "vote")
    )
    global_rate = lit(path_stats_df.agg(F.sum(n_good) / F.sum(n)).first()[0]).cast(
        "double"
    )
    host_strength = _estimate_prior_strength(
        host_stats_df, host_n, host_n_good, global_rate
    )

    site_stats_df = materialise(
        lookup_join(path_stats_df, host_stats_df, ["host"], ["path"])
    )
    host_rate = _smooth_rate(host_n, host_n_good, global_rate, host_strength)
    path_strength = _estimate_prior_strength(
        site_stats_df.filter(n < host_n), n, n_good, host_rate
    )
    return (
        lookup_join(votes_df, site_stats_df, ["host", "path"], ["doc_id"])
        .withColumn(
            "host_prior",
            _smooth_rate(host_n - 1, host_n_good - vote, global_rate, host_strength),
        )
        .withColumn(
            "path_prior",
            _smooth_rate(n - 1, n_good - vote, col("host_prior"), path_strength),
        )
    )


@keeps_only_result
def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    address: Column | None = None,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's probability of being good (`quality_score`) and a `kept` flag.

    `labels` maps a subset of `doc_id` values to a `quality` of 0 or 1. `address` is a URL or
    "host/path" and defaults to the document's `source` and `lang`. The text model is fitted on at
    most `max_training_rows` labelled documents. Site priors use all documents, falling back to
    the text score where there is no label. `text_score`, `host_prior` and `path_prior` are
    included to explain the score.

    The threshold is inclusive. A null or blank text scores 0. Documents without an address are
    grouped as one site. Labels other than 0 and 1 are ignored, and multiple labels for a document
    are averaged; if there are no labels, all texts are kept. Null and duplicate ids, extra columns
    and empty tables follow the package-wide conventions.
    """
    if address is None:
        address = concat_ws("/", coalesce("source", lit("")), "lang")
    address = lower(coalesce(address, lit("")))
    parsed_df = documents.select(
        col("doc_id").cast("long"),
        regexp_extract(address, _URL_PATTERN, 1).alias("host"),
        regexp_extract(address, _URL_PATTERN, 2).alias("path"),
        coalesce("text", lit("")).alias("text"),
    )
    texts = deduplicate_by_id(parsed_df).withColumn(
        "has_words", col("text").rlike(r"\S")
    )
    schema = f"{texts.drop('text').schema.toDDL()}, features array<float>"
    label = col("quality").cast("double")
    valid_labels_df = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("label"))
    )
    features_df = materialise(
        texts.mapInArrow(_with_features, schema).join(valid_labels_df, "doc_id", "left")
    )

    n_good, n_labelled = features_df.agg(F.sum("label"), count("label")).first()
    base_rate = lit(((n_good or 0) + 1) / (n_labelled + 2))
    model = _fit_text_model(features_df, n_labelled, max_training_rows)
    votes_df = (
        features_df.withColumn("evidence", model.evidence(col("features")))
        .withColumn("text_score", _compute_posterior(base_rate, col("evidence")))
        .withColumn("vote", coalesce("label", "text_score"))
    )
    score = when(
        col("has_words"), _compute_posterior(col("path_prior"), col("evidence"))
    )
    scored_df = _with_site_priors(votes_df).withColumn(
        "quality_score", score.otherwise(0.0)
    )
    meets_threshold = (col("quality_score") >= threshold).alias("kept")
    return scored_df.select(
        "doc_id",
        "quality_score",
        meets_threshold,
        "text_score",
        "host_prior",
        "path_prior",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on the labelled subset."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, read_corpus_table(spark, data_dir, "labels"))
