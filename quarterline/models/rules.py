"""Suggest metric rules for unmapped fact keys.

A key is a candidate for a metric if its name shares a head noun with one of the metric's terms:
for example, `IncomeTax` matches on "tax", not "income". Filings then vote on each candidate. A
filing votes for it if adding the key reconciles the metric to a reported total, and against it if
the metric already matches a reported total without the key.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    try_add,
    when,
)

from quarterline.functions.periods import FILING_KEY
from quarterline.operators.documents import get_latest_facts, read_filing_documents
from quarterline.operators.joins import lookup_join
from quarterline.operators.metrics import metric_amounts
from quarterline.operators.newest import get_latest_per_key
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

# Minimum name score needed to suggest a metric when there are no votes either way.
MIN_NAME_SCORE = 0.5

_WORD_PATTERN = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|\d+"
# Trailing qualifiers and postmodifier phrases are stripped to find a name's head noun.
_QUALIFIER_PATTERN = r"( (net|gross|\w+ed|\d+))+\z"
_POSTMODIFIER_PATTERN = r" (of|on|for|from|to|in|at|per|with|and|before|after) .*"
_SECTOR_FACT_KEY = ["sector", "fact_key"]


def _with_name_features(keys: DataFrame, name: Column) -> DataFrame:
    """Add the key's `context` and the name's lowercased, singularized `words` and `head` noun."""
    tokenized_name = lower(
        array_join(regexp_extract_all(name, lit(_WORD_PATTERN), 0), " ")
    )
    phrase = regexp_replace(
        regexp_replace(tokenized_name, _QUALIFIER_PATTERN, ""), r"s\b", ""
    )
    return keys.withColumns(
        {
            "context": substring_index("fact_key", "_", -1),
            "words": array_distinct(split(phrase, " ")),
            "head": substring_index(
                regexp_replace(phrase, _POSTMODIFIER_PATTERN, ""), " ", -1
            ),
        }
    )


def _match_names(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Match keys to candidate metrics on head noun and context, and compute a `name_score`.

    The score is the mean weight of the key's words for that metric: 1 for a word unique to the
    metric, 1/2 for a word shared by two metrics, and so on. Metrics that consist of a single
    reported total are excluded, as are keys whose name contains the word "total".
    """
    fact_name = regexp_replace("fact_key", r"_[^_]*\z", "")
    terms = rules.select("metric", "fact_key").distinct()
    term_features = materialize(
        _with_name_features(terms, fact_name).union(
            _with_name_features(terms, col("metric"))
        )
    )
    metric_words = term_features.select(
        "metric", explode("words").alias("word")
    ).distinct()
    weights = metric_words.join(
        metric_words.groupBy("word").agg((1 / count("*")).alias("weight")), "word"
    )
    multi_term_metrics = terms.groupBy("metric").count().filter(col("count") > 1)
    head_nouns = term_features.join(multi_term_metrics, "metric", "left_semi").select(
        "metric", "context", "head"
    )

    candidates = _with_name_features(keys, fact_name).filter(
        ~array_contains("words", "total")
    )
    matches = lookup_join(
        candidates, head_nouns.distinct(), ["context", "head"], _SECTOR_FACT_KEY
    )
    words = matches.select(*_SECTOR_FACT_KEY, "metric", explode("words").alias("word"))
    return (
        lookup_join(
            words, materialize(weights), ["metric", "word"], _SECTOR_FACT_KEY, "left"
        )
        .groupBy(*_SECTOR_FACT_KEY, "metric")
        .agg(avg(coalesce("weight", lit(0.0))).alias("name_score"))
    )


def _count_votes(
    numeric_facts: DataFrame, amounts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count the filings whose reported totals support or contradict each candidate match."""

    def flag_reported_total(df: DataFrame, total: Column, flag_col: str) -> DataFrame:
        totals = numeric_facts.select(
            *FILING_KEY, col("number").alias("total"), lit(True).alias(flag_col)
        )
        return df.withColumn("total", total).join(
            totals.distinct(), [*FILING_KEY, "total"], "left"
        )

    matched_facts = lookup_join(numeric_facts, matches, _SECTOR_FACT_KEY, FILING_KEY)
    candidates = matched_facts.join(amounts, [*FILING_KEY, "sector", "metric"])
    amount = nullif("amount", lit(0))
    candidates = flag_reported_total(
        flag_reported_total(candidates, amount, "complete"),
        try_add(amount, "number"),
        "closes",
    )
    return candidates.groupBy(*_SECTOR_FACT_KEY, "metric", "name_score").agg(
        count_if(col("closes") & col("complete").isNull()).alias("n_for"),
        count("complete").alias("n_against"),
    )


def suggest_rules(
    documents: DataFrame, sector_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Suggest a `metric` for each sector and unmapped numeric fact key, or null if none fits.

    `reason` is closes_gap or name_only when a metric is suggested, and complete_without_it,
    weak_name or no_such_term otherwise. `score` is the smoothed share of votes for the metric: the
    name adds two pseudo-votes, of which `name_score` (at most one) count in favour.
    """
    amounts = materialize(metric_amounts(documents, sector_map, rules).drop("n_terms"))
    sectors = amounts.select(*FILING_KEY, "sector").distinct()
    facts = get_latest_facts(documents).filter(col("number") != 0).drop("fact_value")
    unmapped = lookup_join(
        facts, rules.select("fact_key"), ["fact_key"], FILING_KEY, "left_anti"
    )
    numeric_facts = materialize(
        lookup_join(unmapped, sectors, FILING_KEY, ["fact_key"])
    )
    keys = numeric_facts.groupBy(*_SECTOR_FACT_KEY).agg(count("*").alias("n_filings"))

    n_for = col("n_for")
    n_against = col("n_against")
    name_score = col("name_score")
    reason = (
        when(n_for > n_against, "closes_gap")
        .when(n_against > 0, "complete_without_it")
        .when(name_score >= MIN_NAME_SCORE, "name_only")
        .otherwise("weak_name")
    )
    scored_matches = _count_votes(
        numeric_facts, amounts, materialize(_match_names(keys, rules))
    ).withColumns(
        {
            "reason": reason,
            "belongs": reason.isin("closes_gap", "name_only"),
            "score": (n_for + name_score) / (n_for + n_against + 2),
        }
    )
    best_matches = get_latest_per_key(
        scored_matches, _SECTOR_FACT_KEY, ["belongs", "score", "metric"]
    )
    return keys.join(best_matches, _SECTOR_FACT_KEY, "left").select(
        *_SECTOR_FACT_KEY,
        when(col("belongs"), col("metric")).alias("metric"),
        when(col("belongs"), col("score")).alias("score"),
        coalesce("reason", lit("no_such_term")).alias("reason"),
        "name_score",
        "n_for",
        "n_against",
        "n_filings",
    )


def metric_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest terms for the sector formulas, for an accountant to review highest score first."""
    return suggest_rules(
        read_filing_documents(spark, data_dir),
        read_input(spark, data_dir, "sector_map"),
        read_input(spark, data_dir, "metric_rules"),
    )
