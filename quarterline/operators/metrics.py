"""Assign sectors and aggregate filing facts into metrics using per-sector rules.

Rules are data, one row per (sector, metric, fact_key) term, so a new formula needs no new code.
All sectors are computed in one pass over the documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count, lit, when

from quarterline.functions.facts import KeyPredicate, get_fact_value
from quarterline.functions.numbers import sum_amounts, to_number
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY
from quarterline.operators.documents import get_latest_fact_values
from quarterline.operators.joins import lookup_join

# Sectors with their own formulas. Every other issuer falls under OTHER_SECTOR.
SPECIAL_SECTORS = ("banks", "financing", "investment", "insurance")
OTHER_SECTOR = "non_special"
SECTORS = (*SPECIAL_SECTORS, OTHER_SECTOR)

# Metric columns of the published table.
PUBLISHED_METRICS = (
    "total_assets",
    "total_liabilities",
    "total_equity",
    "cash",
    "receivables",
    "borrowings",
    "revenue",
    "net_profit",
    "deposits",
    "reserves",
)

_MAX_LISTED_RULES = 10_000


def resolve_formula_sector(mapped_sector: Column) -> Column:
    """Return the mapped sector if it has its own formulas, otherwise `OTHER_SECTOR`."""
    return when(mapped_sector.isin(*SPECIAL_SECTORS), mapped_sector).otherwise(
        OTHER_SECTOR
    )


def with_sector(df: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Add each ticker's `sector`. Reduce `df` to one row per filing or day first to avoid join
    skew. Spark decides whether to broadcast the map based on its size."""
    special_issuers = sector_map.filter(col("sector").isin(*SPECIAL_SECTORS))
    joined = df.join(
        special_issuers.withColumnRenamed("emiten", "ticker"), "ticker", "left"
    )
    return joined.withColumn("sector", coalesce("sector", lit(OTHER_SECTOR)))


def _build_key_filter(rules: DataFrame) -> KeyPredicate | None:
    """Build a predicate for the rules' fact keys, or None (no filter) if too many to collect."""
    rule_rows = rules.select("fact_key").take(_MAX_LISTED_RULES + 1)
    if len(rule_rows) > _MAX_LISTED_RULES:
        return None
    keys = sorted({row.fact_key for row in rule_rows} - {None})
    return lambda key: key.isin(keys)


def may_match_rule_key(key: Column, rules: DataFrame) -> Column:
    """Return true for the rules' fact keys, or for every key if there are too many to collect."""
    key_filter = _build_key_filter(rules)
    return key_filter(key) if key_filter else lit(True)


def build_rule_terms(
    documents: DataFrame,
    sector_map: DataFrame,
    rules: DataFrame,
    how: str = "inner",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per filing and distinct rule for its sector, passing through `carry` columns.

    `present` indicates whether the latest document has the rule's key, and `number` is its numeric
    value. With `how="left"`, a filing whose sector has no rules yields one row with a null metric.
    """
    facts, key = col("facts"), col("fact_key")
    filings = with_sector(
        get_latest_fact_values(documents, carry, _build_key_filter(rules)), sector_map
    )
    filing_rules = lookup_join(filings, rules.distinct(), ["sector"], FILING_KEY, how)
    terms = filing_rules.withColumns(
        {
            "present": array_contains(facts["fact_key"], key),
            "number": get_fact_value(facts, key),
        }
    )
    return terms.drop("facts").withColumn("number", to_number(col("number")))


def metric_amounts(
    documents: DataFrame,
    sector_map: DataFrame,
    rules: DataFrame,
    carry: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Aggregate numeric terms per filing and metric: `amount` is their sum (null if there are
    none) and `n_terms` their count. See `build_rule_terms` for `carry` and `how`."""
    return (
        build_rule_terms(documents, sector_map, rules, how, carry)
        .groupBy(*FILING_KEY, "metric", "sector", *carry)
        .agg(
            sum_amounts(col("number")).alias("amount"), count("number").alias("n_terms")
        )
    )


def pivot_metrics(
    amounts: DataFrame, metrics: Sequence[str] = PUBLISHED_METRICS
) -> DataFrame:
    """Pivot to one row per filing, keyed by `emiten` and period, with sector and metric columns."""
    metric, amount = col("metric"), col("amount")
    metric_cols = (F.max(when(metric == name, amount)).alias(name) for name in metrics)
    pivoted = amounts.groupBy(*FILING_KEY, "sector").agg(*metric_cols)
    return pivoted.select(
        col("ticker").alias("emiten"), *PERIOD_KEY, "sector", *metrics
    )


def build_metric_table(
    documents: DataFrame,
    sector_map: DataFrame,
    rules: DataFrame,
    metrics: Sequence[str] = PUBLISHED_METRICS,
) -> DataFrame:
    """Pivot the metrics of every filing's latest document, even if its sector has no rules."""
    selected_rules = rules.filter(col("metric").isin(*metrics))
    return pivot_metrics(
        metric_amounts(documents, sector_map, selected_rules, how="left"), metrics
    )
