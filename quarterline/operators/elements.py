"""Derive filing versions and their facts from the XML element log.

A version is one received instance: the rows of a filing that share a `received_at`. It is the size
of one document, but a filing may have any number of versions and a row any number of duplicates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    max_by,
    sort_array,
    struct,
    when,
)

from quarterline.functions.facts import FACT_FIELDS, fact_key, local_name
from quarterline.functions.numbers import to_number
from quarterline.functions.periods import FILING_KEY, has_valid_filing_key
from quarterline.functions.text import strip_or_empty
from quarterline.operators import joins
from quarterline.operators.joins import fits_broadcast, lookup_join
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.ordering import rank_distinct_values
from quarterline.operators.sizing import estimate_task_count
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

VERSION = (*FILING_KEY, "received_at")
VERSION_KEY = (*VERSION, "fact_key")

_FACT_ELEMENT_COLUMNS = ("pos", "fact_name", "context_ref", "element_text")
# A version outside the largest 1,000 cannot hold more than 0.1% of the rows.
_MAX_LARGE_VERSIONS = 1_000


def read_filing_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged elements that have a valid filing key."""
    return read_input(spark, data_dir, "xbrl_elements").filter(has_valid_filing_key())


def _with_fact_key(elements: DataFrame) -> DataFrame:
    named = elements.withColumn("fact_name", local_name(col("tag")))
    return named.withColumn("fact_key", fact_key(col("fact_name"), col("context_ref")))


def _is_fact() -> Column:
    return col("context_ref") != ""


def element_facts(elements: DataFrame) -> DataFrame:
    """Keep elements with a context and add `fact_name`, `fact_key` and a stripped `fact_value`."""
    facts = _with_fact_key(elements.filter(_is_fact()))
    return facts.withColumn("fact_value", strip_or_empty(col("element_text")))


def get_last_fact_values(elements: DataFrame) -> DataFrame:
    """Return the last value in document order for each version and fact key.

    The log compresses to a few bytes per row, so one file split has too many rows to sort. Rows
    are rebalanced first, which also splits skewed versions with many rows or duplicates.
    """
    facts = element_facts(elements).select(*VERSION_KEY, "pos", "fact_value")
    return get_latest_per_key(
        facts.hint("rebalance", *VERSION), VERSION_KEY, ["pos"], ["fact_value"]
    )


def pivot_version_amounts(elements: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per version, with the numeric value of the last fact for each of `keys`.

    The pivot uses a single hash aggregation and parses only the requested facts.
    """
    is_requested = _is_fact() & col("fact_key").isin(*keys.values())
    facts = _with_fact_key(elements).withColumn(
        "element_text", when(is_requested, col("element_text"))
    )
    parsed = facts.withColumn("number", to_number(col("element_text")))

    def get_last_amount(key: str) -> Column:
        return max_by("number", when(_is_fact() & (col("fact_key") == key), col("pos")))

    amount_cols = (get_last_amount(key).alias(name) for name, key in keys.items())
    return parsed.groupBy(*VERSION).agg(*amount_cols)


def build_version_sequence(elements: DataFrame) -> DataFrame:
    """Return each version with `version_no` (zero-based per filing), `previous_at` and `next_at`.

    The result is materialized so Spark knows whether it is small enough to broadcast.
    """
    versions = rank_distinct_values(
        elements.select(*VERSION).distinct(), FILING_KEY, "received_at"
    )
    renames = {
        "rows_before": "version_no",
        "previous": "previous_at",
        "next": "next_at",
    }
    return materialize(versions.select(*VERSION, *renames).withColumnsRenamed(renames))


def get_latest_versions(elements: DataFrame) -> DataFrame:
    """Return each filing's latest version, materialized so Spark knows whether to broadcast it."""
    return materialize(
        elements.groupBy(*FILING_KEY).agg(F.max("received_at").alias("received_at"))
    )


def count_version_rows(elements: DataFrame) -> DataFrame:
    """Count the rows in each version, including duplicates, as `n_rows`."""
    return elements.groupBy(*VERSION).agg(count("*").alias("n_rows"))


def assemble_documents(elements: DataFrame) -> DataFrame:
    """Return `received_at` and `facts` (sorted by key) for each filing's latest version."""
    row_counts = materialize(count_version_rows(elements))
    return documents_of_versions(elements, get_latest_versions(row_counts), row_counts)


def _deduplicate_facts(facts: DataFrame) -> DataFrame:
    keyed = facts.withColumn("fact_key", fact_key(col("fact_name"), col("context_ref")))
    return get_latest_per_key(keyed, VERSION_KEY, ["pos"], _FACT_ELEMENT_COLUMNS)


def _reduce_large_versions(
    facts: DataFrame, versions: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Deduplicate versions too large for one task, keeping the last fact per key, or drop them if
    not in `versions`. The work is spread across tasks. Other versions pass through unchanged.
    """
    oversized = row_counts.filter(col("n_rows") > joins.ROWS_PER_TASK)
    large_versions = broadcast(
        oversized.orderBy(desc("n_rows"), *VERSION).limit(_MAX_LARGE_VERSIONS)
    )
    deduplicated = _deduplicate_facts(
        facts.join(large_versions, list(VERSION), "left_semi")
    )
    reduced = lookup_join(
        deduplicated, versions, VERSION, ["fact_key"], "left_semi"
    ).drop("fact_key")
    return facts.join(large_versions, list(VERSION), "left_anti").unionByName(reduced)


def documents_of_versions(
    elements: DataFrame, versions: DataFrame, row_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row for each of the given versions, with its `facts` sorted by key.

    Facts are shuffled once, by version, and the deduplication, join and aggregation all reuse that
    partitioning. If `versions` can be broadcast, other versions are dropped before the shuffle.
    Pass the result of `count_version_rows` as `row_counts` to save a scan. The caller may then
    filter out unneeded facts; a version with no remaining facts still gets a row.
    """
    if row_counts is None:
        row_counts = materialize(count_version_rows(elements))
    if fits_broadcast(versions):
        elements = elements.join(versions, list(VERSION), "left_semi")
        row_counts = row_counts.join(versions, list(VERSION), "left_semi")
    facts = _with_fact_key(elements.filter(_is_fact()))
    repartitioned = (
        _reduce_large_versions(
            facts.select(*VERSION, *_FACT_ELEMENT_COLUMNS), versions, row_counts
        )
        # Add a null-key placeholder row per version so versions without facts are preserved.
        .unionByName(row_counts.select(*VERSION), allowMissingColumns=True).repartition(
            estimate_task_count(row_counts, col("n_rows")), *VERSION
        )
    )
    fact_entry = when(col("fact_key").isNotNull(), struct(*FACT_FIELDS))
    return (
        _deduplicate_facts(repartitioned)
        .join(versions, list(VERSION), "left_semi")
        .withColumn("fact_value", strip_or_empty(col("element_text")))
        .groupBy(*VERSION)
        .agg(sort_array(collect_list(fact_entry)).alias("facts"))
    )
