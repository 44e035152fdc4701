"""Column expressions for facts and fact arrays.

A document stores its facts as an array of (fact_key, fact_name, context_ref, fact_value) structs.
Entries with a null key are ignored, and the last entry is used for duplicate keys. These functions
operate within a single row, so reading a document's facts never requires a shuffle.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    concat,
    get,
    instr,
    lit,
    reverse,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

KeyPredicate = Callable[[Column], Column]

FACT_FIELDS = ("fact_key", "fact_name", "context_ref", "fact_value")

# Key suffixes for period-end balances and year-to-date flows.
INSTANT = "_CurrentInstant"
YEAR_TO_DATE = "_CurrentYtd"

ASSETS = "TotalAssets_CurrentInstant"
LIABILITIES = "TotalLiabilities_CurrentInstant"
EQUITY = "TotalEquity_CurrentInstant"
SHARES = "SharesOutstanding_CurrentInstant"
REVENUE = "TotalRevenue_CurrentYtd"
PROFIT = "NetProfit_CurrentYtd"


def local_name(tag: Column) -> Column:
    """Strip the `{namespace}` prefix from an XML tag."""
    return substr(tag, instr(tag, "}") + 1)


def fact_key(name: Column, context_ref: Column) -> Column:
    """Build a fact's key. Names may contain `_`, so the key cannot be split back into its parts."""
    return concat(name, lit("_"), context_ref)


def make_suffix_predicate(*suffixes: str) -> KeyPredicate:
    """Return a predicate that matches keys ending with any of the suffixes."""
    return lambda key: reduce(operator.or_, map(key.endswith, suffixes))


def build_fact_entry(name: Column, context_ref: Column, value: Column) -> Column:
    """Build the struct for one entry in a fact array."""
    fields = (fact_key(name, context_ref), name, context_ref, value)
    return struct(*(field.alias(alias) for field, alias in zip(fields, FACT_FIELDS)))


def get_fact_value(facts: Column, key: str | Column) -> Column:
    """Return the last value for the key, or null. Reads only the key and value fields."""
    reversed_keys = reverse(facts["fact_key"])
    # A missing key has position 0, which maps to an index just past the end of the array.
    index = size(reversed_keys) - array_position(reversed_keys, key).cast("int")
    return get(facts["fact_value"], index)


def distinct_keys(facts: Column) -> Column:
    """Return the distinct non-null fact keys, or an empty array for null input."""
    keys = array_except(facts["fact_key"], array(lit(None).cast("string")))
    return coalesce(keys, array())


def count_facts(facts: Column) -> Column:
    """Count the distinct fact keys, returning 0 for null input."""
    return size(distinct_keys(facts)).cast("long")


def deduplicate_facts(facts: Column) -> Column:
    """Deduplicate facts by key, keeping the last entry. Null input yields an empty array.

    Most arrays already have unique keys and are returned unchanged. The rest are sorted by key
    and position, which keeps the cost at O(n log n) for the longest documents.
    """

    def keep_last_per_key(entries: Column) -> Column:
        def is_last_for_key(entry: Column, index: Column) -> Column:
            next_key = get(entries, index + 1)["key"]
            return entry["key"].isNotNull() & ~entry["key"].eqNullSafe(next_key)

        return F.filter(entries, is_last_for_key)["fact"]

    def with_sort_key(fact: Column, index: Column) -> Column:
        return struct(
            fact["fact_key"].alias("key"), index.alias("index"), fact.alias("fact")
        )

    # Bind the sorted array to a lambda variable so the sort runs once, not once per entry.
    deduplicated = transform(
        array(sort_array(transform(facts, with_sort_key))), keep_last_per_key
    )[0]
    has_unique_keys = size(distinct_keys(facts)) == size(facts)
    return coalesce(when(has_unique_keys, facts).otherwise(deduplicated), array())
