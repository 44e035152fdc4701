"""Checks on fact units and currencies, which the flattened documents do not retain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, substring_index, when

from quarterline.functions.numbers import to_number
from quarterline.functions.periods import FILING_KEY, has_valid_filing_key
from quarterline.functions.text import strip
from quarterline.operators.elements import (
    VERSION,
    VERSION_KEY,
    element_facts,
    get_latest_versions,
)
from quarterline.operators.joins import lookup_join
from quarterline.operators.newest import get_earliest_per_key, get_latest_per_key
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input

CURRENCY_PREFIX = "cur:"


def resolve_declared_units(declarations: DataFrame) -> DataFrame:
    """Resolve each `unit_ref` in a version to a `unit` such as `cur:XTS/x:shares`, or null."""
    latest = get_latest_per_key(
        declarations, [*VERSION, "unit_id"], ["pos"], ["measure", "per_measure"]
    )
    measure, per_measure = (
        nullif(strip(col(name)), lit("")) for name in ("measure", "per_measure")
    )
    unit = when(measure.isNotNull(), concat_ws("/", measure, per_measure))
    return latest.select(*VERSION, col("unit_id").alias("unit_ref"), unit.alias("unit"))


def get_amounts_with_units(elements: DataFrame, declarations: DataFrame) -> DataFrame:
    """Return the last fact per key in each filing's latest version, if numeric, with its unit."""
    columns = ["fact_name", "fact_value", "unit_ref"]
    deduplicated = get_latest_per_key(
        element_facts(elements), VERSION_KEY, ["pos"], columns
    )
    latest_facts = lookup_join(
        deduplicated, get_latest_versions(elements), VERSION, ["fact_key"], "left_semi"
    )
    amounts = latest_facts.withColumn("amount", to_number(col("fact_value"))).drop(
        "fact_value"
    )
    units = resolve_declared_units(declarations)
    join_keys = [*VERSION, "unit_ref"]
    return lookup_join(
        amounts.dropna(subset="amount"), units, join_keys, ["fact_key"], "left"
    )


def _currency(unit: Column) -> Column:
    return when(unit.startswith(CURRENCY_PREFIX), substring_index(unit, "/", 1))


def find_unit_conflicts(elements: DataFrame, declarations: DataFrame) -> DataFrame:
    """Find amounts whose unit is missing or differs from their concept's most common unit.

    Frequency ties are broken by ascending unit name. Amounts are not converted.
    """
    amounts = materialize(get_amounts_with_units(elements, declarations))
    unit = col("unit")
    usual_unit = col("usual_unit")
    counts = (
        amounts.dropna(subset="unit")
        .groupBy("fact_name", unit.alias("usual_unit"))
        .count()
    )
    ranked = counts.select(
        "*", (-col("count")).alias("rarity"), col("count").alias("n_usual")
    )
    most_common_units = get_earliest_per_key(
        ranked, ["fact_name"], ["rarity", "usual_unit"], ["usual_unit", "n_usual"]
    )
    conflict_kind = (
        when(unit.isNull(), "no_unit")
        .when(_currency(unit) != _currency(usual_unit), "other_currency")
        .otherwise("other_unit")
    )
    detail_cols = [
        "fact_key",
        "fact_name",
        "amount",
        "unit_ref",
        "unit",
        "usual_unit",
        "n_usual",
    ]
    return (
        lookup_join(
            amounts, most_common_units, ["fact_name"], [*FILING_KEY, "fact_key"]
        )
        .filter(~unit.eqNullSafe(usual_unit))
        .select(*FILING_KEY, *detail_cols, conflict_kind.alias("conflict_kind"))
    )


def fact_unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts whose unit or currency differs from the most common one for their concept."""
    return find_unit_conflicts(
        read_input(spark, data_dir, "unit_elements").filter(has_valid_filing_key()),
        read_input(spark, data_dir, "unit_declarations"),
    )
