"""Parsing and exact, overflow-safe arithmetic for decimal amounts.

Amounts are decimal(38,4). Non-numeric text and overflow both yield null, whether or not ANSI mode
is enabled.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    median,
    regexp_extract,
    rint,
    try_add,
    try_sum,
    when,
)

from quarterline.functions.text import WHITE_SPACE, strip_or_empty

AMOUNT_TYPE = "decimal(38,4)"
_INTEGER_PART_TYPE = "decimal(38,0)"

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,34}+(?:\.[0-9]{1,4}+)?\z"
_GENERAL_NUMBER_PATTERN = (
    rf"\A[{WHITE_SPACE}]*+"
    r"([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
    rf"[{WHITE_SPACE}]*+\z"
)
_ROUNDS_TO_ZERO, _CANNOT_FIT = 1e-5, 1e35


def to_number(text: Column) -> Column:
    """Parse text as an amount, rounding half away from zero. Return null if parsing fails.

    Accepts an optional sign, ASCII digits with at most one decimal point, an optional exponent
    and surrounding whitespace. `1,000`, `(5)` and `NaN` are rejected. `text` is evaluated
    several times, so pass a projected column rather than an expensive expression.
    """
    literal = regexp_extract(text, _GENERAL_NUMBER_PATTERN, 1)
    # Rescaling 1e-999999999 or 1e999999999 as a decimal would build a billion digits, or fail in a
    # way that try_cast does not catch, so check the magnitude as a double first.
    magnitude = F.abs(literal.try_cast("double"))
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))
        .when(literal == "", None)
        .when(magnitude < _ROUNDS_TO_ZERO, 0)
        .when(magnitude < _CANNOT_FIT, literal.try_cast(AMOUNT_TYPE))
    )


def value_kind(text: Column, parsed_number: Column) -> Column:
    """Classify text as `number` or, if `to_number` gave null, as `too_large`, `empty` or `text`."""
    return (
        when(parsed_number.isNotNull(), "number")
        .when(text.rlike(_GENERAL_NUMBER_PATTERN), "too_large")
        .when(strip_or_empty(text) == "", "empty")
        .otherwise("text")
    )


def _split_amount(amount: Column) -> tuple[Column, Column]:
    """Split an amount into integer and fractional parts. Summing them separately leaves four
    digits of headroom, which avoids intermediate overflow when the final total fits."""
    integer_part = amount.cast(_INTEGER_PART_TYPE)
    return integer_part, amount - integer_part


def add_amounts(*terms: Column) -> Column:
    """Return the exact row-wise sum, or null if any term is null or the sum overflows."""
    integer_parts, fractional_parts = zip(*map(_split_amount, terms))
    return try_add(
        reduce(operator.add, integer_parts), reduce(operator.add, fractional_parts)
    ).try_cast(AMOUNT_TYPE)


def sum_if_exists(*terms: Column) -> Column:
    """Return the exact row-wise sum, treating null terms as zero. The result is null if all
    terms are null, so that "not reported" is never mistaken for "reported as zero"."""
    if not terms:
        raise ValueError("sum_if_exists needs at least one term")
    total = add_amounts(*(coalesce(term, lit(0)) for term in terms))
    return when(coalesce(*terms).isNotNull(), total)


def sum_amounts(amount: Column) -> Column:
    """Return the exact sum of a group's amounts, or null if it has none or the sum overflows."""
    integer_part, fractional_part = _split_amount(amount)
    return try_add(try_sum(integer_part), F.sum(fractional_part))


def negate(amount: Column) -> Column:
    """Negate an amount exactly. Spark's unary minus would round it to 34 digits."""
    return lit(0) - amount


def abs_amount(amount: Column) -> Column:
    """Return the absolute value of an amount without losing precision."""
    return when(amount < 0, negate(amount)).otherwise(amount)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def binned_median(value: Column, places: int = 3) -> Column:
    """Return the median of values rounded to `places` decimals, for groups of any size.

    Spark's median keeps a count per distinct value. For logarithms and clipped ratios, rounding
    bounds that cardinality. Unlike a quantile sketch, this does not depend on row order.
    """
    return median(rint(value * 10**places)) / 10**places
