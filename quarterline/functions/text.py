"""Unicode-aware whitespace trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, nullif

# Characters with the Unicode White_Space property. Spark's trim() removes only ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace, preserving nulls."""
    return btrim(text, lit(WHITE_SPACE))


def strip_or_empty(text: Column) -> Column:
    """Strip surrounding whitespace, returning an empty string for null input."""
    return coalesce(strip(text), lit(""))


def strip_or_null(text: Column) -> Column:
    """Strip surrounding whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))
