"""Column expressions for prices, market symbols and daily bar IDs."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    sha2,
    substring,
    when,
)

from quarterline.functions.periods import YEAR_PATTERN

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("ticker", "bar_date")

# Price feed symbols consist of the ticker followed by this exchange suffix.
SYMBOL_SUFFIX = ".JK"
BAR_ID_DIGITS = 24


def is_finite(value: Column) -> Column:
    """Return true if the value is finite, preserving nulls. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive_finite(value: Column) -> Column:
    """Return true if the value is positive and finite, preserving nulls."""
    return (value > 0) & (value < float("inf"))


def has_valid_prices() -> Column:
    """Return true if all four OHLC prices are positive and finite. Never returns null."""
    all_valid = reduce(
        operator.and_, (is_positive_finite(col(name)) for name in PRICE_COLUMNS)
    )
    return coalesce(all_valid, lit(False))


def positive_finite_or_default(value: Column, default: float) -> Column:
    """Return the value as a double if it is positive and finite, otherwise the default."""
    return when(is_positive_finite(value), value.cast("double")).otherwise(default)


def to_market_symbol(ticker: Column) -> Column:
    """Convert a ticker to its price feed symbol."""
    return concat(ticker, lit(SYMBOL_SUFFIX))


def symbol_ticker(symbol: Column) -> Column:
    """Extract the ticker from a market symbol; null if the ticker or suffix is missing."""
    ticker_length = length(symbol) - len(SYMBOL_SUFFIX)
    return when(
        symbol.endswith(SYMBOL_SUFFIX) & (ticker_length > 0),
        left(symbol, ticker_length),
    )


def parse_bar_date(bar_date: Column) -> Column:
    """Parse the ISO date prefix of a stored `bar_date`, returning null if it is invalid."""
    starts_with_date = bar_date.rlike(rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}")
    return when(starts_with_date, substring(bar_date, 1, 10).try_cast("date"))


def bar_id(ticker: Column, bar_date: Column) -> Column:
    """Hash the ticker and date into a deterministic ID, so reruns can detect existing bars."""
    digest = sha2(concat(bar_date.cast("string"), lit("|"), ticker), 256)
    return substring(digest, 1, BAR_ID_DIGITS)
