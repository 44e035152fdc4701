"""Reporting periods and calendar labels.

A period is a `tahun` (year, as a string) and a `triwulan` (quarter, `TW1` to `TW4`). Years range
from 1900 to 2099, so there are at most 800 periods and 73,049 days: a table with one row per period
or per day stays small at any data volume. Nothing here depends on the session time zone.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    floor,
    hour,
    last_day,
    lit,
    make_date,
    make_dt_interval,
    minute,
    pmod,
    replace,
    rpad,
    substring,
    when,
)

PERIOD_KEY = ("tahun", "triwulan")
FILING_KEY = ("ticker", *PERIOD_KEY)
QUARTERS = ("TW1", "TW2", "TW3", "TW4")
YEAR_PATTERN = "(?:19|20)[0-9]{2}"

# Name formats for a period's raw filings and published metrics; both take tahun and triwulan.
SOURCE_NAME_FORMAT = "filings%s%s"
TARGET_NAME_FORMAT = "filings_%s%s_transformed"


class Period(NamedTuple):
    """A calendar quarter."""

    tahun: str
    triwulan: str

    @classmethod
    def reported_on(cls, date: dt.date) -> "Period":
        """Return the reporting period for a date, which is the previous calendar quarter."""
        year, quarter = divmod(date.year * 4 + (date.month - 1) // 3 - 1, 4)
        return cls(str(year), QUARTERS[quarter])

    @property
    def source_name(self) -> str:
        """The collection name for the quarter's raw filings."""
        return SOURCE_NAME_FORMAT % self

    @property
    def target_name(self) -> str:
        """The collection name for the quarter's published metrics."""
        return TARGET_NAME_FORMAT % self

    def matches(self) -> Column:
        """Return a filter for this period. Enables pruning on tables partitioned by period."""
        return (col("tahun") == self.tahun) & (col("triwulan") == self.triwulan)

    def __str__(self) -> str:
        return self.tahun + self.triwulan


def has_valid_filing_key() -> Column:
    """Return true for rows with a non-empty ticker and a valid period."""
    return (
        (col("ticker") != "")
        & col("tahun").rlike(rf"\A{YEAR_PATTERN}\z")
        & col("triwulan").isin(*QUARTERS)
    )


def period_label() -> Column:
    """Format the row's period as a label such as `2025TW1`, which sorts chronologically."""
    return concat("tahun", "triwulan")


def quarter_number() -> Column:
    """Return the row's quarter as an integer from 1 to 4."""
    return substring("triwulan", 3, 1).try_cast("int")


def quarter_index() -> Column:
    """Return the row's period as an index in which consecutive quarters differ by one."""
    return col("tahun").try_cast("int") * 4 + quarter_number() - 1


def index_to_tahun(index: Column) -> Column:
    """Convert a quarter index to its `tahun`."""
    return floor(index / 4).cast("string")


def index_to_triwulan(index: Column) -> Column:
    """Convert a quarter index to its `triwulan`."""
    return concat(lit("TW"), (pmod(index, lit(4)) + 1).cast("string"))


def format_quarter_label(index: Column) -> Column:
    """Format a quarter index as a label such as `2025TW1`."""
    return concat(index_to_tahun(index), index_to_triwulan(index))


def reported_quarter_index(date: Column) -> Column:
    """Return the quarter index of a date's reporting period; see `Period.reported_on`."""
    return F.year(date) * 4 + F.quarter(date) - 2


def quarter_end() -> Column:
    """Return the last day of the row's period."""
    return last_day(
        make_date(col("tahun").try_cast("int"), quarter_number() * 3, lit(1))
    )


def month_label(date: Column) -> Column:
    """Format a date or timestamp as `MM_yyyy`."""
    return date_format(date.cast("date"), "MM_yyyy")


def format_iso_midnight(date: Column) -> Column:
    """Format a date as `yyyy-MM-ddT00:00:00`."""
    return concat(date.cast("string"), lit("T00:00:00"))


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a `timestamp_ntz` as an ISO 8601 string with six fractional digits."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def floor_to_interval(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to the start of its interval. `minutes` must divide 60 evenly."""
    start_minute = minute(timestamp) - minute(timestamp) % minutes
    since_midnight = make_dt_interval(lit(0), hour(timestamp), start_minute)
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight


def parse_date(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd` date, returning null if it is invalid."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` (up to six decimals) as `timestamp_ntz`; null if invalid."""
    pattern = (
        r"\A(?!0000)[0-9]{4}(-[0-9]{2}){2}T[0-9]{2}(:[0-9]{2}){2}(\.[0-9]{1,6})?\z"
    )
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit()` would shift it by the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
