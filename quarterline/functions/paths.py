"""Filing download URLs and landing paths (`.../<tahun>/<triwulan>/<ticker>/<file name>`)."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    substring,
    substring_index,
    when,
)

from quarterline.functions.periods import QUARTERS, YEAR_PATTERN

FILING_URL_TEMPLATE = (
    "https://filings.example/Tahun%20{year}/TW{quarter}/{ticker}/instance.zip"
)

_FILING_PATH_PATTERN = (
    rf"(?:\A|/){YEAR_PATTERN}/(?:{'|'.join(QUARTERS)})/[^/]++/[^/]*+\z"
)


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def has_extension(path: Column, *extensions: str) -> Column:
    """Return true if the path has one of the extensions, such as `zip` (case-insensitive)."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def parse_filing_path(path: Column) -> dict[str, Column]:
    """Extract `ticker`, `tahun` and `triwulan` from a filing path; all null if it is invalid."""
    is_valid = path.rlike(_FILING_PATH_PATTERN)
    segment_indices = {"ticker": -2, "tahun": -4, "triwulan": -3}
    return {
        name: when(is_valid, substring_index(substring_index(path, "/", index), "/", 1))
        for name, index in segment_indices.items()
    }


def build_filing_url(template: str = FILING_URL_TEMPLATE) -> Column:
    """Build the row's filing URL by substituting `{year}`, `{quarter}` (1 to 4) and `{ticker}`
    in the template. Substituted values are neither escaped nor rescanned for placeholders.
    """
    placeholders = {
        "{year}": col("tahun"),
        "{quarter}": substring("triwulan", 3, 1),
        "{ticker}": col("ticker"),
    }
    parts = re.split(r"(\{\w+\})", template)
    return concat(*(placeholders.get(part, lit(part)) for part in parts))


def json_name() -> Column:
    """Return the JSON file name for the row's filing."""
    return format_string("%s_%s_%s.json", "ticker", "tahun", "triwulan")
