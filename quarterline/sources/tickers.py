"""Ticker lists: CSV files whose first field is a ticker, with or without a header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    monotonically_increasing_id,
    regexp_replace,
    struct,
)

from quarterline.functions.prices import to_market_symbol
from quarterline.functions.text import strip
from quarterline.sources import files
from quarterline.sources.inputs import input_path, is_table_path, read_table

# Skip an optional BOM, then capture a quoted field (possibly unclosed) or the text up to a comma.
_FIRST_FIELD_PATTERN = r'(?s)\A\uFEFF?(?:"([^"]*+)|([^,]*+)).*'


def parse_ticker(line: Column) -> Column:
    """Extract the first field of a CSV line and strip surrounding whitespace."""
    return strip(regexp_replace(line, _FIRST_FIELD_PATTERN, "$1$2"))


def read_csv_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Read the unparsed data lines of CSV files as `list_name`, `place` and `line_text`.

    `place` orders the lines within a file. With `header`, the first line is dropped even if blank.
    Files are read as text because manually maintained lists contain unclosed quotes and ragged rows
    that the CSV reader would drop or merge.
    """
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    lines = (
        spark.read.schema("line_text string")
        .text(path)
        .select(
            col("_metadata.file_path").alias("list_name"),
            position.alias("place"),
            "line_text",
        )
    )
    if not header:
        return lines
    lines = files.materialize(lines)
    headers = lines.groupBy("list_name").agg(F.min("place").alias("place"))
    return lines.join(headers, headers.columns, "left_anti")


def read_ticker_entries(spark: SparkSession, path: str, headed: bool) -> DataFrame:
    """Return `list_name`, `place` (line position) and `ticker` for each line with a ticker.

    `path` is a CSV file, a directory of CSV files, or a `ticker_lines` table of their lines. The
    caller must specify whether the lists have a header, since inferring it could drop a ticker.
    """
    if not files.glob(spark, path):
        raise FileNotFoundError(f"no ticker list at {path}")
    if is_table_path(path):
        lines = read_table(spark, path, "ticker_lines").filter(col("headed") == headed)
        lines = lines.filter(col("line_no") > 1) if headed else lines
        lines = lines.withColumnRenamed("line_no", "place")
    else:
        lines = read_csv_lines(spark, path, header=headed)
    entries = lines.select(
        "list_name", "place", parse_ticker(col("line_text")).alias("ticker")
    )
    return entries.filter(col("ticker") != "")


def read_tickers(spark: SparkSession, path: str, headed: bool = True) -> DataFrame:
    """Read the distinct tickers from the lists at `path` into a `ticker` column."""
    return read_ticker_entries(spark, path, headed).select("ticker").distinct()


def read_listed_tickers(
    spark: SparkSession, data_dir: str, headed: bool = True
) -> DataFrame:
    """Read a data directory's distinct tickers; `headed` selects lists with or without a header."""
    return read_tickers(spark, input_path(data_dir, "ticker_lines"), headed)


def summarize_ticker_lists(entries: DataFrame) -> DataFrame:
    """Return the market symbol, line count and list count per `headed` flag and ticker."""
    return (
        entries.groupBy("headed", "ticker")
        .agg(count("*").alias("n_lines"), count_distinct("list_name").alias("n_lists"))
        .select(
            "headed",
            "ticker",
            to_market_symbol(col("ticker")).alias("symbol"),
            "n_lines",
            "n_lists",
        )
    )
