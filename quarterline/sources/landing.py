"""Readers for the landing zone: downloaded filing archives and saved JSON documents.

Each input is either a directory of raw files or a Parquet table with one row per delivered file,
including its content. The table scales better to millions of small files and retains redeliveries.
Spark skips zero-byte raw files, so they are treated as not yet delivered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_validate_utf8, xxhash64

from quarterline.functions.paths import parse_filing_path
from quarterline.functions.periods import Period
from quarterline.sources import files
from quarterline.sources.inputs import (
    file_stream_reader,
    input_path,
    is_table_path,
    read_table,
    read_table_stream,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _file_id() -> Column:
    """Hash the file metadata into an ID that is stable until the file is redelivered."""
    return xxhash64("path", "modificationTime", "length")


def _to_landed_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        _file_id().alias("archive_id"),
        col("path").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def with_filing_key(df: DataFrame) -> DataFrame:
    """Add `ticker`, `tahun` and `triwulan` parsed from the file path, or nulls if parsing fails."""
    return df.withColumns(parse_filing_path(col("file_path")))


def read_landing(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read landed files with their filing keys, optionally filtered to one period.

    Columns: archive_id, file_path, modified_at, file_bytes, ticker, tahun, triwulan. For a
    directory of raw files, only the requested period's subdirectory is listed and read.
    """
    if is_table_path(path):
        df = read_table(spark, path, "filing_archives")
    else:
        source_dir = f"{path}/{period.tahun}/{period.triwulan}" if period else path
        is_period_missing = files.exists(spark, path) and not files.exists(
            spark, source_dir
        )
        reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        paths = [] if is_period_missing else [source_dir]
        df = _to_landed_files(reader.option("recursiveFileLookup", True).load(paths))
    df = with_filing_key(df)
    return df.filter(period.matches()) if period else df


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed files in a data directory; see `read_landing`."""
    return read_landing(spark, input_path(data_dir, "filing_archives"))


def watch_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landed files as a stream with the `filing_archives` schema.

    The file source reads each path only once, so in a directory of raw files a resubmitted filing
    needs a new file name.
    """
    if is_table_path(path):
        return read_table_stream(spark, path, "filing_archives")
    reader = file_stream_reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_landed_files(reader.load(path))


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved JSON documents as `file_id`, `file_name` and `json_text`, one row per file."""
    if is_table_path(path):
        return read_table(spark, path, "filing_json")
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return (
        reader.options(recursiveFileLookup=True, pathGlobFilter="*.json")
        .load(path)
        .select(
            _file_id().alias("file_id"),
            col("path").alias("file_name"),
            try_validate_utf8(col("content").cast("string")).alias("json_text"),
        )
    )
