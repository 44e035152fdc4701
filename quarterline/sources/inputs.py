"""Batch and streaming readers for the input tables, with explicit schemas.

A data folder contains one Parquet file or folder per table, named `<table>.parquet`. Timestamps
are in exchange local time, without a time zone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILE_INFO = "struct<instance_filename:string,taxonomy_filename:string,file_size:bigint>"
FACT_LIST = "array<struct<fact_key:string,fact_name:string,context_ref:string,fact_value:string>>"

_VERSION_SCHEMA = (
    "ticker string, tahun string, triwulan string, received_at timestamp_ntz, pos int"
)
_ELEMENTS_SCHEMA = f"{_VERSION_SCHEMA}, tag string, context_ref string, unit_ref string, element_text string"

SCHEMAS = {
    "ticker_lines": "list_name string, line_no int, headed boolean, line_text string",
    "sector_map": "emiten string, sector string",
    "metric_rules": "sector string, metric string, fact_key string",
    "concept_links": "parent_name string, child_name string, weight int",
    "filing_archives": (
        "archive_id bigint, file_path string, modified_at timestamp_ntz, file_bytes binary"
    ),
    "xbrl_elements": _ELEMENTS_SCHEMA,
    "unit_elements": _ELEMENTS_SCHEMA,
    "unit_declarations": f"{_VERSION_SCHEMA}, unit_id string, measure string, per_measure string",
    "filing_docs": (
        "doc_id bigint, ticker string, tahun string, triwulan string, "
        f"file_info {FILE_INFO}, facts {FACT_LIST}, processed_at timestamp_ntz"
    ),
    "filing_json": "file_id bigint, file_name string, json_text string",
    "bar_downloads": (
        "download_id bigint, symbol string, fetched_at timestamp_ntz, bar_date date, "
        "open_price double, high_price double, low_price double, close_price double, "
        "volume bigint, dividends double, stock_splits double"
    ),
    "stored_bars": (
        "bar_id string, ticker string, bar_date string, "
        "open_price float, high_price float, low_price float, close_price float, "
        "volume int, dividends float, stock_splits float, stored_at timestamp_ntz"
    ),
    "trade_ticks": (
        "trade_id bigint, ticker string, traded_at timestamp_ntz, received_at timestamp_ntz, "
        "price double, quantity bigint"
    ),
}

# By default, a file stream ignores files more than a week older than the latest file it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
# Backlogs are processed in micro-batches of about this size. Files are deferred, never dropped.
BATCH_SIZE_SETTING = "spark.quarterline.maxBytesPerTrigger"
DEFAULT_BATCH_SIZE = 8 << 30


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_table_path(path: str) -> bool:
    """Return True if the path refers to a Parquet table rather than a folder of raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at the path using the named input table's schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the data folder."""
    return read_table(spark, input_path(data_dir, table), table)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a rate-limited stream reader that finds files recursively, regardless of age."""
    batch_size = spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_SIZE))
    return spark.readStream.options(
        **FILE_STREAM_OPTIONS, maxBytesPerTrigger=batch_size
    )


def read_table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet files from a folder using the named input table's schema."""
    return file_stream_reader(spark).schema(SCHEMAS[table]).parquet(path)


def read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from the data folder as a stream."""
    return read_table_stream(spark, input_path(data_dir, table), table)
