"""Input locations and warehouse tables used by the jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarterline.functions.periods import FILING_KEY, PERIOD_KEY
from quarterline.sources.files import create_scratch_folder
from quarterline.sources.inputs import (
    FACT_LIST,
    FILE_INFO,
    SCHEMAS,
    input_path,
    is_table_path,
    read_table,
)
from quarterline.sources.tables import AppendTable, KeyedTable, Table, VersionedTable

FILING_COLUMNS = "ticker string, tahun string, triwulan string"
FACT_COLUMNS = (
    "fact_key string, fact_name string, context_ref string, fact_value string"
)
MEASURE_COLUMNS = (
    "open_price double, high_price double, low_price double, close_price double, "
    "volume bigint, dividends double, stock_splits double"
)
# A document comes either from an earlier store (doc_id) or from an archive (archive_id).
DOCUMENT_COLUMNS = (
    f"{FILING_COLUMNS}, doc_id bigint, archive_id bigint, modified_at timestamp_ntz, "
    f"file_info {FILE_INFO}, facts {FACT_LIST}, processed_at timestamp_ntz"
)


class MissingInputError(ValueError):
    """Raised when a required input path is not configured."""


@dataclass(frozen=True)
class Sources:
    """Input paths for a job. Only the inputs that the job reads need to be set.

    A path ending in `.parquet` is a table. Otherwise, `ticker_lists` is a CSV file or a directory
    of CSV files, `landing` is a directory of downloaded files, `saved_documents` is a directory of
    JSON files, and the other flat inputs are CSV files with a header.
    """

    ticker_lists: str | None = None
    landing: str | None = None
    saved_documents: str | None = None
    sector_map: str | None = None
    metric_rules: str | None = None
    bar_downloads: str | None = None
    stored_bars: str | None = None
    trade_ticks: str | None = None
    filing_docs: str | None = None
    xbrl_elements: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> "Sources":
        """Build the input paths for the tables in a data directory."""
        return cls(
            ticker_lists=input_path(data_dir, "ticker_lines"),
            landing=input_path(data_dir, "filing_archives"),
            saved_documents=input_path(data_dir, "filing_json"),
            sector_map=input_path(data_dir, "sector_map"),
            metric_rules=input_path(data_dir, "metric_rules"),
            bar_downloads=input_path(data_dir, "bar_downloads"),
            stored_bars=input_path(data_dir, "stored_bars"),
            trade_ticks=input_path(data_dir, "trade_ticks"),
            filing_docs=input_path(data_dir, "filing_docs"),
            xbrl_elements=input_path(data_dir, "xbrl_elements"),
        )

    def path(self, name: str) -> str:
        """Return the path of a required input, or raise `MissingInputError` if it is not set."""
        path = getattr(self, name)
        if path is None:
            raise MissingInputError(f"this job needs the input {name}")
        return path

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a tabular input with its declared schema. CSV headers must match the schema."""
        path = self.path(table)
        if is_table_path(path):
            return read_table(spark, path, table)
        reader = spark.read.schema(SCHEMAS[table])
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables on a file system shared by all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the directory for a table, export or streaming checkpoint."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a table for derived data."""
        return Table(self.spark, self.path(name), schema, partition_by)

    def log(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        """Return an append-only table."""
        return AppendTable(self.spark, self.path(name), schema, partition_by)

    def store(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a versioned table for data that is updated by key."""
        return VersionedTable(self.spark, self.path(name), schema, partition_by)

    def keyed(
        self, name: str, schema: str, partition_by: Sequence[str], keys: Sequence[str]
    ) -> KeyedTable:
        """Return a versioned table that also supports row-level upserts from streams."""
        return KeyedTable(self.spark, self.path(name), schema, partition_by, keys)

    def documents(self) -> KeyedTable:
        """Return the filing store, which holds one document per ticker and period."""
        return self.keyed("documents", DOCUMENT_COLUMNS, PERIOD_KEY, FILING_KEY)

    def rejects(self, name: str = "rejects") -> AppendTable:
        """Return the table of rejected landed files and their rejection reasons."""
        return self.log(
            name,
            f"archive_id bigint, file_path string, {FILING_COLUMNS}, status string, error string",
        )
