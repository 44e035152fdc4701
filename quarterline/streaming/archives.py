"""Streaming jobs that load landed files into a fact table, the filing store and hourly counts.

Input streams use the `filing_archives` schema; see `watch_landing` for a directory of raw files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    localtimestamp,
)
from pyspark.sql.streaming import DataStreamWriter

from quarterline.functions.numbers import AMOUNT_TYPE
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY, floor_to_interval
from quarterline.operators.archives import (
    ARRIVAL_ORDER,
    archives_to_documents,
    is_ok,
    extract_deduplicated_facts,
    unpack_archives,
)
from quarterline.operators.upsert import amend, replace_if_greater, upsert
from quarterline.sources.files import cached
from quarterline.sources.landing import with_filing_key
from quarterline.sources.tables import AppendTable, VersionedTable
from quarterline.sources.warehouse import FACT_COLUMNS, FILING_COLUMNS, Warehouse
from quarterline.streaming.running import for_each_batch, replay

INGEST_REJECTS = "ingest_rejects"
UPSERT_REJECTS = "upsert_rejects"


def ingested_facts(warehouse: Warehouse) -> AppendTable:
    """Return the table of facts from valid archives, with one row per archive and fact key."""
    schema = (
        f"archive_id bigint, {FILING_COLUMNS}, {FACT_COLUMNS}, value_num {AMOUNT_TYPE}"
    )
    return warehouse.log("ingested_facts", schema, PERIOD_KEY)


def ingested_files(warehouse: Warehouse) -> AppendTable:
    """Return the table of valid ingested archives, including those with no facts."""
    schema = f"archive_id bigint, file_path string, {FILING_COLUMNS}, status string"
    return warehouse.log("ingested_files", schema)


def ingest_archives(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Ingest each file exactly once, appending its facts or, if invalid, its rejection reason."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            ingested_facts(warehouse).append(
                extract_deduplicated_facts(batch_df), batch_id
            )
            ingested_files(warehouse).append(batch_df.filter(is_ok()), batch_id)
            warehouse.rejects(INGEST_REJECTS).append(
                batch_df.filter(~is_ok()), batch_id
            )

    unpacked_df = unpack_archives(with_filing_key(landed), ["elements"])
    return for_each_batch(unpacked_df, warehouse, "ingest_archives", process_batch)


def summarize_ingest(warehouse: Warehouse) -> DataFrame:
    """Return each processed file's status, with total and numeric fact counts for valid files."""
    counts = (
        ingested_facts(warehouse)
        .read()
        .groupBy("archive_id")
        .agg(count("*").alias("n_facts"), count("value_num").alias("n_numbers"))
    )
    columns = ["archive_id", "status", *FILING_KEY]
    valid_df = (
        ingested_files(warehouse)
        .read()
        .select(*columns)
        .join(counts, "archive_id", "left")
    )
    rejected_df = warehouse.rejects(INGEST_REJECTS).read().select(*columns)
    return valid_df.fillna(0).unionByName(rejected_df, allowMissingColumns=True)


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files through the ingestion job and return a per-file summary."""
    warehouse = Warehouse.scratch(spark)
    replay(ingest_archives, warehouse, data_dir, "filing_archives")
    return summarize_ingest(warehouse)


def upsert_filings(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert archives into the filing store, replacing a document only if the archive is newer."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            warehouse.rejects(UPSERT_REJECTS).append(
                batch_df.filter(~is_ok()), batch_id
            )
            documents = archives_to_documents(batch_df, localtimestamp())
            amend(warehouse.documents(), documents, replace_if_greater(*ARRIVAL_ORDER))

    unpacked_df = unpack_archives(with_filing_key(landed), ["file_size", "elements"])
    return for_each_batch(unpacked_df, warehouse, "upsert_filings", process_batch)


def stored_facts(warehouse: Warehouse) -> DataFrame:
    """Return one row per filing and fact key in the store, with its source archive ID."""
    facts = (
        warehouse.documents().read().select(*FILING_KEY, "archive_id", inline("facts"))
    )
    return facts.select(*FILING_KEY, "fact_key", "archive_id", "fact_value")


def stream_filing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files into an empty filing store and return the final stored facts."""
    warehouse = Warehouse.scratch(spark)
    replay(upsert_filings, warehouse, data_dir, "filing_archives")
    return stored_facts(warehouse)


def landing_counts(warehouse: Warehouse) -> VersionedTable:
    """Return the table of file and byte counts per hourly window and status."""
    schema = "hour_start timestamp_ntz, status string, n_files bigint, n_bytes bigint"
    return warehouse.store("landing_counts", schema)


def monitor_landing(landed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count incoming files and bytes per hour and status.

    State grows by at most seven rows per hour, so no watermark is needed and late files are never
    dropped.
    """
    df = with_filing_key(landed).withColumn(
        "size", coalesce(length("file_bytes"), lit(0))
    )
    counts = (
        unpack_archives(df)
        .groupBy(
            floor_to_interval(col("modified_at"), 60).alias("hour_start"), "status"
        )
        .agg(count("*").alias("n_files"), F.sum("size").alias("n_bytes"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            landing_counts(warehouse),
            batch_df,
            ["hour_start", "status"],
            replace_if_greater("n_files"),
        )

    return for_each_batch(counts, warehouse, "monitor_landing", process_batch, "update")


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files through the monitor and return the final hourly counts."""
    warehouse = Warehouse.scratch(spark)
    replay(monitor_landing, warehouse, data_dir, "filing_archives")
    return landing_counts(warehouse).read()
