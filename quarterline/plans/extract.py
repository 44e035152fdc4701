"""Extract landed archives into one stored document per filing.

Each of the job's three steps derives its pending work from the tables, so the job can be
interrupted at any point and restarted without losing, duplicating or partially writing a filing.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp, when

from quarterline.functions.facts import FACT_FIELDS, count_facts
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    Period,
    timestamp_ntz_literal,
)
from quarterline.operators.archives import (
    ELEMENT_LIST_TYPE,
    FILE_KEY,
    as_documents,
    in_slices,
    is_ok,
    get_latest_archives,
    filter_files_by_ticker,
    unpack_archives,
)
from quarterline.operators.documents import explode_facts, read_filing_documents
from quarterline.operators.upsert import UpsertCounts, upsert
from quarterline.plans.json_files import export_documents
from quarterline.plans.store import import_documents
from quarterline.sources.files import staged
from quarterline.sources.landing import read_landing
from quarterline.sources.tables import AppendTable, VersionedTable
from quarterline.sources.tickers import read_tickers
from quarterline.sources.warehouse import FILING_COLUMNS, Sources, Warehouse

logger = logging.getLogger(__name__)

QUARTERLY_RUN_DATE = dt.date(2025, 5, 1)


class ExtractReport(NamedTuple):
    """Counts for one run: files unpacked and rejected, documents inserted and replaced."""

    unpacked: int
    rejected: int
    inserted: int
    replaced: int


def unpacked_files(warehouse: Warehouse) -> AppendTable:
    """Return the job's checkpoint table, which records every processed file and its contents."""
    return warehouse.log(
        "unpacked_files",
        f"archive_id bigint, file_path string, modified_at timestamp_ntz, {FILING_COLUMNS}, "
        f"status string, error string, file_size bigint, elements {ELEMENT_LIST_TYPE}",
        PERIOD_KEY,
    )


def filter_by_period(df: DataFrame, period: Period | None) -> DataFrame:
    """Filter rows to `period`, or return all rows if it is None."""
    return df.filter(period.matches()) if period else df


def set_aside(warehouse: Warehouse, unpacked: DataFrame) -> int:
    """Quarantine failed files in the rejects table, skipping those already recorded."""
    rejects = warehouse.rejects()
    return rejects.append(
        unpacked.filter(~is_ok()).join(rejects.read(), FILE_KEY, "left_anti")
    )


def unpack_new_files(
    warehouse: Warehouse,
    landed: DataFrame,
    selected_files: DataFrame,
    period: Period | None = None,
) -> int:
    """Unpack the selected files missing from the checkpoint table and append them to it.

    Each batch is committed separately, so an interrupted run keeps its completed batches.
    """
    checkpoint = unpacked_files(warehouse)
    new_files = selected_files.join(
        filter_by_period(checkpoint.read(), period), FILE_KEY, "left_anti"
    )
    batches = (
        unpack_archives(files, ["file_size", "elements"])
        for files in in_slices(landed, new_files)
    )
    return sum(map(checkpoint.append, batches))


def upsert_latest_documents(
    store: VersionedTable,
    unpacked: DataFrame,
    latest_archives: DataFrame,
    verbatim: bool = False,
) -> UpsertCounts:
    """Upsert documents for the latest archives that are not yet in the store.

    Missing archives are identified by their IDs alone. Only their documents are built, and the
    elements of archives older than the earliest missing one are not read.
    """
    with staged(
        latest_archives.join(store.read(), [*FILING_KEY, "archive_id"], "left_anti")
    ) as missing:
        min_modified_at = missing.agg(F.min("modified_at")).first()[0]
        if min_modified_at is None:
            return UpsertCounts()
        recent = unpacked.filter(
            col("modified_at") >= timestamp_ntz_literal(min_modified_at)
        )
        to_upsert = recent.join(missing, FILE_KEY, "left_semi")
        return upsert(
            store, as_documents(to_upsert, localtimestamp(), verbatim), FILING_KEY
        )


def origin() -> Column:
    """Return a document's origin: `archive` if it was extracted, `store` if it already existed."""
    return (
        when(col("archive_id").isNotNull(), "archive")
        .otherwise("store")
        .alias("origin")
    )


def extract(
    warehouse: Warehouse,
    sources: Sources,
    period: Period | None = None,
    modified_before: dt.datetime | None = None,
    json_dir: str | None = None,
) -> ExtractReport:
    """Store the latest readable archive of each listed ticker, for one period or all periods.

    An archive fully replaces the filing's document; failed files are quarantined and never remove
    existing data. `modified_before` defers later files to another run. If `json_dir` is set, the
    period's documents are also exported there as JSON. Raises if the ticker lists are missing.
    """
    spark = warehouse.spark
    checkpoint = unpacked_files(warehouse)
    tickers = read_tickers(spark, sources.path("ticker_lists"), headed=True)
    landed = read_landing(spark, sources.path("landing"), period)
    if modified_before:
        landed = landed.filter(
            col("modified_at") < timestamp_ntz_literal(modified_before)
        )
    selected_files = filter_files_by_ticker(
        landed.drop("file_bytes"), tickers, keep_strays=period is None
    )
    n_unpacked = unpack_new_files(warehouse, landed, selected_files, period)

    unpacked = filter_by_period(checkpoint.read(), period)
    n_rejected = set_aside(warehouse, unpacked)

    latest_archives = get_latest_archives(unpacked).join(tickers, "ticker", "left_semi")
    counts = upsert_latest_documents(warehouse.documents(), unpacked, latest_archives)
    if json_dir:
        export_documents(warehouse.documents().read(), json_dir, period)

    report = ExtractReport(n_unpacked, n_rejected, *counts)
    logger.info("extracted %s: %s", period or "all periods", report)
    return report


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the latest document per filing from `data_dir`."""
    warehouse = Warehouse.scratch(spark)
    import_documents(warehouse, read_filing_documents(spark, data_dir))
    return warehouse


def filings_extract(
    spark: SparkSession, data_dir: str, run_date: dt.date = QUARTERLY_RUN_DATE
) -> DataFrame:
    """Extract the run date's reporting quarter and return its stored facts, one per row."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    period = Period.reported_on(run_date)
    extract(warehouse, Sources.in_folder(data_dir), period)
    stored = warehouse.documents().read().filter(period.matches())
    facts = explode_facts(stored.select(*FILING_KEY, origin(), "facts"))
    return facts.select(*FILING_KEY, *FACT_FIELDS, "origin")


def filings_extract_resume(
    spark: SparkSession,
    data_dir: str,
    stop_at: dt.datetime = dt.datetime(2025, 5, 1, 12),
) -> DataFrame:
    """Extract all periods in two runs, with the second resuming from the first run's checkpoint.

    Returns one row per stored filing with its source archive or existing document ID and its size.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    sources = Sources.in_folder(data_dir)
    extract(warehouse, sources, modified_before=stop_at)
    extract(warehouse, sources)
    return (
        warehouse.documents()
        .read()
        .select(
            *FILING_KEY,
            "archive_id",
            "doc_id",
            "file_info.file_size",
            count_facts(col("facts")).alias("n_facts"),
        )
    )
