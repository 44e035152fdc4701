"""One-off ingest of a full market ticker list that stores filings verbatim.

Unlike the scheduled extract, it reads headerless lists, validates files by content regardless of
name, looks for the XBRL instance only at the archive root, skips facts without text and does not
strip whitespace. It writes to a separate store per period, keyed by ticker.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from quarterline.functions.facts import FACT_FIELDS
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY, Period
from quarterline.operators.archives import (
    ELEMENT_LIST_TYPE,
    FILE_KEY,
    reconcile_expected_filings,
    in_slices,
    get_latest_archives,
    filter_files_by_ticker,
    parse_archive_contents,
)
from quarterline.operators.upsert import UpsertCounts
from quarterline.plans.extract import QUARTERLY_RUN_DATE, upsert_latest_documents
from quarterline.plans.json_files import export_documents
from quarterline.sources.landing import read_landing
from quarterline.sources.tables import AppendTable, Table, VersionedTable
from quarterline.sources.tickers import read_tickers
from quarterline.sources.warehouse import (
    DOCUMENT_COLUMNS,
    FILING_COLUMNS,
    Sources,
    Warehouse,
)

logger = logging.getLogger(__name__)


def verbatim_store(warehouse: Warehouse, period: Period) -> VersionedTable:
    """Return the period's store of verbatim documents, one per ticker."""
    return warehouse.store(f"verbatim/{period.source_name}", DOCUMENT_COLUMNS)


def opened_files_table(warehouse: Warehouse, period: Period) -> AppendTable:
    """Return the period's log of parsed files, which lets later ingests skip them."""
    return warehouse.log(
        f"verbatim/opened{period}",
        f"archive_id bigint, file_path string, modified_at timestamp_ntz, {FILING_COLUMNS}, "
        f"status string, file_size bigint, elements {ELEMENT_LIST_TYPE}",
    )


def failed_tickers_table(warehouse: Warehouse, period: Period) -> Table:
    """Return the table of listed tickers with no usable file in the last ingest, with reasons."""
    return warehouse.table(f"verbatim/failed{period}", "ticker string, outcome string")


def ingest_market(
    warehouse: Warehouse, sources: Sources, run_date: dt.date, json_dir: str
) -> UpsertCounts:
    """Upsert each listed ticker's latest usable file and export the documents as JSON.

    The JSON goes to the `verbatim` subdirectory of `json_dir`, separate from filing store exports.
    """
    spark = warehouse.spark
    period = Period.reported_on(run_date)
    tickers = read_tickers(spark, sources.path("ticker_lists"), headed=False)
    landed = read_landing(spark, sources.path("landing"), period)
    file_log = opened_files_table(warehouse, period)
    new_files = filter_files_by_ticker(landed.drop("file_bytes"), tickers).join(
        file_log.read(), FILE_KEY, "left_anti"
    )
    for batch in in_slices(landed, new_files):
        file_log.append(
            parse_archive_contents(
                batch, ["status", "file_size", "elements"], root_only=True
            )
        )

    store = verbatim_store(warehouse, period)
    parsed = file_log.read()
    latest_archives = get_latest_archives(parsed).join(tickers, "ticker", "left_semi")
    counts = upsert_latest_documents(store, parsed, latest_archives, verbatim=True)
    export_documents(store.read(), f"{json_dir.rstrip('/')}/verbatim", period)

    expected = tickers.withColumns(
        {name: lit(value) for name, value in zip(PERIOD_KEY, period)}
    )
    failed = reconcile_expected_filings(expected, parsed).filter(
        col("outcome") != "loaded"
    )
    n_failed = failed_tickers_table(warehouse, period).overwrite(failed)
    logger.info(
        "ingested %s: %s; %d tickers have no usable file", period, counts, n_failed
    )
    return counts


def standalone_filings_ingest(
    spark: SparkSession, data_dir: str, run_date: dt.date = QUARTERLY_RUN_DATE
) -> DataFrame:
    """Ingest the reporting quarter into an empty store and return its verbatim facts as rows."""
    warehouse = Warehouse.scratch(spark)
    ingest_market(
        warehouse, Sources.in_folder(data_dir), run_date, warehouse.path("json")
    )
    documents = verbatim_store(warehouse, Period.reported_on(run_date)).read()
    facts = documents.select(*FILING_KEY, "archive_id", inline("facts"))
    return facts.select(
        "ticker", "fact_key", *PERIOD_KEY, *FACT_FIELDS[1:], "archive_id"
    )
