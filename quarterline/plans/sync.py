"""Sync a document database: raw filings and metrics by quarter, and price bars by month.

Collections are named like `filings2025TW1`, `filings_2025TW1_transformed` and `06_2025`, and each
type may be in a separate database. The raw collections are shared with other applications, so they
are only updated at the document level. Every step is safe to rerun.
"""

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    format_string,
    lit,
    sha2,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    SOURCE_NAME_FORMAT,
    TARGET_NAME_FORMAT,
    Period,
    format_iso_midnight,
    timestamp_ntz_literal,
    month_label,
    has_valid_filing_key,
)
from quarterline.functions.prices import BAR_KEY, parse_bar_date, bar_id
from quarterline.operators.archives import FILE_KEY, as_documents, get_latest_archives
from quarterline.operators.bars import (
    MEASURE_NAMES,
    MEASURES,
    get_latest_bars,
    with_default_actions,
)
from quarterline.operators.metrics import build_metric_table
from quarterline.operators.newest import get_earliest_per_key
from quarterline.operators.upsert import UpsertCounts
from quarterline.plans.extract import set_aside, unpack_new_files, unpacked_files
from quarterline.plans.json_files import (
    SAVED_DOCUMENT_SCHEMA,
    to_saved_documents,
    from_saved_documents,
)
from quarterline.plans.store import import_documents
from quarterline.sources.database import Database
from quarterline.sources.files import staged
from quarterline.sources.landing import read_landing
from quarterline.sources.warehouse import Sources, Warehouse

logger = logging.getLogger(__name__)

RAW_DOCUMENT_SCHEMA = f"{SAVED_DOCUMENT_SCHEMA}, archive_id bigint"


def _write_collections(
    database: Database, documents: DataFrame, collection: Column, mode: str
) -> dict[str, int]:
    """Write each document to the collection given by `collection` and return counts per collection.

    Collections map to calendar periods, so their number is bounded. Connectors write one at a time,
    so all documents are staged, partitioned by collection, before any collection is modified.
    """
    routed = documents.withColumn("collection", collection).hint(
        "rebalance", "collection"
    )
    with staged(routed, partition_by=["collection"]) as staged_documents:
        counts = dict(sorted(staged_documents.groupBy("collection").count().collect()))
        database.write(staged_documents, list(counts), mode)
    logger.info("documents written per collection: %s", counts or "none")
    return counts


def _read_saved_filings(database: Database, periods: Sequence[Period]) -> DataFrame:
    """Read the raw documents whose filing key is valid and matches their collection's quarter."""
    collection_names = [period.source_name for period in periods]
    documents = database.read(collection_names, f"_id string, {RAW_DOCUMENT_SCHEMA}")
    return documents.filter(
        has_valid_filing_key() & (col("collection") == _raw_collection_name())
    )


def _raw_collection_name() -> Column:
    return format_string(SOURCE_NAME_FORMAT, *PERIOD_KEY)


@contextmanager
def _stage_with_periods(rows: DataFrame) -> Iterator[tuple[DataFrame, list[Period]]]:
    """Stage the rows and yield them with their distinct periods, observed during the write."""
    observation = Observation()
    with staged(
        rows.observe(observation, collect_set(struct(*PERIOD_KEY)).alias("periods"))
    ) as staged_rows:
        yield staged_rows, [Period(*row) for row in observation.get["periods"]]


def _upsert_counts_agg(period: Period) -> Column:
    """Build an aggregate struct of the period's collection name, insert count and replace count."""
    collection_name = format_string(SOURCE_NAME_FORMAT, *map(lit, period))
    is_new = when(col("collection") == collection_name, col("is_new"))
    return struct(collection_name, count_if(is_new), count_if(~is_new))


def replace_filings(
    database: Database, documents: DataFrame, periods: Sequence[Period] | None = None
) -> dict[str, UpsertCounts]:
    """Upsert documents, one per filing, into the raw collections and return counts per collection.

    Each document fully replaces the filing's first existing document, preserving its `_id`, or is
    inserted if there is none. Unchanged documents are skipped. Pass `periods`, which must cover all
    the documents, to avoid staging them just to discover their periods.
    """
    if periods is None:
        with _stage_with_periods(documents) as (staged_documents, periods):
            return replace_filings(database, staged_documents, periods)
    archive_id = col("archive_id") if "archive_id" in documents.columns else lit(None)
    incoming = to_saved_documents(
        documents, archive_id.cast("long").alias("archive_id")
    )
    digest = sha2(to_json(struct(*incoming.columns)), 256)
    existing = _read_saved_filings(database, periods).withColumns(
        {"number": col("_id").try_cast("long"), "digest": digest}
    )
    first_existing = get_earliest_per_key(
        existing, FILING_KEY, ["number", "_id"], ["_id", "digest"]
    )
    changes = (
        incoming.join(first_existing, list(FILING_KEY), "left")
        .filter(~col("digest").eqNullSafe(digest))
        .withColumns(
            {"is_new": col("digest").isNull(), "collection": _raw_collection_name()}
        )
        .withColumn("_id", coalesce("_id", concat_ws(" ", *FILING_KEY)))
    )
    observation = Observation()
    counts_agg = array(*map(_upsert_counts_agg, periods)).alias("tallies")
    observed_changes = changes.hint("rebalance", "collection").observe(
        observation, counts_agg
    )
    with staged(observed_changes, ["collection"]) as staged_changes:
        observed_counts = sorted(observation.get["tallies"])
        counts = {
            name: UpsertCounts(*values)
            for name, *values in observed_counts
            if any(values)
        }
        database.replace(
            staged_changes.drop("digest", "is_new"), list(counts), FILING_KEY
        )
    logger.info("filings written per collection: %s", counts or "none")
    return counts


def publish_archives(
    warehouse: Warehouse, sources: Sources, database: Database, run_time: dt.datetime
) -> dict[str, UpsertCounts]:
    """Write each filing's latest readable archive to the database, without filtering by ticker.

    As in the extract step, files are unpacked only once and failures are quarantined.
    """
    landed = read_landing(warehouse.spark, sources.path("landing"))
    unpack_new_files(warehouse, landed, landed)
    unpacked = unpacked_files(warehouse).read()
    set_aside(warehouse, unpacked)
    with _stage_with_periods(get_latest_archives(unpacked)) as (
        latest_archives,
        periods,
    ):
        latest_files = unpacked.join(latest_archives, FILE_KEY, "left_semi")
        return replace_filings(
            database,
            as_documents(latest_files, timestamp_ntz_literal(run_time)),
            periods,
        )


def read_filings(database: Database, periods: Sequence[Period]) -> DataFrame:
    """Read filings from the periods' raw collections and convert them to the store's schema."""
    documents = from_saved_documents(_read_saved_filings(database, periods))
    return documents.withColumn("doc_id", xxhash64("_id")).drop("_id", "collection")


def sync_filings(
    warehouse: Warehouse, database: Database, period: Period
) -> dict[str, UpsertCounts]:
    """Sync each filing's latest document both ways between the store and the raw collection."""

    def find_missing(source: DataFrame, target: DataFrame) -> DataFrame:
        # Wrap the timestamp in a struct to make the join null-safe.
        time_key = struct("processed_at").alias("when")
        target_keys = target.select(*FILING_KEY, time_key)
        return (
            source.select("*", time_key)
            .join(target_keys, target_keys.columns, "left_anti")
            .drop("when")
        )

    store = warehouse.documents()
    db_filings = read_filings(database, [period])
    import_documents(
        warehouse, find_missing(db_filings, store.read().filter(period.matches()))
    )
    return replace_filings(
        database, find_missing(store.read().filter(period.matches()), db_filings)
    )


def publish_metrics(
    database: Database,
    sources: Sources,
    periods: Sequence[Period],
    target: Database | None = None,
) -> dict[str, int]:
    """Transform raw collections into metric collections in `target`, which defaults to `database`.

    IDs are prefixed with the issuer, so each collection's index is ordered by issuer. Quarters with
    no raw filings keep their existing metrics.
    """
    metrics = build_metric_table(
        read_filings(database, periods),
        sources.read(database.spark, "sector_map"),
        sources.read(database.spark, "metric_rules"),
    )
    documents = metrics.withColumn("_id", concat_ws(" ", "emiten", *PERIOD_KEY))
    return _write_collections(
        target or database,
        documents,
        format_string(TARGET_NAME_FORMAT, *PERIOD_KEY),
        "overwrite",
    )


def publish_bars(database: Database, bars: DataFrame) -> dict[str, int]:
    """Append the latest bar per ticker and date to its monthly collection, unless one exists.

    Matching on ticker and date also detects bars that other writers stored under different IDs.
    """
    bar_date = col("bar_date")
    months = bars.select(trunc(bar_date, "month").alias("bar_date")).distinct()
    collection_names = [
        name for (name,) in months.select(month_label(bar_date)).collect()
    ]
    existing = database.read(collection_names, "ticker string, Date string")
    existing_keys = existing.select(
        "ticker", parse_bar_date(col("Date")).alias("bar_date")
    ).distinct()
    new_bars = get_latest_bars(bars, MEASURES).join(
        existing_keys, list(BAR_KEY), "left_anti"
    )
    documents = with_default_actions(new_bars).select(
        bar_id(col("ticker"), bar_date).alias("_id"),
        format_iso_midnight(bar_date).alias("Date"),
        *(col(measure).alias(name) for measure, name in zip(MEASURES, MEASURE_NAMES)),
        "ticker",
    )
    counts = _write_collections(database, documents, month_label(col("Date")), "append")
    return dict.fromkeys(sorted(collection_names), 0) | counts
