"""Load and update the filing store from sources other than archives."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from quarterline.functions.facts import count_facts, distinct_keys
from quarterline.functions.periods import (
    FILING_KEY,
    PERIOD_KEY,
    timestamp_ntz_literal,
    period_label,
)
from quarterline.operators.archives import file_info
from quarterline.operators.documents import (
    PROCESSING_ORDER,
    get_latest_documents,
    read_filing_documents,
)
from quarterline.operators.elements import assemble_documents, read_filing_elements
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.upsert import UpsertCounts, replace_if_greater, upsert
from quarterline.sources.files import materialize
from quarterline.sources.inputs import FACT_LIST
from quarterline.sources.tables import VersionedTable
from quarterline.sources.warehouse import FILING_COLUMNS, Warehouse

logger = logging.getLogger(__name__)


def _with_null_archive_columns(documents: DataFrame) -> DataFrame:
    return documents.withColumns(
        {
            "archive_id": lit(None).cast("long"),
            "modified_at": lit(None).cast("timestamp_ntz"),
        }
    )


def import_documents(warehouse: Warehouse, documents: DataFrame) -> UpsertCounts:
    """Upsert documents into the store, keeping the most recently processed one per filing."""
    batch = _with_null_archive_columns(get_latest_documents(documents))
    counts = upsert(
        warehouse.documents(), batch, FILING_KEY, replace_if_greater(*PROCESSING_ORDER)
    )
    logger.info("imported documents: %s", counts)
    return counts


def build_change_log(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the upsert action (`insert`, `replace` or `keep`) for each filing in either input,
    with its fact key counts before and after and the number of keys dropped."""

    def summarize_documents(documents: DataFrame, alias: str) -> DataFrame:
        summary = struct(distinct_keys(col("facts")).alias("keys"), "processed_at")
        return documents.select(*FILING_KEY, summary.alias(alias))

    old, new = col("old"), col("new")
    after = coalesce(new, old)
    n_dropped = when(old.isNotNull(), size(array_except(old["keys"], after["keys"])))
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "keep").otherwise("replace")
    )
    return (
        summarize_documents(existing, "old")
        .join(summarize_documents(batch, "new"), list(FILING_KEY), "full")
        .select(
            *FILING_KEY,
            action.alias("action"),
            array_size(old["keys"]).cast("long").alias("n_facts_before"),
            array_size(after["keys"]).cast("long").alias("n_facts_after"),
            coalesce(n_dropped, lit(0)).cast("long").alias("n_facts_dropped"),
            after["processed_at"].alias("stored_as_of"),
        )
    )


def upsert_from_elements(warehouse: Warehouse, elements: DataFrame) -> DataFrame:
    """Upsert each filing's latest version from the element log and return the change log."""
    documents = assemble_documents(elements).withColumnRenamed(
        "received_at", "processed_at"
    )
    provenance = {"doc_id": lit(None).cast("long"), "file_info": file_info(lit(None))}
    batch = materialize(_with_null_archive_columns(documents.withColumns(provenance)))
    store = warehouse.documents()
    previous_snapshot = store.read()
    logger.info("applied the logged filings: %s", upsert(store, batch, FILING_KEY))
    return build_change_log(previous_snapshot, batch)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the store, upsert the element log's filings and return the change log."""
    warehouse = Warehouse.scratch(spark)
    import_documents(warehouse, read_filing_documents(spark, data_dir))
    return upsert_from_elements(warehouse, read_filing_elements(spark, data_dir))


def ticker_store(warehouse: Warehouse) -> VersionedTable:
    """Return the store of each ticker's last written document of any period, with upsert stats."""
    return warehouse.store(
        "documents_by_ticker",
        f"{FILING_COLUMNS}, doc_id bigint, facts {FACT_LIST}, processed_at timestamp_ntz, "
        "n_applied bigint, latest_period string, batch_no bigint",
    )


def upsert_ticker_batch(
    store: VersionedTable, documents: DataFrame, batch_no: int
) -> None:
    """Upsert a batch into the store keyed by ticker only. Batch numbers must be increasing.

    Existing rows and new documents are aggregated together, so the result does not depend on
    batch boundaries. Every row records the last batch number, which is used to detect retries.
    """
    existing = store.read()
    if not existing.filter(col("batch_no") >= batch_no).isEmpty():
        logger.info("batch %d has been applied before", batch_no)
        return
    batch = documents.withColumns(
        {"n_applied": lit(1), "latest_period": period_label()}
    )
    merged = get_latest_per_key(
        existing.unionByName(batch, allowMissingColumns=True),
        ["ticker"],
        PROCESSING_ORDER,
        [*PERIOD_KEY, *PROCESSING_ORDER, "facts"],
        n_applied=F.sum("n_applied"),
        latest_period=F.max("latest_period"),
    )
    store.replace_partitions(merged.withColumn("batch_no", lit(batch_no)))


def upsert_by_ticker(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Upsert all documents by ticker in two batches and return one row per ticker.

    `is_latest_period` is false where a late re-filing for an old quarter overwrote a newer one.
    """
    store = ticker_store(Warehouse.scratch(spark))
    documents = read_filing_documents(spark, data_dir)
    is_before_cutoff = col("processed_at") < timestamp_ntz_literal(cutoff)
    for batch_no, batch_filter in enumerate((is_before_cutoff, ~is_before_cutoff)):
        upsert_ticker_batch(store, documents.filter(batch_filter), batch_no)
    return store.read().select(
        "ticker",
        "doc_id",
        *PERIOD_KEY,
        "processed_at",
        count_facts(col("facts")).alias("n_facts"),
        (col("n_applied") - 1).alias("n_replaced"),
        (period_label() == col("latest_period")).alias("is_latest_period"),
    )
