"""Transform stored documents into one wide row of sector metrics per filing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quarterline.functions.numbers import AMOUNT_TYPE
from quarterline.operators.documents import read_filing_documents
from quarterline.operators.metrics import PUBLISHED_METRICS, build_metric_table
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import Sources, Warehouse

logger = logging.getLogger(__name__)

METRIC_COLUMNS = (
    "emiten string, tahun string, triwulan string, sector string, "
    + ", ".join(f"{metric} {AMOUNT_TYPE}" for metric in PUBLISHED_METRICS)
)


def handoff_table(warehouse: Warehouse) -> Table:
    """Return the staging table for transform output, so the load can run or retry independently."""
    return warehouse.table("handoff", METRIC_COLUMNS)


def transform(warehouse: Warehouse, sources: Sources, documents: DataFrame) -> int:
    """Overwrite the handoff table with each filing's latest metrics and return the row count.

    If there are no documents, logs a warning and leaves the table unchanged.
    """
    if documents.isEmpty():
        logger.warning(
            "there are no documents to transform; the hand-off is left as it is"
        )
        return 0
    metrics = build_metric_table(
        documents,
        sources.read(warehouse.spark, "sector_map"),
        sources.read(warehouse.spark, "metric_rules"),
    )
    n_rows = handoff_table(warehouse).overwrite(metrics)
    logger.info("handed off the metrics of %d filings", n_rows)
    return n_rows


def sector_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each filing's sector formulas across all periods and return the handoff rows.

    A metric is null, not zero, if the filing reports none of its terms.
    """
    warehouse = Warehouse.scratch(spark)
    documents = read_filing_documents(spark, data_dir)
    transform(warehouse, Sources.in_folder(data_dir), documents)
    return handoff_table(warehouse).read()
