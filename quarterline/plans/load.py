"""Load one period from the transform job's staging table into the published table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quarterline.functions.periods import PERIOD_KEY, Period
from quarterline.operators.ordering import rank_distinct_values
from quarterline.plans.transform import METRIC_COLUMNS
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def published_table(warehouse: Warehouse) -> Table:
    """Return the published metrics table: plain Parquet, partitioned by period, sorted by issuer."""
    return warehouse.table("filings_transformed", METRIC_COLUMNS, PERIOD_KEY)


def load(staging: Table, target: Table, run_date: dt.date) -> int:
    """Overwrite the run date's period in the target from staging and return the row count.

    Other periods are unchanged. If the staging table is missing, incomplete or has no rows for the
    period, the load is skipped with a warning, so a failed transform never clears published data.
    The staging table is not modified, so a failed load can be retried.
    """
    period = Period.reported_on(run_date)
    if not staging.is_complete():
        logger.warning(
            "there is no complete hand-off at %s; nothing is loaded", staging.path
        )
        return 0
    period_rows = staging.read().filter(period.matches())
    if period_rows.isEmpty():
        logger.warning("the hand-off has no rows of %s; nothing is loaded", period)
        return 0
    n_rows = target.overwrite_partitions(period_rows, sort_by=["emiten"])
    logger.info("wrote %d rows to %s", n_rows, period.target_name)
    return n_rows


def with_row_numbers(published: DataFrame) -> DataFrame:
    """Add `row_no`, the 1-based row number within each period in ascending issuer order."""
    ranked = rank_distinct_values(published, PERIOD_KEY, "emiten")
    return ranked.select(*published.columns, (col("rows_before") + 1).alias("row_no"))
