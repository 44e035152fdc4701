"""Build the list of URLs for the downloader, the first step of a quarterly run."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quarterline.functions.paths import build_filing_url
from quarterline.functions.periods import PERIOD_KEY, Period
from quarterline.operators.documents import read_filing_documents
from quarterline.operators.ordering import rank_distinct_values
from quarterline.sources.tables import Table
from quarterline.sources.tickers import read_ticker_entries
from quarterline.sources.warehouse import FILING_COLUMNS, Sources, Warehouse

logger = logging.getLogger(__name__)

MIRROR_URL = "https://mirror.example/Reports%20{year}/TW{quarter}/{ticker}/instance.zip"


def fetch_list_table(warehouse: Warehouse, run_date: dt.date) -> Table:
    """Return the table of one run's URLs, in fetch order."""
    return warehouse.table(
        f"fetch_lists/{run_date}",
        f"run_date date, {FILING_COLUMNS}, fetch_no bigint, url string, already_stored boolean",
    )


def write_fetch_list(
    warehouse: Warehouse,
    sources: Sources,
    run_date: dt.date,
    url_template: str,
    documents: DataFrame | None = None,
) -> int:
    """Write one URL per ticker for the run date's reporting quarter and return the row count.

    Tickers come from the lists with headers and are numbered by first appearance. Those already in
    `documents` (by default the warehouse's store, if any) are flagged but still included. A rerun
    overwrites only the list for its own date. Raises if the ticker lists are missing.
    """
    period = Period.reported_on(run_date)
    entries = read_ticker_entries(
        warehouse.spark, sources.path("ticker_lists"), headed=True
    )
    tickers = entries.groupBy("ticker").agg(
        F.min(struct("list_name", "place")).alias("line")
    )
    if documents is None:
        documents = warehouse.documents().read()
    stored_tickers = documents.filter(period.matches()).select(
        "ticker", lit(True).alias("stored")
    )
    urls = (
        rank_distinct_values(tickers, [], "line")
        .join(stored_tickers.distinct(), "ticker", "left")
        .withColumns({name: lit(value) for name, value in zip(PERIOD_KEY, period)})
        .withColumn("run_date", lit(run_date))
        .withColumn("fetch_no", col("rows_before") + 1)
        .withColumn("url", build_filing_url(url_template))
        .withColumn("already_stored", col("stored").isNotNull())
    )
    n_urls = fetch_list_table(warehouse, run_date).overwrite(urls, sort_by=["fetch_no"])
    logger.info("wrote %d addresses of %s for the run of %s", n_urls, period, run_date)
    return n_urls


def run_fetch_list(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[dt.date] = (dt.date(2025, 5, 1), dt.date(2025, 8, 1)),
    url_template: str = MIRROR_URL,
) -> DataFrame:
    """Write and return each run date's fetch list, even if its quarter has no documents yet."""
    warehouse = Warehouse.scratch(spark)
    documents = read_filing_documents(spark, data_dir)
    for run_date in run_dates:
        write_fetch_list(
            warehouse, Sources.in_folder(data_dir), run_date, url_template, documents
        )
    return reduce(
        DataFrame.union, (fetch_list_table(warehouse, day).read() for day in run_dates)
    )
