"""Quarterly ETL from archives to published metrics, with a backfill and a readiness check."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from quarterline.functions.numbers import AMOUNT_TYPE
from quarterline.functions.periods import PERIOD_KEY, Period
from quarterline.operators.metrics import metric_amounts, pivot_metrics
from quarterline.plans.extract import (
    QUARTERLY_RUN_DATE,
    ExtractReport,
    extract,
    origin,
    create_seeded_warehouse,
)
from quarterline.plans.load import load, published_table
from quarterline.plans.transform import handoff_table, transform
from quarterline.sources.files import materialize, staged
from quarterline.sources.inputs import read_input
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import Sources, Warehouse

logger = logging.getLogger(__name__)

# Runs are scheduled on the first day of these months, one month after each quarter ends.
RUN_MONTHS = (2, 5, 8, 11)


class QuarterReport(NamedTuple):
    """Extract report and published row count for a quarterly run."""

    period: Period
    extracted: ExtractReport
    published: int


def run_quarterly_etl(
    warehouse: Warehouse,
    sources: Sources,
    run_date: dt.date,
    json_dir: str | None = None,
) -> QuarterReport:
    """Extract, transform and load the reporting quarter for the run date.

    Transform and load are skipped if the store has no filings for that quarter. The run is
    idempotent: rerunning on the same inputs opens no archives and produces the same tables.
    """
    period = Period.reported_on(run_date)
    extract_report = extract(warehouse, sources, period, json_dir=json_dir)
    documents = warehouse.documents().read().filter(period.matches())
    if not transform(warehouse, sources, documents):
        return QuarterReport(period, extract_report, 0)
    n_published = load(handoff_table(warehouse), published_table(warehouse), run_date)
    return QuarterReport(period, extract_report, n_published)


def quarterly_filings_etl(
    spark: SparkSession, data_dir: str, run_date: dt.date = QUARTERLY_RUN_DATE
) -> DataFrame:
    """Run one quarter end to end and return the published sector metrics, one row per filing."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run_quarterly_etl(warehouse, Sources.in_folder(data_dir), run_date)
    return published_table(warehouse).read()


def amounts_table(warehouse: Warehouse) -> Table:
    """Return the long-format metrics table, with one row per filing and rule-defined metric."""
    return warehouse.table(
        "metric_amounts",
        "emiten string, tahun string, triwulan string, metric string, sector string, "
        f"amount {AMOUNT_TYPE}, n_terms bigint, origin string",
        PERIOD_KEY,
    )


def backfill(warehouse: Warehouse, sources: Sources) -> dict[Period, int]:
    """Extract and publish all periods, and return the number of amounts written per period.

    A single pass over the documents populates both the amounts table and the published table.
    """
    extract(warehouse, sources)
    amounts = metric_amounts(
        warehouse.documents().read().select("*", origin()),
        sources.read(warehouse.spark, "sector_map"),
        sources.read(warehouse.spark, "metric_rules"),
        carry=["origin"],
        how="left",
    )
    target = amounts_table(warehouse)
    with staged(amounts) as staged_amounts:
        metric_rows = staged_amounts.dropna(subset="metric").withColumnRenamed(
            "ticker", "emiten"
        )
        target.overwrite_partitions(metric_rows, ["emiten", "metric"])
        published_table(warehouse).overwrite_partitions(
            pivot_metrics(staged_amounts), ["emiten"]
        )
    counts = sorted(target.read().groupBy(*PERIOD_KEY).count().collect())
    counts_by_period = {
        Period(year, quarter): n_rows for year, quarter, n_rows in counts
    }
    for period, n_rows in counts_by_period.items():
        logger.info("wrote %d amounts of %s", n_rows, period)
    return counts_by_period


def filings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all quarters and return one row per filing and sector metric, with its origin."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    backfill(warehouse, Sources.in_folder(data_dir))
    return amounts_table(warehouse).read()


def get_scheduled_run_dates(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    """Return the scheduled quarterly run dates from `start_date` to `end_date`, inclusive."""
    run_dates = (
        dt.date(y, month, 1)
        for y in range(start_date.year, end_date.year + 1)
        for month in RUN_MONTHS
    )
    return [run_date for run_date in run_dates if start_date <= run_date <= end_date]


def check_readiness(
    warehouse: Warehouse, documents: DataFrame, run_dates: Sequence[dt.date]
) -> DataFrame:
    """Return each run date's period, source and target, and whether it has input to transform.

    Logs a warning for each empty source and creates the published table if it does not exist.
    """
    published_table(warehouse).create()

    def build_run_struct(run_date: dt.date) -> Column:
        period = Period.reported_on(run_date)
        names = {"source_name": period.source_name, "target_name": period.target_name}
        fields = {"run_date": run_date, **period._asdict(), **names}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    runs = warehouse.spark.range(1, numPartitions=1).select(
        inline(array(*map(build_run_struct, run_dates)))
    )
    counts = documents.groupBy(*PERIOD_KEY).agg(
        count("*").alias("n_documents"), count_distinct("ticker").alias("n_tickers")
    )
    runs_with_counts = runs.join(counts, list(PERIOD_KEY), "left").fillna(0)
    report = materialize(
        runs_with_counts.select(
            *runs.columns,
            "n_documents",
            "n_tickers",
            (col("n_documents") > 0).alias("ready"),
        )
    )
    for run in sorted(report.filter("NOT ready").collect()):
        logger.warning(
            "%s is empty; the run of %s has no input", run.source_name, run.run_date
        )
    return report


def run_readiness_check(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2023, 2, 1),
    end_date: dt.date = dt.date(2025, 8, 1),
) -> DataFrame:
    """One row per scheduled run, saying whether its quarter has documents to transform."""
    documents = read_input(spark, data_dir, "filing_docs")
    return check_readiness(
        Warehouse.scratch(spark),
        documents,
        get_scheduled_run_dates(start_date, end_date),
    )
