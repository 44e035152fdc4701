"""Data quality checks that validate files, filings and bars and quarantine the failures."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    substring,
    when,
)

from quarterline.functions.facts import ASSETS, EQUITY, LIABILITIES
from quarterline.functions.numbers import AMOUNT_TYPE, add_amounts, negate
from quarterline.functions.periods import format_iso_midnight
from quarterline.functions.prices import PRICE_COLUMNS, has_valid_prices
from quarterline.operators.archives import path_error_status, unpack_archives
from quarterline.operators.bars import (
    MEASURES,
    is_usable,
    get_latest_bars,
    classify_downloads,
    with_bar_id,
    cast_bar_columns,
)
from quarterline.operators.documents import get_latest_amounts, read_filing_documents
from quarterline.plans.extract import set_aside
from quarterline.sources.files import materialize
from quarterline.sources.inputs import read_input
from quarterline.sources.landing import read_landed_files
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import FILING_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

EXCERPT_LENGTH = 500
FAILED_DOWNLOAD_COLUMNS = (
    "download_id bigint, symbol string, fetched_at timestamp_ntz, status string"
)


def check_archives(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Return each file's `status` and `error`, with the start of any error page as `excerpt`.

    Failures are also written to the warehouse's rejects table.
    """
    page_text = make_valid_utf8(col("file_bytes").cast("string"))
    excerpt = when(
        path_error_status() == "error_page", substring(page_text, 1, EXCERPT_LENGTH)
    )
    results = materialize(unpack_archives(landed.withColumn("excerpt", excerpt)))
    logger.info("set aside %d files", set_aside(warehouse, results))
    return results


def archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's status: ok or a failure reason. Bad files do not fail the job."""
    results = check_archives(
        Warehouse.scratch(spark), read_landed_files(spark, data_dir)
    )
    return results.select("archive_id", "ticker", "status", "excerpt", "error")


def unbalanced_filings(warehouse: Warehouse) -> Table:
    """Return the quarantine table for filings with an unbalanced or incomplete balance sheet."""
    return warehouse.table(
        "unbalanced_filings",
        f"{FILING_COLUMNS}, total_assets {AMOUNT_TYPE}, total_liabilities {AMOUNT_TYPE}, "
        f"total_equity {AMOUNT_TYPE}, difference {AMOUNT_TYPE}, status string",
    )


def check_balance_sheets(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Compute assets - liabilities - equity exactly and classify each filing as balanced,
    unbalanced or incomplete. The latter two are also written to `unbalanced_filings`.
    """
    fact_keys = {
        "total_assets": ASSETS,
        "total_liabilities": LIABILITIES,
        "total_equity": EQUITY,
    }
    assets, liabilities, equity = map(col, fact_keys)
    difference = col("difference")
    status = (
        when(difference.isNull(), "incomplete")
        .when(difference == 0, "balanced")
        .otherwise("unbalanced")
    )
    results = materialize(
        get_latest_amounts(documents, fact_keys)
        .withColumn(
            "difference", add_amounts(assets, negate(liabilities), negate(equity))
        )
        .withColumn("status", status)
    )
    n_failed = unbalanced_filings(warehouse).overwrite(
        results.filter(col("status") != "balanced")
    )
    logger.info("set aside %d filings that do not balance or lack a total", n_failed)
    return results


def balance_sheet_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that assets equal liabilities plus equity in each filing's latest document."""
    return check_balance_sheets(
        Warehouse.scratch(spark), read_filing_documents(spark, data_dir)
    )


def failed_downloads(warehouse: Warehouse) -> Table:
    """Return the table of feed responses that cannot be stored as bars, with their statuses."""
    return warehouse.table("failed_downloads", FAILED_DOWNLOAD_COLUMNS)


def check_downloads(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Return deduplicated downloads with their status and, if ok, their typed bar columns.

    Failures are also written to `failed_downloads`.
    """
    classified = classify_downloads(downloads)
    failed = classified.filter(~is_usable()).dropDuplicates(["download_id"])
    logger.info("set aside %d downloads", failed_downloads(warehouse).overwrite(failed))
    bars = with_bar_id(classify_downloads(downloads.dropDuplicates(["download_id"])))
    fields = ("bar_id", "ticker", "iso_date", *MEASURES)
    return bars.withColumn("iso_date", format_iso_midnight(col("bar_date"))).select(
        "download_id",
        "status",
        *(when(is_usable(), col(name)).alias(name) for name in fields),
    )


def bars_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each download to a bar with defaults and a deterministic ID, or report why it failed."""
    return check_downloads(
        Warehouse.scratch(spark), read_input(spark, data_dir, "bar_downloads")
    )


def _row_validation_rules() -> dict[str, Column]:
    """Return the row-level violation conditions for bars, keyed by rule name."""
    prices_valid = has_valid_prices()
    range_invalid = (col("high_price") < greatest(*PRICE_COLUMNS)) | (
        col("low_price") > least(*PRICE_COLUMNS)
    )
    return {
        "no_day": col("bar_date").isNull(),
        "bad_price": ~prices_valid,
        "bad_range": prices_valid & range_invalid,
        "bad_volume": col("volume").isNull() | (col("volume") < 0),
    }


def find_rule_violations(stored_bars: DataFrame) -> DataFrame:
    """Return one row per stored bar and violated `rule_name`.

    A bar is superseded if it is not the latest for its ticker and date. The join key is the unique
    `bar_id`, so heavily duplicated dates do not skew the join.
    """
    bars = cast_bar_columns(stored_bars)
    violated_rules = array(
        *(when(condition, name) for name, condition in _row_validation_rules().items())
    )
    row_violations = bars.select(
        "bar_id", explode(violated_rules).alias("rule_name"), "ticker"
    )
    dated_bars = bars.filter(col("bar_date").isNotNull())
    superseded = dated_bars.join(
        get_latest_bars(dated_bars, ["bar_id"]).select("bar_id"), "bar_id", "left_anti"
    )
    return row_violations.dropna(subset="rule_name").unionByName(
        superseded.select("bar_id", lit("superseded").alias("rule_name"), "ticker")
    )


def broken_bars(warehouse: Warehouse) -> Table:
    """Return the table of rule violations for stored bars, partitioned by rule."""
    return warehouse.table(
        "broken_bars", "bar_id string, rule_name string, ticker string", ["rule_name"]
    )


def check_bars(warehouse: Warehouse, stored_bars: DataFrame) -> dict[str, int]:
    """Write rule violations to `broken_bars` and return the violation count per rule."""
    table = broken_bars(warehouse)
    table.overwrite(find_rule_violations(stored_bars))
    counts = dict(sorted(table.read().groupBy("rule_name").count().collect()))
    logger.info("stored bars that break a rule: %s", counts)
    return counts


def bars_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored bar's rule violations: no_day, bad_price, bad_range, bad_volume or
    superseded. Valid rows are omitted."""
    warehouse = Warehouse.scratch(spark)
    check_bars(warehouse, read_input(spark, data_dir, "stored_bars"))
    return broken_bars(warehouse).read()
