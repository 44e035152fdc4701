"""Typed, long-format tables of archive facts, document facts and value history, by period."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, max_by, when

from quarterline.functions.numbers import AMOUNT_TYPE, to_number, value_kind
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY
from quarterline.operators.archives import extract_archive_facts, unpack_archives
from quarterline.operators.documents import (
    get_latest_documents,
    explode_facts,
    read_filing_documents,
)
from quarterline.operators.elements import (
    VERSION,
    read_filing_elements,
    get_last_fact_values,
    build_version_sequence,
)
from quarterline.operators.joins import lookup_join
from quarterline.operators.sizing import estimate_task_count
from quarterline.plans.extract import set_aside
from quarterline.sources.files import cached
from quarterline.sources.landing import read_landed_files
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import FACT_COLUMNS, FILING_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

_VERSIONS_PER_CHUNK = 10_000


def write_archive_facts(warehouse: Warehouse, landed: DataFrame) -> Table:
    """Flatten valid archives into the `archive_facts` table and quarantine the other files."""
    table = warehouse.table(
        "archive_facts",
        f"archive_id bigint, pos int, {FILING_COLUMNS}, fact_name string, context_ref string, "
        f"fact_key string, fact_value string, value_num {AMOUNT_TYPE}",
        PERIOD_KEY,
    )
    with cached(unpack_archives(landed, ["elements"])) as unpacked:
        n_facts = table.overwrite(extract_archive_facts(unpacked))
        n_rejected = set_aside(warehouse, unpacked)
    logger.info("wrote %d facts and set aside %d files", n_facts, n_rejected)
    return table


def xbrl_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts from readable archives with their positions, including duplicate keys."""
    return write_archive_facts(
        Warehouse.scratch(spark), read_landed_files(spark, data_dir)
    ).read()


def write_typed_facts(warehouse: Warehouse, documents: DataFrame) -> Table:
    """Write the facts of each filing's latest document to `typed_facts`, with parsed numbers."""
    table = warehouse.table(
        "typed_facts",
        f"{FILING_COLUMNS}, {FACT_COLUMNS}, value_kind string, value_num {AMOUNT_TYPE}",
        PERIOD_KEY,
    )
    value = col("fact_value")
    metrics = Observation()
    facts = (
        explode_facts(get_latest_documents(documents, ["facts"]))
        .withColumn("value_num", to_number(value))
        .withColumn("value_kind", value_kind(value, col("value_num")))
        .observe(metrics, count_if(col("value_kind") == "too_large").alias("too_large"))
    )
    n_facts = table.overwrite(facts)
    n_too_large = metrics.get["too_large"] if n_facts else 0
    level = logging.WARNING if n_too_large else logging.INFO
    logger.log(
        level,
        "wrote %d facts; %d values are too large for an amount",
        n_facts,
        n_too_large,
    )
    return table


def docs_to_typed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per filing and fact key, with its exact number or the reason it is null."""
    return write_typed_facts(
        Warehouse.scratch(spark), read_filing_documents(spark, data_dir)
    ).read()


def _merge_adjacent_runs(
    runs: DataFrame, scope: Column, n_partitions: int
) -> DataFrame:
    """Merge adjacent runs with the same value and scope (gaps and islands).

    A run's first version minus the number of versions covered before it is constant within an
    island of adjacent runs.
    """
    group_keys = [*FILING_KEY, "fact_key", "fact_value"]
    window = Window.partitionBy(*group_keys, "scope").orderBy("version_no")
    cumulative_versions = F.sum("n_versions").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        runs.withColumn("scope", scope)
        .repartition(n_partitions, *group_keys, "scope")
        .withColumn(
            "island", col("version_no") + col("n_versions") - cumulative_versions
        )
        .groupBy(*group_keys, "scope", "island")
        .agg(
            F.min("version_no").alias("version_no"),
            F.sum("n_versions").alias("n_versions"),
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "version_no").alias("valid_to"),
        )
    )


def value_runs(elements: DataFrame, chunk_size: int = _VERSIONS_PER_CHUNK) -> DataFrame:
    """Collapse consecutive versions with the same value into one row, per filing and fact key.

    Runs are computed within chunks of versions and then merged across chunk boundaries, so no
    window partition holds every version of a frequently resubmitted filing. Each task both sorts
    and aggregates its rows, so the partition count scales with the number of elements.
    """
    versions = build_version_sequence(elements)
    n_partitions = estimate_task_count(elements)
    versioned_facts = (
        lookup_join(get_last_fact_values(elements), versions, VERSION, ["fact_key"])
        .withColumnsRenamed({"received_at": "valid_from", "next_at": "valid_to"})
        .withColumn("n_versions", lit(1))
    )
    start = col("version_no")
    end = col("version_no") + col("n_versions")
    runs = _merge_adjacent_runs(
        versioned_facts, floor(start / chunk_size), n_partitions
    )
    if not versions.filter(start >= chunk_size).isEmpty():
        at_boundary = ((start % chunk_size == 0) & (start > 0)) | (
            end % chunk_size == 0
        )
        runs = _merge_adjacent_runs(runs, when(~at_boundary, start), n_partitions)
    return runs.select(
        *FILING_KEY, "fact_key", "valid_from", "valid_to", "fact_value", "n_versions"
    )


def write_value_history(warehouse: Warehouse, elements: DataFrame) -> Table:
    """Write the result of `value_runs` to the `fact_history` table."""
    table = warehouse.table(
        "fact_history",
        f"{FILING_COLUMNS}, fact_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "fact_value string, n_versions bigint",
        PERIOD_KEY,
    )
    logger.info(
        "wrote %d intervals of fact values", table.overwrite(value_runs(elements))
    )
    return table


def fact_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's values across re-filings with their validity intervals (SCD Type 2).

    `valid_to` is null if the value is still current in the filing's latest version.
    """
    return write_value_history(
        Warehouse.scratch(spark), read_filing_elements(spark, data_dir)
    ).read()
