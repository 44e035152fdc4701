"""Incremental aggregation of sector totals from a stream of documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    struct,
    try_add,
    try_multiply,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from quarterline.functions.numbers import AMOUNT_TYPE, negate, sum_amounts
from quarterline.functions.periods import FILING_KEY, PERIOD_KEY, has_valid_filing_key
from quarterline.operators.documents import PROCESSING_ORDER
from quarterline.operators.metrics import build_rule_terms
from quarterline.operators.upsert import replace_if_greater, winning_rows
from quarterline.sources.inputs import read_input
from quarterline.sources.tables import KeyedTable, VersionedTable
from quarterline.sources.warehouse import FILING_COLUMNS, Warehouse
from quarterline.streaming.running import for_each_batch, replay

TOTAL_KEY = [*PERIOD_KEY, "sector", "metric"]
# Running sums are stored as a quotient and remainder of this base, so they can temporarily exceed
# the range of the amount type without losing precision.
_SPLIT_BASE = 10**16


def contributions(warehouse: Warehouse) -> KeyedTable:
    """Return the table of amounts that each filing's latest document adds to its sector totals."""
    return warehouse.keyed(
        "metric_contributions",
        f"{FILING_COLUMNS}, processed_at timestamp_ntz, doc_id bigint, sector string, "
        f"amounts array<struct<metric:string,amount:{AMOUNT_TYPE}>>",
        PERIOD_KEY,
        FILING_KEY,
    )


def sector_metric_totals(warehouse: Warehouse) -> VersionedTable:
    """Return the table of totals and contributing filing counts per period, sector and metric.

    `units` and `rest` hold the running sum's quotient and remainder parts, and `batch_id` is the
    last batch applied.
    """
    return warehouse.store(
        "sector_metric_totals",
        "tahun string, triwulan string, sector string, metric string, "
        f"n_filings bigint, total {AMOUNT_TYPE}, units decimal(38,0), rest {AMOUNT_TYPE}, batch_id bigint",
    )


def current_totals(warehouse: Warehouse) -> DataFrame:
    """Return the totals that have at least one contributing filing."""
    totals = sector_metric_totals(warehouse).read().filter(col("n_filings") > 0)
    return totals.select(*TOTAL_KEY, "n_filings", "total")


def _compute_deltas(filings: DataFrame, sign: int) -> DataFrame:
    """Compute running-sum deltas that add (`sign=1`) or retract (`sign=-1`) filing amounts."""
    amounts = filings.select(*PERIOD_KEY, "sector", inline("amounts"))
    signed_amounts = (
        amounts if sign > 0 else amounts.withColumn("amount", negate(col("amount")))
    )
    return signed_amounts.selectExpr(
        *TOTAL_KEY,
        f"{sign} AS n_filings",
        f"amount DIV {_SPLIT_BASE} AS units",
        f"amount % {_SPLIT_BASE} AS rest",
    )


def _update_totals(
    totals: DataFrame, additions: DataFrame, retractions: DataFrame
) -> DataFrame:
    deltas = _compute_deltas(additions, 1).union(_compute_deltas(retractions, -1))
    sum_exprs = (F.sum(name).alias(name) for name in ("n_filings", "units", "rest"))
    updated_df = (
        totals.select(*deltas.columns).union(deltas).groupBy(*TOTAL_KEY).agg(*sum_exprs)
    )
    return updated_df.withColumn(
        "total", try_add(try_multiply("units", lit(_SPLIT_BASE)), "rest")
    )


def _compute_contributions(
    documents: DataFrame, sector_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return one row of metric amounts per filing document.

    Documents without amounts are kept so that the filing's previous amounts are retracted.
    """
    group_cols = [*FILING_KEY, *PROCESSING_ORDER, "sector"]
    metric_amount = when(col("amount").isNotNull(), struct("metric", "amount"))
    return (
        build_rule_terms(documents, sector_map, rules, "left", carry=PROCESSING_ORDER)
        .groupBy(*group_cols, "metric")
        .agg(sum_amounts(col("number")).alias("amount"))
        .groupBy(*group_cols)
        .agg(collect_list(metric_amount).alias("amounts"))
    )


def total_sector_metrics(
    documents: DataFrame, warehouse: Warehouse, sector_map: DataFrame, rules: DataFrame
) -> DataStreamWriter:
    """Incrementally update the sector totals, retracting the amounts of replaced documents.

    Each batch applies its deltas to the totals and records its batch ID there. Totals are written
    before contributions, so if the job stops between the two writes, the replayed batch completes
    the second without repeating the first.
    """
    contributions_table = contributions(warehouse)
    totals_table = sector_metric_totals(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = _compute_contributions(batch_df, sector_map, rules)
        with winning_rows(
            contributions_table, incoming_df, replace_if_greater(*PROCESSING_ORDER)
        ) as changes:
            if not changes.n_rows:
                return
            if totals_table.read().filter(col("batch_id") == batch_id).isEmpty():
                updated_df = _update_totals(
                    totals_table.read(), changes.rows, changes.replaced
                )
                totals_table.replace_partitions(
                    updated_df.withColumn("batch_id", lit(batch_id))
                )
            contributions_table.amend(changes.rows)

    return for_each_batch(
        documents.filter(has_valid_filing_key()),
        warehouse,
        "sector_metrics",
        process_batch,
    )


def stream_sector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the documents and return the final totals per period, sector and metric."""
    warehouse = Warehouse.scratch(spark)
    job = partial(
        total_sector_metrics,
        sector_map=read_input(spark, data_dir, "sector_map"),
        rules=read_input(spark, data_dir, "metric_rules"),
    )
    replay(job, warehouse, data_dir, "filing_docs")
    return current_totals(warehouse)
