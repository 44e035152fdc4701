"""Helpers for running streaming jobs and replaying recorded tables through them."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from quarterline.functions.periods import timestamp_ntz_literal
from quarterline.sources.inputs import input_path, read_input, read_input_stream
from quarterline.sources.warehouse import Warehouse

StreamingJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

# Arrival timestamp column for each recorded input table.
ARRIVAL_TIME_COLUMNS = {
    "filing_archives": "modified_at",
    "filing_docs": "processed_at",
    "bar_downloads": "fetched_at",
    "trade_ticks": "received_at",
}
N_REPLAY_BATCHES = 3


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` per micro-batch and checkpoints under `name`."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.path(f"progress/{name}"))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_every(writer: DataStreamWriter, interval: str) -> None:
    """Run the job with a processing-time trigger, such as "5 minutes", until it is stopped."""
    writer.trigger(processingTime=interval).start().awaitTermination()


def _build_time_range_filters(df: DataFrame, time_col: Column) -> list[Column]:
    """Build filters that split all rows into consecutive time ranges with similar row counts."""
    fractions = [n / N_REPLAY_BATCHES for n in range(1, N_REPLAY_BATCHES)]
    quantiles = df.agg(percentile_approx(time_col, fractions, accuracy=100)).first()[0]
    if not quantiles:
        return [lit(True)]
    bounds = [timestamp_ntz_literal(quantile) for quantile in quantiles]
    inner_filters = [
        (time_col > start) & (time_col <= end) for start, end in pairwise(bounds)
    ]
    return [
        time_col.isNull() | (time_col <= bounds[0]),
        *inner_filters,
        time_col > bounds[-1],
    ]


def replay(job: StreamingJob, warehouse: Warehouse, data_dir: str, table: str) -> None:
    """Populate a streaming job's tables by replaying a recorded input table as a stream.

    All rows are copied unchanged to the warehouse's `inbox` directory in a few batches, ordered by
    arrival time. After each batch, the job resumes from its checkpoint, processes the new data and
    stops.
    """
    spark = warehouse.spark
    inbox_dir = warehouse.path("inbox")
    source_df = read_input(spark, data_dir, table)
    for i, time_filter in enumerate(
        _build_time_range_filters(source_df, col(ARRIVAL_TIME_COLUMNS[table]))
    ):
        source_df.filter(time_filter).write.parquet(
            f"{input_path(inbox_dir, table)}/{i}"
        )
        run_available_now(job(read_input_stream(spark, inbox_dir, table), warehouse))
