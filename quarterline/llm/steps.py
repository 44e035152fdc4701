"""Materialise the steps of a long job to shared storage and clean up their shuffle files."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from quarterline.sources.files import materialize, staged

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows may contain large blobs, and by default Parquet would buffer hundreds of them.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# monotonically_increasing_id() stores the row number within a partition in its low bits.
_ROW_BITS = 33

_job_exit_stack: ContextVar[ExitStack | None] = ContextVar("steps_of_job", default=None)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialise(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and clean up its upstream shuffle files.

    A multi-step job then needs only enough disk for its largest step, and completed steps survive
    executor loss.
    """
    stack = _job_exit_stack.get()
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return stack.enter_context(staged(df)) if stack else materialize(df)


def keep(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that must outlive the job's intermediate tables."""
    with session_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the intermediate tables materialised inside the block."""
    with ExitStack() as stack:
        stack.callback(_job_exit_stack.reset, _job_exit_stack.set(stack))
        yield


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialise its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        with ExitStack() as stack:
            token = _job_exit_stack.set(stack)
            try:
                result = job(*args, **kwargs)
            finally:
                _job_exit_stack.reset(token)
            return materialise(result)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so AQE does not coalesce small, compute-heavy tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def with_global_row_number(
    df: DataFrame, col_name: str, *order_by: Column | str
) -> DataFrame:
    """Add a 0-based global row number in the given order, collecting only per-partition counts."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialise(
        sorted_df.withColumn(col_name, monotonically_increasing_id())
    )
    partition_id = shiftright(col_name, _ROW_BITS).cast("int")
    counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return with_ids.withColumn(
        col_name, offset + col(col_name).bitwiseAND((1 << _ROW_BITS) - 1)
    )
