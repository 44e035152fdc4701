"""File system utilities for any storage Spark supports: local, HDFS or an object store."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    return sorted(match.getPath().toString() for match in matches)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quarterline-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subfolder of the shared folder that is deleted on application exit."""
    path = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss, freezes any results that
    depend on Spark's sampling, and gives the planner accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table on context exit, for long-running streams."""
    folder = create_scratch_folder(rows.sparkSession, "staged")
    try:
        yield _write_and_read(rows, folder, partition_by)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
