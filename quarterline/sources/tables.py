"""Parquet tables with a declared schema and three safe write strategies.

* `Table` holds derived data and is overwritten in full or by partition.
* `AppendTable` is an append-only log. Each append writes to its own directories.
* `VersionedTable` supports read-modify-write updates. Each write creates a new version that becomes
  visible atomically on commit. `KeyedTable` adds row-level upserts.

Each table assumes a single writer. Writes return the row count, collected with an `Observation`.
"""

import re
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by
from pyspark.sql.types import StructType

from quarterline.sources import files

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class _ParquetFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.partition_by = tuple(partition_by)

    def in_partitions(self, partitions: Iterable[Sequence[str]]) -> Column:
        """Build a partition-pruning predicate for the given partition values."""

        def build_predicate(values: Sequence[str]) -> Column:
            conditions = (
                col(name) == value for name, value in zip(self.partition_by, values)
            )
            return reduce(Column.__and__, conditions, lit(True))

        return _balanced_or([build_predicate(values) for values in partitions])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, failing if any are missing."""
        return df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    @staticmethod
    def _write(
        df: DataFrame,
        path: str,
        partition_cols: Sequence[str],
        mode: str = "overwrite",
        replacing: str = "static",
        sort_by: Sequence[str] = (),
    ) -> int:
        observation = Observation()
        sort_cols = [*partition_cols, *sort_by]
        if sort_by:
            df = df.repartitionByRange(*sort_cols)
        elif rebalance_cols := [name for name in partition_cols if name != "write_id"]:
            # Rebalance to avoid every task writing a small file to every output partition.
            df = df.hint("rebalance", *rebalance_cols)
        df = df.observe(observation, count("*").alias("rows"))
        df = df.sortWithinPartitions(*sort_cols) if sort_by else df
        writer = df.write.mode(mode).option("partitionOverwriteMode", replacing)
        writer.option(SUCCESS_MARKER_OPTION, True).partitionBy(*partition_cols).parquet(
            path
        )
        return observation.get["rows"]


class Table(_ParquetFolder):
    """Plain Parquet table for derived data that can be recomputed."""

    def exists(self) -> bool:
        """Return True if the table has been created or written to."""
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return True if the last `overwrite` completed successfully."""
        return files.exists(self.spark, f"{self.path}/{SUCCESS_MARKER}")

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self._read([self.path] if self.exists() else [])

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        writer = empty_dataframe(self.spark, self.schema).write.mode("ignore")
        writer.partitionBy(*self.partition_by).parquet(self.path)

    def overwrite(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Overwrite the entire table."""
        return self._write(
            self._conform(df), self.path, self.partition_by, sort_by=sort_by
        )

    def overwrite_partitions(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        With `sort_by`, each partition's files hold consecutive sorted ranges in file name order.
        """
        return self._write(
            self._conform(df),
            self.path,
            self.partition_by,
            replacing="dynamic",
            sort_by=sort_by,
        )


class AppendTable(_ParquetFolder):
    """Append-only Parquet table laid out as `<partition>/write_id=<id>`.

    Spark's built-in append mode shares a staging directory between jobs, so one job can commit
    files left by a crashed job. Staging each write separately prevents this.
    """

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist."""
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def read_partitions(self, partitions: Iterable[Sequence[object]]) -> DataFrame:
        """Read existing partitions by their date or numeric values, without listing any others."""
        subdirs = (
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in partitions
        )
        return self._read([f"{self.path}/{subdir}" for subdir in subdirs])

    def append(self, df: DataFrame, write_id: int | str | None = None) -> int:
        """Append rows. Idempotent per `write_id`, so a replayed micro-batch adds no duplicates."""
        resolved_id = uuid.uuid4().hex if write_id is None else write_id
        df = self._conform(df).withColumn("write_id", lit(f"w{resolved_id}"))
        return self._write(
            df, self.path, (*self.partition_by, "write_id"), replacing="dynamic"
        )


class VersionedTable(_ParquetFolder):
    """Versioned Parquet table laid out as `version=<n>/<partition>`.

    A version contains only the partitions it replaces, and readers use the latest committed version
    of each partition. A version is committed once Spark writes its success marker, so failed writes
    are never visible. Files are immutable, so previously read DataFrames remain valid.
    """

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(map(self._number, self._glob(SUCCESS_MARKER)))

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been written."""
        return self._read(sorted(self._live_folders()))

    def is_empty(self) -> bool:
        """Return True if no committed version contains a partition."""
        return not self._live_folders()

    def replace_partitions(self, df: DataFrame, sort_by: Sequence[str] = ()) -> int:
        """Replace the partitions present in `df`, or the entire table if it is unpartitioned."""
        return self._write_version(df, self.path, sort_by)

    def superseded_folders(self) -> list[str]:
        """List directories that new readers no longer use and a retention job may delete."""
        return sorted(set(self._complete_folders()) - self._live_folders())

    def _last_number(self) -> int:
        return max(map(self._number, self._glob()), default=0)

    def _write_version(
        self, df: DataFrame, path: str, sort_by: Sequence[str] = ()
    ) -> int:
        df = self._conform(df)
        version_path = f"{path}/version={self._last_number() + 1}"
        return self._write(
            df, version_path, self.partition_by, "errorifexists", sort_by=sort_by
        )

    def _glob(self, *segments: str) -> list[str]:
        return files.glob(self.spark, "/".join([self.path, "version=*", *segments]))

    @staticmethod
    def _number(path: str) -> int:
        return int(re.findall(r"/version=(\d+)", path)[-1])

    @staticmethod
    def _partition(path: str) -> str:
        return re.split(r"/version=\d+", path)[-1]

    def _complete_folders(self) -> list[str]:
        committed = set(self.versions())
        paths = (
            self._glob(*(f"{name}=*" for name in self.partition_by))
            if committed
            else []
        )
        return [path for path in paths if self._number(path) in committed]

    def _live_folders(self) -> set[str]:
        sorted_paths = sorted(self._complete_folders(), key=self._number)
        return set({self._partition(path): path for path in sorted_paths}.values())


class KeyedTable(VersionedTable):
    """Versioned table with one row per key and merge-on-read upserts for streaming writers.

    Upserts are stored as delta versions in a sibling `<table>_amendments` directory. They override
    earlier rows with the same key until their partition is rewritten. `compact` rewrites every
    partition with pending deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        keys: Sequence[str],
    ):
        super().__init__(spark, path, schema, partition_by)
        self.keys = list(dict.fromkeys([*keys, *partition_by]))
        delta_schema = f"{schema}, version bigint"
        self._amendments = VersionedTable(
            spark, f"{path}_amendments", delta_schema, partition_by
        )

    def read(self) -> DataFrame:
        base_df = super().read()
        delta_paths = self._open_amendments()
        if not delta_paths:
            return base_df
        deltas = self._amendments._read(delta_paths)
        max_versions = deltas.groupBy(*self.keys).agg(F.max("version").alias("version"))
        latest_df = deltas.join(max_versions, max_versions.columns, "left_semi").select(
            *self.columns
        )
        return latest_df.unionByName(
            base_df.join(deltas.select(*self.keys), self.keys, "left_anti")
        )

    def look_up(
        self, keys: DataFrame, partitions: Iterable[Sequence[str]]
    ) -> DataFrame:
        """Return the current rows for `keys` within the given partitions.

        Deltas are merged only for these keys. If the key set is small, Spark broadcasts it and no
        other rows are shuffled.
        """
        deltas = self._amendments._read(self._open_amendments())
        union_df = super().read().withColumn("version", lit(0)).unionByName(deltas)
        matched_df = union_df.filter(self.in_partitions(partitions)).join(
            keys, self.keys, "left_semi"
        )
        value_cols = (name for name in deltas.columns if name not in self.keys)
        latest_values = (max_by(name, "version").alias(name) for name in value_cols)
        return matched_df.groupBy(*self.keys).agg(*latest_values).select(*self.columns)

    def is_empty(self) -> bool:
        return super().is_empty() and not self._open_amendments()

    def amend(self, df: DataFrame) -> int:
        """Upsert `df` as a delta without rewriting existing data. Expects one row per key."""
        return self._write_version(df, self._amendments.path)

    def compact(self) -> int:
        """Merge pending deltas into their base partitions so reads no longer need a join."""
        deltas = self._amendments._read(self._open_amendments())
        partitions = deltas.select(*self.partition_by).distinct().collect()
        if not partitions:
            return 0
        return self.replace_partitions(
            self.read().filter(self.in_partitions(partitions))
        )

    def superseded_folders(self) -> list[str]:
        compacted_paths = set(self._amendments._complete_folders()) - set(
            self._open_amendments()
        )
        return [*super().superseded_folders(), *sorted(compacted_paths)]

    def _last_number(self) -> int:
        return max(super()._last_number(), self._amendments._last_number())

    def _open_amendments(self) -> list[str]:
        delta_paths = self._amendments._complete_folders()
        base_paths = self._live_folders() if delta_paths else ()
        base_versions = {
            self._partition(path): self._number(path) for path in base_paths
        }
        return [
            p
            for p in delta_paths
            if self._number(p) > base_versions.get(self._partition(p), 0)
        ]


def _balanced_or(conditions: list[Column]) -> Column:
    """OR the conditions as a balanced tree to avoid deep nesting with hundreds of terms."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
