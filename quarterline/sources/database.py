"""Document database backends whose collections are read and written by Spark executors."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from quarterline.sources import files
from quarterline.sources.tables import (
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTION,
    empty_dataframe,
)


class Database(Protocol):
    """Document database interface. The `collection` column identifies each row's collection."""

    spark: SparkSession

    def read(self, collections: Sequence[str], schema: str) -> DataFrame:
        """Read documents from the given collections, skipping any that do not exist."""

    def write(
        self, documents: DataFrame, collections: Sequence[str], mode: str
    ) -> None:
        """Write in `overwrite` or `append` mode. `collections` must match those in `documents`."""

    def replace(
        self, documents: DataFrame, collections: Sequence[str], key: Sequence[str]
    ) -> None:
        """Upsert each document by key, replacing the first match or inserting if there is none.

        Replacements keep the existing `_id` and inserts get a new one. Other documents are unchanged.
        """


def _with_collection(schema: str) -> StructType:
    return StructType.fromDDL(f"{schema}, collection string")


@dataclass(frozen=True)
class ConnectorDatabase:
    """A live database accessed through a Spark connector with `database` and `collection` options.

    The address and credentials come from the session config. For the MongoDB connector, set
    `spark.mongodb.read.connection.uri` and `spark.mongodb.write.connection.uri`.
    """

    spark: SparkSession
    name: str
    connector: str = "mongodb"

    def read(self, collections: Sequence[str], schema: str) -> DataFrame:
        def read_collection(collection: str) -> DataFrame:
            reader = self.spark.read.format(self.connector).schema(schema)
            documents = reader.load(database=self.name, collection=collection)
            return documents.withColumn("collection", lit(collection))

        empty_df = empty_dataframe(self.spark, _with_collection(schema))
        return reduce(
            DataFrame.unionByName, map(read_collection, collections), empty_df
        )

    def write(
        self,
        documents: DataFrame,
        collections: Sequence[str],
        mode: str,
        **options: str,
    ) -> None:
        for collection in collections:
            collection_df = documents.filter(col("collection") == collection).drop(
                "collection"
            )
            writer = collection_df.write.format(self.connector).mode(mode)
            writer.save(database=self.name, collection=collection, **options)

    def replace(
        self, documents: DataFrame, collections: Sequence[str], key: Sequence[str]
    ) -> None:
        # `_id` is read as a string regardless of its type, so let the database keep or generate it.
        options = {"operationType": "replace", "idFieldList": ",".join(key)}
        self.write(
            documents.drop("_id"),
            collections,
            "append",
            upsertDocument="true",
            **options,
        )


@dataclass(frozen=True)
class FolderDatabase:
    """Collections stored in `collection=<name>` folders as JSON Lines, for import and export.

    Upserts are written to `revisions/revision=<n>/collection=<name>`. A revision becomes visible
    once it is committed, and then supersedes earlier documents with the same ids.
    """

    spark: SparkSession
    root: str

    def collections(self) -> list[str]:
        """Return the names of all collections."""
        return sorted(
            {
                _parse_partition_value(folder)
                for folder in [*self._written(), *self._revised()]
            }
        )

    def read(self, collections: Sequence[str], schema: str) -> DataFrame:
        requested = set(collections)
        output_schema = _with_collection(schema)
        stored_schema = (
            schema if "_id" in output_schema.names else f"_id string, {schema}"
        )

        def read_folders(folders: list[str], root: str, schema_ddl: str) -> DataFrame:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in requested
            ]
            if not folders:
                return empty_dataframe(self.spark, _with_collection(schema_ddl))
            reader = self.spark.read.schema(_with_collection(schema_ddl)).option(
                "basePath", root
            )
            return reader.json(folders, mode="FAILFAST")

        def read_revisions(folders: set[str]) -> DataFrame:
            revised = read_folders(
                sorted(folders), self._revisions, f"{stored_schema}, revision bigint"
            )
            return revised.filter(col("_id").isNotNull())

        # A collection's latest revision cannot be superseded, so only earlier data is anti-joined.
        revisions = set(self._revised())
        document_key = ["collection", "_id"]
        latest_folders = set(
            {
                _parse_partition_value(f): f
                for f in sorted(revisions, key=_parse_revision)
            }.values()
        )
        base = read_folders(self._written(), self.root, stored_schema).withColumn(
            "revision", lit(0)
        )
        earlier = base.unionByName(read_revisions(revisions - latest_folders))
        max_revisions = (
            read_revisions(revisions)
            .groupBy(*document_key)
            .agg(F.max("revision").alias("last"))
        )
        key_conditions = [earlier[name] == max_revisions[name] for name in document_key]
        current = earlier.join(
            max_revisions,
            [*key_conditions, earlier["revision"] < max_revisions["last"]],
            "left_anti",
        )
        return current.select(*output_schema.names).union(
            read_revisions(latest_folders).select(*output_schema.names)
        )

    def write(
        self, documents: DataFrame, collections: Sequence[str], mode: str
    ) -> None:
        if collections:
            writer = documents.write.option("partitionOverwriteMode", "dynamic")
            writer = writer.option(SUCCESS_MARKER_OPTION, False).partitionBy(
                "collection"
            )
            writer.json(self.root, mode=mode, ignoreNullFields=False)

    def replace(
        self, documents: DataFrame, collections: Sequence[str], key: Sequence[str]
    ) -> None:
        if collections:
            revision_folders = files.glob(self.spark, f"{self._revisions}/revision=*")
            next_revision = (
                max(
                    (
                        int(_parse_partition_value(folder))
                        for folder in revision_folders
                    ),
                    default=0,
                )
                + 1
            )
            writer = documents.write.option(SUCCESS_MARKER_OPTION, True).partitionBy(
                "collection"
            )
            writer.json(
                f"{self._revisions}/revision={next_revision}", ignoreNullFields=False
            )

    @property
    def _revisions(self) -> str:
        return f"{self.root}/revisions"

    def _written(self) -> list[str]:
        return files.glob(self.spark, f"{self.root}/collection=*")

    def _revised(self) -> list[str]:
        markers = set(
            files.glob(self.spark, f"{self._revisions}/revision=*/{SUCCESS_MARKER}")
        )
        folders = files.glob(self.spark, f"{self._revisions}/revision=*/collection=*")
        return [
            folder
            for folder in folders
            if f"{folder.rpartition('/')[0]}/{SUCCESS_MARKER}" in markers
        ]


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _parse_revision(folder: str) -> int:
    return int(_parse_partition_value(folder.rpartition("/")[0]))
