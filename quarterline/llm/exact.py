"""Exact deduplication as a stateful stream, using only DataFrame operations.

For every digest seen, the RocksDB state store holds the id of the first document with that digest
and a locator for its text (file path and row index). State never expires and contains no text.
When a later document matches a digest, both texts are fetched by locator and compared in full, so
even a hash collision cannot merge different texts.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    expr,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quarterline.llm.corpus import get_document_texts
from quarterline.llm.steps import keeps_only_result, session_settings, materialise
from quarterline.operators.joins import lookup_join
from quarterline.sources.files import exists, glob, create_scratch_folder, staged
from quarterline.sources.inputs import FILE_STREAM_OPTIONS, input_path

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Without this, executors keep every partition's state store open off-heap after the stream ends.
_UNLOAD_STATE_SETTINGS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
_BITMAP_WORDS_PER_BROADCAST = 1_000_000
_DOCUMENT_SCHEMA = "doc_id long, text string"
# `collision` holds the text if it differs from the first document with that digest, else null.
_DECISION_SCHEMA = "doc_id long, digest string, first_id long, collision string"


def sha256(text: Column) -> Column:
    """Return the hex-encoded SHA-256 hash, used as the default digest."""
    return sha2(text, 256)


def _normalise_text() -> Column:
    """Lowercase only the ASCII letters in `text`, treating null as empty."""
    text = coalesce("text", lit(""))
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # For ASCII text, lower() is equivalent to translate() and many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(translated).alias("text")


def _with_locators(parquet_df: DataFrame) -> DataFrame:
    """Select documents with their locators (Parquet file path and row index), dropping null ids."""
    locator_columns = col("_metadata.file_path").alias("file"), col(
        "_metadata.row_index"
    ).alias("row")
    return parquet_df.select("doc_id", "text", *locator_columns).filter(
        "doc_id IS NOT NULL"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _fetch_texts(locators: DataFrame) -> DataFrame:
    """Fetch each locator's normalised `text` without opening other files or shuffling other rows.

    Requested rows are encoded as a bitmap of 64-bit words, broadcast for one group of files at a
    time. The collected file list is no larger than the one the stream already tracks.
    """
    word_key = xxhash64("file").alias("file_hash"), shiftright("row", 6).alias("word")
    row_mask = expr("shiftleft(1L, int(row % 64))")
    reader = locators.sparkSession.read
    bitmap = locators.groupBy("file", *word_key).agg(bit_or(row_mask).alias("rows"))
    file_groups, n_words = defaultdict(list), 0
    for file, count in bitmap.groupBy("file").count().collect():
        file_groups[n_words // _BITMAP_WORDS_PER_BROADCAST].append(file)
        n_words += count

    def read_file_group(files: list[str]) -> DataFrame:
        texts = reader.schema(_DOCUMENT_SCHEMA).parquet(
            *(_escape_glob(unquote(file)) for file in files)
        )
        broadcast_bitmap = broadcast(
            bitmap.filter(col("file").isin(files)).drop("file")
        )
        candidates = (
            _with_locators(texts)
            .select("*", *word_key)
            .join(broadcast_bitmap, ["file_hash", "word"])
        )
        return candidates.filter(col("rows").bitwiseAND(row_mask) != 0).select(
            "file", "row", _normalise_text()
        )

    empty_df = locators.withColumn("text", lit("")).limit(0)
    return reduce(DataFrame.union, map(read_file_group, file_groups.values()), empty_df)


def _verify_and_log_batch(batch: DataFrame, log_path: str) -> None:
    """Verify a micro-batch's digest matches by comparing texts, and append to the decision log."""
    with staged(batch) as staged_batch:
        state = staged_batch.filter("first IS NOT NULL").select("digest", "first")
        incoming = staged_batch.filter("first IS NULL").drop("first")
        with staged(
            lookup_join(incoming, state, ["digest"], ["file", "row"])
        ) as with_state:
            is_match = expr("file != first.file OR row != first.row")
            matches = with_state.filter(is_match)
            locators = matches.select("file", "row").union(
                matches.select("first.file", "first.row")
            )
            with staged(_fetch_texts(locators)) as texts:
                verified = _detect_hash_collisions(matches, texts).unionByName(
                    with_state.filter(~is_match), True
                )
                first_id = col("first.doc_id").alias("first_id")
                decisions = verified.select("doc_id", "digest", first_id, "collision")
                decisions.write.mode("append").parquet(log_path)


def _detect_hash_collisions(matches: DataFrame, texts: DataFrame) -> DataFrame:
    with_text = matches.join(texts, ["file", "row"]).select(
        "doc_id", "digest", "first", col("text").alias("own"), "first.file", "first.row"
    )
    collision = when(~col("own").eqNullSafe(col("text")), col("own"))
    text_pairs = lookup_join(
        with_text, texts, ["file", "row"], ["doc_id"], "left", rows_per_task=10_000
    )
    return text_pairs.select("doc_id", "digest", "first", collision.alias("collision"))


def start_deduplication(
    spark: SparkSession,
    source_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
    batch_bytes: int = 256 << 30,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start a stream that deduplicates documents from a Parquet file or directory.

    The checkpoint and decision log are stored in `output_dir`, and later calls resume from them.
    Source files must not be moved or modified. With a `trigger_interval` the stream keeps running;
    otherwise it stops after processing all available data. `batch_bytes` limits the micro-batch
    size when processing a backlog.
    """
    if not glob(spark, f"{_escape_glob(source_path)}/*"):
        # File streams require a directory or glob, so express a single file as a glob pattern.
        parent_dir, _, filename = source_path.rstrip("/").rpartition("/")
        source_path = f"{_escape_glob(parent_dir)}/{{{_escape_glob(filename)}}}"
    reader = spark.readStream.schema(_DOCUMENT_SCHEMA).options(**FILE_STREAM_OPTIONS)
    source_stream = reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        source_path
    )
    incoming = (
        _with_locators(source_stream)
        .withColumn("digest", digest(_normalise_text()))
        .drop("text")
    )
    first_seen = F.min(struct("seen_at", "doc_id", "file", "row")).alias("first")
    state = (
        incoming.withColumn("seen_at", current_timestamp())
        .groupBy("digest")
        .agg(first_seen)
    )
    writer = (
        incoming.unionByName(state, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/state")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(
            lambda batch, _: _verify_and_log_batch(batch, f"{output_dir}/decisions")
        )
    )
    with session_settings(
        spark,
        _ROCKSDB_STATE_SETTINGS | ({} if trigger_interval else _UNLOAD_STATE_SETTINGS),
    ):
        return writer.start()


def read_duplicate_groups(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every document the stream has processed, with its duplicate group.

    Texts are duplicates if identical after ASCII lowercasing, with null treated as empty.
    `keep_id` is the group's largest id so far. `first_id` is the id of the first document seen with
    that digest and never changes. Rows with a null id are dropped, and duplicate rows or replayed
    batches count once. If an id has several texts, the one with the maximum digest is used. Empty
    input returns an empty result.
    """
    log_path = f"{output_dir}/decisions"
    if exists(spark, log_path):
        decision_log = spark.read.schema(_DECISION_SCHEMA).parquet(log_path)
    else:
        decision_log = spark.createDataFrame([], _DECISION_SCHEMA)
    group_key = struct("digest", "collision").alias("group")
    deduplicated = decision_log.groupBy("doc_id").agg(
        F.max(struct(group_key, "first_id")).alias("decision")
    )
    decisions = materialise(deduplicated.select("doc_id", "decision.*"))
    groups = decisions.groupBy("group").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(decisions, groups, ["group"], ["doc_id"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "group.digest",
        "first_id",
    )


def deduplicate_files(spark: SparkSession, source_path: str) -> DataFrame:
    """Stream all files at `source_path` with fresh state and return `read_duplicate_groups` output."""
    scratch_dir = create_scratch_folder(spark, "exact")
    start_deduplication(spark, source_path, scratch_dir).awaitTermination()
    return read_duplicate_groups(spark, scratch_dir)


@keeps_only_result
def deduplicate(documents: DataFrame) -> DataFrame:
    """Return duplicate groups for a DataFrame, first writing its texts to files to get locators.

    Null ids, duplicate ids, extra columns and empty input are handled as elsewhere in this package.
    """
    source_path, _, _ = (
        materialise(get_document_texts(documents)).inputFiles()[0].rpartition("/")
    )
    return deduplicate_files(documents.sparkSession, unquote(source_path))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by normalised text, marking the largest id in each group as `kept`."""
    groups = deduplicate_files(spark, input_path(data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256").drop("first_id")


# DuckDB SQL equivalent of `exact_duplicates`.
EXACT_DUPLICATES_SQL = f"""
WITH normalised AS (
  SELECT doc_id,
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text
  FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""
