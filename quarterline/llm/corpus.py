"""Helpers for reading corpus tables and deduplicating documents by id."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from quarterline.sources.inputs import input_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table from `data_dir`."""
    return spark.read.parquet(input_path(data_dir, table))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id, keeping the row with the maximum `content_column` value.

    The ids alone are checked for duplicates first, to avoid shuffling an already unique table.
    """
    valid_rows = df.filter(col(id_column).isNotNull())
    if valid_rows.groupBy(id_column).count().filter("count > 1").isEmpty():
        return valid_rows
    packed_rows = valid_rows.select(id_column, content_column, struct("*").alias("row"))
    max_row = max_by("row", struct(content_column, to_json("row")))
    return packed_rows.groupBy(id_column).agg(max_row.alias("row")).select("row.*")


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document with non-null `doc_id` and `text`."""
    texts = documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return deduplicate_by_id(texts)


def filter_documents_by_id(documents: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids_to_keep`, deduplicated, with all columns."""
    deduplicated = deduplicate_by_id(documents).alias("rows")
    ids = ids_to_keep.select("doc_id").alias("kept")
    return deduplicated.join(ids, col("rows.doc_id") == col("kept.doc_id"), "left_semi")
