"""Synthetic texts covering the edge cases that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "shard count row kept ids spans content size start label path digest topic".split()
)


def generate_text(seed, n_words, vocabulary=2000):
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(n_words))


EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (1, " \t\r\n\x0b\x0c "),
    (2, "Hello"),
    (3, "hELLO"),
    (4, "É é İ ſ K  x   y\u0085 \x1c z\x00 é ΟΔΟΣ. 🙂🙂 中文，句子。"),
    (5, "It's   they'll\n\n  'sss !!!'s <|endoftext|> 12345 3.14,x  \n"),
    (6, generate_text(1, 120)),
    (6, generate_text(1, 120)),
    (7, generate_text(1, 120)),
    (8, generate_text(1, 120).upper()),
    (9, generate_text(1, 115) + " and a new end"),
    (10, "a" * 3000),
    (11, generate_text(2, 20_000)),
    (12, "smaller"),
    (12, "the greater text"),
    (None, "without an id"),
    (2**62, "é" * 150 + " " + generate_text(2, 60)),
]


def get_texts_by_id(rows):
    """Map each non-null ID to its max text, treating null text as empty, as the package does."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


EDGE_CASE_TEXTS = get_texts_by_id(EDGE_CASE_ROWS)


def as_documents(spark, rows):
    rows = list(rows)
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
        }
    )
    null_columns = {
        name: lit(None).cast("string")
        for name in ["source", "lang", *CONFLICTING_COLUMN_NAMES]
    }
    return spark.createDataFrame(table).withColumns(null_columns)


def collect_rows_by_key(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
