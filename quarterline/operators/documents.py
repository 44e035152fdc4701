"""Read stored filing documents and extract each filing's latest facts and amounts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, col, inline

from quarterline.functions.facts import (
    KeyPredicate,
    deduplicate_facts,
    distinct_keys,
    get_fact_value,
)
from quarterline.functions.numbers import to_number
from quarterline.functions.periods import FILING_KEY, has_valid_filing_key
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.sizing import estimate_task_count
from quarterline.sources.inputs import read_input

PROCESSING_ORDER = ("processed_at", "doc_id")


def read_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that have a valid filing key, including duplicates."""
    return read_input(spark, data_dir, "filing_docs").filter(has_valid_filing_key())


def get_latest_documents(
    documents: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each filing's latest document with the given columns (all by default)."""
    return get_latest_per_key(documents, FILING_KEY, PROCESSING_ORDER, columns)


def get_latest_fact_values(
    documents: DataFrame,
    passthrough_cols: Sequence[str] = (),
    keep: KeyPredicate | None = None,
) -> DataFrame:
    """Return `facts` and `passthrough_cols` from each filing's latest document.

    Before the shuffle, facts are pruned to key and value and filtered by the key predicate `keep`.
    """
    pairs = arrays_zip(
        col("facts.fact_key").alias("fact_key"),
        col("facts.fact_value").alias("fact_value"),
    )
    if keep:
        pairs = F.filter(pairs, lambda pair: keep(pair["fact_key"]))
    return get_latest_documents(
        documents.withColumn("facts", pairs), ["facts", *passthrough_cols]
    )


def get_latest_fact_keys(documents: DataFrame) -> DataFrame:
    """Return the distinct fact `keys` of each filing's latest document, without reading values."""
    return get_latest_documents(
        documents.withColumn("keys", distinct_keys(col("facts"))), ["keys"]
    )


def explode_facts(documents: DataFrame) -> DataFrame:
    """Explode `facts` into one row per document and fact key, with a column per struct field."""
    other_cols = [name for name in documents.columns if name != "facts"]
    return documents.select(*other_cols, inline(deduplicate_facts(col("facts"))))


def get_latest_facts(
    documents: DataFrame, keep: KeyPredicate | None = None
) -> DataFrame:
    """Return one row per key in each filing's latest document: `fact_key`, `fact_value`, `number`.

    Spark would size tasks from the compressed documents, which are far smaller than the exploded
    rows. Filings are therefore repartitioned based on the total fact count before exploding.
    """
    n_tasks = estimate_task_count(documents, array_size("facts.fact_key"))
    facts = explode_facts(
        get_latest_fact_values(documents, keep=keep).repartition(n_tasks, *FILING_KEY)
    )
    return facts.withColumn("number", to_number(col("fact_value")))


def with_amount_columns(documents: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Replace `facts` with numeric amount columns; `keys` maps column names to fact keys."""
    raw_values = {name: get_fact_value(col("facts"), key) for name, key in keys.items()}
    amounts = {name: to_number(col(name)) for name in keys}
    return documents.withColumns(raw_values).drop("facts").withColumns(amounts)


def get_latest_amounts(documents: DataFrame, keys: Mapping[str, str]) -> DataFrame:
    """Return the amounts from each filing's latest document, extracted before the shuffle."""
    return get_latest_documents(with_amount_columns(documents, keys), list(keys))
