"""Export filing documents as JSON and restore the document store from JSON files.

Each saved document is a JSON object with `file_info`, `ticker`, `tahun`, `triwulan`, `facts` (a map
from fact key to `value`, `context` and `name`) and `processed_date` (timestamp in `$date`).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from quarterline.functions.facts import (
    ASSETS,
    FACT_FIELDS,
    count_facts,
    deduplicate_facts,
)
from quarterline.functions.periods import (
    FILING_KEY,
    Period,
    format_iso_timestamp,
    has_valid_filing_key,
    parse_timestamp,
)
from quarterline.operators.documents import (
    PROCESSING_ORDER,
    get_latest_documents,
    read_filing_documents,
    with_amount_columns,
)
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.upsert import UpsertCounts
from quarterline.plans.store import import_documents
from quarterline.sources.files import materialize
from quarterline.sources.inputs import FILE_INFO, input_path
from quarterline.sources.landing import read_json_files
from quarterline.sources.tables import Table
from quarterline.sources.warehouse import FILING_COLUMNS, Warehouse

logger = logging.getLogger(__name__)

NOTE_FACT_KEY = "ExplanatoryNote_CurrentYtd"

_FACT_SCHEMA = "struct<value:string,context:string,name:string>"
_BODY_SCHEMA = (
    f"facts map<string,{_FACT_SCHEMA}>, processed_date struct<`$date`:string>"
)
SAVED_DOCUMENT_SCHEMA = f"file_info {FILE_INFO}, {FILING_COLUMNS}, {_BODY_SCHEMA}"
# Spark would coerce the number 2025 to a string; a variant preserves the original JSON type.
_LENIENT_DOCUMENT_SCHEMA = f"file_info {FILE_INFO}, ticker variant, tahun variant, triwulan variant, {_BODY_SCHEMA}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_SENTINEL = "quarterline_end_of_file"


def to_saved_documents(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert stored documents to `SAVED_DOCUMENT_SCHEMA`, appending any extra columns."""

    def to_map_entry(fact: Column) -> Column:
        fields = {"value": "fact_value", "context": "context_ref", "name": "fact_name"}
        body = struct(*(fact[field].alias(name) for name, field in fields.items()))
        return struct(fact["fact_key"], body)

    return documents.select(
        "file_info",
        *FILING_KEY,
        map_from_entries(
            transform(deduplicate_facts(col("facts")), to_map_entry)
        ).alias("facts"),
        struct(format_iso_timestamp(col("processed_at")).alias("$date")).alias(
            "processed_date"
        ),
        *extra_columns,
    )


def _fact_map_to_list(fact_map: Column) -> Column:
    """Convert a saved document's fact map to the array of structs used by the store."""

    def to_fact(entry: Column) -> Column:
        values = (
            entry["key"],
            *(
                entry["value"][json_field]
                for json_field in ("name", "context", "value")
            ),
        )
        return struct(
            *(value.alias(field) for value, field in zip(values, FACT_FIELDS))
        )

    return transform(map_entries(fact_map), to_fact)


def from_saved_documents(saved: DataFrame) -> DataFrame:
    """Invert `to_saved_documents`, preserving any extra columns."""
    processed_at = parse_timestamp(col("processed_date")["$date"])
    restored_columns = {
        "facts": _fact_map_to_list(col("facts")),
        "processed_at": processed_at,
    }
    return saved.withColumns(restored_columns).drop("processed_date")


def export_documents(
    documents: DataFrame, path: str, period: Period | None = None
) -> None:
    """Export documents as UTF-8 JSON Lines, overwriting the previous export or, if `period` is
    given, only that period's partition.

    Output is partitioned as `year=<tahun>/quarter=<triwulan>`. Separate partition columns are used
    because Spark omits them from the data files, and each document should be self-contained.
    """
    saved = to_saved_documents(
        documents.filter(period.matches()) if period else documents
    )
    partition_columns = {"year": col("tahun"), "quarter": col("triwulan")}
    writer = saved.withColumns(partition_columns).write.partitionBy(*partition_columns)
    writer.option("partitionOverwriteMode", "dynamic" if period else "static").json(
        _export_folder(path), mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )


def _export_folder(path: str) -> str:
    """Return a dedicated export subdirectory, so overwrites leave other files in `path` intact."""
    return f"{path.rstrip('/')}/filings"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, failing on any malformed record."""
    reader = spark.read.schema(SAVED_DOCUMENT_SCHEMA)
    return reader.json(_export_folder(path), mode="FAILFAST", recursiveFileLookup=True)


def restore_export(warehouse: Warehouse, path: str) -> UpsertCounts:
    """Upsert exported documents into the store, unless it has the same or a newer version."""
    documents = from_saved_documents(read_export(warehouse.spark, path))
    return import_documents(
        warehouse, documents.withColumn("doc_id", lit(None).cast("long"))
    )


def filing_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each filing's latest document, then read the files back and summarize each one."""
    path = Warehouse.scratch(spark).path("json")
    export_documents(get_latest_documents(read_filing_documents(spark, data_dir)), path)
    n_chars = aggregate(
        map_values("facts")["value"],
        lit(0).cast("long"),
        lambda total, value: total + coalesce(length(value), lit(0)),
    )
    return read_export(spark, path).select(
        *FILING_KEY,
        "file_info.file_size",
        size("facts").cast("long").alias("n_facts"),
        n_chars.alias("value_chars"),
        try_element_at("facts", lit(NOTE_FACT_KEY))["value"].alias("note"),
        parse_timestamp(col("processed_date")["$date"]).alias("processed_at"),
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array that
    ends with a sentinel. The sentinel is the second element only if the text is exactly one value.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_EOF_SENTINEL}":true}}]'))
    items = from_json(
        wrapped, f"array<struct<{_EOF_SENTINEL}:boolean>>", _STRICT_JSON_OPTIONS
    )
    expected_flags = array(lit(None).cast("boolean"), lit(True))
    return text.rlike(r"\A[ \t\r\n]*+\{") & items[_EOF_SENTINEL].eqNullSafe(
        expected_flags
    )


def parse_json_files(json_files: DataFrame) -> DataFrame:
    """Parse each file into a row with a document or a `problem`, using the file ID as `doc_id`.

    The problem is bad_json if the text is not exactly one JSON object, or no_filing if ticker,
    tahun and triwulan are not strings forming a valid filing key. In both cases the document
    columns are null.
    """
    text = col("json_text")
    json_struct = col("found")

    def string_or_null(value: Column) -> Column:
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    # A single non-object entry nulls the whole typed map; only then is the text reparsed leniently.
    variant_map = from_json(text, "facts map<string,variant>", _STRICT_JSON_OPTIONS)[
        "facts"
    ]
    fact_map = coalesce(
        json_struct["facts"],
        transform_values(variant_map, lambda _, v: v.try_cast(_FACT_SCHEMA)),
    )
    parsed = json_files.select(
        col("file_id").alias("doc_id"),
        "file_name",
        text,
        coalesce(_is_single_json_object(text), lit(False)).alias("is_object"),
        from_json(text, _LENIENT_DOCUMENT_SCHEMA, _STRICT_JSON_OPTIONS).alias("found"),
    ).withColumns({name: string_or_null(json_struct[name]) for name in FILING_KEY})
    problem = when(~col("is_object"), "bad_json").when(
        ~coalesce(has_valid_filing_key(), lit(False)), "no_filing"
    )
    document_columns = {
        **{name: col(name) for name in FILING_KEY},
        "file_info": json_struct["file_info"],
        "facts": _fact_map_to_list(fact_map),
        "processed_at": parse_timestamp(json_struct["processed_date"]["$date"]),
    }
    return parsed.withColumn("problem", problem).select(
        "doc_id",
        "file_name",
        "problem",
        *(
            when(col("problem").isNull(), value).alias(name)
            for name, value in document_columns.items()
        ),
    )


def broken_json_files(warehouse: Warehouse) -> Table:
    """Return the table of files rejected by the last restore, with the reason for each."""
    return warehouse.table(
        "broken_json_files", "doc_id bigint, file_name string, problem string"
    )


def restore_documents(warehouse: Warehouse, json_files: DataFrame) -> DataFrame:
    """Upsert each filing's latest saved document into the store and quarantine invalid files.

    Returns every file's document with a `status`: current, superseded, bad_json or no_filing.
    """
    parsed = materialize(parse_json_files(json_files))
    n_rejected = broken_json_files(warehouse).overwrite(
        parsed.filter(col("problem").isNotNull())
    )
    documents = parsed.filter(col("problem").isNull()).drop("file_name", "problem")
    import_documents(warehouse, documents)
    logger.info("set aside %d broken JSON files", n_rejected)

    current = get_latest_per_key(
        documents, FILING_KEY, PROCESSING_ORDER, ["doc_id"]
    ).select("doc_id", lit("current").alias("status"))
    status = coalesce("problem", "status", lit("superseded"))
    return parsed.join(current, "doc_id", "left").withColumn("status", status)


def filing_json_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a store from JSON files and return each file's status, filing key and metrics."""
    json_files = read_json_files(spark, input_path(data_dir, "filing_json"))
    restored = restore_documents(Warehouse.scratch(spark), json_files)
    n_facts = when(col("problem").isNull(), count_facts(col("facts")))
    return with_amount_columns(
        restored.withColumn("n_facts", n_facts), {"total_assets": ASSETS}
    ).select(
        col("doc_id").alias("file_id"),
        "status",
        *FILING_KEY,
        "processed_at",
        "n_facts",
        "total_assets",
    )
