"""From landed files to facts: validating, unpacking and flattening XBRL archives."""

import datetime as dt
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quarterline.functions.facts import (
    FACT_FIELDS,
    deduplicate_facts,
    build_fact_entry,
    fact_key,
)
from quarterline.functions.numbers import to_number
from quarterline.functions.paths import has_extension
from quarterline.functions.periods import FILING_KEY, timestamp_ntz_literal
from quarterline.functions.text import strip_or_empty
from quarterline.operators import instances
from quarterline.operators.joins import lookup_join
from quarterline.operators.newest import get_latest_per_key
from quarterline.operators.ordering import rank_distinct_values
from quarterline.sources.files import staged

cloudpickle.register_pickle_by_value(instances)

STATUS_OK = "ok"
FILE_KEY = ["archive_id", "file_path"]
FILES_PER_SLICE = 250_000
ARRIVAL_ORDER = ("modified_at", "archive_id")
TAXONOMY_NAME = "Taxonomy.xsd"
ELEMENT_LIST_TYPE = (
    "array<struct<fact_name:string,context_ref:string,element_text:string>>"
)

# What opening an archive can tell, by column.
_FIELD_TYPES = {
    "status": "string",
    "error": "string",
    "member_name": "string",
    "file_size": "bigint",
    "content_sha256": "string",
    "n_members": "bigint",
    "n_matches": "bigint",
    "elements": ELEMENT_LIST_TYPE,
    "contexts": (
        "array<struct<context_ref:string,entity_code:string,"
        "start_date:string,end_date:string,instant_date:string>>"
    ),
}
_PATH_ERROR_MESSAGES = {
    "bad_path": "the path names no ticker and period",
    "error_page": "a web page was saved in place of the archive",
    "not_archive": "the name does not end in .zip",
}
# An archive unpacks to many times its size, so results go back in smaller batches than files came.
_UNPACKED_BYTES_PER_BATCH = 16 * 2**20
_FILES_PER_TASK = 20_000


def parse_archive_contents(
    landed: DataFrame, fields: Sequence[str], root_only: bool = False
) -> DataFrame:
    """Replace `file_bytes` by the named fields of what each file holds, whatever it is called.

    One row stays one row, so files spread over tasks as they were read, and no file fails the
    job. Fields that are not asked for are not computed. The instance is the first member named
    instance.xbrl in any case: in any folder, or with `root_only` in none.
    """
    kept = [name for name in landed.columns if name != "file_bytes"]
    added = StructType.fromDDL(
        ", ".join(f"{name} {_FIELD_TYPES[name]}" for name in fields)
    )
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added}
    wanted = frozenset(fields)
    budget = _UNPACKED_BYTES_PER_BATCH
    read_archive = instances.read_archive

    def with_found(files: pa.RecordBatch, found: list[dict]) -> pa.RecordBatch:
        for name, arrow_type in arrow_types.items():
            values = pa.array([file.get(name) for file in found], arrow_type)
            files = files.append_column(name, values)
        return files.drop_columns("file_bytes")

    def open_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n_bytes = [], 0
            for n_read, content in enumerate(batch["file_bytes"], 1):
                found.append(read_archive(content.as_py(), wanted, root_only))
                n_bytes += found[-1].get("file_size", 0)
                if n_bytes >= budget or n_read == batch.num_rows:
                    yield with_found(batch[n_read - len(found) : n_read], found)
                    found, n_bytes = [], 0

    schema = StructType([*(landed.schema[name] for name in kept), *added])
    return landed.mapInArrow(open_batches, schema)


def path_error_status() -> Column:
    """Why a file is no filing's archive by its path alone; null if it may be one."""
    path = col("file_path")
    return (
        when(col("ticker").isNull(), "bad_path")
        .when(has_extension(path, "html", "htm"), "error_page")
        .when(~has_extension(path, "zip"), "not_archive")
    )


def unpack_archives(landed: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Every landed file with its `status`, an `error` unless that is ok, and the named fields.

    The status is the first that applies of bad_path, error_page, not_archive, bad_zip,
    member_missing and bad_xml, else ok. Files that fail by name are not opened.
    """
    by_name = col("_by_name")
    screened = landed.withColumn("_by_name", path_error_status()).withColumn(
        "file_bytes", when(by_name.isNull(), col("file_bytes"))
    )
    name_errors = create_map(
        *(lit(text) for pair in _PATH_ERROR_MESSAGES.items() for text in pair)
    )
    verdict = {
        "status": coalesce(by_name, "status"),
        "error": coalesce(try_element_at(name_errors, by_name), "error"),
    }
    opened = parse_archive_contents(screened, ["status", "error", *fields])
    return opened.withColumns(verdict).drop("_by_name")


def is_ok() -> Column:
    """True for an unpacked file that holds a readable instance."""
    return col("status") == STATUS_OK


def filter_files_by_ticker(
    landed: DataFrame, tickers: DataFrame, keep_strays: bool = False
) -> DataFrame:
    """The files of the given tickers; with `keep_strays` also those whose path names none."""
    listed = tickers.select("ticker", lit(True).alias("_listed"))
    if not keep_strays:
        return lookup_join(
            landed, listed, ["ticker"], ["archive_id"], "left_semi", _FILES_PER_TASK
        )
    marked = lookup_join(
        landed, listed, ["ticker"], ["archive_id"], "left", _FILES_PER_TASK
    )
    return marked.where(col("_listed") | col("ticker").isNull()).drop("_listed")


def in_slices(files: DataFrame, chosen: DataFrame) -> Iterator[DataFrame]:
    """All chosen files with their contents, a slice at a time, in order of arrival.

    `chosen` needs only the columns that name a file and its time. A slice has at most
    `FILES_PER_SLICE` of them, so their names are broadcast and the contents are never shuffled.
    Contents outside the slice's span of time are not even read.
    """
    arrival = col("modified_at")
    seen = Observation()
    span = F.min(arrival).alias("first"), F.max(arrival).alias("last")

    def contents(names: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
        recent = files.where(
            arrival.between(timestamp_ntz_literal(first), timestamp_ntz_literal(last))
        )
        return recent.join(broadcast(names.select(*FILE_KEY)), FILE_KEY, "left_semi")

    counted = chosen.select(*FILE_KEY, arrival).observe(
        seen, count("*").alias("n"), *span
    )
    with staged(counted) as names:
        n_files, *whole_span = (seen.get[name] for name in ("n", "first", "last"))
        if n_files > FILES_PER_SLICE:
            order = struct(*ARRIVAL_ORDER, "file_path")
            placed = rank_distinct_values(names.withColumn("order", order), [], "order")
            number = floor(col("rows_before") / FILES_PER_SLICE).alias("slice")
            with staged(placed.select(*names.columns, number), ["slice"]) as sliced:
                for number, *own_span in sorted(
                    sliced.groupBy("slice").agg(*span).collect()
                ):
                    yield contents(sliced.where(col("slice") == number), *own_span)
        elif n_files:
            yield contents(names, *whole_span)


def get_latest_archives(unpacked: DataFrame) -> DataFrame:
    """The name and time of each filing's newest ok archive. No content is read."""
    return get_latest_per_key(
        unpacked.where(is_ok()),
        FILING_KEY,
        ARRIVAL_ORDER,
        [*ARRIVAL_ORDER, "file_path"],
    )


def reconcile_expected_filings(expected: DataFrame, unpacked: DataFrame) -> DataFrame:
    """Per expected filing the `outcome`: loaded, its newest file's failure, or no_download."""
    deciding = get_latest_per_key(
        unpacked.withColumn("ok", is_ok()),
        FILING_KEY,
        ["ok", *ARRIVAL_ORDER],
        ["status", "archive_id"],
        n_files=count("*"),
        n_failed=count_if(~col("ok")),
    )
    outcome = when(is_ok(), "loaded").otherwise(coalesce("status", lit("no_download")))
    return (
        expected.join(deciding, list(FILING_KEY), "left")
        .select(
            *FILING_KEY, outcome.alias("outcome"), "archive_id", "n_files", "n_failed"
        )
        .fillna(0, ["n_files", "n_failed"])
    )


def stripped_facts(elements: Column) -> Column:
    """An instance's facts in document order, values stripped and empty if there is no text."""
    return transform(
        elements,
        lambda e: build_fact_entry(
            e["fact_name"], e["context_ref"], strip_or_empty(e["element_text"])
        ),
    )


def verbatim_facts(elements: Column) -> Column:
    """An instance's facts in document order, values as written; those without text are skipped."""
    return transform(
        F.filter(elements, lambda e: e["element_text"].isNotNull()),
        lambda e: build_fact_entry(e["fact_name"], e["context_ref"], e["element_text"]),
    )


def file_info(file_size: Column) -> Column:
    """A document's provenance: the standard file names and the instance's unpacked size."""
    return struct(
        lit(instances.INSTANCE_NAME).alias("instance_filename"),
        lit(TAXONOMY_NAME).alias("taxonomy_filename"),
        file_size.cast("long").alias("file_size"),
    )


def archives_to_documents(unpacked: DataFrame, processed_at: Column) -> DataFrame:
    """One document per filing, from its newest ok archive."""
    chosen = get_latest_per_key(
        unpacked.where(is_ok()),
        FILING_KEY,
        ARRIVAL_ORDER,
        [*ARRIVAL_ORDER, "file_size", "elements"],
    )
    return as_documents(chosen, processed_at)


def as_documents(
    chosen: DataFrame, processed_at: Column, verbatim: bool = False
) -> DataFrame:
    """Each unpacked archive as a document, with one entry per fact key."""
    to_facts = verbatim_facts if verbatim else stripped_facts
    return chosen.withColumn("facts", to_facts(col("elements"))).select(
        *FILING_KEY,
        lit(None).cast("long").alias("doc_id"),
        *ARRIVAL_ORDER,
        file_info(col("file_size")).alias("file_info"),
        deduplicate_facts(col("facts")).alias("facts"),
        processed_at.alias("processed_at"),
    )


def extract_archive_facts(unpacked: DataFrame) -> DataFrame:
    """One typed row per fact of every ok archive, numbered in document order in `pos`."""
    rows = unpacked.select("archive_id", *FILING_KEY, posexplode("elements"))
    return rows.select(
        "archive_id",
        (col("pos") + 1).alias("pos"),
        *FILING_KEY,
        "col.fact_name",
        "col.context_ref",
        fact_key(col("col.fact_name"), col("col.context_ref")).alias("fact_key"),
        strip_or_empty(col("col.element_text")).alias("fact_value"),
    ).withColumn("value_num", to_number(col("fact_value")))


def extract_deduplicated_facts(unpacked: DataFrame) -> DataFrame:
    """One typed row per ok archive and fact key, from the key's last fact."""
    facts = unpacked.withColumn("facts", stripped_facts(col("elements")))
    rows = facts.select(
        "archive_id", *FILING_KEY, inline(deduplicate_facts(col("facts")))
    )
    return rows.select(
        "archive_id",
        *FILING_KEY,
        *FACT_FIELDS,
        to_number(col("fact_value")).alias("value_num"),
    )
