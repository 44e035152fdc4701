"""Test helpers to write small input tables, read them without Spark, and compare results."""

import io
import math
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from quarterline.functions.facts import FACT_FIELDS
from quarterline.sources.inputs import SCHEMAS, input_path

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_LONG = pa.int64()
_INT = pa.int32()
_FILE_INFO = pa.struct(
    {"instance_filename": _TEXT, "taxonomy_filename": _TEXT, "file_size": _LONG}
)
_FACT_LIST = pa.list_(pa.struct(dict.fromkeys(FACT_FIELDS, _TEXT)))
_ARROW_TYPES = {
    "string": _TEXT,
    "int": _INT,
    "bigint": _LONG,
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": _TIME,
    "binary": pa.binary(),
    "struct": _FILE_INFO,
    "array": _FACT_LIST,
}

# Spark configs that make small test data use the same execution plans as large data.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def build_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the named input table."""
    columns = dict(column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype.split("<")[0]] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, table)).to_pylist()


def run_sql(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'")
        cursor = conn.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def collect(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_rows(table, *columns: str) -> list[Row]:
    """Return a warehouse table's rows, sorted, with the given columns (all by default)."""
    return sorted(table.read().select(*columns or "*").collect())


def list_parquet_files(directory: str) -> list[Path]:
    return sorted(file for file in Path(directory).rglob("*.parquet") if file.is_file())


def build_zip(*members: tuple[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def build_instance_zip(**values: object) -> bytes:
    """Build a ZIP archive whose XBRL instance has one fact per `Name_Context=value`."""
    entries = ((*key.rsplit("_", 1), value) for key, value in values.items())
    facts = "".join(
        f'<{name} contextRef="{ref}">{value}</{name}>' for name, ref, value in entries
    )
    return build_zip(("instance.xbrl", f"<xbrl>{facts}</xbrl>"))


def build_fact_list(**values: object) -> list[tuple]:
    """Build a document's fact list with one fact per `Name_Context=value`."""
    return [(key, *key.rsplit("_", 1), str(value)) for key, value in values.items()]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and with a tolerance for floats."""
    actual = collect(actual) if isinstance(actual, DataFrame) else actual
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    float_cols = {
        name
        for row in actual + expected
        for name, v in row.items()
        if isinstance(v, float)
    }

    def sort_key(row: dict) -> list:
        exact_values = (value for name, value in row.items() if name not in float_cols)
        return [
            (v is not None, repr(v) if isinstance(v, list) else v) for v in exact_values
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)
