"""Tests for the three table types, upserts, and temporary staging storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from quarterline.operators.upsert import replace_if_greater, replace_if_less, upsert
from quarterline.sources import files
from quarterline.sources.tables import SUCCESS_MARKER_OPTION
from tests.tables import list_parquet_files, collect_sorted_rows

SCHEMA = "key string, part string, value int"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def store(warehouse, frame):
    table = warehouse.store("store", SCHEMA, ["part"])
    upsert(table, frame(("a", "01", 5), ("b", "01", 5), ("c", "02", None)), ["key"])
    return table


def inject_failure(df):
    return df.withColumn(
        "value", when(col("key") == "z", raise_error("stop")).otherwise(0)
    )


def test_overwrite_partitions_preserves_other_partitions(warehouse, frame):
    table = warehouse.table("table", SCHEMA, ["part"])
    assert collect_sorted_rows(table) == []
    table.overwrite(frame(("a", "01", 1), ("b", "02", 1)))
    table.create()
    assert table.overwrite_partitions(frame(("c", "02", 2))) == 1
    assert collect_sorted_rows(table) == [("a", "01", 1), ("c", "02", 2)]


def test_append_is_idempotent_for_same_write_id(warehouse, frame):
    log = warehouse.log("log", SCHEMA, ["part"])
    for write_id in (0, 1, 1):
        log.append(frame(("a", "01", write_id)), write_id)
    assert collect_sorted_rows(log) == [("a", "01", 0), ("a", "01", 1)]


def test_failed_writes_are_not_visible_to_readers(warehouse, store, frame):
    rows_before = collect_sorted_rows(store)
    log = warehouse.log("log", SCHEMA, ["part"])
    for write in (store.replace_partitions, log.append):
        with pytest.raises(Exception, match="stop"):
            write(inject_failure(frame(("a", "01", 1), ("z", "01", 1)).repartition(2)))
    assert (collect_sorted_rows(store), collect_sorted_rows(log)) == (rows_before, [])
    assert upsert(store, frame(("z", "01", 1)), ["key"]) == (1, 0)


def test_version_is_visible_only_after_commit(store, frame):
    rows_before = collect_sorted_rows(store)
    snapshot_df = store.read()
    no_marker_writer = (
        frame(("a", "01", 9))
        .write.option(SUCCESS_MARKER_OPTION, False)
        .partitionBy("part")
    )
    no_marker_writer.parquet(f"{store.path}/version=2")
    assert collect_sorted_rows(store) == rows_before

    store.replace_partitions(frame(("a", "01", 7)))
    assert collect_sorted_rows(store) == [("a", "01", 7), ("c", "02", None)]
    assert sorted(snapshot_df.collect()) == rows_before
    assert [folder.split("/store/")[1] for folder in store.superseded_folders()] == [
        "version=1/part=01"
    ]


@pytest.mark.parametrize(
    ("rule", "counts", "values"),
    [
        (replace_if_greater("value"), (1, 1), [6, 5, None, 1]),
        (replace_if_less("value"), (1, 1), [5, 4, None, 1]),
    ],
)
def test_upsert_applies_rule_and_writes_only_changed_partitions(
    store, frame, rule, counts, values
):
    batch_df = frame(("a", "01", 6), ("b", "01", 4), ("c", "02", None), ("d", "03", 1))
    assert upsert(store, batch_df, ["key"], rule) == counts
    assert [row.value for row in collect_sorted_rows(store)] == values
    assert not list(Path(store.path).glob("version=2/part=02"))

    files_before = list_parquet_files(store.path)
    assert upsert(store, batch_df, ["key"], rule) == (0, 0)
    assert upsert(store, frame(), ["key"], rule) == (0, 0)
    assert list_parquet_files(store.path) == files_before


def test_lookup_returns_latest_values_for_requested_keys_only(spark, warehouse):
    schema = "key int, value string, part string"
    table = warehouse.keyed("looked_up", schema, ["part"], ["key"])
    table.replace_partitions(
        spark.createDataFrame([(n, "first", "a") for n in range(5)], schema)
    )
    table.amend(spark.createDataFrame([(0, "folded", "a")], schema))
    table.compact()
    table.amend(spark.createDataFrame([(1, "second", "a"), (4, "second", "a")], schema))
    table.amend(spark.createDataFrame([(1, None, "a"), (7, "new", "b")], schema))
    keys = [(0, "a"), (1, "a"), (2, "a"), (7, "b"), (9, "b")]
    result_df = table.look_up(
        spark.createDataFrame(keys, "key int, part string"), [["a"], ["b"]]
    )
    assert {row.key: row.value for row in result_df.collect()} == {
        0: "folded",
        1: None,
        2: "first",
        7: "new",
    }


def test_staged_files_are_written_to_checkpoint_dir_and_deleted_on_exit(spark, frame):
    checkpoint_dir = Path(urlparse(spark.conf.get("spark.checkpoint.dir")).path)
    with files.staged(frame(("a", "01", 1))) as staged_df:
        paths = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.collect() == [("a", "01", 1)]
    assert paths and all(
        checkpoint_dir in path.parents and not path.exists() for path in paths
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(spark)
