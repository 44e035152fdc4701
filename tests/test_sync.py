"""Test publishing to collections through the folder backend and a fake database connector."""

import datetime as dt
import pickle
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from quarterline.functions.periods import Period
from quarterline.operators.bars import MEASURE_NAMES
from quarterline.operators.documents import get_latest_documents, read_filing_documents
from quarterline.plans import daily_bars, sync
from quarterline.plans.extract import extract
from quarterline.plans.transform import METRIC_COLUMNS, sector_transform
from quarterline.sources import files
from quarterline.sources.database import ConnectorDatabase, FolderDatabase
from quarterline.sources.inputs import SCHEMAS
from quarterline.sources.warehouse import Sources
from tests.expected import compute_expected_rows
from tests.tables import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)


def make_pickle_connector(folder: Path) -> type[DataSource]:
    """Create a fake connector that stores each collection in a single pickle file."""
    connector_name = f"pickles_{uuid.uuid4().hex}"

    class DocumentsCommitMessage(WriterCommitMessage):
        def __init__(self, documents):
            self.documents = documents

    class PickleCollection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, fields, overwrite=False):
            self.file = folder / f"{options['database']}.{options['collection']}"
            self.fields = fields
            self.overwrite = overwrite
            self.key = options.get("idFieldList")

        def documents(self):
            return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

        def read(self, partition):
            return (
                tuple(map(document.get, self.fields)) for document in self.documents()
            )

        def write(self, iterator):
            return DocumentsCommitMessage(
                [row.asDict(recursive=True) for row in iterator]
            )

        def commit(self, messages):
            stored = [] if self.overwrite else self.documents()
            for document in (
                document for message in messages for document in message.documents
            ):
                match_indices = (
                    i for i, old in enumerate(stored) if self.matches(old, document)
                )
                index = next(match_indices, len(stored))
                doc_id = (
                    stored[index]["_id"] if index < len(stored) else uuid.uuid4().hex
                )
                stored[index : index + 1] = [{"_id": doc_id, **document}]
            self.file.write_bytes(pickle.dumps(stored))

        def matches(self, old, new):
            return self.key and all(
                old.get(name) == new[name] for name in self.key.split(",")
            )

    class PickleConnector(DataSource):
        @classmethod
        def name(cls):
            return connector_name

        def reader(self, schema):
            return PickleCollection(self.options, schema.names)

        def writer(self, schema, overwrite):
            return PickleCollection(self.options, schema.names, overwrite)

    return PickleConnector


@pytest.fixture(params=["folders", "connector"])
def database(spark, tmp_path, request):
    if request.param == "folders":
        return FolderDatabase(spark, str(tmp_path / "collections"))
    connector = make_pickle_connector(tmp_path)
    spark.dataSource.register(connector)
    return ConnectorDatabase(spark, "market", connector.name())


def test_published_metrics_match_sector_transform(spark, database, awkward_dir):
    period = Period("2025", "TW1")
    empty_period = Period("2025", "TW2")
    documents = get_latest_documents(
        read_filing_documents(spark, awkward_dir).filter(period.matches())
    )
    transformed = compute_expected_rows(sector_transform, awkward_dir)
    expected = [row for row in transformed if row["tahun"] == period.tahun]

    assert sync.replace_filings(database, documents) == {
        "filings2025TW1": (len(expected), 0)
    }
    for _ in range(2):
        counts = sync.publish_metrics(
            database, Sources.in_folder(awkward_dir), [period, empty_period]
        )
        assert counts == {"filings_2025TW1_transformed": len(expected)}
    published = database.read([period.target_name], METRIC_COLUMNS)
    assert_same_rows(published.drop("collection"), expected)


def test_publish_bars_skips_existing_bars_from_any_writer(
    spark, database, warehouse, sources
):
    daily_bars.catch_up(warehouse, sources)
    bars = daily_bars.appended_bars_table(warehouse).read()
    existing_bar = ("their id", "2025-04-30T00:00:00+07:00", "BANK", "04_2025")
    existing_df = spark.createDataFrame(
        [existing_bar], ["_id", "Date", "ticker", "collection"]
    )
    database.write(existing_df, ["04_2025"], "append")

    assert sync.publish_bars(database, bars) == {"04_2025": 0, "05_2025": 1}
    assert sync.publish_bars(database, bars) == {"04_2025": 0, "05_2025": 0}
    measures_ddl = ", ".join(f"`{name}` double" for name in MEASURE_NAMES)
    assert database.read(["05_2025"], f"Date string, {measures_ddl}").collect() == [
        ("2025-05-01T00:00:00", 11, 13, 10, 12, 5e9, 0.5, 0, "05_2025")
    ]


EXISTING_DOCUMENTS_SCHEMA = (
    "_id string, ticker string, tahun string, triwulan string, remark string"
)
EXISTING_DOCUMENTS = [
    ("9", "BANK", "2025", "TW1", "the first of its filing"),
    ("10", "BANK", "2025", "TW1", "a second of that filing"),
    ("11", "OTHER", "2025", "TW1", "a filing that only they have"),
    ("12", "SHOP", "2025", "Audit", "no filing"),
    ("13", "SHOP", "2025", "TW2", "in the wrong collection"),
]


@pytest.fixture
def shared(spark, database):
    existing_df = spark.createDataFrame(EXISTING_DOCUMENTS, EXISTING_DOCUMENTS_SCHEMA)
    collection_df = existing_df.selectExpr("*", "'filings2025TW1' AS collection")
    database.write(collection_df, ["filings2025TW1"], "append")
    return database


def assert_only_first_match_replaced(database, n_inserted):
    rows = (
        database.read(["filings2025TW1"], EXISTING_DOCUMENTS_SCHEMA)
        .drop("collection")
        .collect()
    )
    assert {("9", "BANK", "2025", "TW1", None), *EXISTING_DOCUMENTS[1:]} <= set(rows)
    assert len(rows) == len(EXISTING_DOCUMENTS) + n_inserted


def test_sync_preserves_unrelated_documents_fields_and_ids(shared, warehouse, sources):
    period = Period("2025", "TW1")
    extract(warehouse, sources, period)
    assert sync.sync_filings(warehouse, shared, period) == {"filings2025TW1": (1, 1)}
    assert sync.sync_filings(warehouse, shared, period) == {}
    assert_only_first_match_replaced(shared, 1)
    assert collect_sorted_rows(warehouse.documents(), "ticker") == [
        ("BANK",),
        ("OTHER",),
        ("SHOP",),
    ]


def test_publish_archives_upserts_by_key_and_is_idempotent(shared, warehouse, sources):
    def publish():
        return sync.publish_archives(
            warehouse, sources, shared, dt.datetime(2025, 7, 1)
        )

    assert publish() == {"filings2024TW4": (1, 0), "filings2025TW1": (2, 1)}
    assert publish() == {}
    assert_only_first_match_replaced(shared, 2)
    assert collect_sorted_rows(warehouse.rejects(), "status") == [
        ("bad_zip",),
        ("error_page",),
    ]


def test_archives_are_staged_as_documents_only_once(
    shared, warehouse, sources, monkeypatch
):
    def staging_spy(df, *args):
        staged_columns.extend(df.columns)
        return files.staged(df, *args)

    staged_columns = []
    monkeypatch.setattr(sync, "staged", staging_spy)
    sync.publish_archives(warehouse, sources, shared, dt.datetime(2025, 7, 1))
    assert staged_columns.count("facts") == 1


def test_documents_with_null_or_duplicate_keys_are_written_and_counted(spark, tmp_path):
    database = FolderDatabase(spark, str(tmp_path))
    filing_keys = [("AAA", "2025", "TW1")] * 2 + [
        (None, "2025", "TW1"),
        ("AAA", None, "TW1"),
    ]
    rows = [(1, *filing_key, None, None, None) for filing_key in filing_keys]
    documents = spark.createDataFrame(rows, SCHEMAS["filing_docs"])
    assert sync.replace_filings(database, documents.limit(0)) == {}
    counts = sync.replace_filings(database, documents)
    assert counts == {"filings2025TW1": (3, 0), "filingsnullTW1": (1, 0)}
    assert database.read(list(counts), "ticker string").count() == 4


def create_remarks_df(spark, *rows):
    return spark.createDataFrame(rows, "_id string, remark string, collection string")


@pytest.mark.parametrize("n_revisions", [1, 2])
def test_revisions_need_one_id_scan_and_one_full_scan(
    spark, tmp_path, capsys, n_revisions
):
    database = FolderDatabase(spark, str(tmp_path))
    database.write(create_remarks_df(spark, ("1", "old", "a")), ["a"], "append")
    for _ in range(n_revisions):
        database.replace(create_remarks_df(spark, ("1", "new", "a")), ["a"], ["_id"])
    documents = database.read(["a"], "remark string")
    assert documents.collect() == [("new", "a")]
    documents.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan json") == 2 + n_revisions


def test_read_returns_latest_revision_per_id(spark, tmp_path):
    database = FolderDatabase(spark, str(tmp_path))
    names = ["a", "b"]
    unchanged = [(None, "no id", "a"), ("3", "twice", "a"), ("3", "twice", "a")]
    database.write(
        create_remarks_df(spark, *unchanged, *[("1", "written", "a")] * 2),
        names,
        "append",
    )
    (tmp_path / "revisions/revision=8").mkdir(parents=True)
    revision_9 = [("2", "ninth", "a"), ("1", "ninth", "b")]
    revision_10 = [("1", "tenth", "a")] * 2
    for revision in [*revision_9, ("1", "ninth", "a")], revision_10:
        database.replace(
            create_remarks_df(spark, *revision, (None, "revised", "a")), names, ["_id"]
        )
    for conf_overrides in {}, NO_BROADCAST_CONF:
        with settings(spark, conf_overrides):
            rows = database.read(names, "_id string, remark string").collect()
        assert Counter(map(tuple, rows)) == Counter(
            [*unchanged, *revision_9, *revision_10]
        )
