"""Tests for the filing jobs on real files: outputs, failure recovery and idempotency."""

import datetime as dt
import json
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO
from itertools import islice
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, md5, pmod

from quarterline.functions.periods import PERIOD_KEY, Period
from quarterline.operators import archives
from quarterline.operators.documents import (
    get_latest_documents,
    explode_facts,
    read_filing_documents,
)
from quarterline.operators.elements import read_filing_elements
from quarterline.plans import (
    fact_tables,
    json_files,
    quarterly,
    refresh,
    standalone,
    store,
    validation,
)
from quarterline.plans.extract import extract
from quarterline.plans.load import load, published_table, with_row_numbers
from quarterline.plans.transform import handoff_table
from quarterline.sources.landing import read_landed_files, read_json_files, read_landing
from quarterline.sources.tickers import read_tickers
from quarterline.sources.warehouse import Sources, Warehouse
from tests.market import RUN_DATE, write_landing_file
from tests.tables import (
    NO_COALESCE_CONF,
    NO_BROADCAST_CONF,
    list_parquet_files,
    build_instance_zip,
    collect_sorted_rows,
    settings,
    write_tables,
)

QUARTER = Period("2025", "TW1")
EARLIER_RUN_DATE = dt.date(2025, 2, 1)


def read_published_cash(warehouse):
    return collect_sorted_rows(
        published_table(warehouse), "tahun", "emiten", "sector", "cash"
    )


def saved_documents(json_dir):
    lines = (
        line
        for file in Path(json_dir).rglob("*.json")
        for line in file.open(encoding="utf-8")
    )
    return sorted(map(json.loads, lines), key=lambda doc: (doc["tahun"], doc["ticker"]))


def test_ticker_list_header_is_configurable(spark, sources):
    def collect_tickers(has_header):
        return {
            row.ticker
            for row in read_tickers(spark, sources.ticker_lists, has_header).collect()
        }

    assert collect_tickers(has_header=True) == {"BANK", "SHOP", "LOST", "IDLE"}
    assert collect_tickers(has_header=False) == {
        "emiten",
        "BANK",
        "SHOP",
        "LOST",
        "IDLE",
    }


def test_blank_first_line_is_header_regardless_of_file_splits(spark, sources):
    tickers = [f"T{i}" for i in range(40)]
    Path(sources.ticker_lists).write_text("\n".join(["", *tickers]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 30}):
        rows = read_tickers(spark, sources.ticker_lists).collect()
    assert {row.ticker for row in rows} == set(tickers)


def test_extract_fails_on_missing_ticker_list(warehouse, sources):
    with pytest.raises(FileNotFoundError):
        extract(
            warehouse,
            replace(sources, ticker_lists=sources.ticker_lists + ".gone"),
            QUARTER,
        )


def test_csv_with_swapped_columns_is_rejected(spark, sources):
    Path(sources.sector_map).write_text("sector,emiten\nbanks,BANK\n")
    with pytest.raises(Exception, match="header does not conform"):
        sources.read(spark, "sector_map").collect()


def test_quarterly_etl_publishes_quarter_and_is_idempotent(warehouse, sources):
    expected = [("2025", "BANK", "banks", 15), ("2025", "SHOP", "non_special", 7)]
    for extract_counts in ((4, 2, 2, 0), (0, 0, 0, 0)):
        assert quarterly.run_quarterly_etl(warehouse, sources, RUN_DATE) == (
            QUARTER,
            extract_counts,
            2,
        )
        assert read_published_cash(warehouse) == expected
        assert collect_sorted_rows(warehouse.rejects(), "ticker", "status") == [
            ("LOST", "bad_zip"),
            ("LOST", "error_page"),
        ]
    assert warehouse.documents().versions() == [1]


def test_valid_refiling_replaces_document_and_corrupt_refiling_preserves_it(
    warehouse, sources
):
    quarterly.run_quarterly_etl(warehouse, sources, EARLIER_RUN_DATE)
    extract(warehouse, sources, QUARTER)
    write_landing_file(
        sources, "2025/TW1/BANK/instance.zip", build_instance_zip(Cash_Now=20), minute=5
    )
    write_landing_file(sources, "2025/TW1/SHOP/instance.zip", b"PK", minute=5)

    assert quarterly.run_quarterly_etl(warehouse, sources, RUN_DATE).extracted == (
        2,
        1,
        0,
        1,
    )
    assert [row.cash for row in read_published_cash(warehouse)] == [1, 20, 7]


def test_extract_skips_empty_file_until_it_has_content(warehouse, sources):
    write_landing_file(sources, "2025/TW1/IDLE/instance.zip", b"")
    assert extract(warehouse, sources, QUARTER) == (4, 2, 2, 0)
    write_landing_file(
        sources, "2025/TW1/IDLE/instance.zip", build_instance_zip(Cash_Now=4)
    )
    assert extract(warehouse, sources, QUARTER) == (1, 0, 1, 0)


def test_empty_quarter_skips_transform_and_load(warehouse, sources, caplog):
    assert (
        quarterly.run_quarterly_etl(warehouse, sources, dt.date(2025, 8, 1)).published
        == 0
    )
    assert (
        not handoff_table(warehouse).exists()
        and not published_table(warehouse).exists()
    )
    assert "no documents to transform" in caplog.text


@pytest.mark.parametrize("step", ["set_aside", "upsert"])
def test_interrupted_extract_resumes_without_unpacking_again(
    warehouse, sources, monkeypatch, step
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"quarterline.plans.extract.{step}", interrupt)
        extract(warehouse, sources, QUARTER)
    assert collect_sorted_rows(warehouse.documents()) == []

    assert extract(warehouse, sources, QUARTER).unpacked == 0
    assert collect_sorted_rows(warehouse.documents(), "ticker") == [
        ("BANK",),
        ("SHOP",),
    ]
    assert len(collect_sorted_rows(warehouse.rejects())) == 2


def test_interrupted_unpacking_preserves_completed_batches(
    warehouse, sources, monkeypatch
):
    def interrupt_after_first_batch(*args):
        yield from islice(archives.in_slices(*args), 1)
        raise InterruptedError

    monkeypatch.setattr(archives, "FILES_PER_SLICE", 3)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "quarterline.plans.extract.in_slices", interrupt_after_first_batch
        )
        extract(warehouse, sources, QUARTER)
    assert extract(warehouse, sources, QUARTER) == (1, 2, 2, 0)

    monkeypatch.delattr("quarterline.plans.extract.as_documents")
    assert extract(warehouse, sources, QUARTER) == (0, 0, 0, 0)


def test_batches_cover_all_files_without_shuffling_content(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(archives, "FILES_PER_SLICE", 70)
    landed_df = read_landed_files(spark, awkward_dir)
    batch_sizes = []
    with settings(spark, NO_BROADCAST_CONF):
        for batch_df in archives.in_slices(landed_df, landed_df):
            with redirect_stdout(StringIO()) as plan:
                batch_df.explain()
            assert "Exchange hashpartitioning" not in plan.getvalue()
            batch_sizes.append(batch_df.count())
    assert batch_sizes == [70, 70, 60]


def test_exponent_overflow_is_counted_without_failing_jobs(warehouse, sources, caplog):
    overflow_zip = build_instance_zip(
        Cash_Now="1e2147483647", Reserve_Now="12e2147483646"
    )
    write_landing_file(sources, "2025/TW1/BANK/instance.zip", overflow_zip)
    quarterly.run_quarterly_etl(warehouse, sources, RUN_DATE)
    assert [row.cash for row in read_published_cash(warehouse)] == [None, 7]
    fact_tables.write_typed_facts(warehouse, warehouse.documents().read())
    assert "2 values are too large" in caplog.text


def test_write_archive_facts_quarantines_failed_files(spark, warehouse, sources):
    fact_tables.write_archive_facts(warehouse, read_landing(spark, sources.landing))
    assert collect_sorted_rows(warehouse.rejects(), "status") == [
        ("bad_zip",),
        ("error_page",),
    ]


def test_backfill_matches_incremental_quarterly_runs(spark, warehouse, sources):
    quarterly.run_quarterly_etl(warehouse, sources, RUN_DATE)
    write_landing_file(
        sources, "2025/TW1/BANK/instance.zip", build_instance_zip(Cash_Now=20), minute=5
    )
    Path(sources.metric_rules).write_text(
        "sector,metric,fact_key\nbanks,cash,Cash_Now\n"
    )
    quarterly.backfill(warehouse, sources)
    incremental_warehouse = Warehouse.scratch(spark)
    for run_date in EARLIER_RUN_DATE, RUN_DATE:
        quarterly.run_quarterly_etl(incremental_warehouse, sources, run_date)
    assert collect_sorted_rows(published_table(warehouse)) == collect_sorted_rows(
        published_table(incremental_warehouse)
    )
    assert [row.cash for row in read_published_cash(warehouse)] == [1, 20, None]


def test_refresh_is_incremental_and_recovers_from_interruption(
    warehouse, sources, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    versions = [("BANK", "2024", 1, 1), ("BANK", "2025", 1, 2), ("SHOP", "2025", 1, 3)]
    versions += [("BANK", "2025", 9, 4)]
    elements = [
        (
            ticker,
            year,
            "TW1",
            dt.datetime(2025, 5, day),
            1,
            "Cash",
            "Now",
            None,
            str(cash),
        )
        for ticker, year, day, cash in versions
    ]
    log_sources = Sources.in_folder(
        write_tables(tmp_path / "log", xbrl_elements=elements)
    )
    sources = replace(sources, xbrl_elements=log_sources.xbrl_elements)
    assert refresh.refresh_metrics(warehouse, sources, dt.datetime(2025, 5, 2)) == 3
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "quarterline.sources.tables.VersionedTable.replace_partitions", interrupt
        )
        refresh.refresh_metrics(warehouse, sources)
    refresh.refresh_metrics(warehouse, sources)

    amounts = refresh.refreshed_amounts(warehouse)
    changes = refresh.metric_changes(warehouse)
    assert collect_sorted_rows(amounts, "amount") == [(1,), (3,), (4,)]
    assert collect_sorted_rows(changes, "new_amount", "old_amount")[2:] == [
        (3, None),
        (4, 2),
    ]
    assert ["tahun=2025" in folder for folder in amounts.superseded_folders()] == [True]
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    assert refresh.refresh_metrics(warehouse, sources) == 0
    assert sorted(Path(warehouse.root).rglob("*")) == paths_before


def test_backfill_reports_every_period_and_is_idempotent(warehouse, sources):
    write_landing_file(sources, "stray.zip", b"PK")
    for _ in range(2):
        assert quarterly.backfill(warehouse, sources) == {
            Period("2024", "TW4"): 1,
            QUARTER: 2,
        }
    assert collect_sorted_rows(quarterly.amounts_table(warehouse), "amount") == [
        (1,),
        (7,),
        (15,),
    ]
    assert collect_sorted_rows(warehouse.rejects(), "status") == [
        ("bad_path",),
        ("bad_zip",),
        ("error_page",),
    ]


def test_load_sorts_globally_and_skips_missing_or_empty_input(spark, warehouse, caplog):
    schema = "emiten string, tahun string, triwulan string"
    staging = warehouse.table("in", schema)
    target = warehouse.table("out", schema, PERIOD_KEY)
    assert load(staging, target, RUN_DATE) == 0
    assert "no complete hand-off" in caplog.text

    issuers_df = spark.range(500).select(
        md5(col("id").cast("string")), *map(lit, QUARTER)
    )
    staging.overwrite(issuers_df.toDF("emiten", *PERIOD_KEY))
    with settings(spark, NO_COALESCE_CONF):
        assert load(staging, target, RUN_DATE) == 500
    output_files = list_parquet_files(target.path)
    names = [
        name
        for file in output_files
        for name in pq.read_table(file)["emiten"].to_pylist()
    ]
    assert len(output_files) > 1 and names == sorted(names)
    numbered_df = with_row_numbers(target.read()).select("row_no", "emiten")
    assert sorted(numbered_df.collect()) == list(enumerate(names, 1))

    staging.overwrite(issuers_df.toDF("emiten", *PERIOD_KEY).limit(0))
    assert load(staging, target, RUN_DATE) == 0
    assert list_parquet_files(target.path) == output_files


def test_readiness_check_warns_and_creates_target_table(
    spark, warehouse, awkward_dir, caplog
):
    run_dates = quarterly.get_scheduled_run_dates(
        dt.date(2025, 4, 1), dt.date(2025, 8, 1)
    )
    report_df = quarterly.check_readiness(
        warehouse, read_filing_documents(spark, awkward_dir), run_dates
    )
    assert [row.ready for row in sorted(report_df.collect())] == [True, False]
    assert "filings2025TW2 is empty" in caplog.text
    assert published_table(warehouse).exists()


def test_market_ingest_preserves_raw_values_and_records_failures(warehouse, sources):
    Path(sources.ticker_lists).write_text("BANK\nLOST\nIDLE")
    json_dir = warehouse.path("json")
    assert standalone.ingest_market(warehouse, sources, RUN_DATE, json_dir) == (1, 0)
    assert standalone.ingest_market(warehouse, sources, RUN_DATE, json_dir) == (0, 0)

    [doc] = saved_documents(json_dir)
    assert doc["facts"]["Cash_Now"] == {
        "value": " 10 ",
        "context": "Now",
        "name": "Cash",
    }
    failures_table = standalone.failed_tickers_table(warehouse, QUARTER)
    assert collect_sorted_rows(failures_table) == [
        ("IDLE", "no_download"),
        ("LOST", "bad_zip"),
    ]


def test_export_overwrites_given_period_or_all_periods(warehouse, sources, tmp_path):
    def read_exported_keys():
        return [(doc["tahun"], doc["ticker"]) for doc in saved_documents(tmp_path)]

    extract(warehouse, sources, json_dir=str(tmp_path))
    bank_df = warehouse.documents().read().filter("ticker = 'BANK'")
    json_files.export_documents(bank_df, str(tmp_path), QUARTER)
    assert read_exported_keys() == [("2024", "BANK"), ("2025", "BANK")]
    json_files.export_documents(bank_df.filter(QUARTER.matches()), str(tmp_path))
    assert read_exported_keys() == [("2025", "BANK")]
    assert Path(sources.ticker_lists).exists()


def test_restore_export_rebuilds_document_store(spark, warehouse, sources, tmp_path):
    json_dir = str(tmp_path / "json")
    restored_warehouse = Warehouse.scratch(spark)
    extract(warehouse, sources, json_dir=json_dir)
    assert json_files.restore_export(warehouse, json_dir) == (0, 0)
    assert json_files.restore_export(restored_warehouse, json_dir) == (3, 0)
    columns = ("ticker", *PERIOD_KEY, "file_info", "facts", "processed_at")
    assert collect_sorted_rows(
        restored_warehouse.documents(), *columns
    ) == collect_sorted_rows(warehouse.documents(), *columns)


def test_documents_round_trip_through_json_files(
    spark, warehouse, awkward_dir, tmp_path
):
    original_df = get_latest_documents(read_filing_documents(spark, awkward_dir))
    json_files.export_documents(original_df, warehouse.path("json"))
    json_dir = tmp_path / "saved"
    json_dir.mkdir()
    for i, doc in enumerate(saved_documents(warehouse.path("json"))):
        text = json.dumps(doc, indent=2, ensure_ascii=False)
        (json_dir / f"{i}.json").write_text(text, encoding="utf-8")
    # Simulate a file truncated by a partial write.
    (json_dir / "cut.json").write_text('{"ticker": "AA')

    json_files.restore_documents(warehouse, read_json_files(spark, str(json_dir)))

    def collect_facts(documents_df):
        return set(
            explode_facts(
                documents_df.select(original_df.drop("doc_id").columns)
            ).collect()
        )

    assert collect_facts(warehouse.documents().read()) == collect_facts(original_df)
    assert collect_sorted_rows(json_files.broken_json_files(warehouse), "problem") == [
        ("bad_json",)
    ]


def test_upsert_from_elements_is_idempotent(spark, warehouse, awkward_dir):
    def snapshot_store():
        return sorted(map(repr, warehouse.documents().read().collect()))

    store.import_documents(warehouse, read_filing_documents(spark, awkward_dir))
    store.upsert_from_elements(warehouse, read_filing_elements(spark, awkward_dir))
    before = snapshot_store()
    upsert_log_df = store.upsert_from_elements(
        warehouse, read_filing_elements(spark, awkward_dir)
    )
    assert upsert_log_df.filter("action = 'insert' OR n_facts_dropped > 0").isEmpty()
    assert snapshot_store() == before


def test_ticker_upsert_is_unaffected_by_batching_and_retries(
    spark, warehouse, awkward_dir
):
    documents_df = read_filing_documents(spark, awkward_dir)
    table = store.ticker_store(warehouse)
    for batch_id in (0, 1, 1, 2):
        store.upsert_ticker_batch(
            table, documents_df.filter(pmod("doc_id", 3) == batch_id), batch_id
        )
    expected = store.upsert_by_ticker(spark, awkward_dir).collect()
    assert collect_sorted_rows(table, "ticker", "doc_id", "n_applied") == sorted(
        (row.ticker, row.doc_id, row.n_replaced + 1) for row in expected
    )


def test_unbalanced_filings_are_quarantined(spark, warehouse, sample_dir):
    results_df = validation.check_balance_sheets(
        warehouse, read_filing_documents(spark, sample_dir)
    )
    failed_rows = [row for row in results_df.collect() if row.status != "balanced"]
    assert failed_rows and collect_sorted_rows(
        validation.unbalanced_filings(warehouse)
    ) == sorted(failed_rows)
