"""Test the output, reported counts and idempotency of the price jobs."""

import datetime as dt
from collections import Counter
from pathlib import Path

from quarterline.plans import daily_bars, price_history, validation
from quarterline.sources.inputs import read_input
from quarterline.sources.warehouse import Sources
from tests.market import RUN_DATE
from tests.tables import list_parquet_files, read_rows, collect_sorted_rows


def test_daily_etl_is_idempotent_and_records_skipped_tickers(warehouse, sources):
    assert daily_bars.run_daily_etl(warehouse, sources, RUN_DATE).appended == 1
    files_before = list_parquet_files(warehouse.root)
    assert daily_bars.run_daily_etl(warehouse, sources, RUN_DATE).appended == 0
    assert list_parquet_files(warehouse.root) == files_before

    columns = ("ticker", "bar_date", "volume", "stock_splits", "month_label")
    assert collect_sorted_rows(daily_bars.appended_bars_table(warehouse), *columns) == [
        ("BANK", RUN_DATE, 5_000_000_000, 0.0, "05_2025")
    ]
    assert collect_sorted_rows(
        daily_bars.skipped_tickers(warehouse), "ticker", "outcome"
    ) == [
        ("IDLE", "no_data"),
        ("LOST", "no_data"),
        ("SHOP", "rejected"),
    ]


def test_daily_etl_writes_nothing_without_bars_or_tickers(warehouse, sources):
    daily_bars.run_daily_etl(warehouse, sources, dt.date(2025, 1, 1))
    Path(sources.ticker_lists).write_text("emiten\n")
    daily_bars.run_daily_etl(warehouse, sources, RUN_DATE)
    assert not Path(warehouse.root).exists()


def test_catch_up_backfills_only_missing_bars(warehouse, sources):
    daily_bars.run_daily_etl(warehouse, sources, RUN_DATE)
    assert daily_bars.catch_up(warehouse, sources) == {"04_2025": 1}
    assert daily_bars.catch_up(warehouse, sources) == {}
    assert collect_sorted_rows(
        daily_bars.appended_bars_table(warehouse), "download_id"
    ) == [(1,), (2,)]
    assert price_history.compact(warehouse, sources) == (2, 2, 0, 0)


def test_compaction_and_corrections_are_idempotent(spark, warehouse, sample_dir):
    sources = Sources.in_folder(sample_dir)
    history = price_history.price_history(warehouse)
    downloads = sources.read(spark, "bar_downloads")
    report = price_history.compact(warehouse, sources)
    assert report.read == len(read_rows(sample_dir, "stored_bars"))
    assert report.kept == history.read().count()
    assert report.undated == price_history.undated_bars(warehouse).read().count() > 0

    assert all(price_history.merge_corrections(warehouse, downloads))
    assert not list(Path(history.path).glob("version=2/month_label=*_2024"))
    files_before = list_parquet_files(history.path)
    assert price_history.merge_corrections(warehouse, downloads) == (0, 0)
    assert price_history.compact(warehouse, sources) == report
    assert list_parquet_files(history.path) == files_before


def test_failed_downloads_are_quarantined_once(spark, warehouse, awkward_dir):
    checked = validation.check_downloads(
        warehouse, read_input(spark, awkward_dir, "bar_downloads")
    )
    failed = sorted(
        checked.select("download_id", "status").filter("status != 'ok'").collect()
    )
    assert (
        collect_sorted_rows(
            validation.failed_downloads(warehouse), "download_id", "status"
        )
        == failed
    )


def test_invalid_bars_are_counted_by_rule(spark, warehouse, awkward_dir):
    counts = validation.check_bars(
        warehouse, read_input(spark, awkward_dir, "stored_bars")
    )
    assert len(counts) == 5
    assert counts == Counter(
        row.rule_name for row in collect_sorted_rows(validation.broken_bars(warehouse))
    )
