"""Test the streaming jobs with late data, duplicate records and replayed batches."""

import datetime as dt
import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quarterline.operators.bars import read_dated_bars
from quarterline.plans import validation
from quarterline.sources.inputs import (
    BATCH_SIZE_SETTING,
    input_path,
    read_input,
    read_input_stream,
)
from quarterline.sources.landing import watch_landing
from quarterline.sources.tables import KeyedTable
from quarterline.sql import with_shared_subqueries
from quarterline.streaming import archives, metrics, prices
from quarterline.streaming.running import run_available_now
from tests.expected import compute_expected_rows
from tests.market import write_landing_file
from tests.tables import (
    build_arrow_table,
    assert_same_rows,
    list_parquet_files,
    build_fact_list,
    build_instance_zip,
    collect_sorted_rows,
    run_sql,
    settings,
)

NINE_AM = dt.datetime(2025, 6, 2, 9)


class StreamingJobHarness:
    """Write input batches for a streaming job and restart the job for each batch."""

    def __init__(self, warehouse, job, table):
        self.warehouse = warehouse
        self.job = job
        self.table = table
        self.inbox = Path(input_path(warehouse.path("inbox"), table))
        self.inbox.mkdir(parents=True)

    def run(self):
        stream = read_input_stream(
            self.warehouse.spark, self.warehouse.path("inbox"), self.table
        )
        run_available_now(self.job(stream, self.warehouse))

    def deliver(self, rows):
        pq.write_table(rows, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")
        self.run()

    def replay_last_batch(self):
        """Rerun as if the job crashed after writing its output but before the checkpoint commit."""
        [commits_dir] = Path(self.warehouse.path("progress")).glob("*/commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()
        self.run()


@pytest.fixture
def check(warehouse, awkward_dir):
    """Return a helper that runs a job on shuffled rows, replays a batch and verifies the output."""

    def run_and_verify(job, table, query, read_result):
        harness = StreamingJobHarness(warehouse, job, table)
        rows = pq.read_table(input_path(awkward_dir, table))
        harness.deliver(rows[: len(rows) // 2])
        harness.deliver(rows[len(rows) // 2 :])
        harness.replay_last_batch()
        files_before = list_parquet_files(warehouse.root)
        harness.run()
        assert list_parquet_files(warehouse.root) == files_before

        expected = compute_expected_rows(query, awkward_dir)
        assert_same_rows(read_result(warehouse).select(*expected[0]), expected)

    return run_and_verify


def make_table_reader(get_table):
    return lambda warehouse: get_table(warehouse).read()


def test_each_file_is_ingested_once(check):
    job = archives.ingest_archives
    query = archives.stream_archive_ingest
    check(job, "filing_archives", query, archives.summarize_ingest)


def test_late_stale_archive_does_not_overwrite_document(check, warehouse, awkward_dir):
    job = archives.upsert_filings
    query = archives.stream_filing_upsert
    check(job, "filing_archives", query, archives.stored_facts)
    statuses = compute_expected_rows(validation.archive_status, awkward_dir)
    failed = sorted(
        (row["archive_id"], row["status"]) for row in statuses if row["status"] != "ok"
    )
    assert (
        collect_sorted_rows(
            warehouse.rejects(archives.UPSERT_REJECTS), "archive_id", "status"
        )
        == failed
    )


def test_landing_monitor_counts_each_file_exactly_once(check):
    job = archives.monitor_landing
    query = archives.stream_landing_monitor
    check(job, "filing_archives", query, make_table_reader(archives.landing_counts))


def test_totals_exclude_superseded_documents(spark, awkward_dir, check):
    job = partial(
        metrics.total_sector_metrics,
        sector_map=read_input(spark, awkward_dir, "sector_map"),
        rules=read_input(spark, awkward_dir, "metric_rules"),
    )
    check(job, "filing_docs", metrics.stream_sector_metrics, metrics.current_totals)


def test_upsert_keeps_latest_download_regardless_of_arrival_order(
    check, warehouse, awkward_dir
):
    read_bars = make_table_reader(prices.current_bars)
    check(prices.upsert_bars, "bar_downloads", prices.stream_bars_upsert, read_bars)
    invalid_sql = "SELECT download_id FROM downloads ANTI JOIN usable_downloads USING (download_id)"
    quarantined = (
        prices.unusable_downloads(warehouse).read().select("download_id").distinct()
    )
    assert_same_rows(
        quarantined, run_sql(with_shared_subqueries(invalid_sql), awkward_dir)
    )


def test_redelivered_trades_are_deduplicated(check):
    job = prices.build_intraday_bars
    check(
        job,
        "trade_ticks",
        prices.stream_intraday_bars,
        make_table_reader(prices.intraday_bars),
    )


def test_late_trade_with_earlier_event_time_replaces_alert(spark, awkward_dir, check):
    job = partial(
        prices.raise_alerts,
        spans=prices.build_close_intervals(read_dated_bars(spark, awkward_dir)),
    )
    check(
        job,
        "trade_ticks",
        prices.stream_price_alerts,
        make_table_reader(prices.price_alerts),
    )


def test_new_file_with_old_modification_time_is_ingested(spark, warehouse, sources):
    def ingest():
        run_available_now(
            archives.ingest_archives(watch_landing(spark, sources.landing), warehouse)
        )
        return len(collect_sorted_rows(archives.ingested_files(warehouse)))

    n_before = ingest()
    path = "2023/TW1/SHOP/instance.zip"
    write_landing_file(sources, path, build_instance_zip(Cash_Now=1))
    os.utime(Path(sources.landing, path), (86_400, 86_400))
    assert ingest() == n_before + 1


def archive(number, ticker):
    return (
        number,
        f"2025/TW1/T{ticker}/instance.zip",
        NINE_AM,
        build_instance_zip(Cash_Now=number),
    )


def download(number, ticker):
    return (
        number,
        f"T{ticker}.JK",
        NINE_AM,
        NINE_AM.date(),
        1.0,
        1.0,
        1.0,
        1.0,
        number,
        None,
        None,
    )


def trade(number, ticker):
    return number, f"T{ticker}", NINE_AM, NINE_AM, 100.0, 1


def document(number, ticker, cash=1):
    return (
        number,
        f"T{ticker}",
        "2025",
        "TW1",
        None,
        build_fact_list(Cash_Now=cash),
        NINE_AM,
    )


def cash_totals(documents, warehouse):
    tables = {"sector_map": [], "metric_rules": [("non_special", "cash", "Cash_Now")]}
    lookup_dfs = (
        warehouse.spark.createDataFrame(build_arrow_table(*table))
        for table in tables.items()
    )
    return metrics.total_sector_metrics(documents, warehouse, *lookup_dfs)


@pytest.mark.parametrize(
    ("job", "table", "make_row", "target"),
    [
        (
            archives.upsert_filings,
            "filing_archives",
            archive,
            lambda warehouse: warehouse.documents(),
        ),
        (prices.upsert_bars, "bar_downloads", download, prices.current_bars),
        (prices.build_intraday_bars, "trade_ticks", trade, prices.intraday_bars),
        (cash_totals, "filing_docs", document, metrics.contributions),
    ],
)
def test_single_row_batch_writes_one_row(warehouse, job, table, make_row, target):
    harness = StreamingJobHarness(warehouse, job, table)
    sink = target(warehouse)
    harness.deliver(build_arrow_table(table, [make_row(n, n) for n in range(200)]))
    harness.deliver(build_arrow_table(table, [make_row(200, 7)]))
    sink_files = [
        file
        for file in list_parquet_files(warehouse.root)
        if str(file).startswith(sink.path)
    ]
    assert sum(pq.read_metadata(file).num_rows for file in sink_files) == 201

    rows_before = collect_sorted_rows(sink)
    assert (sink.compact(), sink.compact()) == (200, 0)
    assert (
        collect_sorted_rows(sink) == rows_before and len(sink.superseded_folders()) == 2
    )


def test_batch_reads_only_affected_hours_and_accepts_arbitrarily_late_trades(warehouse):
    harness = StreamingJobHarness(warehouse, prices.build_intraday_bars, "trade_ticks")
    harness.deliver(build_arrow_table("trade_ticks", [trade(1, 1)]))
    for file in list_parquet_files(prices.trade_log(warehouse).path):
        file.write_bytes(b"damaged for the test, so that reading it would fail")
    late_times = [NINE_AM.replace(hour=8), NINE_AM.replace(year=2020)]
    harness.deliver(
        build_arrow_table(
            "trade_ticks", [(t.year, "T1", t, NINE_AM, 100.0, 1) for t in late_times]
        )
    )
    assert len(collect_sorted_rows(prices.intraday_bars(warehouse))) == 3


def test_totals_recover_from_overflow_and_crash_between_writes(warehouse, monkeypatch):
    def simulate_crash(*_):
        raise InterruptedError

    harness = StreamingJobHarness(warehouse, cash_totals, "filing_docs")
    max_amount = "9" * 34 + ".9999"
    harness.deliver(
        build_arrow_table(
            "filing_docs", [document(1, 1, max_amount), document(2, 2, max_amount)]
        )
    )
    assert metrics.current_totals(warehouse).first()[-2:] == (2, None)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(KeyedTable, "amend", simulate_crash)
        harness.deliver(build_arrow_table("filing_docs", [document(3, 1, "-0.9999")]))
    harness.run()
    assert metrics.current_totals(warehouse).first()[-2:] == (2, 10**34 - 1)


def test_backlog_is_processed_in_multiple_micro_batches(spark, warehouse, sources):
    with settings(spark, {BATCH_SIZE_SETTING: 450}):
        run_available_now(
            archives.ingest_archives(watch_landing(spark, sources.landing), warehouse)
        )
    assert len(list(Path(warehouse.path("progress")).glob("*/commits/[0-9]"))) > 1
    assert archives.summarize_ingest(warehouse).count() == 6
