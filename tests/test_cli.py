"""Tests for the CLI commands, invoked as a scheduler would run them."""

import dataclasses
import shutil
from pathlib import Path

import pytest

from quarterline import cli
from quarterline.catalog import discover_queries
from quarterline.plans.fetch_list import fetch_list_table, write_fetch_list
from quarterline.plans.load import published_table
from quarterline.plans.price_history import price_history
from quarterline.sources.database import FolderDatabase
from tests.market import RUN_DATE, write_landing_file
from tests.tables import (
    list_parquet_files,
    build_instance_zip,
    read_rows,
    collect_sorted_rows,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda name: spark)


@pytest.fixture
def run(warehouse, sources):
    options = {
        "warehouse": warehouse.root,
        "run_date": RUN_DATE,
        **dataclasses.asdict(sources),
    }
    flags = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in options.items()
        if value
    ]

    def run_commands(*commands):
        for command in commands:
            cli.main([*command.split(), *flags])

    return run_commands


def test_quarterly_tasks_run_as_separate_commands(run, warehouse):
    run("extract", "transform", "load", "day", "sync")
    assert collect_sorted_rows(published_table(warehouse), "emiten", "cash") == [
        ("BANK", 15),
        ("SHOP", 7),
    ]
    database = FolderDatabase(warehouse.spark, warehouse.path("collections"))
    assert database.collections() == [
        "05_2025",
        "filings2025TW1",
        "filings_2025TW1_transformed",
    ]
    run("sync")
    assert warehouse.documents().versions() == [1]


def test_market_ingest_does_not_modify_backup(run, warehouse):
    def read_backup():
        files = Path(warehouse.path("json/filings")).rglob("*.json")
        return {file: file.read_bytes() for file in files}

    run("extract", "export-json")
    before = read_backup()
    run("ingest-market")
    assert before and read_backup() == before


def test_database_is_configurable_per_collection_type(run, monkeypatch):
    runs = []
    monkeypatch.setitem(cli.JOBS, "sync", runs.append)
    run("sync --database market --bars-database prices")
    database_names = {
        kind: database.name for kind, database in runs[0].databases.items()
    }
    assert database_names == {
        "filings": "market",
        "metrics": "market",
        "bars": "prices",
    }


def test_manifest_runs_without_store_and_overwrites_only_its_fetch_list(
    run, warehouse, sources
):
    other_run_date = RUN_DATE.replace(month=8)
    assert write_fetch_list(warehouse, sources, other_run_date, "{ticker}") == 4
    Path(sources.ticker_lists).write_text("\nZED\n{year}\nZED\nABE")
    run(
        "manifest --url-template old",
        "manifest --url-template x%20{year}/{quarter}/{ticker}{no}",
    )
    assert collect_sorted_rows(
        fetch_list_table(warehouse, RUN_DATE), "fetch_no", "url", "already_stored"
    ) == [
        (fetch_no, f"x%202025/1/{ticker}{{no}}", False)
        for fetch_no, ticker in enumerate(["ZED", "{year}", "ABE"], 1)
    ]
    assert len(collect_sorted_rows(fetch_list_table(warehouse, other_run_date))) == 4


def test_price_tasks_build_merged_history(run, warehouse):
    run("day", "compact", "merge-corrections")
    history = collect_sorted_rows(
        price_history(warehouse), "ticker", "close_price", "correction"
    )
    assert history == [
        ("BANK", 11, "insert"),
        ("BANK", 12, None),
        ("GONE", 1, "insert"),
    ]


def test_stream_ingests_new_landing_files(run, warehouse, sources):
    run("stream filings")
    write_landing_file(
        sources,
        "2025/TW1/NEW CO/instance.zip",
        build_instance_zip(Cash_Now=2),
        minute=9,
    )
    run("stream filings")
    stored_rows = collect_sorted_rows(warehouse.documents(), "ticker")
    assert [row.ticker for row in stored_rows] == [
        "BANK",
        "BANK",
        "GONE",
        "NEW CO",
        "SHOP",
    ]


@pytest.mark.parametrize("name", cli.STREAMS)
def test_every_stream_processes_existing_files(warehouse, awkward_dir, tmp_path, name):
    input_dir = tmp_path / "inbox"
    for table_path in Path(awkward_dir).iterdir():
        (input_dir / table_path.name).mkdir(parents=True)
        shutil.copy(table_path, input_dir / table_path.name)
    cli.main(
        ["stream", name, "--warehouse", warehouse.root, "--data-dir", str(input_dir)]
    )
    assert list_parquet_files(warehouse.root)


def test_every_job_runs_with_data_dir(warehouse, awkward_dir):
    for name in cli.JOBS:
        path_args = ["--warehouse", warehouse.root, "--data-dir", awkward_dir]
        cli.main(
            [
                name,
                "--run-date",
                str(RUN_DATE),
                "--url-template",
                "{ticker}",
                *path_args,
            ]
        )
    filing_keys = collect_sorted_rows(
        warehouse.documents(), "ticker", "tahun", "triwulan"
    )
    assert filing_keys and len(set(filing_keys)) == len(filing_keys)


def test_job_reports_missing_input(warehouse, capsys):
    with pytest.raises(SystemExit):
        cli.main(["extract", "--warehouse", warehouse.root])
    assert "needs the input ticker_lists" in capsys.readouterr().err


def test_queries_can_be_listed_and_saved(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    output_path = str(tmp_path / "scan")
    cli.main(
        ["query", "archive_scan", "--data-dir", awkward_dir, "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == len(
        read_rows(awkward_dir, "filing_archives")
    )
