"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import dataclasses
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quarterline.catalog import discover_queries
from quarterline.functions.periods import Period, has_valid_filing_key
from quarterline.operators.bars import cast_bar_columns
from quarterline.plans import (
    daily_bars,
    json_files,
    price_history,
    quarterly,
    sync,
    validation,
)
from quarterline.plans.extract import extract
from quarterline.plans.fact_tables import write_typed_facts
from quarterline.plans.fetch_list import write_fetch_list
from quarterline.plans.load import load, published_table
from quarterline.plans.refresh import refresh_metrics
from quarterline.plans.standalone import ingest_market
from quarterline.plans.store import import_documents
from quarterline.plans.transform import handoff_table, transform
from quarterline.session import start_session
from quarterline.sources.database import ConnectorDatabase, Database, FolderDatabase
from quarterline.sources.inputs import read_table_stream
from quarterline.sources.landing import read_json_files, read_landing, watch_landing
from quarterline.sources.warehouse import MissingInputError, Sources, Warehouse
from quarterline.streaming import archives, metrics, prices
from quarterline.streaming.running import run_available_now, run_every

INPUT_NAMES = [field.name for field in dataclasses.fields(Sources)]
DATABASES = ("filings", "metrics", "bars")


class Run(NamedTuple):
    """The execution context passed to a job."""

    warehouse: Warehouse
    sources: Sources
    date: dt.date
    json_dir: str | None
    url_template: str | None
    databases: dict[str, Database]

    @property
    def period(self) -> Period:
        return Period.reported_on(self.date)

    @property
    def json_folder(self) -> str:
        return self.json_dir or self.warehouse.path("json")

    def read(self, table_name: str) -> DataFrame:
        return self.sources.read(self.warehouse.spark, table_name)

    def watch(self, table_name: str) -> DataFrame:
        return read_table_stream(
            self.warehouse.spark, self.sources.path(table_name), table_name
        )

    def watch_landing(self) -> DataFrame:
        return watch_landing(self.warehouse.spark, self.sources.path("landing"))


def _write_manifest(run: Run) -> None:
    """Write the manifest of download URLs for the quarter's filings."""
    if not run.url_template:
        raise MissingInputError("this job needs --url-template")
    write_fetch_list(run.warehouse, run.sources, run.date, run.url_template)


def _run_quarterly_etl(run: Run) -> None:
    """Extract, transform and load the reporting quarter for the run date."""
    quarterly.run_quarterly_etl(run.warehouse, run.sources, run.date, run.json_dir)


def _extract(run: Run) -> None:
    """Extract the quarter's archives for the listed tickers into the document store."""
    extract(run.warehouse, run.sources, run.period, json_dir=run.json_dir)


def _transform(run: Run) -> None:
    """Compute the quarter's sector metrics and write them to the handoff (staging) table."""
    documents_df = run.warehouse.documents().read().filter(run.period.matches())
    transform(run.warehouse, run.sources, documents_df)


def _load(run: Run) -> None:
    """Publish the quarter's rows from the handoff (staging) table."""
    load(handoff_table(run.warehouse), published_table(run.warehouse), run.date)


def _backfill(run: Run) -> None:
    """Extract every quarter and publish all metrics defined by the metric rules."""
    quarterly.backfill(run.warehouse, run.sources)


def _refresh_metrics(run: Run) -> None:
    """Publish metrics for newly logged filing versions and log the values that changed."""
    refresh_metrics(run.warehouse, run.sources)


def _ingest_market(run: Run) -> None:
    """Ingest the quarter's filings verbatim for the tickers in a headerless list."""
    ingest_market(run.warehouse, run.sources, run.date, run.json_folder)


def _export_json(run: Run) -> None:
    """Export all stored documents as JSON Lines."""
    json_files.export_documents(run.warehouse.documents().read(), run.json_folder)


def _restore_json(run: Run) -> None:
    """Restore the document store from the output of export-json."""
    json_files.restore_export(run.warehouse, run.json_folder)


def _import_json(run: Run) -> None:
    """Import single-document JSON files into the document store."""
    json_df = read_json_files(run.warehouse.spark, run.sources.path("saved_documents"))
    json_files.restore_documents(run.warehouse, json_df)


def _import_documents(run: Run) -> None:
    """Import documents from a legacy store."""
    import_documents(
        run.warehouse, run.read("filing_docs").filter(has_valid_filing_key())
    )


def _write_fact_table(run: Run) -> None:
    """Write the stored documents as a long-format table of typed facts."""
    write_typed_facts(run.warehouse, run.warehouse.documents().read())


def _check_filings(run: Run) -> None:
    """Quarantine unreadable landing files and filings with unbalanced balance sheets."""
    warehouse = run.warehouse
    validation.check_archives(
        warehouse, read_landing(warehouse.spark, run.sources.path("landing"))
    )
    validation.check_balance_sheets(warehouse, warehouse.documents().read())


def _append_latest_bars(run: Run) -> None:
    """Append each listed ticker's latest price bar."""
    daily_bars.run_daily_etl(run.warehouse, run.sources, run.date)


def _append_missing_bars(run: Run) -> None:
    """Append every downloaded bar that is not stored yet."""
    daily_bars.catch_up(run.warehouse, run.sources)


def _compact_bars(run: Run) -> None:
    """Compact the stored bars into a deduplicated price history."""
    price_history.compact(run.warehouse, run.sources)


def _merge_corrections(run: Run) -> None:
    """Merge late-arriving and revised downloads into the price history."""
    price_history.merge_corrections(run.warehouse, run.read("bar_downloads"))


def _check_prices(run: Run) -> None:
    """Quarantine invalid bar downloads and previously stored bars that fail validation."""
    validation.check_downloads(run.warehouse, run.read("bar_downloads"))
    validation.check_bars(run.warehouse, run.read("stored_bars"))


def _sync_databases(run: Run) -> None:
    """Sync the quarter's filings with the database, then publish their metrics and the bars."""
    filings_db = run.databases["filings"]
    sync.sync_filings(run.warehouse, filings_db, run.period)
    sync.publish_metrics(
        filings_db, run.sources, [run.period], run.databases["metrics"]
    )
    sync.publish_bars(
        run.databases["bars"], daily_bars.appended_bars_table(run.warehouse).read()
    )


def _publish_archives(run: Run) -> None:
    """Write each filing's latest archive to the database, replacing its first document."""
    run_time = dt.datetime.combine(run.date, dt.time())
    sync.publish_archives(
        run.warehouse, run.sources, run.databases["filings"], run_time
    )


def _compact_streamed_tables(run: Run) -> None:
    """Compact the tables written by streaming jobs and list the directories that can be expired."""
    for open_table in STREAMED_TABLES:
        table = open_table(run.warehouse)
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


STREAMED_TABLES = (
    Warehouse.documents,
    metrics.contributions,
    prices.current_bars,
    prices.intraday_bars,
    prices.price_alerts,
)
JOBS: dict[str, Callable[[Run], None]] = {
    "manifest": _write_manifest,
    "quarter": _run_quarterly_etl,
    "extract": _extract,
    "transform": _transform,
    "load": _load,
    "backfill": _backfill,
    "refresh": _refresh_metrics,
    "ingest-market": _ingest_market,
    "export-json": _export_json,
    "restore-json": _restore_json,
    "import-json": _import_json,
    "import-documents": _import_documents,
    "fact-table": _write_fact_table,
    "check-filings": _check_filings,
    "day": _append_latest_bars,
    "catch-up": _append_missing_bars,
    "compact": _compact_bars,
    "merge-corrections": _merge_corrections,
    "check-prices": _check_prices,
    "sync": _sync_databases,
    "publish-archives": _publish_archives,
    "fold-amendments": _compact_streamed_tables,
}


def _build_sector_totals_stream(run: Run) -> DataStreamWriter:
    lookup_dfs = run.read("sector_map"), run.read("metric_rules")
    return metrics.total_sector_metrics(
        run.watch("filing_docs"), run.warehouse, *lookup_dfs
    )


def _build_alerts_stream(run: Run) -> DataStreamWriter:
    intervals_df = prices.build_close_intervals(
        cast_bar_columns(run.read("stored_bars")).dropna(subset="bar_date")
    )
    return prices.raise_alerts(run.watch("trade_ticks"), run.warehouse, intervals_df)


STREAMS: dict[str, Callable[[Run], DataStreamWriter]] = {
    "facts": lambda run: archives.ingest_archives(run.watch_landing(), run.warehouse),
    "filings": lambda run: archives.upsert_filings(run.watch_landing(), run.warehouse),
    "landing-counts": lambda run: archives.monitor_landing(
        run.watch_landing(), run.warehouse
    ),
    "sector-totals": _build_sector_totals_stream,
    "daily-bars": lambda run: prices.upsert_bars(
        run.watch("bar_downloads"), run.warehouse
    ),
    "intraday": lambda run: prices.build_intraday_bars(
        run.watch("trade_ticks"), run.warehouse
    ),
    "alerts": _build_alerts_stream,
}


def _build_job_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the jobs' tables"
    )
    parser.add_argument(
        "--run-date",
        type=dt.date.fromisoformat,
        default=dt.date.today(),
        help="default: today",
    )
    parser.add_argument("--json-dir", help="where documents are saved as JSON")
    parser.add_argument(
        "--database", help="the live database to sync with; default: JSON folders"
    )
    for dataset in DATABASES:
        parser.add_argument(
            f"--{dataset}-database", help=f"another database for the {dataset}"
        )
    parser.add_argument(
        "--url-template", help="an address with {year}, {quarter} and {ticker}"
    )
    inputs = parser.add_argument_group(
        "inputs", "A job needs only those that it reads."
    )
    inputs.add_argument(
        "--data-dir", help="a folder of input tables, for the inputs not given"
    )
    for name in INPUT_NAMES:
        inputs.add_argument(f"--{name.replace('_', '-')}", metavar="PATH")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterline")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparsers.add_parser(
            name, parents=[_build_job_options_parser()], help=job.__doc__
        )
    stream_parser = subparsers.add_parser(
        "stream", parents=[_build_job_options_parser()], help="Run a streaming job."
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='such as "5 minutes"; default: catch up once and stop'
    )
    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )
    return parser


def _database(warehouse: Warehouse, name: str | None) -> Database:
    if name:
        return ConnectorDatabase(warehouse.spark, name)
    return FolderDatabase(warehouse.spark, warehouse.path("collections"))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    defaults = Sources.in_folder(args.data_dir) if args.data_dir else Sources()
    overrides = {
        name: getattr(args, name) for name in INPUT_NAMES if getattr(args, name)
    }
    databases = {
        dataset: _database(
            warehouse, getattr(args, f"{dataset}_database") or args.database
        )
        for dataset in DATABASES
    }
    sources = dataclasses.replace(defaults, **overrides)
    run = Run(
        warehouse, sources, args.run_date, args.json_dir, args.url_template, databases
    )
    if args.command != "stream":
        JOBS[args.command](run)
    elif args.every:
        run_every(STREAMS[args.name](run), args.every)
    else:
        run_available_now(STREAMS[args.name](run))


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Jobs log their results."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            summary, _, _ = inspect.getdoc(query).partition("\n\n")
            print(f"{name}:", *summary.split())
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session(f"quarterline {args.command}")
    handler = _run_query if args.command == "query" else _run_job
    try:
        handler(spark, args)
    except MissingInputError as error:
        parser.error(str(error))
