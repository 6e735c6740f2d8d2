"""The command line: what a scheduler calls to initialise, run, refresh, export and deliver."""

import argparse
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.dates import utc_now
from barmill.plans.runs import History, Run, RunReport, Status
from barmill.schemas import KEY, VENDOR_FILES
from barmill.session import build_session
from barmill.sources import vendor_files
from barmill.sources.json_records import JsonLinesExport
from barmill.sources.vendor_client import Downloader
from barmill.streaming.jobs import read_inbox
from barmill.streaming.loaders import VendorFileLoader
from barmill.warehouse.database import Connection, Database, DatabaseTable
from barmill.warehouse.layers import Warehouse
from barmill.warehouse.loads import mart_rows_after, pull_changes, rebuild_mart
from barmill.warehouse.specs import RAW
from barmill.windows import RunWindow

# Database credentials come from the environment, to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "BARMILL_DB_USER", "password": "BARMILL_DB_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barmill").setLevel(logging.INFO)
    options = _options(arguments)
    warehouse = Warehouse(build_session(options.master), options.warehouse)
    if options.command in (_init, _run, _refresh, _sync):
        warehouse.initialise()
    elif not warehouse.exists():
        print(f"there is no warehouse at {warehouse.root}", file=sys.stderr)
        return 2
    return options.command(warehouse, options) or 0


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the raw and mart tables where absent."""
    if options.copy_from:
        warehouse.raw.adopt(options.copy_from)
        warehouse.raw.settle(copy_adopted=True)


def _run(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Extract, validate and load: the daily window, or a backfill if both bounds are given."""
    spark = warehouse.spark
    database = _build_connection(options.url) if options.url else None
    run = Run(warehouse, options.window, options.history, database=database)
    if options.client:
        downloader = Downloader(pkgutil.resolve_name(options.client))
        files = run.download(downloader, _tickers(spark, options, default=None))
    elif options.csv_folder:
        files = vendor_files.read_folder(spark, options.csv_folder, newest_only=True)
    else:
        files = spark.read.schema(VENDOR_FILES).parquet(options.vendor_files)
    return _finish_run(
        run.execute(files, _tickers(spark, options, files), options.keep_batch)
    )


def _resume(warehouse: Warehouse, options: argparse.Namespace) -> int:
    """Load the batch that a stopped run has kept, without extracting it again."""
    return _finish_run(Run(warehouse, options.window).resume())


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Recompute the mart from the whole stored history."""
    rebuild_mart(warehouse, _tickers(warehouse.spark, options, default=None))


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stream arriving vendor files into both tables."""
    files = read_inbox(warehouse.spark, options.inbox, VENDOR_FILES)
    VendorFileLoader(warehouse).start(files, every=options.every).awaitTermination()


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write a table as JSON records, and print the folder that holds them."""
    table = getattr(warehouse, options.table)
    folder = JsonLinesExport(warehouse.spark, options.output)
    folder.write(table.read().select(*KEY, *table.spec.values))
    print(folder.current)


def _deliver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Upsert a window's raw rows into a database, and the mart rows that they can have changed."""
    database = Database(warehouse.spark, _build_connection(options.url))
    bars = warehouse.raw.read(options.window)
    database.raw.upsert(bars)
    database.mart.upsert(mart_rows_after(warehouse, bars))


def _sync(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy what was written to a database's raw table since the last sync, and update the mart."""
    source = DatabaseTable(warehouse.spark, _build_connection(options.url), RAW)
    print(json.dumps(asdict(pull_changes(warehouse, source))))


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the tables' folders that only old versions use, for a retention job."""
    for table in (warehouse.raw, warehouse.mart):
        for folder in table.dataset.superseded(options.keep_versions):
            print(folder)


def _options(arguments: Sequence[str] | None) -> argparse.Namespace:
    """The parsed arguments. A bad date is reported before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if getattr(options, "client", None) and not (options.tickers or options.listings):
        parser.error("--client needs --tickers or --listings")
    if "run_date" in options:
        bounds = options.start_date, options.end_date
        try:
            options.window = RunWindow.resolve(options.run_date, *bounds)
        except ValueError as error:
            parser.error(str(error))
    return options


def _tickers(
    spark: SparkSession, options: argparse.Namespace, default: DataFrame | None
) -> DataFrame | None:
    if options.tickers:
        return vendor_files.ticker_table(spark, options.tickers)
    return spark.read.parquet(options.listings) if options.listings else default


def _build_connection(url: str) -> Connection:
    variables = CREDENTIAL_ENV_VARS.items()
    return Connection(
        url, {name: os.environ[key] for name, key in variables if key in os.environ}
    )


def _finish_run(report: RunReport) -> int:
    print(json.dumps(asdict(report)))
    return 0 if report.status is Status.LOADED else 1


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("warehouse", help="the warehouse's root folder")
    common.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )

    window = argparse.ArgumentParser(add_help=False)
    window.add_argument(
        "--run-date", default=str(utc_now().date()), help="default: today in UTC"
    )
    window.add_argument("--start-date", default="", help="a backfill's first date")
    window.add_argument(
        "--end-date", default="", help="the day after a backfill's last date"
    )

    tickers = argparse.ArgumentParser(add_help=False)
    choice = tickers.add_mutually_exclusive_group()
    choice.add_argument("--tickers", nargs="+", help="default: all that there are")
    choice.add_argument("--listings", help="a Parquet table with a ticker column")

    parser = argparse.ArgumentParser(prog="barmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(
            name, parents=[common, *parents], help=text, description=text
        )
        added.set_defaults(command=command)
        return added

    add(_init).add_argument(
        "--copy-from", help="a Parquet table to fill an empty raw table from"
    )

    run = add(_run, window, tickers)
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--vendor-files", help="a Parquet table of landed vendor files")
    source.add_argument("--csv-folder", help="a folder of <ticker>.csv files")
    source.add_argument(
        "--client", help="a vendor client to download through, as module:function"
    )
    run.add_argument(
        "--history", type=History, choices=list(History), default=History.WINDOW
    )
    target = run.add_mutually_exclusive_group()
    target.add_argument(
        "--keep-batch", action="store_true", help="so that 'resume' can load it"
    )
    target.add_argument(
        "--url", help="a JDBC URL; the run then loads that database's tables"
    )

    add(_resume, window)
    add(_rebuild, tickers)

    refresh = add(_refresh)
    refresh.add_argument(
        "--inbox", required=True, help="where Parquet vendor files arrive"
    )
    refresh.add_argument(
        "--every", help="such as '1 minute'; default: catch up and stop"
    )

    export = add(_export)
    export.add_argument("--table", choices=["raw", "mart"], required=True)
    export.add_argument("--output", required=True)

    add(_deliver, window).add_argument("--url", required=True, help="a JDBC URL")
    add(_sync).add_argument("--url", required=True, help="a JDBC URL")
    add(_superseded).add_argument("--keep-versions", type=int, default=7)
    return parser
