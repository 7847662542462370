"""Command-line interface. Run ``python -m tillbook --help`` for the list of jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import SparkSession

from tillbook.audit.uploads import check_uploads
from tillbook.catalog import QUERY_PACKAGES, all_queries, discover_queries
from tillbook.errors import InvalidParameter, TillbookError
from tillbook.functions.dates import SHOP_TIMEZONE
from tillbook.kpis.statements import run_statement
from tillbook.plans import adoption, export, ingest, intake, load, masters, withdrawal
from tillbook.plans.daily import PipelinePaths, run_daily_pipeline
from tillbook.plans.external_load import copy_database, load_database
from tillbook.plans.report import Profile, publish_report
from tillbook.plans.validation import Leniency
from tillbook.runtime import session_builder
from tillbook.schema import Uploads, Warehouse
from tillbook.sources.database import Database
from tillbook.sources.filesystem import FileSystem
from tillbook.sources.landing import LandingListing, read_landing
from tillbook.sources.snapshots import Snapshot, Store, publish_table
from tillbook.sources.tables import DataFolder
from tillbook.streaming import live

Arguments = argparse.Namespace

_OPTIONS = {
    "--uploads": {
        "required": True,
        "nargs": "+",
        "help": "landing folders of CSV and XML files, or a data folder",
    },
    "--masters": {"required": True, "help": "the store of the masters"},
    "--warehouse": {"required": True, "help": "the store of the warehouse"},
    "--reports": {
        "required": True,
        "help": "the folder that gets a store of reports for each profile",
    },
    "--inbox": {
        "required": True,
        "help": "a folder whose customers/ and order_lines/ receive raw Parquet files",
    },
    "--to": {"required": True, "help": "where the output goes"},
    "--customers": {"required": True, "help": "the path of a customer table"},
    "--orders": {
        "required": True,
        "help": "the path of a table of orders or order lines",
    },
    "--profile": {"required": True, "type": Profile, "choices": list(Profile)},
    "--source": {
        "required": True,
        "help": "the store of the masters or the warehouse, as the profile needs",
    },
    "--url": {"required": True, "help": "the database's JDBC URL"},
    "--data": {"required": True, "help": "a data folder"},
    "--properties": {
        "type": Path,
        "help": "a JSON file of JDBC properties, such as user and password",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the end of the 30-day window (default: now)",
    },
    "--limit": {"type": int, "default": 10, "help": "how many top customers to list"},
    "--tz": {
        "default": SHOP_TIMEZONE,
        "help": "the zone whose clocks the order times show",
    },
    "--tolerant": {"action": "store_true", "help": "accept dashes inside XML comments"},
    "--time-format": {
        "action": "append",
        "help": "also accept order times like 'dd/MM/yyyy HH:mm'; repeatable",
    },
    "--record-idle": {
        "action": "store_true",
        "help": "count a run over landing folders even if no file is touched",
    },
    "--column": {
        "action": "append",
        "default": [],
        "help": "a further text column of the inbox; repeatable",
    },
    "--batch": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date of a daily batch",
    },
    "--stop-after": {
        "metavar": "TABLE",
        "help": "stop once this table is written; run again to resume",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, and look for files this often: '5 minutes'",
    },
    "--parameters": {
        "type": json.loads,
        "help": "values for the statement's :name markers, as JSON",
    },
    "--out": {
        "help": "the folder in which to publish the result and whatever else the query writes"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--keep": {
        "type": int,
        "default": 7,
        "help": "how many snapshots must stay readable",
    },
    "statement": {"help": "a SELECT over warehouse_customers and warehouse_orders"},
    "kpi": {"choices": list(live.KPI_JOBS)},
    "store": {"help": "any store"},
    "table": {"nargs": "?", "help": "the table to print (default: list them)"},
    "name": {"help": "the query, as the queries command lists it"},
}


def _read_file_tables(spark: SparkSession, paths: Sequence[str]) -> Uploads | None:
    data = DataFolder(spark, paths[0])
    is_data_folder = len(paths) == 1 and FileSystem(spark, data.root).exists(
        data.path("customer_files")
    )
    return data.uploads() if is_data_folder else None


def _read_uploads(spark: SparkSession, paths: Sequence[str]) -> Uploads:
    if len(paths) > 1:
        raise InvalidParameter("this command takes one folder of uploads at a time")
    return _read_file_tables(spark, paths) or read_landing(spark, paths[0])


def _build_leniency(given: Arguments) -> Leniency:
    return Leniency(
        comment_dashes=given.tolerant, time_formats=tuple(given.time_format or ())
    )


def _build_database(spark: SparkSession, given: Arguments) -> Database:
    return Database(
        spark,
        given.url,
        json.loads(given.properties.read_text()) if given.properties else {},
    )


def _print_snapshots(*snapshots: Snapshot) -> None:
    for snapshot in snapshots:
        print(snapshot.store.locate(snapshot.name), json.dumps(snapshot.notes))
        for name, table in sorted(snapshot.tables.items()):
            location = (
                table.folders[0]
                if len(table.folders) == 1
                else f"{len(table.folders)} folders"
            )
            print(f"  {name}: {table.rows} rows in {location}")


def _print_latest_snapshot(store: Store) -> None:
    if latest := store.latest():
        _print_snapshots(latest)
    else:
        print("Nothing has arrived yet.")


def _daily(spark: SparkSession, given: Arguments) -> None:
    """clean the uploads, load the warehouse and publish both reports"""
    paths = PipelinePaths(given.masters, given.warehouse, given.reports)
    uploads = _read_file_tables(spark, given.uploads) or LandingListing(
        spark, given.uploads
    )
    result = run_daily_pipeline(
        spark,
        uploads,
        paths,
        given.as_of,
        given.limit,
        given.tz,
        _build_leniency(given),
    )
    _print_snapshots(result.masters, result.warehouse, *result.reports.values())
    if result.refusal:
        raise result.refusal


def _ingest(spark: SparkSession, given: Arguments) -> None:
    """ingest the uploaded records, unchanged, into two raw tables"""
    customer_files, order_files = _read_uploads(spark, given.uploads)
    _print_snapshots(
        ingest.ingest_customers(
            customer_files, Store(spark, f"{given.to}/raw_customers")
        ),
        ingest.ingest_orders(
            order_files, Store(spark, f"{given.to}/raw_order_lines"), given.tolerant
        ),
    )


def _check(spark: SparkSession, given: Arguments) -> None:
    """list the uploads and records that cleaning would reject, without merging anything"""
    _print_snapshots(
        check_uploads(
            _read_uploads(spark, given.uploads),
            Store(spark, given.to),
            _build_leniency(given),
        )
    )


def _clean(spark: SparkSession, given: Arguments) -> None:
    """validate and clean the uploads, and merge them into the master tables"""
    store = Store(spark, given.masters, given.stop_after)
    if uploads := _read_file_tables(spark, given.uploads):
        snapshot = masters.merge_uploads(uploads, store, _build_leniency(given))
    else:
        snapshot = intake.merge_landing(
            LandingListing(spark, given.uploads),
            store,
            _build_leniency(given),
            given.record_idle,
        )
    _print_snapshots(snapshot)
    print("Rejected uploads, latest first:")
    masters.rejected_uploads(snapshot).orderBy("upload_id", ascending=False).show(
        given.rows, truncate=False
    )


def _merge_batches(spark: SparkSession, given: Arguments) -> None:
    """clean Parquet tables of raw daily batches, and merge them into the master tables"""
    customers = spark.read.parquet(given.customers)
    lines = spark.read.parquet(given.orders)
    _print_snapshots(
        masters.merge_daily_batches(
            Store(spark, given.masters), customers, [masters.RawLineBatches(lines)]
        )
    )


def _list_runs(spark: SparkSession, given: Arguments) -> None:
    """list the status of each landed upload per run, latest first"""
    statuses = intake.statuses_by_run(Store(spark, given.masters).current())
    statuses.orderBy(["run", "upload"], ascending=[False, True]).show(
        given.rows, truncate=False
    )


def _rollback_batch(spark: SparkSession, given: Arguments) -> None:
    """roll back a daily batch from the master tables"""
    _print_snapshots(
        withdrawal.withdraw_batch(Store(spark, given.masters), given.batch)
    )


def _watch(spark: SparkSession, given: Arguments) -> None:
    """merge new files from landing folders into the master tables, once or continuously"""
    store = Store(spark, given.masters)
    _print_snapshots(
        intake.merge_landing(
            LandingListing(spark, given.uploads), store, _build_leniency(given)
        )
    )
    if given.every:
        live.start_landing_stream(
            given.uploads, store, given.every, _build_leniency(given)
        ).awaitTermination()


def _stream_kpi(spark: SparkSession, given: Arguments) -> None:
    """update a KPI as raw rows arrive"""
    store = Store(spark, given.to)
    masters_store = Store(spark, given.masters)
    live.follow_kpi(
        given.kpi, given.inbox, masters_store, store, given.every, given.column
    ).awaitTermination()
    _print_latest_snapshot(store)


def _stream_lines(spark: SparkSession, given: Arguments) -> None:
    """clean raw order lines into an append-only table as they arrive"""
    store = Store(spark, given.to)
    live.start_clean_lines_stream(
        given.inbox, store, given.every, given.column
    ).awaitTermination()
    _print_latest_snapshot(store)


def _stream_warehouse(spark: SparkSession, given: Arguments) -> None:
    """upsert raw order lines into the warehouse as they arrive"""
    store = Store(spark, given.warehouse)
    live.follow_warehouse(
        given.inbox, store, given.every, given.column
    ).awaitTermination()
    _print_latest_snapshot(store)


def _load(spark: SparkSession, given: Arguments) -> None:
    """upsert the master tables into the warehouse"""
    source = Store(spark, given.masters).current()
    _print_snapshots(
        load.load_masters(source, Store(spark, given.warehouse, given.stop_after))
    )


def _load_database(spark: SparkSession, given: Arguments) -> None:
    """upsert the master tables into a relational database"""
    load_database(
        masters.read_masters(Store(spark, given.masters).current()),
        _build_database(spark, given),
    )


def _copy_database(spark: SparkSession, given: Arguments) -> None:
    """copy a relational database's two tables into a warehouse store"""
    _print_snapshots(
        copy_database(_build_database(spark, given), Store(spark, given.warehouse))
    )


def _report(spark: SparkSession, given: Arguments) -> None:
    """publish the four KPIs of one profile"""
    source = Store(spark, given.source).current()
    store = Store(spark, f"{given.reports}/{given.profile}")
    _print_snapshots(
        publish_report(given.profile, source, store, given.as_of, given.limit, given.tz)
    )


def _export(spark: SparkSession, given: Arguments) -> None:
    """export the master tables as CSV"""
    source = masters.read_masters(Store(spark, given.masters).current())
    _print_snapshots(export.export_masters(source, Store(spark, given.to)))


def _import_masters(spark: SparkSession, given: Arguments) -> None:
    """initialise an empty store from existing master data, given as Parquet tables or two CSV files"""
    import_fn = (
        export.import_masters
        if given.orders.endswith(".csv")
        else masters.adopt_masters
    )
    _print_snapshots(
        import_fn(Store(spark, given.masters), given.customers, given.orders)
    )


def _import_warehouse(spark: SparkSession, given: Arguments) -> None:
    """import two Parquet tables as the warehouse, if they satisfy its key and length constraints"""
    source = Warehouse(
        spark.read.parquet(given.customers), spark.read.parquet(given.orders)
    )
    _print_snapshots(adoption.adopt_warehouse(source, Store(spark, given.warehouse)))


def _sql(spark: SparkSession, given: Arguments) -> None:
    """run a SQL query against the warehouse"""
    warehouse = load.read_warehouse(Store(spark, given.warehouse).current())
    run_statement(warehouse, given.statement, given.parameters).show(
        given.rows, truncate=False
    )


def _show(spark: SparkSession, given: Arguments) -> None:
    """list the tables of a store's latest snapshot, or print one"""
    snapshot = Store(spark, given.store).current()
    if given.table:
        snapshot.read(given.table).show(given.rows, truncate=False)
    else:
        _print_snapshots(snapshot)


def _list_unused_folders(spark: SparkSession, given: Arguments) -> None:
    """list the folders of a store that its latest snapshots no longer reference"""
    for folder in Store(spark, given.store).unused_folders(given.keep):
        print(folder)


def _list_queries(_: SparkSession, __: Arguments) -> None:
    """list the named queries and their descriptions"""
    for package in QUERY_PACKAGES:
        print(package)
        for name, query in discover_queries(package).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """run a named query over a data folder"""
    queries = all_queries()
    if given.name not in queries:
        raise InvalidParameter(
            f"there is no query {given.name!r}; choose from {', '.join(sorted(queries))}"
        )
    query = queries[given.name]
    if "out_dir" in inspect.signature(query).parameters:
        query = partial(query, out_dir=given.out)
    result = query(spark, given.data)
    if given.out:
        result = publish_table(result, f"{given.out}/results", given.name)
    result.show(given.rows, truncate=False)


_WINDOW_OPTIONS = ("--as-of", "--limit", "--tz")
_LENIENCY_OPTIONS = ("--tolerant", "--time-format")
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], Sequence[str]]
] = {
    "daily": (
        _daily,
        (
            "--uploads",
            "--masters",
            "--warehouse",
            "--reports",
            *_WINDOW_OPTIONS,
            *_LENIENCY_OPTIONS,
        ),
    ),
    "ingest": (_ingest, ("--uploads", "--to", "--tolerant")),
    "check": (_check, ("--uploads", "--to", *_LENIENCY_OPTIONS)),
    "clean": (
        _clean,
        (
            "--uploads",
            "--masters",
            *_LENIENCY_OPTIONS,
            "--record-idle",
            "--stop-after",
            "--rows",
        ),
    ),
    "runs": (_list_runs, ("--masters", "--rows")),
    "merge-batches": (_merge_batches, ("--customers", "--orders", "--masters")),
    "withdraw": (_rollback_batch, ("--masters", "--batch")),
    "watch": (_watch, ("--uploads", "--masters", *_LENIENCY_OPTIONS, "--every")),
    "follow-kpi": (
        _stream_kpi,
        ("kpi", "--inbox", "--masters", "--to", "--every", "--column"),
    ),
    "follow-lines": (_stream_lines, ("--inbox", "--to", "--every", "--column")),
    "follow-warehouse": (
        _stream_warehouse,
        ("--inbox", "--warehouse", "--every", "--column"),
    ),
    "load": (_load, ("--masters", "--warehouse", "--stop-after")),
    "load-database": (_load_database, ("--masters", "--url", "--properties")),
    "copy-database": (_copy_database, ("--url", "--properties", "--warehouse")),
    "report": (_report, ("--profile", "--source", "--reports", *_WINDOW_OPTIONS)),
    "export": (_export, ("--masters", "--to")),
    "adopt-masters": (_import_masters, ("--customers", "--orders", "--masters")),
    "adopt-warehouse": (_import_warehouse, ("--customers", "--orders", "--warehouse")),
    "sql": (_sql, ("statement", "--warehouse", "--parameters", "--rows")),
    "show": (_show, ("store", "table", "--rows")),
    "unused": (_list_unused_folders, ("store", "--keep")),
    "queries": (_list_queries, ()),
    "query": (_run_query, ("name", "--data", "--out", "--rows")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Customer and order analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the job failed, was stopped or had its load rejected."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (TillbookError, AnalysisException, IllegalArgumentException) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
    return 0
