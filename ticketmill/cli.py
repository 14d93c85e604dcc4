"""Load incident reports, serve dashboard queries and run service-level reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ticketmill.jobs import dashboard, load, maintain, publish, summarise
from ticketmill.operators.requests import Request
from ticketmill.plans.catalog import Query, discover_queries
from ticketmill.policy import BACKLOG, CLOSED, RAISED
from ticketmill.schemas import CALENDAR
from ticketmill.session import build_session
from ticketmill.sources.database import SETTINGS_PREFIX, Database
from ticketmill.sources.department_map import read_departments
from ticketmill.sources.tables import stream_report_rows
from ticketmill.sources.text_export import export_incidents
from ticketmill.sources.warehouse import Warehouse
from ticketmill.streaming import feeds

_OPTIONS = {
    "--warehouse": {"help": "folder of the stored tables"},
    "--uploads": {"help": "folder to which workbooks are uploaded"},
    "--departments": {"help": "department map: an xlsx file or a Parquet table"},
    "--skip-rows": {
        "type": int,
        "default": 0,
        "help": "top rows that are never the header",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep polling at this interval",
    },
    "--publish": {"action": "store_true", "help": "send each load on to the database"},
    "--incidents": {"help": "existing incident table in Parquet"},
    "--raised": {"help": "existing daily rollup in Parquet"},
    "--start": {"help": "first month, as yyyy-MM-dd"},
    "--end": {"help": "last month, as yyyy-MM-dd"},
    "--group": {"action": "append", "help": "customer group; may be repeated"},
    "--granularity": {"choices": ["day", "week", "month"], "default": "day"},
    "--calendar": {
        "help": "calendar in Parquet; by default the database's, or Monday weeks"
    },
    "--to": {"help": "folder for the export"},
    "--data": {"help": "folder of input tables"},
    "--output": {
        "help": "new folder for the result in Parquet; by default a few rows are shown"
    },
    "--set": {
        "action": "append",
        "default": [],
        "help": "a parameter, such as as_of=2023-01-01",
    },
    "workbooks": {"nargs": "+", "help": "xlsx files"},
    "query": {
        "choices": list(discover_queries()),
        "metavar": "query",
        "help": "a name from 'list'",
    },
    "table": {"help": "a table of the warehouse, such as rejected_rows"},
}
_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    Request: Request.from_json,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, using ``spark`` if given or a new session otherwise."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except FileNotFoundError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketmill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, required: str, optional: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(action=handler)
        for option in required.split():
            subparser.add_argument(option, **_OPTIONS[option]).required = True
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])

    load_flags = "--uploads --departments --warehouse"
    request_flags = "--start --end --group"
    add_command("adopt", _adopt, "--incidents --raised --warehouse")
    add_command("import", _import, "--warehouse")
    add_command("check", _check, "workbooks --departments", "--output")
    add_command("load-latest", _load_latest, load_flags, "--skip-rows --publish")
    add_command("backfill", _backfill, load_flags, "--skip-rows --publish")
    add_command("watch", _watch, load_flags, "--skip-rows --publish --every")
    add_command("feed", _feed, "--data --departments --warehouse", "--every")
    add_command(
        "dashboard", _dashboard, request_flags, "--granularity --calendar --warehouse"
    )
    add_command("show", _show, "table --warehouse", "--output")
    add_command("remap", _remap, "--departments --warehouse")
    add_command("compact", _compact, "--warehouse")
    add_command("export", _export, "--warehouse --to")
    add_command("publish", _publish, "--warehouse")
    add_command("republish", _republish, "--warehouse")
    add_command("run", _run, "query --data", "--output --warehouse --set")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialise a warehouse from existing tables without copying them."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.incidents.adopt(options.incidents)
    warehouse.raised.adopt(options.raised)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the two summary tables of an existing database into a warehouse."""
    publish.import_summaries(_get_database(spark), Warehouse(spark, options.warehouse))


def _check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate and summarise workbooks without loading them."""
    summaries = summarise.summarise_paths(spark, options.workbooks, options.departments)
    if options.output:
        summaries.write(options.output)
    _write_or_show(summaries.overview(), None)


def _load_latest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the most recently uploaded workbook."""
    load.load_latest_upload(**_build_load_kwargs(spark, options))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every workbook in a folder."""
    load.load_upload_folder(**_build_load_kwargs(spark, options))


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load workbooks added or modified since the last run."""
    if options.every:
        feeds.poll_upload_folder(
            **_build_load_kwargs(spark, options), every=options.every
        )
    else:
        load.load_new_uploads(**_build_load_kwargs(spark, options))


def _build_load_kwargs(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, object]:
    return {
        "upload_folder": options.uploads,
        "department_map": options.departments,
        "warehouse": Warehouse(spark, options.warehouse),
        "skip_rows": options.skip_rows,
        "database": _get_database(spark) if options.publish else None,
    }


def _feed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream new sheet rows into both summary tables, live compliance and overdue alerts."""
    warehouse = Warehouse(spark, options.warehouse)
    interval_seconds = options.every
    departments = read_departments(spark, options.departments)

    def read_stream(*kinds: str) -> DataFrame:
        return stream_report_rows(spark, options.data, *kinds)

    feeds.wait_for(
        feeds.feed_incidents(
            read_stream(CLOSED, BACKLOG), departments, warehouse, every=interval_seconds
        ),
        feeds.feed_raised(read_stream(RAISED), warehouse, every=interval_seconds),
        feeds.feed_rejects(
            read_stream(CLOSED, BACKLOG, RAISED), warehouse, every=interval_seconds
        ),
        feeds.feed_compliance(
            read_stream(CLOSED, BACKLOG), warehouse, every=interval_seconds
        ),
        feeds.feed_overdue_alerts(
            read_stream(BACKLOG), warehouse, every=interval_seconds
        ),
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the JSON response to a request, from the warehouse if given or else the database."""
    if options.warehouse:
        warehouse = Warehouse.existing(spark, options.warehouse)
        tables = (warehouse.raised.read(), warehouse.incidents.read())
        calendar_df = None
    else:
        database = _get_database(spark)
        tables = publish.read_summaries(database)
        calendar_df = publish.read_calendar(database)
    if options.calendar:
        calendar_df = spark.read.schema(CALENDAR).parquet(options.calendar)
    request = options.start, options.end, options.group, options.granularity
    print(dashboard.build_dashboard_response(*tables, *request, calendar_df))


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a warehouse table or export it as plain Parquet."""
    tables = Warehouse.existing(spark, options.warehouse).tables
    if options.table not in tables:
        raise SystemExit(f"The tables are: {', '.join(tables)}.")
    _write_or_show(tables[options.table].read(), options.output)


def _remap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update stored department names to match the department map."""
    departments = read_departments(spark, options.departments)
    remapped_df = maintain.remap_departments(
        departments, Warehouse.existing(spark, options.warehouse)
    )
    print(f"{remapped_df.count()} incidents changed department")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact pending changes into snapshots and list the superseded folders."""
    for table in Warehouse.existing(spark, options.warehouse).tables.values():
        table.compact()
        for folder in table.superseded():
            print(folder)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the incident table as CSV and print the output path."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    print(export_incidents(warehouse.incidents.read(), options.to))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert changed rows from both summary tables into the database."""
    publish.publish_warehouse(
        Warehouse.existing(spark, options.warehouse), _get_database(spark)
    )


def _republish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert all rows from both summary tables, for example after a database restore."""
    warehouse = Warehouse.existing(spark, options.warehouse)
    publish.publish_warehouse(warehouse, _get_database(spark), everything=True)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a catalog query against a folder of tables."""
    query = discover_queries()[options.query]
    settings = dict(setting.partition("=")[::2] for setting in options.set)
    if options.warehouse:
        settings["warehouse_dir"] = options.warehouse
    _write_or_show(
        query(spark, options.data, **_parse_query_arguments(query, settings)),
        options.output,
    )


def _parse_query_arguments(query: Query, settings: dict[str, str]) -> dict[str, object]:
    """Parse string settings into the types declared in the query's signature."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if not settings.keys() <= parameters.keys():
        raise SystemExit(
            f"{query.__name__} takes: {', '.join(parameters) or 'no parameters'}."
        )
    return {
        name: _PARSERS.get(parameters[name].annotation, str)(raw_value)
        for name, raw_value in settings.items()
    }


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_session(spark)
    if database is None:
        raise SystemExit(f"Name the database in {SETTINGS_PREFIX}url.")
    return database


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=80)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
