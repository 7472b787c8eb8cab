"""Command-line interface with one subcommand per scheduled or manually triggered job."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from inspect import signature
from pathlib import Path
from pkgutil import resolve_name

from storetally.functions.clock import DEFAULT_ZONE, DayRange, parse_day
from storetally.operators.scope import Scope
from storetally.operators.tenants import select_brands
from storetally.plans import (
    backfill,
    catalog,
    compaction,
    fetch,
    landing,
    maintenance,
    publishing,
    rebuild,
)
from storetally.queries import get_query_registry
from storetally.runtime import build_session
from storetally.sinks import tables
from storetally.sinks.serving import ServingDatabase
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs, stream_table
from storetally.sources.order_database import OrderDatabase
from storetally.sources.report_pages import ENVELOPE_KEY, PAGE_SIZE
from storetally.streaming import ingest, reports

BACKFILLS = {
    "daily": backfill.backfill_daily,
    "summary": backfill.backfill_hourly_summary,
    "performance": backfill.backfill_product_performance,
}
# Maps each stream name to its job function and source tables.
STREAMS = {
    "reports": (reports.refresh_reports, "store_sessions", "order_lines"),
    "performance": (
        reports.refresh_product_performance,
        "store_sessions",
        "order_lines",
    ),
    "totals": (reports.refresh_hourly_totals, "store_sessions"),
    "trending": (reports.refresh_trending_products, "store_sessions"),
    "visits": (ingest.land_visits, "store_sessions"),
    "report-pages": (ingest.load_report_pages, "report_pages"),
    "catalog-pages": (ingest.apply_catalog_pages, "catalog_pages"),
}
OPTIONS = {
    "inputs": {
        "required": True,
        "help": "folder that holds <table>.parquet for each input table",
    },
    "warehouse": {"required": True, "help": "folder of the tables that jobs write"},
    "shards": {
        "type": int,
        "help": "partitions per day in new tables; by default spark.storetally.shards, or 1",
    },
    "start": {
        "required": True,
        "type": parse_day,
        "help": "first local day, YYYY-MM-DD",
    },
    "end": {"required": True, "type": parse_day, "help": "last local day, included"},
    "days": {
        "type": DayRange.from_text,
        "help": "the period to cover, as YYYY-MM-DD..YYYY-MM-DD",
    },
    "tag": {"help": "run only for the brand with this tag"},
    "index": {"type": int, "help": "run only for the brand with this index"},
    "today": {"type": parse_day, "help": "the current local day, if not the clock's"},
    "zone": {
        "default": DEFAULT_ZONE,
        "help": "time zone of the business day (default: %(default)s)",
    },
    "name": {
        "help": "record progress under this name, and resume a stopped run that had it"
    },
    "page-size": {
        "type": int,
        "default": PAGE_SIZE,
        "help": "rows in a full report page (default: %(default)s)",
    },
    "envelope": {
        "default": ENVELOPE_KEY,
        "help": "key under which reports are answered (default: %(default)s)",
    },
    "storefront": {
        "required": True,
        "type": resolve_name,
        "help": "module:function that returns a LiveStorefront",
    },
    "databases": {
        "required": True,
        "type": resolve_name,
        "help": "module:function that returns TenantDatabases",
    },
    "imported-orders": {
        "action": "store_true",
        "help": "read order lines from where import-orders stored them",
    },
    "table": {
        "default": "order_lines",
        "help": "the database's table of order lines (default: %(default)s)",
    },
    "loose-paths": {
        "action": "store_true",
        "help": "match landing paths whatever their case and accents",
    },
    "every": {
        "help": "keep running at this interval, such as '1 hour'; by default stop when caught up"
    },
    "batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "jdbc-url": {"required": True, "help": "address of the database"},
    "jdbc-properties": {
        "type": Path,
        "help": "JSON file of connection properties, such as user and password",
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}


def _init(inputs: Inputs, args: Namespace) -> None:
    """Initialize a warehouse from the exported mapping, sync state and snapshot, overwriting those three tables."""
    maintenance.import_tables(
        inputs, _open_warehouse(inputs, args), *tables.IMPORTED_TABLES
    )


def _migrate(inputs: Inputs, args: Namespace) -> None:
    """Create missing tables and add missing columns."""
    for table, columns in maintenance.migrate(_open_warehouse(inputs, args)).items():
        print(f"{table}: added {', '.join(columns)}")


def _sync_catalog(inputs: Inputs, args: Namespace) -> None:
    """Sync today's catalog for every brand that is due for a sync."""
    brands = select_brands(inputs.brands, args.tag, args.index)
    catalog.sync_catalog(
        _open_warehouse(inputs, args),
        brands,
        inputs.catalog_pages,
        args.today,
        args.zone,
    )


def _refresh(inputs: Inputs, args: Namespace) -> None:
    """Run the hourly refresh: sync catalogs, then reload today's snapshot, daily reports and summary."""
    backfill.refresh_today(
        inputs, _open_warehouse(inputs, args), _build_run_options(args)
    )


def _backfill(inputs: Inputs, args: Namespace) -> None:
    """Backfill a date range from landed API responses."""
    BACKFILLS[args.which](
        inputs,
        _open_warehouse(inputs, args),
        args.start,
        args.end,
        _build_run_options(args),
    )


def _fetch(inputs: Inputs, args: Namespace) -> None:
    """Fetch a date range from the shops' APIs, land the responses, and load every fact table and report."""
    warehouse = _open_warehouse(inputs, args)
    storefront = args.storefront()
    outcomes = fetch.fetch_and_load(
        inputs, warehouse, storefront, args.start, args.end, _build_run_options(args)
    )
    outcomes.where("NOT loaded").show()


def _compact(inputs: Inputs, args: Namespace) -> None:
    """Deduplicate analytics responses and archive superseded fetches."""
    compaction.compact_responses(
        _open_warehouse(inputs, args), args.days, args.page_size
    )


def _import_orders(inputs: Inputs, args: Namespace) -> None:
    """Import order lines for a date range from the shops' database, overwriting the stored ones."""
    source = OrderDatabase(
        inputs.spark, args.jdbc_url, args.table, _load_jdbc_properties(args)
    )
    brands = select_brands(inputs.brands, args.tag, args.index)
    landing.import_order_lines(
        _open_warehouse(inputs, args), source, brands, args.start, args.end
    )


def _rebuild(inputs: Inputs, args: Namespace) -> None:
    """Rebuild every fact table and report for a date range from raw visits."""
    rebuild.rebuild_from_visits(
        inputs, _open_warehouse(inputs, args), args.start, args.end, args.zone
    )


def _restate(inputs: Inputs, args: Namespace) -> None:
    """Rebuild the days that received new visits or order lines since the last restatement."""
    rebuild.restate_touched_days(inputs, _open_warehouse(inputs, args), zone=args.zone)


def _repair(inputs: Inputs, args: Namespace) -> None:
    """Backfill missing product IDs and titles in both fact tables."""
    warehouse = _open_warehouse(inputs, args)
    for table in (tables.SESSION_SNAPSHOT, tables.HOURLY_FACTS):
        maintenance.backfill_product_columns(
            warehouse, warehouse.read(tables.PRODUCT_MAPPING), table, args.days
        )


def _adjust(inputs: Inputs, args: Namespace) -> None:
    """Populate the summary's adjusted session count for a range of at least seven days."""
    days = DayRange(args.start, args.end)
    maintenance.fill_adjusted_sessions(
        _open_warehouse(inputs, args), inputs.order_lines, days, zone=args.zone
    )


def _publish(inputs: Inputs, args: Namespace) -> None:
    """Overwrite a date range of one table in the serving database."""
    table = next(table for table in tables.SERVED_TABLES if table.name == args.which)
    days = DayRange(args.start, args.end)
    brands = select_brands(inputs.brands, args.tag, args.index)
    database = ServingDatabase(inputs.spark, args.jdbc_url, _load_jdbc_properties(args))
    database.publish(
        _open_warehouse(inputs, args).read(table, days),
        table.name,
        Scope.of_range(brands, days),
    )


def _publish_tenants(inputs: Inputs, args: Namespace) -> None:
    """Overwrite a date range of the three daily reports in each brand's tenant database."""
    warehouse = _open_warehouse(inputs, args)
    outcomes = publishing.publish_tenant_reports(
        warehouse, inputs.brands, args.databases(), args.start, args.end
    )
    outcomes.where("outcome <> 'published'").orderBy("outcome", "brand").show(
        truncate=80
    )
    if failed_count := outcomes.where("outcome = 'failed'").count():
        raise SystemExit(f"{failed_count} brands could not be published.")


def _stream(inputs: Inputs, args: Namespace) -> None:
    """Stream new files from the input directories, resuming from the job's last checkpoint."""
    job, *source_tables = STREAMS[args.which]
    streams = (
        stream_table(inputs.spark, inputs.path_of(name), name, args.batch_bytes)
        for name in source_tables
    )
    job_params = signature(job).parameters.keys() & {
        "every",
        "zone",
        "page_size",
        "envelope",
    }
    job(
        _open_warehouse(inputs, args),
        *streams,
        **{name: getattr(args, name) for name in job_params},
    ).awaitTermination()


def _query(inputs: Inputs, args: Namespace) -> None:
    """Run a predefined query."""
    query = get_query_registry()[args.which]
    date_options = {"days": args.days, "today": args.today}
    query_kwargs = {
        name: value for name, value in date_options.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - signature(query).parameters.keys():
        raise SystemExit(f"{args.which} does not take --{unsupported.pop()}.")
    result = query(inputs.spark, args.inputs, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _open_warehouse(inputs: Inputs, args: Namespace) -> Warehouse:
    return Warehouse(inputs.spark, args.warehouse, shards=args.shards)


def _build_run_options(args: Namespace) -> backfill.RunOptions:
    return backfill.RunOptions(
        **{
            name: getattr(args, name)
            for name in signature(backfill.RunOptions).parameters
        }
    )


def _load_jdbc_properties(args: Namespace) -> dict[str, str]:
    return json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}


def _get_docstring_summaries(functions: Mapping[str, Callable]) -> dict[str, str]:
    return {
        name: function.__doc__.splitlines()[0] for name, function in functions.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "storetally", description="Traffic and conversion reports for online shops."
    )
    parser.set_defaults(inputs=None, shards=None, name=None, imported_orders=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable,
        options: str,
        choices: Mapping[str, str] | None = None,
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "which",
                choices=list(choices),
                metavar="which",
                help="one of those listed below",
            )
            subparser.formatter_class = argparse.RawDescriptionHelpFormatter
            subparser.epilog = "\n".join(
                f"{choice:32}{summary}".rstrip() for choice, summary in choices.items()
            )
        for option in options.split():
            subparser.add_argument(f"--{option}", **OPTIONS[option])

    load_options = "inputs warehouse shards tag index today zone page-size envelope loose-paths imported-orders"
    table_choices = {table.name: "" for table in tables.SERVED_TABLES}
    stream_choices = _get_docstring_summaries(
        {name: job for name, (job, *_) in STREAMS.items()}
    )
    add_command("init", _init, "inputs warehouse shards")
    add_command("migrate", _migrate, "warehouse shards")
    add_command(
        "sync-catalog", _sync_catalog, "inputs warehouse shards tag index today zone"
    )
    add_command("refresh", _refresh, load_options)
    add_command(
        "backfill",
        _backfill,
        f"{load_options} start end name",
        _get_docstring_summaries(BACKFILLS),
    )
    add_command("fetch", _fetch, f"{load_options} start end storefront")
    add_command("compact", _compact, "warehouse shards days page-size")
    add_command(
        "import-orders",
        _import_orders,
        "inputs warehouse shards start end tag index jdbc-url jdbc-properties table",
    )
    add_command(
        "rebuild", _rebuild, "inputs warehouse shards start end zone imported-orders"
    )
    add_command("restate", _restate, "inputs warehouse shards zone imported-orders")
    add_command("repair", _repair, "warehouse days")
    add_command("adjust", _adjust, "inputs warehouse start end zone imported-orders")
    add_command(
        "publish",
        _publish,
        "inputs warehouse start end tag index jdbc-url jdbc-properties",
        table_choices,
    )
    add_command(
        "publish-tenants", _publish_tenants, "inputs warehouse start end databases"
    )
    add_command(
        "stream",
        _stream,
        "inputs warehouse shards every batch-bytes zone page-size envelope",
        stream_choices,
    )
    add_command(
        "query",
        _query,
        "inputs days today output",
        _get_docstring_summaries(get_query_registry()),
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Failures exit with a non-zero status so that the scheduler can detect them."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storetally").setLevel(logging.INFO)
    inputs = Inputs(build_session(), args.inputs)
    if args.imported_orders:
        inputs = Inputs(
            inputs.spark,
            args.inputs,
            order_lines=_open_warehouse(inputs, args).read(tables.ORDER_LINES),
        )
    args.run(inputs, args)
