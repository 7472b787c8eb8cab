"""Table write steps shared by batch and streaming jobs. Each overwrites exactly the rows in its scope."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import load_timestamp
from storetally.operators import reports
from storetally.operators.facts import build_session_facts
from storetally.operators.orders import daily_product_orders
from storetally.operators.scope import Scope
from storetally.plans.journal import Journal
from storetally.runtime import run_concurrently
from storetally.schemas import DIMENSIONS
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse


def write_snapshot(
    warehouse: Warehouse, scope: Scope, counts: DataFrame, mapping: DataFrame | None
) -> None:
    """Write daily counts as cleaned, attributed facts. ``mapping`` may be None if the counts have product columns."""
    facts = build_session_facts(counts, mapping).withColumn(
        "created_at", load_timestamp()
    )
    warehouse.replace(tables.SESSION_SNAPSHOT, facts, scope)


def write_hourly_facts(
    warehouse: Warehouse, scope: Scope, counts: DataFrame, mapping: DataFrame | None
) -> None:
    """Write hourly counts as cleaned, attributed facts. ``mapping`` may be None if the counts have product columns."""
    facts = build_session_facts(counts, mapping, hourly=True).withColumn(
        "created_at", load_timestamp()
    )
    warehouse.replace(tables.HOURLY_FACTS, facts, scope)


def write_daily_reports(
    warehouse: Warehouse,
    scope: Scope,
    mapping: DataFrame,
    order_lines: DataFrame,
    journal: Journal | None = None,
) -> None:
    """Rebuild the type, path and campaign reports from the stored snapshot."""
    journal = journal or Journal(warehouse)
    facts = warehouse.read(tables.SESSION_SNAPSHOT)
    daily_reports = reports.build_daily_reports(
        facts, mapping, daily_product_orders(order_lines), scope
    )

    def write_report(table: tables.Table, df: DataFrame) -> None:
        journal.once(table.name, lambda: warehouse.replace(table, df, scope))

    run_concurrently(
        warehouse.spark,
        *(
            partial(write_report, *report)
            for report in zip(tables.DAILY_REPORTS, daily_reports)
        )
    )


def write_hourly_summary(warehouse: Warehouse, scope: Scope, totals: DataFrame) -> None:
    """Write 24 hourly summary rows for every brand-day in scope."""
    warehouse.replace(
        tables.HOURLY_SUMMARY, reports.hourly_summary(totals, scope.keys), scope
    )


def write_product_performance(
    warehouse: Warehouse, scope: Scope, hourly_facts: DataFrame, order_lines: DataFrame
) -> None:
    """Rebuild the hourly product performance report."""
    hourly_lines = order_lines.withColumns(
        {"date": F.col("created_dt"), "hour": F.col("created_hr")}
    )
    # Filter first: Spark cannot push the scope through the report's full outer join and would aggregate all brands.
    report = reports.hourly_product_performance(
        scope.narrow(hourly_facts), scope.narrow(hourly_lines)
    )
    timestamped_report = scope.select(report).withColumn("updated_at", load_timestamp())
    warehouse.replace(tables.PRODUCT_PERFORMANCE, timestamped_report, scope)


def rebuild_daily_tables(
    warehouse: Warehouse,
    scope: Scope,
    count_by: Callable[..., DataFrame],
    mapping: DataFrame,
    order_lines: DataFrame,
    attributed: DataFrame | None = None,
) -> None:
    """Rebuild the snapshot, daily reports and hourly summary from visits.

    ``count_by(*keys)`` returns visit counts grouped by brand and ``keys``. If daily counts by all dimensions are
    already available with product columns, pass them as ``attributed``.
    """

    def rebuild_snapshot_and_reports() -> None:
        if attributed is None:
            write_snapshot(
                warehouse, scope, scope.select(count_by("date", *DIMENSIONS)), mapping
            )
        else:
            write_snapshot(warehouse, scope, scope.select(attributed), mapping=None)
        write_daily_reports(warehouse, scope, mapping, order_lines)

    def rebuild_summary() -> None:
        write_hourly_summary(warehouse, scope, scope.select(count_by("date", "hour")))

    run_concurrently(warehouse.spark, rebuild_snapshot_and_reports, rebuild_summary)
