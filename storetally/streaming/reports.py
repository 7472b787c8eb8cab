"""Streaming jobs that incrementally refresh reports from visits and order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetally.analytics.products import trending_products
from storetally.functions.clock import DEFAULT_ZONE, hour_index_to_date, make_hour_index
from storetally.operators.attribution import lookup_product
from storetally.operators.facts import attributed_daily_sums
from storetally.operators.orders import (
    ACCEPTED,
    hourly_sales_lines,
    line_validation_status,
)
from storetally.operators.scope import Scope
from storetally.operators.visits import (
    filter_counted_visits,
    is_counted,
    with_local_time,
)
from storetally.plans import steps
from storetally.runtime import run_concurrently
from storetally.schemas import BRAND_DAY_KEY, BRAND_HOUR_KEY, DIMENSIONS, PATH
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse
from storetally.streaming.ledgers import LineLedger, VisitLedger
from storetally.streaming.runner import start_job


def refresh_reports(
    warehouse: Warehouse,
    sessions: DataFrame,
    order_lines: DataFrame,
    *,
    every: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Recompute the snapshot, the daily reports and the summary for every brand-day affected by either stream."""
    job_name = "refresh"
    visit_ledger = VisitLedger(warehouse, job_name, *DIMENSIONS)
    line_ledger = LineLedger(warehouse, job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_order_line = F.col("created_dt").isNotNull()
        scope = _get_affected_scope(batch_df, is_order_line, zone, *BRAND_DAY_KEY)
        run_concurrently(
            warehouse.spark,
            lambda: visit_ledger.record(
                filter_counted_visits(batch_df, zone), batch_id, scope
            ),
            lambda: line_ledger.record(batch_df.where(is_order_line), batch_id, scope),
        )
        mapping = warehouse.read(tables.PRODUCT_MAPPING)
        attributed = attributed_daily_sums(visit_ledger.counts(), mapping)
        steps.rebuild_daily_tables(
            warehouse,
            scope,
            visit_ledger.count_by,
            mapping,
            line_ledger.lines(),
            attributed,
        )

    return start_job(
        warehouse, job_name, _union_streams(sessions, order_lines), process_batch, every
    )


def refresh_product_performance(
    warehouse: Warehouse,
    sessions: DataFrame,
    order_lines: DataFrame,
    *,
    every: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Recompute the product-hour report for every brand-hour affected by either stream."""
    job_name = "performance"
    visit_ledger = VisitLedger(warehouse, job_name, PATH)
    line_ledger = LineLedger(warehouse, job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scope = _get_affected_scope(
            batch_df, line_validation_status() == ACCEPTED, zone, *BRAND_HOUR_KEY
        )
        run_concurrently(
            warehouse.spark,
            lambda: visit_ledger.record(
                filter_counted_visits(batch_df, zone), batch_id, scope
            ),
            lambda: line_ledger.record(hourly_sales_lines(batch_df), batch_id, scope),
        )
        mapping = warehouse.read(tables.PRODUCT_MAPPING)
        # The report aggregates by product and filters to the scope, so neither step is worth a shuffle here.
        facts = lookup_product(
            scope.narrow(visit_ledger.counts()),
            mapping,
            "product_id",
            "product_title",
            how="inner",
        )
        steps.write_product_performance(warehouse, scope, facts, line_ledger.lines())

    return start_job(
        warehouse, job_name, _union_streams(sessions, order_lines), process_batch, every
    )


def refresh_hourly_totals(
    warehouse: Warehouse,
    sessions: DataFrame,
    *,
    every: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Maintain running counts per local hour. Only the affected hours are overwritten, not the whole day."""
    job_name = "totals"
    visit_ledger = VisitLedger(warehouse, job_name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = filter_counted_visits(batch_df, zone)
        scope, _ = run_concurrently(
            warehouse.spark,
            lambda: Scope.touched_by(visits, *BRAND_HOUR_KEY),
            lambda: visit_ledger.record(visits, batch_id),
        )
        warehouse.replace(
            tables.HOURLY_TOTALS,
            scope.select(visit_ledger.count_by("date", "hour")),
            scope,
        )

    return start_job(warehouse, job_name, sessions, process_batch, every)


def refresh_trending_products(
    warehouse: Warehouse,
    sessions: DataFrame,
    *,
    window_hours: int = 3,
    leaders: int = 3,
    every: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Maintain each brand's most visited products over sliding windows that start at every local hour."""
    job_name = "trending"
    visit_ledger = VisitLedger(warehouse, job_name, PATH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = filter_counted_visits(batch_df, zone)
        # Windows cross midnight: a visit can affect the previous day, and recomputing a day needs the next day's visits.
        changed_scope, _ = run_concurrently(
            warehouse.spark,
            lambda: _get_surrounding_days(visits, window_hours - 1, 0),
            lambda: visit_ledger.record(visits, batch_id),
        )
        day_ends = changed_scope.keys.select(
            "brand", make_hour_index("date", F.lit(23)).alias("slot")
        )
        counts = _get_surrounding_days(day_ends, 0, window_hours - 1).select(
            visit_ledger.count_by("date", "hour", PATH)
        )
        top_products = trending_products(
            counts, warehouse.read(tables.PRODUCT_MAPPING), window_hours, leaders
        )
        warehouse.replace(
            tables.TRENDING_PRODUCTS, changed_scope.select(top_products), changed_scope
        )

    return start_job(warehouse, job_name, sessions, process_batch, every)


def _union_streams(sessions: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Union both streams so that they share one checkpoint. Columns missing from a row's source are null."""
    return sessions.unionByName(order_lines, allowMissingColumns=True)


def _get_affected_scope(
    batch_df: DataFrame, is_order_line: Column, zone: str, *keys: str
) -> Scope:
    """Return the scope of a unioned batch's counted visits and order lines in one pass, as each pass scans it all."""
    relevant_rows = with_local_time(batch_df.where(is_counted() | is_order_line), zone)
    keyed_rows = relevant_rows.withColumns(
        {
            "date": F.coalesce("date", "created_dt"),
            "hour": F.coalesce("hour", "created_hr"),
        }
    )
    return Scope.touched_by(keyed_rows, *keys)


def _get_surrounding_days(df: DataFrame, hours_before: int, hours_after: int) -> Scope:
    """Return the brand-days that overlap the range from ``hours_before`` to ``hours_after`` around any row's ``slot``."""
    first_day, last_day = (
        F.unix_date(hour_index_to_date(F.col("slot") + offset))
        for offset in (-hours_before, hours_after)
    )
    days = df.select("brand", F.explode(F.sequence(first_day, last_day)).alias("day"))
    return Scope.touched_by(
        days.withColumn("date", F.date_from_unix_date("day")), *BRAND_DAY_KEY
    )
