"""Data quality checks on source feeds and stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storetally.analytics import audits, fetch_audits
from storetally.functions.clock import DayRange
from storetally.operators.orders import daily_product_orders
from storetally.operators.reports import build_daily_reports
from storetally.operators.tenants import filter_configured_brands
from storetally.operators.visits import filter_counted_visits
from storetally.queries.defaults import DEFAULT_DATE_RANGE, TODAY
from storetally.sources.inputs import Inputs


def check_serving_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with values that would exceed length limits or collide in the serving tables."""
    return audits.find_serving_limit_violations(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def check_report_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily report rows with out-of-range rates or incomplete keys for the serving tables."""
    inputs = Inputs(spark, data_dir)
    reports = build_daily_reports(
        inputs.session_snapshot,
        inputs.product_mapping,
        daily_product_orders(inputs.order_lines),
    )
    return audits.find_report_limit_violations(reports.by_path, reports.by_campaign)


def stale_snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot rows and sessions per day whose product or title differs from the current mapping."""
    inputs = Inputs(spark, data_dir)
    return audits.find_stale_product_facts(
        inputs.session_snapshot, inputs.product_mapping
    )


def reconcile_snapshot_with_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily snapshot against raw visits to identify dates that need a backfill."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_snapshot(
        inputs.session_snapshot, filter_counted_visits(inputs.store_sessions)
    )


def visits_missed_by_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's visits that a refresh at 23:00 would miss."""
    return audits.count_visits_missed_by_last_run(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def reconcile_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that totals match across the three API reports for each shop and date."""
    return fetch_audits.reconcile_report_totals(Inputs(spark, data_dir).report_pages)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each day's session count between successive fetches of its report."""
    return fetch_audits.fetch_revisions(Inputs(spark, data_dir).report_pages)


def repeated_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches with duplicate rows for the same dimension values, which a load would double-count."""
    return fetch_audits.find_duplicate_report_rows(Inputs(spark, data_dir).report_pages)


def api_throttle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize throttled requests and wait time in seconds by shop, report and date."""
    return fetch_audits.throttle_report(Inputs(spark, data_dir).report_pages)


def plan_backfill_ranges(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return the date ranges to refetch for each configured brand, with the reason."""
    inputs = Inputs(spark, data_dir)
    return fetch_audits.find_ranges_to_refetch(
        inputs.report_pages, filter_configured_brands(inputs.brands), days
    )


def catalog_freshness(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report the age of each configured brand's catalog and flag sync markers that mask a failed sync."""
    inputs = Inputs(spark, data_dir)
    brands = filter_configured_brands(inputs.brands)
    return fetch_audits.catalog_freshness(
        inputs.catalog_pages, inputs.sync_state, brands, today
    )
