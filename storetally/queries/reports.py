"""Session facts and standard reports, computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from storetally.functions.clock import DEFAULT_ZONE, DayRange
from storetally.operators import facts, orders, reports
from storetally.operators.tenants import build_brand_days, filter_configured_brands
from storetally.operators.visits import filter_counted_visits
from storetally.queries.defaults import DEFAULT_DATE_RANGE
from storetally.sources.inputs import Inputs


def _build_path_facts(inputs: Inputs) -> DataFrame:
    return facts.hourly_path_facts(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )


def hourly_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, carts, orders, units, net sales and conversion rate per product and local hour."""
    inputs = Inputs(spark, data_dir)
    return reports.hourly_product_performance(
        _build_path_facts(inputs), inputs.order_lines
    )


def hourly_product_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic metrics of the hourly product report."""
    return reports.hourly_product_traffic(_build_path_facts(Inputs(spark, data_dir)))


def hourly_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales metrics of the hourly product report."""
    return orders.hourly_product_sales(Inputs(spark, data_dir).order_lines)


def active_product_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which each product had visits, sales or both."""
    inputs = Inputs(spark, data_dir)
    return reports.active_product_hours(_build_path_facts(inputs), inputs.order_lines)


def daily_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders per product and day."""
    return orders.daily_product_orders(Inputs(spark, data_dir).order_lines)


def daily_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshot sessions and cart rate by day, page type and product type."""
    inputs = Inputs(spark, data_dir)
    return reports.daily_by_type(inputs.session_snapshot, inputs.product_mapping)


def daily_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshot sessions, cart rate and conversion rate by day and landing path."""
    inputs = Inputs(spark, data_dir)
    daily_orders_df = orders.daily_product_orders(inputs.order_lines)
    return reports.daily_by_path(
        inputs.session_snapshot, inputs.product_mapping, daily_orders_df
    )


def daily_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshot campaign traffic, cart rate and conversion rate by day, path, campaign and referrer."""
    inputs = Inputs(spark, data_dir)
    daily_orders_df = orders.daily_product_orders(inputs.order_lines)
    return reports.daily_by_campaign(
        inputs.session_snapshot, inputs.product_mapping, daily_orders_df
    )


def hourly_summary(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Return total and add-to-cart visit counts for all 24 hours of every configured brand and day."""
    inputs = Inputs(spark, data_dir)
    totals_df = facts.hourly_session_totals(
        filter_counted_visits(inputs.store_sessions, DEFAULT_ZONE, days)
    )
    return reports.hourly_summary(
        totals_df, build_brand_days(filter_configured_brands(inputs.brands), days)
    )


def daily_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw visits by local day and the eight dimensions, enriched with each path's product."""
    inputs = Inputs(spark, data_dir)
    return facts.daily_session_facts(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )


def hourly_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw visits by local hour and the eight dimensions, enriched with each path's product."""
    inputs = Inputs(spark, data_dir)
    return facts.hourly_session_facts(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )


def hourly_totals_in_zone(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Count visits per wall-clock hour in the given time zone, numbering the hours sequentially within each day."""
    visits_df = filter_counted_visits(Inputs(spark, data_dir).store_sessions, zone)
    return facts.with_hour_position(facts.hourly_session_totals(visits_df))


def top_sessions_page(
    spark: SparkSession, data_dir: str, limit: int = 1000, offset: int = 0
) -> DataFrame:
    """Return one page of snapshot rows per brand and day, ranked by descending session count."""
    return facts.paginate_top_sessions(
        Inputs(spark, data_dir).session_snapshot, limit, offset
    )
