"""Traffic and campaign analysis queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storetally.analytics import campaigns, traffic
from storetally.functions.clock import DayRange
from storetally.operators.visits import filter_counted_visits
from storetally.queries.defaults import DEFAULT_DATE_RANGE, TODAY
from storetally.sources.inputs import Inputs


def brand_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits, carts, orders, sales and order value per brand and day."""
    inputs = Inputs(spark, data_dir)
    return traffic.daily_funnel(
        filter_counted_visits(inputs.store_sessions), inputs.order_lines
    )


def channel_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each brand's traffic by source, medium and campaign."""
    return traffic.channel_subtotals(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def bot_share_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referrer's share of bot visits and their effect on its cart rate."""
    return traffic.bot_share_by_referrer(Inputs(spark, data_dir).store_sessions)


def intraday_pacing(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Compare each day's visits with the previous week's, hour by hour."""
    return traffic.intraday_pacing(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions), days
    )


def hourly_traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DayRange(date(2025, 10, 15), TODAY),
) -> DataFrame:
    """Detect hours whose visit count deviates sharply from the same hour over the previous two weeks."""
    return traffic.detect_hourly_anomalies(Inputs(spark, data_dir).store_sessions, days)


def tracking_outages(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Detect periods in which a brand received orders but recorded no visits."""
    inputs = Inputs(spark, data_dir)
    return traffic.detect_tracking_outages(
        filter_counted_visits(inputs.store_sessions, days=days),
        inputs.order_lines,
        days,
    )


def campaign_sales_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate daily orders and sales to campaigns in proportion to their visits."""
    inputs = Inputs(spark, data_dir)
    return campaigns.allocate_sales_to_campaigns(
        filter_counted_visits(inputs.store_sessions),
        inputs.product_mapping,
        inputs.order_lines,
    )


def campaign_totals_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign totals using case- and accent-insensitive campaign names."""
    return campaigns.normalized_campaign_totals(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def campaigns_on_inactive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign traffic that lands on draft or archived products."""
    inputs = Inputs(spark, data_dir)
    return campaigns.inactive_product_traffic(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )
