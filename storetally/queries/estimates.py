"""Queries for approximate aggregates and statistical models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storetally.analytics import sketches
from storetally.functions.clock import DayRange
from storetally.models import (
    campaign_lift,
    cart_rates,
    hourly_traffic,
    product_types,
    segments,
    visit_scores,
)
from storetally.models.price_response import price_elasticity
from storetally.operators.facts import hourly_session_totals
from storetally.operators.reports import hourly_summary
from storetally.operators.tenants import build_brand_days
from storetally.operators.visits import filter_counted_visits, with_local_time
from storetally.queries.defaults import (
    DEFAULT_DATE_RANGE,
    TRAINING_CUTOFF,
    create_warehouse,
)
from storetally.runtime import materialize
from storetally.sinks.tables import ORDER_SKETCHES
from storetally.sources.inputs import Inputs


def approx_distinct_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct paths, campaigns and fact rows per brand and day."""
    return sketches.estimate_dimension_cardinality(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def approx_heavy_landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landing paths that account for at least 1% of a brand's visits."""
    return sketches.find_heavy_hitter_paths(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def approx_orders_over_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an order sketch per product and day, then estimate monthly distinct orders from the sketches alone."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(inputs)
    warehouse.replace(ORDER_SKETCHES, sketches.daily_order_sketches(inputs.order_lines))
    return sketches.estimate_orders_per_period(
        warehouse.read(ORDER_SKETCHES), F.trunc("date", "month").alias("month_start")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of net order value per brand."""
    return sketches.order_value_quantiles(Inputs(spark, data_dir).order_lines)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of visit arrival delay, which determine the lookback window a refresh needs."""
    return sketches.arrival_delay_quantiles(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions)
    )


def cart_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the add-to-cart probability of each recent human visit, alongside the actual outcome."""
    return visit_scores.predict_cart_propensity(
        with_local_time(Inputs(spark, data_dir).store_sessions), cutoff
    )


def score_unclassified_visits(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the bot probability of every unclassified visit, and of recent classified visits for validation."""
    return visit_scores.predict_bot_scores(
        with_local_time(Inputs(spark, data_dir).store_sessions), cutoff
    )


def infer_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type for every unlabeled product, and for a 20% holdout of labeled products for validation."""
    mapping_df = Inputs(spark, data_dir).product_mapping
    return product_types.infer_product_types(
        mapping_df, held_out=F.col("product_id") % 5 == 0
    )


def forecast_hourly_sessions(
    spark: SparkSession,
    data_dir: str,
    training_days: DayRange = DayRange(DEFAULT_DATE_RANGE.start, date(2025, 11, 4)),
) -> DataFrame:
    """Forecast each brand's visits for the 168 hours after the training period, alongside the actuals."""
    input_days = DayRange(
        training_days.start, hourly_traffic.week_after(training_days).end
    )
    return hourly_traffic.forecast_week(
        filter_counted_visits(Inputs(spark, data_dir).store_sessions, days=input_days),
        training_days,
    )


def adjust_hourly_sessions(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = DEFAULT_DATE_RANGE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the hourly summary with a session count adjusted for tracking outages and spikes."""
    inputs = Inputs(spark, data_dir)
    totals_df = materialize(
        hourly_session_totals(filter_counted_visits(inputs.store_sessions, days=days))
    )
    summary_df = hourly_summary(
        totals_df, build_brand_days(totals_df.select("brand").distinct(), days)
    )
    return hourly_traffic.adjust_summary(summary_df, inputs.order_lines, days, as_of)


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by traffic, cart rate and share of campaign visits."""
    inputs = Inputs(spark, data_dir)
    return segments.segment_products(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )


def smoothed_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed cart rates that remain stable for products with few visits."""
    inputs = Inputs(spark, data_dir)
    return cart_rates.smoothed_cart_rates(
        filter_counted_visits(inputs.store_sessions), inputs.product_mapping
    )


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of order line quantity for each brand."""
    inputs = Inputs(spark, data_dir)
    return price_elasticity(inputs.order_lines, inputs.product_mapping)


def campaign_incremental_sales(
    spark: SparkSession, data_dir: str, days: DayRange = DEFAULT_DATE_RANGE
) -> DataFrame:
    """Estimate each campaign's incremental sales over its products' baselines, with a standard error."""
    inputs = Inputs(spark, data_dir)
    visits_df = filter_counted_visits(inputs.store_sessions, days=days)
    return campaign_lift.incremental_sales(
        visits_df, inputs.product_mapping, inputs.order_lines, days
    )
