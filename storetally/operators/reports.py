"""The standard reports: three daily reports, the 24-hour summary and hourly product performance.

For a single report, facts are aggregated before any join, so a hot landing page contributes only a few rows to the
mapping and order joins. Daily reports redo the product lookup instead of relying on the ids stored with facts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import explode_hours
from storetally.functions.measures import (
    fraction_or_zero,
    percent_or_null,
    percent_or_zero,
    sum_measures,
    fill_nulls_with_zero,
)
from storetally.functions.text import fill_default, is_non_empty
from storetally.operators.attribution import PAGE_KEYS, lookup_product
from storetally.operators.joins import lookup_join
from storetally.operators.orders import hourly_product_sales, hourly_sales_lines
from storetally.operators.scope import Scope
from storetally.runtime import materialize
from storetally.schemas import (
    BRAND_DAY_KEY,
    BRAND_HOUR_KEY,
    CARTS,
    COUNT_MEASURES,
    PATH,
    PRODUCT_DAY_KEY,
    PRODUCT_HOUR_KEY,
    UNKNOWN,
)

CAMPAIGN_KEYS = (PATH, "utm_campaign", "referrer_name")

# Grouping keys of each daily report within a brand-day.
_REPORT_KEYS = {
    "type": ("landing_page_type", "product_type"),
    "path": (PATH, "product_id", "orders"),
    "campaign": (*CAMPAIGN_KEYS, "product_id", "orders"),
}


class DailyReports(NamedTuple):
    """The three reports built from the daily snapshot."""

    by_type: DataFrame
    by_path: DataFrame
    by_campaign: DataFrame


def daily_by_type(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute sessions and cart rate (as a fraction) by day, landing page type and product type."""
    return _build_type_report(
        lookup_product(
            _aggregate_daily(facts, "landing_page_type", PATH), mapping, "product_type"
        )
    )


def daily_by_path(
    facts: DataFrame, mapping: DataFrame, daily_orders: DataFrame
) -> DataFrame:
    """Compute sessions, cart rate and conversion rate by day and landing path."""
    return _build_path_report(
        _with_orders(_aggregate_daily(facts, PATH), mapping, daily_orders)
    )


def daily_by_campaign(
    facts: DataFrame, mapping: DataFrame, daily_orders: DataFrame
) -> DataFrame:
    """Compute sessions, cart rate and conversion rate of campaign traffic by day, path, campaign and referrer."""
    return _build_campaign_report(
        _with_orders(_aggregate_daily(facts, *CAMPAIGN_KEYS), mapping, daily_orders)
    )


def build_daily_reports(
    facts: DataFrame,
    mapping: DataFrame,
    daily_orders: DataFrame,
    scope: Scope | None = None,
) -> DailyReports:
    """Build all three daily reports, optionally limited to a scope, in one pass over facts, mapping and orders.

    Facts are shuffled once, by page. The join to products and orders and the per-report aggregation share that shuffle.
    """
    if scope is not None:
        facts = scope.select(facts)
        daily_orders = scope.narrow(daily_orders)
    products = _with_orders_by_day(mapping, daily_orders)
    attributed = lookup_product(
        facts.select(
            *BRAND_DAY_KEY, "landing_page_type", *CAMPAIGN_KEYS, *COUNT_MEASURES
        ),
        products,
        "product_id",
        "product_type",
        "orders_by_day",
        by_page=True,
    )
    aggregated = materialize(
        _aggregate_per_report(
            attributed.withColumn("orders", F.try_element_at("orders_by_day", "date"))
        )
    )
    by_type, by_path, by_campaign = (
        aggregated.where(F.col("report") == name) for name in _REPORT_KEYS
    )
    return DailyReports(
        _build_type_report(by_type),
        _build_path_report(by_path),
        _build_campaign_report(by_campaign),
    )


def _with_orders_by_day(mapping: DataFrame, daily_orders: DataFrame) -> DataFrame:
    """Add each product's order counts to its mapping rows, as a map with at most one entry per day."""
    orders_by_day = F.map_from_entries(
        F.collect_list(F.struct("date", "orders"))
    ).alias("orders_by_day")
    product_orders = (
        daily_orders.dropna(subset="date")
        .groupBy("brand", F.col("product_id").alias("_sold_as"))
        .agg(orders_by_day)
    )
    keyed_mapping = mapping.withColumn("_sold_as", F.col("product_id").cast("string"))
    return lookup_join(keyed_mapping, product_orders, ["brand", "_sold_as"], "left")


def _aggregate_per_report(attributed: DataFrame) -> DataFrame:
    """Aggregate by page, day and ``report``. As with grouping sets, keys that a report does not use are null."""
    report = F.col("report")
    exploded = attributed.withColumn("report", F.explode(F.lit(list(_REPORT_KEYS))))
    exploded = exploded.where(
        (report != "campaign") | F.col("utm_campaign").isNotNull()
    )
    grouping_cols = (
        F.when(
            report.isin([name for name, keys in _REPORT_KEYS.items() if key in keys]),
            F.col(key),
        ).alias(key)
        for key in sorted(set().union(*_REPORT_KEYS.values()))
    )
    return _aggregate_daily(exploded, *PAGE_KEYS, "report", *grouping_cols).drop(
        *PAGE_KEYS
    )


def _aggregate_daily(facts: DataFrame, *keys: Column | str) -> DataFrame:
    return facts.groupBy(*BRAND_DAY_KEY, *keys).agg(*sum_measures(*COUNT_MEASURES))


def _with_orders(
    traffic: DataFrame, mapping: DataFrame, daily_orders: DataFrame
) -> DataFrame:
    """Join each row to its product's total orders for the day, so the conversion rate can exceed 100%."""
    attributed = lookup_product(traffic, mapping, "product_id")
    return lookup_join(attributed, daily_orders, PRODUCT_DAY_KEY, "left")


def _build_type_report(traffic: DataFrame) -> DataFrame:
    product_type = fill_default("product_type", UNKNOWN, blank=False).alias(
        "product_type"
    )
    by_type = _aggregate_daily(traffic, "landing_page_type", product_type)
    return by_type.withColumn("add_to_cart_rate", fraction_or_zero(CARTS, "sessions"))


def _build_path_report(attributed: DataFrame) -> DataFrame:
    cart_rate = fraction_or_zero(CARTS, "sessions").alias("add_to_cart_rate")
    return attributed.select(
        *BRAND_DAY_KEY,
        PATH,
        "product_id",
        *COUNT_MEASURES,
        cart_rate,
        *_rate_pct_columns(),
    )


def _build_campaign_report(attributed: DataFrame) -> DataFrame:
    campaign_traffic = attributed.where(F.col("utm_campaign").isNotNull())
    return campaign_traffic.select(
        *BRAND_DAY_KEY,
        *CAMPAIGN_KEYS,
        "product_id",
        *COUNT_MEASURES,
        *_rate_pct_columns(),
    )


def _rate_pct_columns() -> list[Column]:
    return [
        percent_or_zero(CARTS, "sessions").alias("add_to_cart_rate_pct"),
        percent_or_zero(F.zeroifnull("orders"), "sessions").alias(
            "conversion_rate_pct"
        ),
    ]


def fill_missing_hours(totals: DataFrame, days: DataFrame) -> DataFrame:
    """Return exactly 24 rows for each brand-day in ``days``, zero-filling the measures of hours missing from ``totals``."""
    measures = [name for name in totals.columns if name not in BRAND_HOUR_KEY]
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", F.struct(*measures))))
    # Join at the daily grain and explode afterwards, so the empty hours are never shuffled.
    totals_by_day = (
        totals.groupBy(*BRAND_DAY_KEY).agg(by_hour.alias("by_hour")).hint("merge")
    )
    hours = (
        days.select(*BRAND_DAY_KEY)
        .join(totals_by_day, list(BRAND_DAY_KEY), "left")
        .withColumn("hour", explode_hours())
    )
    return hours.selectExpr(
        *BRAND_HOUR_KEY,
        *(f"coalesce(by_hour[hour].{name}, 0) AS {name}" for name in measures),
    )


def hourly_summary(totals: DataFrame, days: DataFrame) -> DataFrame:
    """Build the gap-filled 24-hour series for each brand-day. The adjusted session count is left null on load."""
    return fill_missing_hours(
        totals.select(*BRAND_DAY_KEY, "hour", *COUNT_MEASURES), days
    ).select(
        *BRAND_DAY_KEY,
        "hour",
        F.col("sessions").alias("number_of_sessions"),
        F.col(CARTS).alias("number_of_atc_sessions"),
        F.lit(None).cast("bigint").alias("adjusted_number_of_sessions"),
    )


def hourly_product_traffic(hourly_facts: DataFrame) -> DataFrame:
    """Aggregate title, visits and cart visits per product and local hour, across all of the product's paths."""
    attributed = hourly_facts.where(is_non_empty("product_id"))
    return attributed.groupBy(*PRODUCT_HOUR_KEY).agg(
        F.max("product_title").alias("product_title"), *sum_measures(*COUNT_MEASURES)
    )


def active_product_hours(hourly_facts: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the product-hours that had traffic, sales or both."""
    traffic_hours = hourly_facts.where(is_non_empty("product_id")).select(
        *PRODUCT_HOUR_KEY, F.lit(True).alias("visit")
    )
    sales_hours = hourly_sales_lines(order_lines).select(
        *PRODUCT_HOUR_KEY, F.lit(False).alias("visit")
    )
    return (
        traffic_hours.unionByName(sales_hours)
        .groupBy(*PRODUCT_HOUR_KEY)
        .agg(
            F.bool_or("visit").alias("has_traffic"),
            F.bool_or(~F.col("visit")).alias("has_sales"),
        )
    )


def hourly_product_performance(
    hourly_facts: DataFrame, order_lines: DataFrame, *, null_rates: bool = False
) -> DataFrame:
    """Compute traffic, orders, units, net sales, cart rate and conversion rate per product and local hour.

    Both rates are percentages. In hours with sales but no visits they are 0, or null with ``null_rates``.
    """
    percent_fn = percent_or_null if null_rates else percent_or_zero
    sales = hourly_product_sales(order_lines).withColumnRenamed(
        "product_title", "line_item"
    )
    return (
        hourly_product_traffic(hourly_facts)
        .join(sales, list(PRODUCT_HOUR_KEY), "full")
        .select(
            *PRODUCT_HOUR_KEY,
            F.coalesce("product_title", "line_item", F.lit(UNKNOWN)).alias(
                "product_title"
            ),
            *fill_nulls_with_zero(
                *COUNT_MEASURES, "orders", "units_sold", "total_sales"
            ),
        )
        .withColumns(
            {
                "add_to_cart_rate": percent_fn(CARTS, "sessions"),
                "cvr": percent_fn("orders", "sessions"),
            }
        )
    )
