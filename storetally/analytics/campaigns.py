"""Campaign-level views of traffic and sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.folding import fold_case_and_accents
from storetally.functions.measures import percent_or_zero, sum_measures
from storetally.functions.text import fill_default, is_non_empty
from storetally.operators.attribution import lookup_product, product_visits
from storetally.operators.joins import lookup_join, stack
from storetally.operators.orders import sales_lines, sales_measures
from storetally.operators.visits import count_visits
from storetally.runtime import materialize
from storetally.schemas import (
    BRAND_DAY_KEY,
    COUNT_MEASURES,
    NO_TAG,
    PATH,
    PRODUCT_DAY_KEY,
)

CAMPAIGN_KEYS = ("brand", "utm_campaign")


def allocate_sales_to_campaigns(
    visits: DataFrame, mapping: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Allocate each product-day's orders and net sales to campaigns in proportion to visits, preserving the totals.

    Untagged visits, and sales of products with no visits that day, are attributed to ``(none)``.
    """
    tagged_visits = visits.withColumn(
        "utm_campaign", fill_default("utm_campaign", NO_TAG)
    )
    traffic = materialize(
        product_visits(tagged_visits, mapping, "date", "utm_campaign").select(
            *PRODUCT_DAY_KEY, "utm_campaign", "sessions"
        )
    )
    landings = traffic.groupBy(*PRODUCT_DAY_KEY).agg(
        F.sum("sessions").alias("landings")
    )
    daily_sales = (
        sales_lines(order_lines)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(*sales_measures())
        .drop("units_sold")
    )
    sales = materialize(daily_sales.join(landings, list(PRODUCT_DAY_KEY), "left"))

    campaign_shares = lookup_join(traffic, sales, PRODUCT_DAY_KEY, "left").withColumn(
        "share", F.col("sessions") / F.col("landings")
    )
    untagged_defaults = {"utm_campaign": F.lit(NO_TAG), "share": F.lit(1.0)}
    sales_without_visits = sales.where(F.col("landings").isNull()).withColumns(
        untagged_defaults
    )
    allocation_cols = {
        "allocated_orders": F.col("orders") * F.col("share"),
        "allocated_sales": F.col("total_sales").cast("double") * F.col("share"),
    }
    allocations = stack(campaign_shares, sales_without_visits).withColumns(
        allocation_cols
    )
    return allocations.groupBy(*BRAND_DAY_KEY, "utm_campaign").agg(
        *sum_measures("sessions", *allocation_cols)
    )


def normalized_campaign_totals(visits: DataFrame) -> DataFrame:
    """Aggregate campaign traffic ignoring case and accents, labelling each campaign with its most frequent spelling."""
    spellings = (
        count_visits(visits.where(is_non_empty("utm_campaign")), "utm_campaign", "date")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(*sum_measures(*COUNT_MEASURES), *_date_range_aggs())
    )
    return (
        spellings.groupBy(
            "brand", fold_case_and_accents("utm_campaign").alias("folded")
        )
        .agg(
            F.min_by(
                "utm_campaign", F.struct(-F.col("sessions"), "utm_campaign")
            ).alias("utm_campaign"),
            F.count("*").alias("spellings"),
            *sum_measures(*COUNT_MEASURES),
            *_date_range_aggs("first_date", "last_date"),
        )
        .drop("folded")
    )


def inactive_product_traffic(visits: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return sessions per campaign and inactive product, with their share of the campaign's total traffic."""
    path_counts = count_visits(
        visits.where(is_non_empty("utm_campaign")), "utm_campaign", "date", PATH
    )
    inactive_product = F.when(
        ~F.col("status").eqNullSafe("active"), F.col("catalog_id")
    )
    traffic = materialize(
        lookup_product(path_counts, mapping, "catalog_id", "status")
        .groupBy(*CAMPAIGN_KEYS, inactive_product.alias("product_id"))
        .agg(*sum_measures("sessions"), *_date_range_aggs())
    )
    totals = traffic.groupBy(*CAMPAIGN_KEYS).agg(
        F.sum("sessions").alias("campaign_sessions")
    )
    return lookup_join(
        traffic.where(F.col("product_id").isNotNull()), totals, CAMPAIGN_KEYS
    ).select(
        *traffic.columns,
        percent_or_zero("sessions", "campaign_sessions").alias("campaign_share_pct"),
    )


def _date_range_aggs(start_col: str = "date", end_col: str = "date") -> list[Column]:
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]
