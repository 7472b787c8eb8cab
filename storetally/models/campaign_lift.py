"""Estimate the incremental sales of campaigns over each product's baseline.

Each product's baseline is an intercept plus a response to the brand's organic traffic, which is a proxy
for weekend and holiday demand. Residual daily sales are then regressed on residual campaign visits.
The data is observational, so lift is overestimated for a campaign timed to a product's own rise in demand.

The regression needs only cross-product sums of daily series, stored in columns named ``<a>_by_<b>``. Days
without visits or sales contribute nothing to them, so the dense product-by-day grid is never built.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.functions.measures import sum_measures
from storetally.functions.text import empty_to_null
from storetally.operators.attribution import product_visits
from storetally.operators.joins import lookup_join, stack
from storetally.operators.orders import sales_lines
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, CARTS, PRODUCT_KEY, PRODUCT_DAY_KEY

# Variation below this tolerance is floating-point error in a constant series.
VARIATION_EPSILON = 1e-6


class _SlopePosterior(NamedTuple):
    mean: Column
    variance: Column
    trust: Column


def incremental_sales(
    visits: DataFrame, mapping: DataFrame, order_lines: DataFrame, days: DayRange
) -> DataFrame:
    """Return each campaign's product visits, naively attributed sales and estimated incremental sales.

    ``sales_per_visit`` is the campaign's slope, shrunk toward the brand's slope according to its uncertainty; the
    brand's is likewise shrunk toward 0. Estimates can be negative; ``standard_error`` gives their uncertainty.
    """
    visits_in_range = visits.where(days.covers("date")).withColumn(
        "utm_campaign", empty_to_null("utm_campaign")
    )
    traffic = materialize(
        product_visits(visits_in_range, mapping, "date", "utm_campaign").drop(CARTS)
    )
    panel = materialize(
        _build_product_day_panel(
            traffic, sales_lines(order_lines).where(days.covers("date")), days
        )
    )
    product_stats = materialize(_product_sums(panel, days))
    exposures = lookup_join(_campaign_sums(traffic, panel), product_stats, PRODUCT_KEY)

    explained = F.col("brand_slope") * _residual_cross_product("sessions", "paid", days)
    unexplained = _residual_cross_product("sessions", "sales", days) - explained
    campaign_effect = _slope_posterior(
        unexplained,
        _residual_cross_product("sessions", "sessions", days),
        F.max("prior"),
    )
    slope = F.max("brand_slope") + campaign_effect.mean
    sessions = F.sum("sessions")
    slope_std_error = F.sqrt(
        campaign_effect.variance
        + F.pow(1 - campaign_effect.trust, 2) * F.max("brand_variance")
    )
    return (
        lookup_join(exposures, _brand_slopes(product_stats, days), ["brand"])
        # A product with no sales has zero residual variance. Use the prior so that a few visits do not look conclusive.
        .withColumn(
            "noise",
            F.when(F.col("noise") > VARIATION_EPSILON, F.col("noise")).otherwise(
                F.col("prior")
            ),
        )
        .groupBy("brand", "utm_campaign")
        .agg(
            F.count("*").alias("products"),
            sessions.alias("sessions"),
            F.round(F.sum("credited"), 2).alias("attributed_sales"),
            F.round(slope, 4).alias("sales_per_visit"),
            F.round(slope * sessions, 2).alias("incremental_sales"),
            F.round(slope_std_error * sessions, 2).alias("standard_error"),
        )
    )


def _build_product_day_panel(
    traffic: DataFrame, lines: DataFrame, days: DayRange
) -> DataFrame:
    """Aggregate ``paid`` visits, ``organic`` visits and ``sales`` per active product-day, and join daily ``demand``.

    Demand is the brand's organic traffic, mean-centred and scaled to unit norm over the date range.
    """
    is_paid = F.col("utm_campaign").isNotNull()
    sessions = F.col("sessions").cast("double")
    visits = traffic.withColumns(
        {"paid": F.when(is_paid, sessions), "organic": F.when(~is_paid, sessions)}
    )
    sales = lines.select(*PRODUCT_DAY_KEY, F.col("net").alias("sales"))
    panel = materialize(
        stack(visits, sales)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(*sum_measures("paid", "organic", "sales"))
    )

    # Each window partition has at most one row per day in the range.
    brand_window = Window.partitionBy("brand")
    organic = F.col("organic")
    mean = F.sum(organic).over(brand_window) / len(days)
    sum_of_squares = (
        F.sum(organic * organic).over(brand_window) - len(days) * mean * mean
    )
    demand = F.when(
        sum_of_squares > VARIATION_EPSILON, (organic - mean) / F.sqrt(sum_of_squares)
    ).otherwise(0.0)
    daily_demand = (
        panel.groupBy(*BRAND_DAY_KEY)
        .agg(*sum_measures("organic"))
        .select(*BRAND_DAY_KEY, demand.alias("demand"))
    )
    return lookup_join(
        panel.withColumn("sales", F.col("sales").cast("double")),
        daily_demand,
        BRAND_DAY_KEY,
    )


def _product_sums(panel: DataFrame, days: DayRange) -> DataFrame:
    """Compute each product's regression sums and ``noise``, the variance of daily sales around the baseline."""
    sums = panel.groupBy(*PRODUCT_KEY).agg(
        *sum_measures("paid", "organic", "sales"),
        *_cross_product_sums("paid", "paid", "sales", "demand"),
        *_cross_product_sums("sales", "sales", "demand"),
    )
    residual_sum_of_squares = F.greatest(
        _residual_cross_product("sales", "sales", days), F.lit(0.0)
    )
    return sums.withColumn("noise", residual_sum_of_squares / max(len(days) - 2, 1))


def _campaign_sums(traffic: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute regression sums per campaign and product, with sales attributed by share of visits as ``credited``."""
    attributed_sales = (
        F.col("sales") * F.col("sessions") / (F.col("paid") + F.col("organic"))
    )
    return (
        lookup_join(
            traffic.where(F.col("utm_campaign").isNotNull()), panel, PRODUCT_DAY_KEY
        )
        .groupBy(*PRODUCT_KEY, "utm_campaign")
        .agg(
            *sum_measures("sessions"),
            *_cross_product_sums("sessions", "sessions", "paid", "sales", "demand"),
            F.sum(attributed_sales).alias("credited"),
        )
    )


def _brand_slopes(product_stats: DataFrame, days: DayRange) -> DataFrame:
    """Estimate each brand's sales per campaign visit, pooled over all of its campaigns."""
    # The prior assumes an effect of about the same magnitude as the brand's average sales per visit.
    prior_variance = F.pow(F.sum("sales") / (F.sum("paid") + F.sum("organic") + 1), 2)
    slope = _slope_posterior(
        _residual_cross_product("paid", "sales", days),
        _residual_cross_product("paid", "paid", days),
        prior_variance,
    )
    return product_stats.groupBy("brand").agg(
        prior_variance.alias("prior"),
        slope.mean.alias("brand_slope"),
        slope.variance.alias("brand_variance"),
    )


def _cross_product_sums(column: str, *other_columns: str) -> list[Column]:
    return [
        F.sum(F.col(column).cast("double") * F.col(other)).alias(f"{column}_by_{other}")
        for other in other_columns
    ]


def _residual_cross_product(left: str, right: str, days: DayRange) -> Column:
    """Return the cross-product sum of two series after regressing the intercept and demand out of both."""
    intercept_term = F.col(left) / len(days) * F.col(right)
    demand_term = F.col(f"{left}_by_demand") * F.col(f"{right}_by_demand")
    return F.col(f"{left}_by_{right}") - intercept_term - demand_term


def _slope_posterior(
    sxy: Column, sxx: Column, prior_variance: Column
) -> _SlopePosterior:
    """Build aggregate expressions for the posterior of a slope pooled over products, under a zero-mean prior."""
    total_sxx = F.when(F.sum(sxx) > VARIATION_EPSILON, F.sum(sxx))
    sampling_variance = F.greatest(F.sum(F.col("noise") * sxx), F.lit(0.0)) / (
        total_sxx * total_sxx
    )
    data_weight = F.zeroifnull(
        F.try_divide(prior_variance, prior_variance + sampling_variance)
    )
    return _SlopePosterior(
        F.zeroifnull(data_weight * F.sum(sxy) / total_sxx),
        (1 - data_weight) * prior_variance,
        data_weight,
    )
