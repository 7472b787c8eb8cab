"""Approximate aggregations using mergeable sketches, with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import seconds_between
from storetally.functions.measures import MONEY_TYPE
from storetally.functions.text import is_non_empty
from storetally.operators.joins import lookup_join
from storetally.operators.orders import sales_lines
from storetally.operators.visits import count_visits, deduplicate_visits
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, DIMENSIONS, PATH

# 2**13 registers give a 1.2% standard error and use at most about 8 kB (far less for small sets).
HLL_PRECISION = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def estimate_dimension_cardinality(visits: DataFrame) -> DataFrame:
    """Return exact visit counts and approximate distinct counts of paths, campaigns and fact rows per brand-day."""
    visits = visits.where(F.col(PATH).isNotNull())
    # Hash the values because sketches skip empty strings, and add null flags because xxhash64 skips nulls.
    hash_exprs = {
        "paths": F.xxhash64(PATH),
        "campaigns": F.when(is_non_empty("utm_campaign"), F.xxhash64("utm_campaign")),
        "fact_rows": F.xxhash64(*DIMENSIONS, *map(F.isnull, DIMENSIONS)),
    }
    # Duplicates do not affect HLL sketches, so build them directly from the scan without a deduplication shuffle.
    estimates = visits.groupBy(*BRAND_DAY_KEY).agg(
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(expr, HLL_PRECISION)).alias(name)
            for name, expr in hash_exprs.items()
        )
    )
    return (
        count_visits(visits, "date")
        .join(estimates, list(BRAND_DAY_KEY))
        .select(*BRAND_DAY_KEY, "sessions", *hash_exprs)
    )


def find_heavy_hitter_paths(visits: DataFrame, min_share_pct: float = 1) -> DataFrame:
    """Return the paths that account for at least ``min_share_pct`` percent of their brand's visits.

    Counts are exact because a frequency sketch would double-count redelivered visits.
    """
    path_counts = materialize(
        count_visits(visits.where(is_non_empty(PATH)), PATH).select(
            "brand", PATH, "sessions"
        )
    )
    brand_totals = path_counts.groupBy("brand").agg(
        F.sum("sessions").alias("brand_sessions")
    )
    is_heavy_hitter = F.col("sessions") * 100 >= F.col("brand_sessions") * min_share_pct
    return lookup_join(
        path_counts, brand_totals, ["brand"], where=is_heavy_hitter
    ).select(
        "brand", PATH, "brand_sessions", F.col("sessions").alias("estimated_sessions")
    )


def daily_order_sketches(order_lines: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of distinct orders per product and day. Unlike daily counts, sketches are mergeable."""
    sketch = F.hll_sketch_agg(F.xxhash64("order_id"), HLL_PRECISION)
    return (
        sales_lines(order_lines)
        .groupBy(*BRAND_DAY_KEY, "product_id")
        .agg(sketch.alias("sketch"))
    )


def estimate_orders_per_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Return active days and approximate distinct orders per product and ``period``, an expression over ``date``."""
    return sketches.groupBy("brand", "product_id", period).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orders"),
    )


def order_value_quantiles(
    order_lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the exact order count and approximate quantiles of net order value per brand."""
    net_cents = (F.sum("net") * 100).cast("bigint").alias("cents")
    orders = sales_lines(order_lines).groupBy("brand", "order_id").agg(net_cents)
    quantiles_cents = _quantiles("cents", percentiles)
    estimates = (
        (value.cast("decimal(20,0)") / 100).cast(MONEY_TYPE).alias(name)
        for name, value in quantiles_cents
    )
    return orders.groupBy("brand").agg(F.count("*").alias("orders"), *estimates)


def arrival_delay_quantiles(
    visits: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the maximum and approximate quantiles of visit arrival delay, in seconds, per brand-day."""
    delay = F.greatest(seconds_between("started_at", "received_at"), F.lit(0)).alias(
        "delay"
    )
    return (
        deduplicate_visits(visits, "date", delay)
        .groupBy(*BRAND_DAY_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.max("delay").alias("max_delay"),
            *(value.alias(name) for name, value in _quantiles("delay", percentiles)),
        )
    )


def _quantiles(column: str, percentiles: Sequence[int]) -> list[tuple[str, Column]]:
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        (f"p{percentile}", estimates[index])
        for index, percentile in enumerate(percentiles)
    ]
