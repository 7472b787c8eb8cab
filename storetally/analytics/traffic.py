"""Shop-level traffic analytics: funnels, channels, pacing and anomaly detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    DayRange,
    hour_index_to_date,
    hour_index_to_hour,
    make_hour_index,
)
from storetally.functions.columns import once
from storetally.functions.measures import (
    percent_or_null,
    percent_or_zero,
    safe_divide,
    sum_measures,
    fill_nulls_with_zero,
)
from storetally.functions.text import empty_to_null, fill_default
from storetally.operators.joins import lookup_join
from storetally.operators.orders import hourly_sales_lines, sales_lines, sales_measures
from storetally.operators.reports import fill_missing_hours
from storetally.operators.tenants import build_brand_days
from storetally.operators.visits import count_visits, filter_counted_visits, is_counted
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, CARTS, COUNT_MEASURES, NO_TAG

CHANNEL_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def daily_funnel(visits: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the visit, cart and order funnel per brand-day, with net sales and average order value."""
    sales = sales_lines(order_lines).groupBy(*BRAND_DAY_KEY).agg(*sales_measures())
    funnel = count_visits(visits, "date").join(sales, list(BRAND_DAY_KEY), "full")
    return funnel.select(
        *BRAND_DAY_KEY,
        *fill_nulls_with_zero(*COUNT_MEASURES, "orders", "units_sold", "total_sales"),
    ).withColumns(
        {
            "add_to_cart_rate_pct": percent_or_zero(CARTS, "sessions"),
            "conversion_rate_pct": percent_or_zero("orders", "sessions"),
            "average_order_value": safe_divide("total_sales", "orders", places=2),
        }
    )


def channel_subtotals(visits: DataFrame) -> DataFrame:
    """Roll up traffic by source, medium and campaign, with subtotals at each level (``depth`` 0 is the brand total)."""
    filled_visits = visits.withColumns(
        {name: fill_default(name, NO_TAG) for name in CHANNEL_KEYS}
    )
    grouping_sets = [
        ["brand", *CHANNEL_KEYS[:depth]] for depth in range(len(CHANNEL_KEYS) + 1)
    ]
    depth = sum(F.col(name).isNotNull().cast("int") for name in CHANNEL_KEYS)
    subtotals = materialize(
        count_visits(filled_visits, *CHANNEL_KEYS)
        .groupingSets(grouping_sets, "brand", *CHANNEL_KEYS)
        .agg(*sum_measures(*COUNT_MEASURES))
        .withColumn("depth", depth)
    )
    brand_totals = subtotals.where(F.col("depth") == 0).select(
        "brand", F.col("sessions").alias("brand_sessions")
    )
    return lookup_join(subtotals, brand_totals, ["brand"]).select(
        "brand",
        "depth",
        *CHANNEL_KEYS,
        *COUNT_MEASURES,
        percent_or_zero(CARTS, "sessions").alias("add_to_cart_rate_pct"),
        percent_or_zero("sessions", "brand_sessions").alias("share_pct"),
    )


def bot_share_by_referrer(sessions: DataFrame) -> DataFrame:
    """Return each referrer's bot share of reported traffic and its add-to-cart rate with and without bots."""
    is_human, is_bot = (
        F.col("human_or_bot_session") == session_type
        for session_type in ("human", "bot")
    )
    session_measures = {
        "human_sessions": is_human,
        "bot_sessions": is_bot,
        "excluded_sessions": ~is_counted(),
    }
    cart_measures = {
        "human_carts": is_human & F.col("added_to_cart"),
        "bot_carts": is_bot & F.col("added_to_cart"),
    }
    normalized_sessions = sessions.withColumn(
        "referrer_name", empty_to_null("referrer_name")
    )
    reported_sessions = F.col("human_sessions") + F.col("bot_sessions")
    return count_visits(
        normalized_sessions, "referrer_name", measures=session_measures | cart_measures
    ).select(
        "brand",
        "referrer_name",
        *session_measures,
        percent_or_null("bot_sessions", reported_sessions).alias("bot_share_pct"),
        percent_or_null(
            F.col("human_carts") + F.col("bot_carts"), reported_sessions
        ).alias("reported_cart_pct"),
        percent_or_null("human_carts", "human_sessions").alias("human_cart_pct"),
    )


def intraday_pacing(visits: DataFrame, days: DayRange) -> DataFrame:
    """Compare each day's hourly running total of visits with the same hour one week earlier."""
    hourly_counts = materialize(count_visits(visits, "date", "hour").drop(CARTS))
    dense_counts = fill_missing_hours(
        hourly_counts, build_brand_days(hourly_counts.select("brand").distinct(), days)
    )
    # Every brand has the same number of rows, so partitioning by brand has no skew and both windows share one shuffle.
    return (
        dense_counts.repartition("brand")
        .withColumn(
            "running_sessions",
            F.sum("sessions").over(Window.partitionBy(*BRAND_DAY_KEY).orderBy("hour")),
        )
        .withColumn(
            "running_last_week",
            F.lag("running_sessions", 7).over(
                Window.partitionBy("brand", "hour").orderBy("date")
            ),
        )
        .withColumn(
            "pace_pct", percent_or_null("running_sessions", "running_last_week")
        )
    )


def detect_hourly_anomalies(
    sessions: DataFrame,
    days: DayRange,
    history_days: int = 14,
    threshold: float = 5,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return hours more than ``threshold`` median absolute deviations from the same hour's median on preceding days."""
    scan_range = DayRange(days.start - timedelta(days=history_days), days.end)
    series = (
        count_visits(filter_counted_visits(sessions, zone, scan_range), "date", "hour")
        .groupBy("brand", "hour")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("date", "sessions"))).alias(
                "by_date"
            ),
            F.max("sessions").alias("peak"),
        )
        # The spread is at least 1, so a series that never exceeds the threshold cannot contain an anomaly.
        .where(F.col("peak") > threshold)
    )

    def get_session_count(day: Column) -> Column:
        return F.coalesce(F.try_element_at("by_date", day), F.lit(0))

    def median(values: Column) -> Column:
        middle_values = F.slice(
            F.sort_array(values), (history_days + 1) // 2, 2 - history_days % 2
        )
        return F.aggregate(middle_values, F.lit(0.0), lambda acc, x: acc + x) / (
            2 - history_days % 2
        )

    history = F.transform(
        F.sequence(F.date_sub("date", history_days), F.date_sub("date", 1)),
        get_session_count,
    )
    deviations = F.transform("history", lambda count: F.abs(count - F.col("baseline")))
    return (
        series.withColumn("date", days.each_day())
        .select(
            *BRAND_DAY_KEY,
            "hour",
            get_session_count(F.col("date")).alias("sessions"),
            once(history).alias("history"),
        )
        .withColumn("baseline", once(median(F.col("history"))))
        .withColumn("spread", F.greatest(median(deviations), F.lit(1.0)))
        .withColumn("score", (F.col("sessions") - F.col("baseline")) / F.col("spread"))
        .where(F.abs("score") > threshold)
        .drop("history")
    )


def detect_tracking_outages(
    visits: DataFrame, order_lines: DataFrame, days: DayRange, min_hours: int = 3
) -> DataFrame:
    """Return gaps of at least ``min_hours`` consecutive hours that contain orders but no visits."""
    lines = hourly_sales_lines(order_lines).where(days.covers("date"))
    orders = materialize(
        lines.select(
            "brand", make_hour_index("date", "hour").alias("slot"), "order_id"
        ).distinct()
    )
    visit_hours = visits.where(days.covers("date")).select(
        "brand", "slot", F.col("slot").alias("visited")
    )
    active_hours = (
        visit_hours.unionByName(orders.drop("order_id"), allowMissingColumns=True)
        .groupBy("brand", "slot")
        .agg(F.max("visited").alias("visited"))
    )

    # Window partitions stay small: each brand has at most one row per hour of the range.
    asc_window, desc_window = (
        Window.partitionBy("brand").orderBy(order)
        for order in (F.asc("slot"), F.desc("slot"))
    )
    gap_start = F.coalesce(
        F.max("visited").over(asc_window) + 1,
        make_hour_index(F.lit(days.start), F.lit(0)),
    )
    gap_end = F.coalesce(
        F.min("visited").over(desc_window) - 1,
        make_hour_index(F.lit(days.end), F.lit(23)),
    )
    gaps = active_hours.withColumns(
        {"first": gap_start, "hours": (gap_end - gap_start + 1).cast("int")}
    ).where(F.col("visited").isNull() & (F.col("hours") >= min_hours))
    return (
        lookup_join(orders, gaps, ["brand", "slot"])
        .groupBy(
            "brand",
            hour_index_to_date("first").alias("start_date"),
            hour_index_to_hour("first").alias("start_hour"),
            "hours",
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )
