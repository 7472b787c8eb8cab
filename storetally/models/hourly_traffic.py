"""Seasonal baselines of hourly traffic per brand, used for forecasting and to correct anomalies in the summary."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    DayRange,
    explode_hours,
    utc_timestamp_literal,
    to_local_hour_index,
    make_hour_index,
)
from storetally.functions.measures import sum_measures
from storetally.operators.orders import hourly_sales_lines
from storetally.operators.reports import fill_missing_hours
from storetally.operators.tenants import build_brand_days
from storetally.operators.visits import count_visits
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, BRAND_HOUR_KEY, CARTS

HOUR_OF_WEEK_KEYS = ("brand", "weekday", "hour")

# Number of visits at which a brand's own seasonality has the same weight as the all-brand seasonality.
SEASONALITY_PRIOR = 2000
# Number of visits at which a day's observed level has the same weight as the baseline, and likewise for orders.
DAY_PRIOR = 50
ORDER_PRIOR = 10
# A run of zero-visit hours is an outage if this many visits were expected; the lower threshold applies if it had orders.
# Under a Poisson model, such runs are empty by chance with probability exp(-12) and exp(-8) respectively.
OUTAGE_MIN_VISITS = 12
OUTAGE_MIN_VISITS_WITH_ORDERS = 8
# A spike is treated as genuine if the log-likelihood ratio of the hour's orders exceeds this threshold.
GENUINE_SPIKE_THRESHOLD = 2


def fit_weekly_baseline(counts: DataFrame, days: DayRange) -> DataFrame:
    """Fit each brand's baseline visits (``usual``) for all 168 hours of the week from hourly counts.

    The baseline is the brand's volume times a weekday share times an hour share. The first pass detects spikes
    and the second refits without them.
    """
    if len(days) < 7:
        raise ValueError("A weekly rhythm needs at least seven days to learn from.")
    counts = counts.where(days.covers("date") & (F.col("sessions") > 0)).withColumn(
        "weekday", F.weekday("date")
    )
    initial_baseline = _fit_seasonality(counts, days, is_odd=F.lit(False))
    return _fit_seasonality(
        counts.join(initial_baseline, list(HOUR_OF_WEEK_KEYS)),
        days,
        is_odd=_is_spike("usual"),
    )


def _is_spike(expected_column: str) -> Column:
    """Return whether an hour has more visits than a high-traffic day plus random variation can explain."""
    return (
        F.col("sessions") > 2 * F.col(expected_column) + 5 * F.sqrt(expected_column) + 4
    )


def _fit_seasonality(counts: DataFrame, days: DayRange, is_odd: Column) -> DataFrame:
    """Fit the baseline without the outlier hours flagged by ``is_odd``, scaling totals up to compensate for them.

    A weekday or hour of day that has only outliers is imputed with the brand's average.
    """
    weekdays = [
        (days.start + timedelta(days=offset)).weekday() for offset in range(len(days))
    ]
    occurrences = [weekdays.count(weekday) for weekday in range(7)]
    hours_by_period = {
        "weekday": [24 * count for count in occurrences],
        "hour": [len(days)] * 24,
    }
    inlier_sessions = F.sum(F.when(is_odd, 0.0).otherwise(F.col("sessions"))).alias(
        "ordinary"
    )
    hour_of_week_totals = counts.groupBy(*HOUR_OF_WEEK_KEYS).agg(
        inlier_sessions, F.count_if(is_odd).alias("odd")
    )

    def estimate_total(period: str, value: int) -> Column:
        visits_sql, outliers_sql = (
            f"sum(if({period} = {value}, {name}, 0))" for name in ("ordinary", "odd")
        )
        num_hours = hours_by_period[period][value]
        average_sql = f"sum(ordinary) / greatest({24 * len(days)} - sum(odd), 1)"
        return F.expr(
            f"coalesce(try_divide({visits_sql}, {num_hours} - {outliers_sql}), {average_sql}) * {num_hours} AS {period}_{value}"
        )

    aggregations = (
        estimate_total(period, value)
        for period in hours_by_period
        for value in range(len(hours_by_period[period]))
    )
    brand_totals = materialize(hour_of_week_totals.groupBy("brand").agg(*aggregations))
    global_totals = brand_totals.agg(*sum_measures(*brand_totals.columns[1:])).first()
    period_columns = {
        period: [name for name in brand_totals.columns if name.startswith(period)]
        for period in hours_by_period
    }
    totals = {
        period: F.expr(" + ".join(period_columns[period])) for period in hours_by_period
    }

    def smoothed_share(period: str) -> Column:
        global_visits = [global_totals[name] for name in period_columns[period]]
        prior = F.lit(
            [
                SEASONALITY_PRIOR * visits / (sum(global_visits) or 1)
                for visits in global_visits
            ]
        )
        return (
            F.get(F.array(*period_columns[period]), period) + F.get(prior, period)
        ) / (totals[period] + SEASONALITY_PRIOR)

    baseline = (
        totals["hour"]
        * smoothed_share("weekday")
        * smoothed_share("hour")
        / F.col("occurrences")
    )
    return (
        brand_totals.select(
            "*", F.posexplode(F.lit(occurrences)).alias("weekday", "occurrences")
        )
        .withColumn("hour", explode_hours())
        .select(*HOUR_OF_WEEK_KEYS, baseline.alias("usual"))
    )


def week_after(days: DayRange) -> DayRange:
    """Return the seven days that follow a date range."""
    return DayRange(days.end + timedelta(days=1), days.end + timedelta(days=7))


def forecast_week(visits: DataFrame, training_days: DayRange) -> DataFrame:
    """Return an hourly ``forecast`` for the week after ``training_days``, with actual and previous-week counts."""
    week = week_after(training_days)
    counts = materialize(count_visits(visits, "date", "hour").drop(CARTS))
    brands = counts.where(training_days.covers("date")).select("brand").distinct()
    lagged_counts = counts.withColumn("date", F.date_add("date", 7)).withColumnRenamed(
        "sessions", "last_week_sessions"
    )
    actuals = counts.where(week.covers("date")).join(
        lagged_counts.where(week.covers("date")), list(BRAND_HOUR_KEY), "full"
    )
    return (
        fill_missing_hours(actuals, build_brand_days(brands, week))
        .withColumn("weekday", F.weekday("date"))
        .join(fit_weekly_baseline(counts, training_days), list(HOUR_OF_WEEK_KEYS))
        .select(
            *BRAND_HOUR_KEY,
            "sessions",
            "last_week_sessions",
            F.round("usual", 6).alias("forecast"),
        )
    )


def adjust_summary(
    summary: DataFrame,
    order_lines: DataFrame,
    days: DayRange,
    as_of: datetime | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """The hourly summary with ``adjusted_number_of_sessions`` filled in, and the ``adjustment`` made, if any.

    An ``outage`` is a stretch without visits in which many were due. A ``spike`` is an hour far above its
    expectation whose orders did not follow. Both get the expected visits, scaled by how the orders of that
    hour compare with usual ones. All other hours keep their count.

    Only the hours from a brand's first visit or order to its last are learned from and judged, and only those that
    had ended at ``as_of``, by default now. A shop that has not opened yet, or has closed, has no outage.
    """
    counts = summary.where(days.covers("date")).withColumnRenamed(
        "number_of_sessions", "sessions"
    )
    lines = hourly_sales_lines(order_lines).where(days.covers("date"))
    order_counts = lines.groupBy(*BRAND_HOUR_KEY).agg(
        F.count_distinct("order_id").alias("orders")
    )
    hours = (
        counts.join(order_counts, list(BRAND_HOUR_KEY), "left")
        .fillna({"orders": 0})
        .withColumn("weekday", F.weekday("date"))
    )
    hours = materialize(
        _flag_trading_hours(
            hours,
            to_local_hour_index(
                utc_timestamp_literal(as_of or datetime.now(UTC)), zone
            ),
        )
    )
    is_outlier = ~F.col("is_trading") | _is_spike("usual")
    initial_fit = _with_baseline(
        hours, _fit_seasonality(hours, days, ~F.col("is_trading"))
    )
    flagged = _flag_outages(
        _with_baseline(hours, _fit_seasonality(initial_fit, days, is_outlier))
    )
    flagged = materialize(
        flagged.withColumn("is_odd", F.col("is_outage") | is_outlier).drop("usual")
    )
    hours = _with_expected_visits(
        _with_baseline(flagged, _fit_seasonality(flagged, days, F.col("is_odd")))
    )

    sessions, expected, orders, conversion = map(
        F.col, ("sessions", "expected", "orders", "conversion")
    )
    # Poisson log-likelihood ratio of the hour's orders under the observed visits versus the expected visits.
    log_likelihood_ratio = orders * F.log(
        F.try_divide(sessions, expected)
    ) - conversion * (sessions - expected)
    is_spike = (
        F.col("is_trading")
        & _is_spike("expected")
        & (log_likelihood_ratio <= GENUINE_SPIKE_THRESHOLD)
    )
    adjustment = F.when(F.col("is_outage"), "outage").when(is_spike, "spike")
    imputed_sessions = F.round(
        expected * (orders + ORDER_PRIOR) / (conversion * expected + ORDER_PRIOR)
    ).cast("bigint")
    return hours.select(
        *BRAND_HOUR_KEY,
        sessions.alias("number_of_sessions"),
        "number_of_atc_sessions",
        F.when(adjustment.isNull(), sessions)
        .otherwise(imputed_sessions)
        .alias("adjusted_number_of_sessions"),
        adjustment.alias("adjustment"),
        F.round(expected, 2).alias("expected_sessions"),
        orders,
    )


def _flag_trading_hours(hours: DataFrame, current_hour_index: Column) -> DataFrame:
    """Add ``is_trading``, true for completed hours between each brand's first and last visit or order."""
    hour_index = make_hour_index("date", "hour")
    active_hour_index = F.when(
        (F.col("sessions") + F.col("orders") > 0) & (hour_index <= current_hour_index),
        hour_index,
    )
    # Every brand has 24 rows per day regardless of traffic, so partitioning by brand causes no skew.
    brand_window = Window.partitionBy("brand")
    in_active_range = hour_index.between(
        F.min(active_hour_index).over(brand_window),
        F.max(active_hour_index).over(brand_window),
    )
    return hours.withColumn(
        "is_trading",
        in_active_range.eqNullSafe(True) & (hour_index < current_hour_index),
    )


def _with_baseline(hours: DataFrame, baseline: DataFrame) -> DataFrame:
    return hours.join(baseline, list(HOUR_OF_WEEK_KEYS), "left").fillna({"usual": 0.0})


def _flag_outages(hours: DataFrame) -> DataFrame:
    """Add ``is_outage``, true for runs of zero-visit hours that are unlikely to occur by chance."""
    is_gap = F.col("is_trading") & (F.col("sessions") == 0)
    # Gaps and islands: the running total is constant across consecutive zero-visit hours, so it identifies the gap.
    running_total = F.sum("sessions").over(
        Window.partitionBy("brand").orderBy("date", "hour")
    )
    gap_window = Window.partitionBy("brand", "so_far", is_gap)
    min_expected_visits = F.when(
        F.sum("orders").over(gap_window) > 0, OUTAGE_MIN_VISITS_WITH_ORDERS
    ).otherwise(OUTAGE_MIN_VISITS)
    is_outage = is_gap & (F.sum("usual").over(gap_window) >= min_expected_visits)
    return hours.withColumn("so_far", running_total).withColumn("is_outage", is_outage)


def _with_expected_visits(hours: DataFrame) -> DataFrame:
    """Add ``expected`` visits, scaled to the day's traffic, and the brand's ``conversion`` rate, ignoring outliers."""

    def sum_inliers(column: str, window: WindowSpec) -> Column:
        return F.sum(F.when(F.col("is_odd"), 0).otherwise(F.col(column))).over(window)

    brand_window = Window.partitionBy("brand")
    day_window = Window.partitionBy(*BRAND_DAY_KEY)
    day_factor = (sum_inliers("sessions", day_window) + DAY_PRIOR) / (
        sum_inliers("usual", day_window) + DAY_PRIOR
    )
    conversion = sum_inliers("orders", brand_window) / (
        sum_inliers("sessions", brand_window) + 1
    )
    return hours.withColumns(
        {"expected": F.col("usual") * day_factor, "conversion": conversion}
    )
