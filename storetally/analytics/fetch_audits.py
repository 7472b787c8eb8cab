"""Audits of API responses: throttling, reconciliation, revisions and date ranges to refetch."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storetally.functions.clock import DEFAULT_ZONE, DayRange, to_local_date
from storetally.functions.measures import percent_or_null, percent_or_zero
from storetally.operators.joins import stack
from storetally.operators.tenants import build_brand_days
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, DIMENSIONS, SYNC_MARKER_KEY
from storetally.sources import catalog_pages
from storetally.sources.paging import (
    MAX_BACKOFF_SECONDS,
    MAX_ATTEMPTS,
    SECONDS_PATTERN,
    MIN_BACKOFF_SECONDS,
)
from storetally.sources.report_pages import (
    DAILY_DIMS,
    FETCH_KEY,
    HOURLY_DIMS,
    HOURLY_TOTALS,
    REPORT_DAY_KEY,
    REPORTS,
    RESPONSE,
    classify_responses,
    get_candidate_headers,
    get_distinct_fetches,
    get_latest_complete_fetches,
    page_headers,
    select_pages_to_load,
    decode_valid_rows,
)
from storetally.sources.responses import get_complete_runs, get_run_pages


def throttle_report(pages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the throttling rate and total retry wait time per brand, report and run date."""
    is_throttled = F.col("response_class") == "throttled"
    retry_after = F.when(
        F.col("retry_after").rlike(rf"\A{SECONDS_PATTERN}\z"),
        F.col("retry_after").try_cast("double"),
    )
    backoff = F.least(
        F.greatest(F.pow(2.0, F.col("attempt") - 1.0), F.lit(MIN_BACKOFF_SECONDS)),
        F.lit(MAX_BACKOFF_SECONDS),
    )
    wait_seconds = F.when(
        is_throttled & (F.col("attempt") < MAX_ATTEMPTS),
        F.when(retry_after > 0, retry_after).otherwise(backoff),
    )
    return (
        classify_responses(pages)
        .drop("body", "entries")
        .distinct()
        .groupBy("brand", "report", to_local_date("run_at", zone).alias("run_date"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(is_throttled).alias("throttled"),
            percent_or_zero(F.count_if(is_throttled), F.count("*")).alias(
                "throttled_pct"
            ),
            F.sum(wait_seconds.otherwise(0.0)).alias("wait_seconds"),
            F.max("attempt").alias("max_attempt"),
        )
    )


def reconcile_report_totals(pages: DataFrame) -> DataFrame:
    """Check that session totals are consistent across the three reports of each brand-day.

    The two dimension reports must be equal. The hourly totals may be higher, as they count visits without a path.
    """
    selected_pages = materialize(
        select_pages_to_load(
            get_candidate_headers(pages.where(F.col("report").isin(*REPORTS)))
        )
    )
    report_by_col = {
        "daily_sessions": DAILY_DIMS,
        "hourly_sessions": HOURLY_DIMS,
        "summary_sessions": HOURLY_TOTALS,
    }
    daily, hourly, summary = map(F.col, report_by_col)
    verdict = (
        F.when(daily.isNull() | hourly.isNull() | summary.isNull(), "incomplete")
        .when((daily == hourly) & (summary >= daily), "consistent")
        .otherwise("mismatch")
    )
    return (
        _session_subtotals(pages, selected_pages)
        .groupBy(*BRAND_DAY_KEY)
        .agg(
            *(
                F.sum(
                    F.when(F.col("report") == report_by_col[name], F.col("sessions"))
                ).alias(name)
                for name in report_by_col
            )
        )
        .withColumn("verdict", verdict)
    )


def fetch_revisions(pages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Return the change in a day's sessions between consecutive complete fetches, to show when the data stabilizes."""
    headers = page_headers(classify_responses(pages))
    selected_pages = materialize(
        get_run_pages(headers, get_complete_runs(headers, FETCH_KEY), FETCH_KEY).select(
            *RESPONSE
        )
    )
    # Each window partition holds only one row per fetch of a single day's report.
    fetch_window = Window.partitionBy(*REPORT_DAY_KEY).orderBy("run_at")
    previous = F.col("previous_sessions")
    return (
        _session_subtotals(pages, selected_pages)
        .groupBy(*FETCH_KEY)
        .agg(F.sum("sessions").alias("sessions"))
        .withColumn("previous_sessions", F.lag("sessions").over(fetch_window))
        .where(previous.isNotNull())
        .withColumn(
            "change_pct", percent_or_null(F.col("sessions") - previous, previous)
        )
        .withColumn("days_later", F.datediff(to_local_date("run_at", zone), "date"))
    )


def _session_subtotals(pages: DataFrame, selected_pages: DataFrame) -> DataFrame:
    """Return at least one row per selected fetch, with ``sessions`` summing to the total that loading it would produce."""
    last_reported = F.max_by("sessions", F.struct("page_offset", "position"))
    hourly_subtotals = (
        decode_valid_rows(pages, selected_pages)
        .groupBy(*FETCH_KEY, "hour")
        .agg(
            F.when(F.col("report") == HOURLY_TOTALS, last_reported)
            .otherwise(F.sum("sessions"))
            .alias("sessions")
        )
    )
    return stack(
        hourly_subtotals,
        get_distinct_fetches(selected_pages).withColumn("sessions", F.lit(0)),
    )


def find_duplicate_report_rows(pages: DataFrame) -> DataFrame:
    """Count duplicate dimension groups and their excess sessions in each fetch selected for loading.

    Pagination is ordered only by sessions, so tied rows can shift between pages and be loaded twice.
    ``surplus_sessions`` is the sum of sessions in the duplicate groups, excluding each group's largest row.
    """
    pages = pages.where(F.col("report").isin(DAILY_DIMS, HOURLY_DIMS))
    selected_pages = materialize(select_pages_to_load(get_candidate_headers(pages)))
    return (
        decode_valid_rows(pages, selected_pages)
        .groupBy(*FETCH_KEY, "hour", *DIMENSIONS)
        .agg(
            (F.count("*") - 1).alias("repeats"),
            (F.min("page_offset") < F.max("page_offset")).alias("crosses_pages"),
            (F.sum("sessions") - F.max("sessions")).alias("surplus"),
        )
        .where(F.col("repeats") > 0)
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("repeated_groups"),
            F.count_if("crosses_pages").alias("groups_across_pages"),
            F.sum("repeats").alias("surplus_rows"),
            F.sum("surplus").alias("surplus_sessions"),
        )
    )


def find_ranges_to_refetch(
    pages: DataFrame, brands: DataFrame, days: DayRange, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return date ranges whose report was never fetched, has no complete fetch, or was last completed before the day ended."""
    pages = pages.where(days.covers("date"))
    attempted = pages.select(*REPORT_DAY_KEY, F.lit(True).alias("tried")).distinct()
    reason = (
        F.when(F.col("tried").isNull(), "never_fetched")
        .when(F.col("run_at").isNull(), "incomplete")
        .when(to_local_date("run_at", zone) <= F.col("date"), "early")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    island_id = F.unix_date("date") - F.row_number().over(
        Window.partitionBy("brand", "report", "reason").orderBy("date")
    )
    return (
        build_brand_days(brands, days)
        .withColumn("report", F.explode(F.lit(list(REPORTS))))
        .join(attempted, list(REPORT_DAY_KEY), "left")
        .join(
            get_latest_complete_fetches(get_candidate_headers(pages)),
            list(REPORT_DAY_KEY),
            "left",
        )
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn("stretch", island_id)
        .groupBy("brand", "report", "reason", "stretch")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
        )
        .select("brand", "report", "start_date", "end_date", "days", "reason")
    )


def catalog_freshness(
    pages: DataFrame,
    sync_state: DataFrame,
    brands: DataFrame,
    today: date,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return the age of each brand's last complete catalogue sync and validate its sync marker.

    ``false_marker`` means the marker is set to today although no sync completed today, so hourly runs will not retry.
    """
    headers = catalog_pages.get_page_headers(
        pages.where(to_local_date("run_at", zone) <= F.lit(today))
    )
    last_syncs = (
        get_complete_runs(headers, catalog_pages.SYNC_KEY)
        .groupBy("brand")
        .agg(F.max("run_at").alias("last_complete_at"))
    )
    markers = sync_state.where(F.col("key_name") == SYNC_MARKER_KEY).select(
        "brand", F.col("key_value").alias("marker")
    )
    age_days = F.datediff(F.lit(today), to_local_date("last_complete_at", zone))
    verdict = (
        F.when(age_days == 0, "fresh")
        .when(F.col("marker") == today.isoformat(), "false_marker")
        .when(age_days.isNull(), "never_synced")
        .otherwise("stale")
    )
    sync_status = (
        brands.select("brand")
        .join(markers, "brand", "left")
        .join(last_syncs, "brand", "left")
    )
    return sync_status.withColumns({"age_days": age_days, "verdict": verdict})
