"""Compact the landed analytics responses to limit table growth from hourly fetches."""

from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.operators.joins import lookup_join
from storetally.operators.scope import Scope
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY
from storetally.sinks.tables import ARCHIVED_PAGES, REPORT_PAGES
from storetally.sinks.warehouse import Warehouse
from storetally.sources.report_pages import (
    PAGE_SIZE,
    REPORT_DAY_KEY,
    RESPONSE,
    get_latest_complete_fetches,
    page_headers,
)
from storetally.sources.responses import join_deduplicated_responses


def compact_responses(
    warehouse: Warehouse, days: DayRange | None = None, page_size: int = PAGE_SIZE
) -> None:
    """Deduplicate responses and archive every fetch that is superseded by a later complete fetch.

    Loads select the same fetches as before, and an incomplete fetch is retained while its missing pages could matter.
    Rows are selected without reading response bodies, and only affected dates are rewritten. The archive is written
    first and skips responses it already has, so an interruption loses no data and a restart adds no duplicates.
    """
    active_pages = warehouse.read(REPORT_PAGES, days)
    latest_fetches = get_latest_complete_fetches(page_headers(active_pages, page_size))
    latest_run_times = latest_fetches.select(
        *REPORT_DAY_KEY, F.col("run_at").alias("current")
    )
    response_counts = lookup_join(
        active_pages.groupBy(*RESPONSE).count(),
        latest_run_times,
        REPORT_DAY_KEY,
        "left",
    )
    responses = materialize(
        response_counts.withColumn(
            "superseded", (F.col("run_at") < F.col("current")).eqNullSafe(True)
        )
    )
    rewrite_scope = Scope.touched_by(
        responses.where(F.col("superseded") | (F.col("count") > 1)), *BRAND_DAY_KEY
    )
    if not rewrite_scope.dates:
        return
    active_pages = rewrite_scope.on_dates(active_pages)
    archived_pages = rewrite_scope.on_dates(warehouse.read(ARCHIVED_PAGES))
    to_archive = materialize(
        responses.where("superseded").join(archived_pages, list(RESPONSE), "left_anti")
    )
    warehouse.append(
        ARCHIVED_PAGES, join_deduplicated_responses(active_pages, to_archive, RESPONSE)
    )
    to_retain = rewrite_scope.select(responses.where(~F.col("superseded")))
    warehouse.replace(
        REPORT_PAGES,
        join_deduplicated_responses(active_pages, to_retain, RESPONSE),
        rewrite_scope,
    )
