"""Streaming ingestion jobs for visits, analytics responses and catalogue pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storetally.functions.clock import DEFAULT_ZONE
from storetally.operators.joins import lookup_join, stack
from storetally.operators.scope import Scope
from storetally.operators.visits import is_counted, with_local_time
from storetally.plans.catalog import upsert_newer_pages
from storetally.runtime import materialize, run_concurrently
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse
from storetally.sources.report_pages import (
    ENVELOPE_KEY,
    FETCH_KEY,
    PAGE_SIZE,
    REPORT_DAY_KEY,
    classify_responses,
    get_distinct_fetches,
    page_headers,
    select_pages_to_load,
    decode_valid_rows,
)
from storetally.streaming.runner import start_job

# A date partition of the staged pages (``HELD_PAGES``) is compacted once this many batches have appended to it.
HELD_BATCHES = 8


def land_visits(
    warehouse: Warehouse,
    sessions: DataFrame,
    *,
    every: str | None = None,
    zone: str = DEFAULT_ZONE,
) -> StreamingQuery:
    """Store each visit exactly once by local date, quarantining those whose class is excluded from all reports."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        visits = with_local_time(batch_df, zone).select(*tables.ACCEPTED_VISITS.columns)
        # Duplicates have the same start time, so only this batch's date partitions need to be checked for them.
        date_scope = Scope(visits.select("date"))

        def append_new_visits(table: tables.Table, df: DataFrame) -> None:
            existing = date_scope.on_dates(warehouse.read(table))
            warehouse.append(
                table,
                df.distinct().join(existing, ["brand", "session_id"], "left_anti"),
            )

        run_concurrently(
            warehouse.spark,
            lambda: append_new_visits(
                tables.ACCEPTED_VISITS, visits.where(is_counted())
            ),
            lambda: append_new_visits(
                tables.REFUSED_VISITS, visits.where(~is_counted())
            ),
        )

    return start_job(warehouse, "landing", sessions, process_batch, every)


def load_report_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    *,
    page_size: int = PAGE_SIZE,
    envelope: str = ENVELOPE_KEY,
    every: str | None = None,
) -> StreamingQuery:
    """Load the valid rows of the latest complete fetch for each brand, date and report.

    Responses are staged until the rest of their fetch arrives; only ok responses keep their bodies. A late-arriving
    earlier attempt can invalidate a complete fetch; its date then falls back to the previous fetch, or is cleared.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_columns = {
            "body": F.when(F.col("response_class") == "ok", F.col("body")),
            "batch": F.lit(batch_id),
        }
        new_pages = materialize(
            classify_responses(batch_df, envelope).withColumns(staging_columns)
        )
        batch_scope, _ = run_concurrently(
            warehouse.spark,
            lambda: Scope.touched_by(new_pages, *REPORT_DAY_KEY),
            lambda: warehouse.append(tables.HELD_PAGES, new_pages),
        )
        staged_pages = batch_scope.on_dates(warehouse.read(tables.HELD_PAGES))
        selected_pages = materialize(
            select_pages_to_load(page_headers(staged_pages, page_size))
        )
        latest_fetches = get_distinct_fetches(selected_pages)
        loaded_fetches = batch_scope.on_dates(warehouse.read(tables.LOADED_FETCHES))
        updated_fetches = latest_fetches.join(new_pages, list(FETCH_KEY), "left_semi")
        changed_scope = Scope.touched_by(
            stack(
                updated_fetches,
                loaded_fetches.join(latest_fetches, list(FETCH_KEY), "left_anti"),
            ),
            *REPORT_DAY_KEY,
        )
        # Write the loaded fetches last, so that a replayed batch detects the same changed dates.
        warehouse.replace(
            tables.REPORT_ROWS,
            decode_valid_rows(
                staged_pages, changed_scope.select(selected_pages), envelope
            ),
            changed_scope,
        )
        warehouse.replace(
            tables.LOADED_FETCHES, changed_scope.select(latest_fetches), changed_scope
        )
        _compact_held_pages(warehouse, staged_pages, selected_pages)

    return start_job(warehouse, "report_loads", pages, process_batch, every)


def apply_catalog_pages(
    warehouse: Warehouse, pages: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Upsert catalogue pages into the product mapping as they arrive. An older page never overwrites a newer row."""
    return start_job(
        warehouse,
        "catalog",
        pages,
        lambda batch_df, _: upsert_newer_pages(warehouse, batch_df),
        every,
    )


def _compact_held_pages(
    warehouse: Warehouse, staged_pages: DataFrame, selected_pages: DataFrame
) -> None:
    """Compact the date partitions that many batches have appended to, dropping permanently superseded fetches.

    A selected fetch cannot be invalidated once all its earlier attempts have arrived, so older fetches can be dropped.
    """
    batch_counts = staged_pages.groupBy("date").agg(
        F.count_distinct("batch").alias("batches")
    )
    compaction_scope = Scope(
        batch_counts.where(F.col("batches") >= HELD_BATCHES).select("date")
    )
    if not compaction_scope.dates:
        return
    staged_pages = compaction_scope.on_dates(staged_pages)
    page_key = [*FETCH_KEY, "page_offset"]
    attempts = lookup_join(
        staged_pages.select(*page_key, "attempt"),
        selected_pages.withColumnRenamed("attempt", "used"),
        page_key,
    )
    page_completeness = (
        attempts.where("attempt <= used")
        .groupBy(*page_key)
        .agg(F.expr("count(DISTINCT attempt) = max(used) AS known"))
    )
    final_fetches = (
        page_completeness.groupBy(*FETCH_KEY)
        .agg(F.bool_and("known").alias("known"))
        .where("known")
    )
    final_fetches = final_fetches.select(
        *REPORT_DAY_KEY, F.col("run_at").alias("final_run")
    )
    retained = lookup_join(
        staged_pages,
        final_fetches,
        REPORT_DAY_KEY,
        "left_anti",
        where=F.col("run_at") < F.col("final_run"),
    )
    compacted = retained.dropDuplicates([*page_key, "attempt"]).withColumn(
        "batch", F.lit(None)
    )
    warehouse.replace(tables.HELD_PAGES, compacted, compaction_scope)
