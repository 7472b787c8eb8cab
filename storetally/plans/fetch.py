"""Fetch source data from the APIs, for deployments with no separate ingestion process to land the responses.

``fetch_and_load`` runs the pipeline end to end. The other two jobs only fetch and return the landed table, which can
be passed directly to ``Inputs``. Each request passed to ``send`` includes the brand's settings.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    Day,
    DayRange,
    resolve_business_date,
    load_timestamp,
)
from storetally.operators.joins import stack
from storetally.operators.scope import Scope
from storetally.plans.backfill import RunContext, RunOptions
from storetally.plans.catalog import get_brands_due_for_sync
from storetally.plans.landing import land_catalog_pages, land_reading, land_report_pages
from storetally.plans.loads import LoadPlan, save_load_plan
from storetally.plans.maintenance import list_skipped_brands
from storetally.runtime import materialize, run_concurrently
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs
from storetally.sources.paging import UnlimitedRetryReportPaging, Record, ReportPaging
from storetally.sources.report_pages import (
    DAILY_DIMS,
    HOURLY_DIMS,
    HOURLY_TOTALS,
    REPORT_DAY_KEY,
    REPORTS,
    page_headers,
    select_pages_to_load,
)
from storetally.sources.services import FetchResult, RemoteService, build_report_api
from storetally.sources.storefronts import Storefront


def fetch_and_load(
    inputs: Inputs,
    warehouse: Warehouse,
    storefront: Storefront,
    start: Day,
    end: Day,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Fetch and land catalogs due for a sync and all reports in a date range, then load every fact table and report.

    ``inputs`` provides the brands and order lines. Returns one row per brand, date and report with the fetch
    ``outcome``, the number of ``requests`` and a ``loaded`` flag. Dates that were not loaded are left unchanged.
    Every call refetches the data, so ``options.name`` is ignored.
    """
    run = RunContext(
        "fetch",
        inputs,
        warehouse,
        DayRange.parse(start, end),
        replace(options, name=None),
    )
    mapping, outcomes, _ = run_concurrently(
        warehouse.spark,
        lambda: _fetch_mapping(run, storefront),
        lambda: _fetch_all_reports(run, storefront),
        lambda: list_skipped_brands(warehouse, inputs.brands),
    )
    pages = run.warehouse.read(tables.REPORT_PAGES, run.days)
    load_scope = Scope(outcomes.where("loaded")[[*REPORT_DAY_KEY]])
    save_load_plan(
        run.warehouse,
        select_pages_to_load(page_headers(pages, options.page_size)),
        load_scope,
    )
    plan = LoadPlan.stored(run.warehouse, pages, load_scope, options.envelope)
    run_concurrently(
        warehouse.spark,
        lambda: run.load_daily(plan, mapping),
        lambda: run.load_summary(plan),
        lambda: run.load_performance(plan, mapping),
    )
    return outcomes


def fetch_reports(
    warehouse: Warehouse,
    brands: DataFrame,
    days: DayRange,
    *reports: str,
    send: Callable[[Record], Record],
    paging: ReportPaging = ReportPaging(),
    connections: int | None = None,
) -> DataFrame:
    """Fetch the given reports for every brand and date in the range."""
    report_requests = (
        brands.withColumn("date", days.each_day())
        .withColumn("report", F.explode(F.lit(list(reports))))
        .withColumn("run_at", load_timestamp())
    )
    land_report_pages(
        warehouse,
        RemoteService(report_requests, send, connections),
        build_report_api(paging),
    )
    return warehouse.read(tables.REPORT_PAGES, days).withColumnRenamed(
        "date", "report_date"
    )


def fetch_catalogs(
    warehouse: Warehouse,
    brands: DataFrame,
    first_url: Column,
    *,
    send: Callable[[Record], Record],
    zone: str = DEFAULT_ZONE,
    connections: int | None = None,
) -> DataFrame:
    """Fetch the catalog of each brand not yet synced today, starting from a URL built from its settings."""
    today = resolve_business_date(None, zone)
    requests = get_brands_due_for_sync(warehouse, brands, today).withColumns(
        {"request_url": first_url, "run_at": load_timestamp()}
    )
    land_catalog_pages(warehouse, RemoteService(requests, send, connections), zone=zone)
    return warehouse.read(tables.CATALOG_PAGES).where(F.col("date") >= F.lit(today))


def _fetch_mapping(run: RunContext, storefront: Storefront) -> DataFrame:
    zone = run.options.zone
    today = resolve_business_date(run.options.today, zone)
    today_range = DayRange(today, today)
    due_brands = get_brands_due_for_sync(run.warehouse, run.brands, today)
    land_catalog_pages(
        run.warehouse,
        storefront.catalogs(due_brands, today_range.covers_instant("run_at", zone)),
        zone=zone,
    )
    return run.mapping(run.warehouse.read(tables.CATALOG_PAGES, today_range))


def _fetch_all_reports(run: RunContext, storefront: Storefront) -> DataFrame:
    """Fetch and land all reports. Only the hourly dimension report, which has by far the most pages, has no retry limit."""

    def fetch_with_paging(paging: type[ReportPaging], *reports: str) -> FetchResult:
        api = build_report_api(
            paging(page_size=run.options.page_size, envelope=run.options.envelope)
        )
        return storefront.reports(
            run.requests(*reports).join(run.brands, "brand")
        ).read(api)

    results = fetch_with_paging(
        ReportPaging, DAILY_DIMS, HOURLY_TOTALS
    ), fetch_with_paging(UnlimitedRetryReportPaging, HOURLY_DIMS)
    fetch_statuses = land_reading(run.warehouse, FetchResult(*map(stack, *results)))
    outcomes = run.requests(*REPORTS).join(fetch_statuses, list(REPORT_DAY_KEY), "left")
    outcomes = outcomes.fillna({"outcome": "missing", "requests": 0})
    is_loaded = (F.col("outcome") == "complete").alias("loaded")
    return materialize(
        outcomes.select(*REPORT_DAY_KEY, "outcome", is_loaded, "requests")
    )
