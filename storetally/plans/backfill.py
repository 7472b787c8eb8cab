"""Jobs that build reports from landed API responses: the hourly refresh and three backfills.

Each job returns its ``LoadPlan``, whose ``skipped`` property lists the brand-days with no complete fetch. Those
are left unchanged rather than overwritten with partial data or zeros.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    Day,
    DayRange,
    resolve_business_date,
)
from storetally.operators.attribution import with_insensitive_matching
from storetally.operators.scope import Scope
from storetally.operators.tenants import build_brand_days, select_brands
from storetally.plans import steps
from storetally.plans.catalog import sync_catalog
from storetally.plans.journal import Journal
from storetally.plans.loads import (
    LoadPlan,
    load_hourly_facts,
    load_hourly_summary,
    load_snapshot,
    save_load_plan,
)
from storetally.plans.maintenance import list_skipped_brands
from storetally.runtime import run_concurrently
from storetally.sinks import tables
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs
from storetally.sources.report_pages import (
    DAILY_DIMS,
    ENVELOPE_KEY,
    HOURLY_DIMS,
    HOURLY_TOTALS,
    PAGE_SIZE,
    get_candidate_headers,
    select_pages_to_load,
)

# Maximum number of brands in the IN filter pushed down to each scan. Multiple brands can share an index.
MAX_LISTED_BRANDS = 100


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a job run.

    ``tag`` and ``index`` restrict the run to one tenant; if both are set, both must match. ``today`` is the current
    local date, which determines whether catalogs are due for a sync regardless of the dates being loaded. A run with
    a ``name`` checkpoints its progress, and rerunning under that name skips completed steps. ``loose_paths`` makes
    matching landing paths to products case- and accent-insensitive. ``page_size`` is the number of rows in a full
    report page, and ``envelope`` is the key that wraps the payload in API responses.
    """

    tag: str | None = None
    index: int | str | None = None
    today: Day | None = None
    zone: str = DEFAULT_ZONE
    page_size: int = PAGE_SIZE
    name: str | None = None
    loose_paths: bool = False
    envelope: str = ENVELOPE_KEY


class RunContext:
    """Shared state for load jobs: validated dates and brands, the checkpoint journal, and tenant-filtered reads."""

    def __init__(
        self,
        job_name: str,
        inputs: Inputs,
        warehouse: Warehouse,
        days: DayRange,
        options: RunOptions,
    ) -> None:
        self.inputs = inputs
        self.days = days
        self.options = options
        self.brands = select_brands(inputs.brands, options.tag, options.index)
        self.tags = []
        if options.tag is not None or options.index is not None:
            tags = [
                row.brand
                for row in self.brands.select("brand").take(MAX_LISTED_BRANDS + 1)
            ]
            self.tags = tags if len(tags) <= MAX_LISTED_BRANDS else []
        self.warehouse = warehouse.of_brands(self.tags)
        self.journal = Journal(
            warehouse,
            options.name,
            (job_name, days, options.tag, options.index, options.loose_paths),
        )

    def of_tenant(self, df: DataFrame) -> DataFrame:
        """Filter an input to the run's tenant, using a predicate that is pushed down to the scan."""
        return df.where(F.col("brand").isin(self.tags)) if self.tags else df

    def mapping(self, catalog_pages: DataFrame | None) -> DataFrame:
        """Return the product mapping, first syncing any brands that are due if ``catalog_pages`` is given."""
        if catalog_pages is None:
            mapping = self.warehouse.read(tables.PRODUCT_MAPPING)
        else:
            pages = self.of_tenant(catalog_pages)
            mapping = sync_catalog(
                self.warehouse,
                self.brands,
                pages,
                self.options.today,
                self.options.zone,
            )
        return (
            with_insensitive_matching(mapping) if self.options.loose_paths else mapping
        )

    def requests(self, *reports: str) -> DataFrame:
        """Return one row per brand, date and given report for this run."""
        return build_brand_days(self.brands, self.days).withColumn(
            "report", F.explode(F.lit(list(reports)))
        )

    def plan(self, *reports: str) -> LoadPlan:
        """Select the input fetches to load, reusing the saved plan if this run already created one."""
        pages, requested = self.of_tenant(self.inputs.report_pages), Scope(
            self.requests(*reports)
        )
        pages = pages.where(F.col("report").isin(*reports) & self.days.covers("date"))

        def select_and_save_pages() -> None:
            headers, _ = run_concurrently(
                self.warehouse.spark,
                lambda: get_candidate_headers(
                    pages, self.options.page_size, self.options.envelope
                ),
                lambda: list_skipped_brands(self.warehouse, self.inputs.brands),
            )
            save_load_plan(self.warehouse, select_pages_to_load(headers), requested)

        self.journal.once(tables.PLANNED_PAGES.name, select_and_save_pages)
        return LoadPlan.stored(self.warehouse, pages, requested, self.options.envelope)

    def load_daily(self, plan: LoadPlan, mapping: DataFrame) -> None:
        """Overwrite the planned dates in the snapshot and the three daily reports."""
        self.journal.once(
            tables.SESSION_SNAPSHOT.name,
            lambda: load_snapshot(self.warehouse, plan, mapping),
        )
        order_lines = self.of_tenant(self.inputs.order_lines)
        steps.write_daily_reports(
            self.warehouse, plan.scope(DAILY_DIMS), mapping, order_lines, self.journal
        )

    def load_summary(self, plan: LoadPlan) -> None:
        """Overwrite the planned dates in the hourly summary."""
        self.journal.once(
            tables.HOURLY_SUMMARY.name,
            lambda: load_hourly_summary(self.warehouse, plan),
        )

    def load_performance(self, plan: LoadPlan, mapping: DataFrame) -> None:
        """Overwrite the planned dates in the hourly facts and the hourly product performance report."""

        def write_report() -> None:
            facts = self.warehouse.read(tables.HOURLY_FACTS)
            order_lines = self.of_tenant(self.inputs.order_lines)
            steps.write_product_performance(
                self.warehouse, plan.scope(HOURLY_DIMS), facts, order_lines
            )

        self.journal.once(
            tables.HOURLY_FACTS.name,
            lambda: load_hourly_facts(self.warehouse, plan, mapping),
        )
        self.journal.once(tables.PRODUCT_PERFORMANCE.name, write_report)


def refresh_today(
    inputs: Inputs, warehouse: Warehouse, options: RunOptions = RunOptions()
) -> LoadPlan:
    """Run the hourly refresh, which calls ``backfill_daily`` for the current local date."""
    today = resolve_business_date(options.today, options.zone)
    return backfill_daily(inputs, warehouse, today, today, options)


def backfill_daily(
    inputs: Inputs,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    options: RunOptions = RunOptions(),
    *,
    sync: bool = True,
) -> LoadPlan:
    """Sync catalogs, then overwrite the fetched dates in the snapshot, daily reports and hourly summary.

    If ``sync`` is false, the stored product mapping is used as is.
    """
    run = RunContext("daily", inputs, warehouse, DayRange.parse(start, end), options)
    mapping, plan = run_concurrently(
        warehouse.spark,
        lambda: run.mapping(inputs.catalog_pages if sync else None),
        lambda: run.plan(DAILY_DIMS, HOURLY_TOTALS),
    )
    run_concurrently(
        warehouse.spark,
        lambda: run.load_daily(plan, mapping),
        lambda: run.load_summary(plan),
    )
    return plan


def backfill_hourly_summary(
    inputs: Inputs,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    options: RunOptions = RunOptions(),
) -> LoadPlan:
    """Overwrite the fetched dates in the hourly summary, leaving other reports unchanged."""
    run = RunContext("summary", inputs, warehouse, DayRange.parse(start, end), options)
    plan = run.plan(HOURLY_TOTALS)
    run.load_summary(plan)
    return plan


def backfill_product_performance(
    inputs: Inputs,
    warehouse: Warehouse,
    start: Day,
    end: Day,
    options: RunOptions = RunOptions(),
) -> LoadPlan:
    """Sync catalogs, then overwrite the fetched dates in the hourly facts and the product performance report."""
    run = RunContext(
        "performance", inputs, warehouse, DayRange.parse(start, end), options
    )
    if run.brands.isEmpty():
        raise LookupError("No brand is configured.")
    mapping, plan = run_concurrently(
        warehouse.spark,
        lambda: run.mapping(inputs.catalog_pages),
        lambda: run.plan(HOURLY_DIMS),
    )
    run.load_performance(plan, mapping)
    return plan
