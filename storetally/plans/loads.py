"""Select fetches from the landed analytics responses and load them into their target tables."""

import logging
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import week_start
from storetally.operators.joins import lookup_join, stack
from storetally.operators.scope import Scope
from storetally.plans import steps
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY
from storetally.sinks.tables import PLANNED_PAGES
from storetally.sinks.warehouse import Warehouse
from storetally.sources.report_pages import (
    DAILY_DIMS,
    ENVELOPE_KEY,
    FETCH_KEY,
    HOURLY_DIMS,
    HOURLY_TOTALS,
    PAGE_SIZE,
    REPORT_DAY_KEY,
    get_candidate_headers,
    get_distinct_fetches,
    keep_last_row_per_hour,
    select_pages_to_load,
    decode_valid_rows,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPlan:
    """The responses in ``pages`` selected for a load. A requested date with none has one row with a null ``run_at``."""

    pages: DataFrame
    chosen: DataFrame
    envelope: str = ENVELOPE_KEY
    _scopes: dict[str, Scope] = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def of_all(
        cls,
        pages: DataFrame,
        *reports: str,
        page_size: int = PAGE_SIZE,
        envelope: str = ENVELOPE_KEY,
    ) -> "LoadPlan":
        """Build a plan covering every brand-day that has a complete fetch for any of the reports."""
        pages = pages.where(F.col("report").isin(*reports))
        return cls(
            pages,
            materialize(
                select_pages_to_load(get_candidate_headers(pages, page_size, envelope))
            ),
            envelope,
        )

    @classmethod
    def stored(
        cls,
        warehouse: Warehouse,
        pages: DataFrame,
        requested: Scope,
        envelope: str = ENVELOPE_KEY,
    ) -> "LoadPlan":
        """Read the plan persisted by ``save_load_plan`` for the requested brands, dates and reports.

        A restarted run therefore uses its original fetches, or newer ones that another run has loaded since, and
        never overwrites those with stale data. Dates whose planned fetch is not in ``pages`` are skipped.
        """
        planned = requested.select(_read_planned_weeks(warehouse, requested))
        available = lookup_join(
            planned, get_distinct_fetches(pages).distinct(), FETCH_KEY, "left_semi"
        )
        plan = cls(
            pages,
            materialize(requested.keys.join(available, list(REPORT_DAY_KEY), "left")),
            envelope,
        )
        if skipped_count := plan.skipped.count():
            log.warning(
                "%d requested reports have no complete fetch and stay as stored.",
                skipped_count,
            )
        return plan

    @property
    def skipped(self) -> DataFrame:
        """The requested brands, dates and reports that have no complete fetch."""
        return self.chosen.where(F.col("run_at").isNull()).select(*REPORT_DAY_KEY)

    def scope(self, report: str) -> Scope:
        """Return the brand-days that loading a report overwrites, including those whose fetch returned no rows."""
        brand_days = (
            get_distinct_fetches(self.chosen)
            .where(F.col("report") == report)
            .select(*BRAND_DAY_KEY)
        )
        return self._scopes.setdefault(report, Scope(brand_days))

    def rows(self, report: str) -> DataFrame:
        """Decode and return the valid rows of a report."""
        report_filter = F.col("report") == report
        return decode_valid_rows(
            self.pages.where(report_filter),
            self.chosen.where(report_filter).dropna(),
            self.envelope,
        )


def save_load_plan(
    warehouse: Warehouse, available: DataFrame, requested: Scope
) -> None:
    """Persist which responses to load for each requested brand, date and report, before any load starts.

    Uses the ``available`` responses unless the existing plan already references a newer fetch.
    """
    incoming = requested.keys.join(available, list(REPORT_DAY_KEY), "left")
    existing = _read_planned_weeks(warehouse, requested)
    if not existing.isEmpty():
        candidates = materialize(
            stack(
                incoming.withColumn("is_offer", F.lit(True)), requested.select(existing)
            )
        )
        priority = F.struct("run_at", "is_offer")
        max_priority = candidates.groupBy(*REPORT_DAY_KEY).agg(
            F.max(priority).alias("best")
        )
        incoming = lookup_join(candidates, max_priority, REPORT_DAY_KEY).where(
            priority == F.col("best")
        )
    week = week_start("date").alias("week")
    warehouse.replace(
        PLANNED_PAGES,
        incoming.select("*", week),
        Scope(requested.keys.select("*", week)),
    )


def _read_planned_weeks(warehouse: Warehouse, requested: Scope) -> DataFrame:
    week_starts = sorted(
        {day - timedelta(days=day.weekday()) for day in requested.dates}
    )
    return (
        warehouse.read(PLANNED_PAGES)
        .where(F.col("week").isin(week_starts))
        .drop("week")
    )


def load_snapshot(warehouse: Warehouse, plan: LoadPlan, mapping: DataFrame) -> None:
    """Overwrite the fetched dates in the daily snapshot."""
    steps.write_snapshot(
        warehouse, plan.scope(DAILY_DIMS), plan.rows(DAILY_DIMS), mapping
    )


def load_hourly_facts(warehouse: Warehouse, plan: LoadPlan, mapping: DataFrame) -> None:
    """Overwrite the fetched dates in the hourly fact table."""
    steps.write_hourly_facts(
        warehouse, plan.scope(HOURLY_DIMS), plan.rows(HOURLY_DIMS), mapping
    )


def load_hourly_summary(warehouse: Warehouse, plan: LoadPlan) -> None:
    """Overwrite the fetched dates in the hourly summary."""
    steps.write_hourly_summary(
        warehouse,
        plan.scope(HOURLY_TOTALS),
        keep_last_row_per_hour(plan.rows(HOURLY_TOTALS)),
    )
