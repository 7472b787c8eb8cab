"""Storefront clients for fetch runs, backed by either the shops' live APIs or recorded responses."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import load_timestamp
from storetally.operators.joins import bloom_prefilter
from storetally.operators.tenants import filter_to_scope
from storetally.runtime import materialize
from storetally.sources.paging import Record
from storetally.sources.report_pages import REPORT_DAY_KEY
from storetally.sources.services import (
    TIMEOUT_SECONDS,
    RecordedService,
    RemoteService,
    Service,
)


class Storefront(Protocol):
    """Interface to the catalogue and analytics APIs of all shops."""

    def catalogs(self, brands: DataFrame, is_today: Column) -> Service:
        """Return a service for one sync per brand, whose ``run_at`` should satisfy ``is_today``."""

    def reports(self, requests: DataFrame) -> Service:
        """Return a service for one fetch per brand, date and report. ``requests`` includes the brand's settings."""


@dataclass(frozen=True, eq=False)
class LiveStorefront:
    """Calls the live APIs with the two send functions; see ``RemoteService``. ``first_url`` derives from brand settings."""

    send_report: Callable[[Record], Record]
    send_catalog: Callable[[Record], Record]
    first_url: Column
    connections: int | None = None
    patience: float = TIMEOUT_SECONDS

    def catalogs(self, brands: DataFrame, is_today: Column) -> Service:
        """Return a service for catalogue syncs with ``run_at`` set to the current time."""
        syncs = brands.withColumns(
            {"request_url": self.first_url, "run_at": load_timestamp()}
        )
        return RemoteService(
            syncs, self.send_catalog, self.connections, patience=self.patience
        )

    def reports(self, requests: DataFrame) -> Service:
        """Return a service for report fetches with ``run_at`` set to the current time."""
        fetches = requests.withColumn("run_at", load_timestamp())
        return RemoteService(
            fetches, self.send_report, self.connections, patience=self.patience
        )


@dataclass(frozen=True)
class RecordedStorefront:
    """Replays the latest recorded run for each request, even if that run is incomplete."""

    report_pages: DataFrame
    catalog_pages: DataFrame

    def catalogs(self, brands: DataFrame, is_today: Column) -> Service:
        """Return a service that replays today's latest sync for each brand."""
        return _replay_latest_runs(
            self.catalog_pages.where(is_today), brands, ["brand"]
        )

    def reports(self, requests: DataFrame) -> Service:
        """Return a service that replays the latest fetch for each brand, date and report."""
        return _replay_latest_runs(self.report_pages, requests, REPORT_DAY_KEY)


def _replay_latest_runs(
    recording: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> Service:
    latest_runs = recording.groupBy(*keys).agg(F.max("run_at").alias("run_at"))
    requested_runs = materialize(filter_to_scope(latest_runs, requests.select(*keys)))
    return RecordedService(
        bloom_prefilter(recording, requested_runs, requested_runs.columns),
        only=requested_runs,
    )
