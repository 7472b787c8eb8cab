"""Interchangeable sources of API responses: recorded responses, or live requests sent from the executors.

Both follow the same pagination and retry rules and return a ``FetchResult``.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetally.operators.joins import spread
from storetally.operators.tenants import filter_to_scope
from storetally.runtime import materialize
from storetally.schemas import INPUT_COLUMNS, CLASSIFICATION_COLUMNS, to_ddl
from storetally.sinks.tables import REPORT_PAGES
from storetally.sources import catalog_pages, report_pages
from storetally.sources.paging import (
    CatalogPaging,
    Paging,
    Record,
    ReportPaging,
    replay_runs,
    request_runs,
)

# Maximum time a rate-limited brand may wait without making progress.
TIMEOUT_SECONDS = 900

_STEP_COLUMNS = CLASSIFICATION_COLUMNS | {"outcome": "string"}


@dataclass(frozen=True)
class PagedApi:
    """A paginated API's run and response keys, raw response schema, pagination rules and response classifier."""

    run: tuple[str, ...]
    response: tuple[str, ...]
    columns: dict[str, str]
    paging: Paging
    classify: Callable[[DataFrame], DataFrame]


def build_report_api(paging: ReportPaging) -> PagedApi:
    """Build the analytics API definition with the page size, envelope key and retry rules of ``paging``."""
    classify = partial(report_pages.classify_responses, envelope=paging.envelope)
    return PagedApi(
        report_pages.FETCH_KEY,
        report_pages.RESPONSE,
        REPORT_PAGES.columns,
        paging,
        classify,
    )


REPORT_API = build_report_api(ReportPaging())
CATALOG_API = PagedApi(
    catalog_pages.SYNC_KEY,
    catalog_pages.RESPONSE_KEY,
    INPUT_COLUMNS["catalog_pages"],
    CatalogPaging(),
    catalog_pages.classify_responses,
)


class FetchResult(NamedTuple):
    """The distinct ``responses`` consumed, and each run's ``outcome``, ``requests``, ``pages`` and ``entries``."""

    responses: DataFrame
    outcomes: DataFrame


class Service(Protocol):
    """Interface for a source of API responses."""

    def read(self, api: PagedApi) -> FetchResult:
        """Fetch the pages of every run the service is configured for."""


@dataclass(frozen=True)
class RecordedService:
    """Replays a table of recorded responses, optionally restricted to the runs listed in ``only``.

    Responses are classified before the shuffle and deduplicated, so a task sees only one small header for each
    request of a run. Those requests were made sequentially, which bounds how many there can be.
    """

    recording: DataFrame
    only: DataFrame | None = None

    def read(self, api: PagedApi) -> FetchResult:
        """Replay the pages of every recorded run."""
        headers = (
            api.classify(self.recording)
            .drop("body", "link", "retry_after", "status")
            .distinct()
        )
        headers = headers if self.only is None else filter_to_scope(headers, self.only)
        schema = StructType.fromDDL(
            to_ddl({name: api.columns[name] for name in api.response} | _STEP_COLUMNS)
        )
        replay_partition = partial(
            replay_runs, paging=api.paging, run=api.run, schema=to_arrow_schema(schema)
        )
        steps = materialize(
            headers.repartition(*api.run)
            .sortWithinPartitions(*api.response)
            .mapInArrow(replay_partition, schema)
        )
        responses = self.recording.drop(*CLASSIFICATION_COLUMNS).dropDuplicates(
            list(api.response)
        )
        # Force a sort-merge join: bodies are far larger than their file sizes suggest and must never be broadcast.
        replayed = responses.join(steps.hint("merge"), list(api.response))
        return FetchResult(
            replayed.select(*api.columns), _aggregate_outcomes(steps, api)
        )


@dataclass(frozen=True)
class RemoteService:
    """Sends requests from the executors, sequentially per brand, using at most ``connections`` tasks if set.

    ``runs`` has one row per fetch (brand, date, report, run_at) or sync (brand, run_at, request_url), plus any
    extra columns that ``send`` needs. ``send`` receives such a row with the page to request, makes the HTTP call
    and returns ``status``, ``body`` and, where present, the headers ``retry_after`` and ``link``. A throttled brand
    does not block other brands, and times out after waiting ``patience`` seconds without progress.
    """

    runs: DataFrame
    send: Callable[[Record], Record]
    connections: int | None = None
    sleep: Callable[[float], None] = time.sleep
    patience: float = TIMEOUT_SECONDS

    def read(self, api: PagedApi) -> FetchResult:
        """Fetch the pages of every run. The result is materialized, so reusing it sends no further requests."""
        schema = StructType.fromDDL(to_ddl(api.columns | _STEP_COLUMNS))
        request_options = {
            "paging": api.paging,
            "send": self.send,
            "sleep": self.sleep,
            "patience": self.patience,
        }
        fetch_partition = partial(
            request_runs, schema=to_arrow_schema(schema), **request_options
        )
        runs = (
            self.runs.repartition(self.connections, "brand")
            if self.connections
            else spread(self.runs, "brand")
        )
        steps = materialize(
            runs.sortWithinPartitions(*api.run).mapInArrow(fetch_partition, schema)
        )
        return FetchResult(
            steps.where(F.col("outcome").isNull()).select(*api.columns),
            _aggregate_outcomes(steps, api),
        )


def _aggregate_outcomes(steps: DataFrame, api: PagedApi) -> DataFrame:
    is_ok = F.col("response_class") == "ok"
    return steps.groupBy(*api.run).agg(
        F.max("outcome").alias("outcome"),
        F.count("response_class").alias("requests"),
        F.count_if(is_ok).alias("pages"),
        F.zeroifnull(F.sum(F.when(is_ok, F.col("entries")))).alias("entries"),
    )
