"""Pagination and retry logic for both APIs, executed inside Spark tasks.

Each request depends on the previous response, so a run is inherently sequential; Spark parallelizes across brands.
"""

import heapq
import json
import re
import sys
import time
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

from storetally.sources.catalog_pages import LINK_URL_PATTERN, NEXT_RELATION
from storetally.sources.report_pages import ENVELOPE_KEY, PAGE_SIZE

Record = dict[str, Any]
RequestHandler = Callable[[Record], Record | None]

# Retry policy: attempts per report page, delays in seconds, and the accepted Retry-After header format.
MAX_ATTEMPTS = 8
MIN_BACKOFF_SECONDS = 2
MAX_BACKOFF_SECONDS = 30
CATALOG_WAIT_SECONDS = 3
MAX_BUDGET_WAIT_SECONDS = 60
SECONDS_PATTERN = r"[0-9]+(\.[0-9]+)?"


@dataclass(frozen=True)
class ReportPaging:
    """Offset pagination for reports, ending at the first partial page. Throttled requests have limited retries."""

    page_size: int = PAGE_SIZE
    max_attempts: int | None = MAX_ATTEMPTS
    envelope: str = ENVELOPE_KEY

    def first_request(self, run: Record) -> Record:
        """Return the first request of a fetch."""
        return {"page_offset": 0, "attempt": 1}

    def next_request(self, response: Record) -> Record | None:
        """Return the next request after an ok response, or None after the last page."""
        if response["entries"] < self.page_size:
            return None
        return {"page_offset": response["page_offset"] + self.page_size, "attempt": 1}

    def pause(self, response: Record) -> float:
        """Return the retry delay in seconds after a throttled response."""
        return _parse_retry_after(response) or min(
            max(2 ** (response["attempt"] - 1), MIN_BACKOFF_SECONDS),
            MAX_BACKOFF_SECONDS,
        )

    def judge(self, response: Record) -> Record:
        """Classify a raw response and, if it is ok, count its rows."""
        document = _document(response["body"])
        errors = _get_nested_list(document, "errors")
        query_result = _get_nested_value(document, "data", self.envelope)
        if response["status"] == 429 or any(
            _get_nested_value(error, "extensions", "code") == "THROTTLED"
            for error in errors
        ):
            return {"response_class": "throttled"}
        if response["status"] != 200 or errors:
            return {"response_class": "failed"}
        if not isinstance(
            _get_nested_value(query_result, "tableData"), dict
        ) or _get_nested_list(query_result, "parseErrors"):
            return {"response_class": "rejected"}
        rows = _get_nested_list(query_result, "tableData", "rows")
        return {
            "response_class": "ok",
            "entries": sum(isinstance(row, dict | list) for row in rows),
        }

    def replay(self, recorded_responses: Iterable[Record]) -> Iterator[Record]:
        """Replay a fetch from its recorded responses, matching them by offset and attempt."""
        request_key = itemgetter("page_offset", "attempt")
        response_iter = iter(recorded_responses)

        def get_response(request: Record) -> Record | None:
            response = next(
                (
                    response
                    for response in response_iter
                    if request_key(response) >= request_key(request)
                ),
                None,
            )
            return (
                response
                if response and request_key(response) == request_key(request)
                else None
            )

        return paginate(self, self.first_request({}), get_response)


@dataclass(frozen=True)
class UnlimitedRetryReportPaging(ReportPaging):
    """Pagination for long backfills: no attempt limit, and waits for the query budget reset if a response gives one."""

    max_attempts: int | None = None

    def pause(self, response: Record) -> float:
        """Return the retry delay in seconds after a throttled response."""
        for error in _get_nested_list(_document(response["body"]), "errors"):
            if (
                remaining := _seconds_until(
                    _get_nested_value(error, "extensions", "cost", "windowResetAt")
                )
            ) > 0:
                return min(remaining + 1, MAX_BUDGET_WAIT_SECONDS)
        return super().pause(response)


@dataclass(frozen=True)
class CatalogPaging:
    """Link pagination for catalogs, ending at an empty page or missing next link. Throttled requests are retried."""

    max_attempts: int | None = None

    def first_request(self, run: Record) -> Record:
        """Return the first request of a sync."""
        return {"request_url": run["request_url"], "page": 1, "attempt": 1}

    def next_request(self, response: Record) -> Record | None:
        """Return the next request after an ok response, or None after the last page."""
        if not (response["entries"] and response["next_link"]):
            return None
        return {
            "request_url": response["next_link"],
            "page": response["page"] + 1,
            "attempt": 1,
        }

    def pause(self, response: Record) -> float:
        """Return the retry delay in seconds after a throttled response."""
        return _parse_retry_after(response) or CATALOG_WAIT_SECONDS

    def judge(self, response: Record) -> Record:
        """Classify a raw response and, if it is ok, extract its product count and next link."""
        document = _document(response["body"])
        if response["status"] != 200 or not isinstance(document, dict):
            return {
                "response_class": "throttled" if response["status"] == 429 else "failed"
            }
        next_entries = (
            entry
            for entry in (response.get("link") or "").split(",")
            if NEXT_RELATION in entry
        )
        url_match = re.search(LINK_URL_PATTERN, next(next_entries, ""))
        products = _get_nested_list(document, "products")
        return {
            "response_class": "ok",
            "entries": len(products),
            "next_link": url_match and url_match[1],
        }

    def replay(self, recorded_responses: Iterable[Record]) -> Iterator[Record]:
        """Replay a sync from its recorded responses, consuming each URL's responses in order."""
        responses_by_url = defaultdict(deque)
        first_response = {"request_url": None}
        for response in recorded_responses:
            responses_by_url[response["request_url"]].append(response)
            if (response["page"], response["attempt"]) == (1, 1):
                first_response = response

        def get_response(request: Record) -> Record | None:
            queue = responses_by_url[request["request_url"]]
            return queue.popleft() if queue else None

        return paginate(self, self.first_request(first_response), get_response)


Paging = ReportPaging | CatalogPaging


def paginate(
    paging: Paging, request: Record, get_response: RequestHandler
) -> Iterator[Record]:
    """Yield every response of one run, followed by a record containing only the run's ``outcome``."""
    outcome = "missing"
    while response := get_response(request):
        yield response
        is_last_try = (
            response.get("is_last_try") or request["attempt"] == paging.max_attempts
        )
        if response["response_class"] == "throttled" and not is_last_try:
            request = request | {"attempt": request["attempt"] + 1}
        elif response["response_class"] == "ok" and (
            next_request := paging.next_request(response)
        ):
            request = next_request
        else:
            outcome = {"ok": "complete", "throttled": "gave_up"}.get(
                response["response_class"], "failed"
            )
            break
    yield {"outcome": outcome}


def replay_runs(
    batches: Iterable[pa.RecordBatch],
    paging: Paging,
    run: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Replay each run in a partition of recorded response metadata, which must be sorted by run, page and attempt."""
    runs = groupby(_iter_records(batches), key=itemgetter(*run))
    records = (
        dict(zip(run, key)) | record
        for key, responses in runs
        for record in paging.replay(responses)
    )
    return _to_record_batches(records, schema, size=10_000)


def request_runs(
    batches: Iterable[pa.RecordBatch],
    paging: Paging,
    send: Callable[[Record], Record],
    sleep: Callable[[float], None],
    patience: float,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Send the requests for a partition of runs sorted by brand. A network error fails only the affected run.

    Each brand sends one request at a time, and other brands proceed while it backs off from a rate limit. Once a
    brand has waited ``patience`` seconds without an ok response, its runs stop retrying throttled requests.
    """

    def execute_brand_runs(runs: list[Record]) -> Iterator[tuple[Record, float]]:
        waited_seconds = 0.0

        def get_response(run: Record, request: Record) -> Record:
            try:
                response = send(run | request)
            except OSError:
                response = {"status": None, "body": None}
            is_last_try = (
                waited_seconds >= patience or request["attempt"] == paging.max_attempts
            )
            return (
                request
                | response
                | paging.judge(response)
                | {"is_last_try": is_last_try}
            )

        for run in runs:
            for record in paginate(
                paging, paging.first_request(run), partial(get_response, run)
            ):
                response_class = record.get("response_class")
                delay = (
                    paging.pause(record)
                    if response_class == "throttled" and not record["is_last_try"]
                    else 0.0
                )
                waited_seconds = (
                    0.0 if response_class == "ok" else waited_seconds + delay
                )
                yield run | record, min(delay, patience)

    brand_iters = (
        execute_brand_runs(list(runs))
        for _, runs in groupby(_iter_records(batches), key=itemgetter("brand"))
    )
    return _to_record_batches(_interleave_brands(brand_iters, sleep), schema, size=32)


def _interleave_brands(
    brand_iters: Iterable[Iterator[tuple[Record, float]]],
    sleep: Callable[[float], None],
) -> Iterator[Record]:
    """Yield all brands' records, honoring each retry delay. Sleep only when every remaining brand is backing off."""
    heap = [(0.0, index, brand_iter) for index, brand_iter in enumerate(brand_iters)]
    while heap:
        resume_at, index, brand_iter = heapq.heappop(heap)
        if (remaining := resume_at - time.monotonic()) > 0:
            sleep(remaining)
        for record, delay in brand_iter:
            yield record
            if delay:
                heapq.heappush(heap, (time.monotonic() + delay, index, brand_iter))
                break


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    return (record for batch in batches for record in batch.to_pylist())


def _to_record_batches(
    records: Iterable[Record], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(records, size)
    )


def _document(body: str | None) -> Any:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them with a ValueError.
        return json.loads(body or "", parse_constant=int)
    except ValueError:
        return None


def _get_nested_value(value: Any, *keys: str) -> Any:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _get_nested_list(value: Any, *keys: str) -> list:
    value = _get_nested_value(value, *keys)
    return value if isinstance(value, list) else []


def _seconds_until(timestamp: Any) -> float:
    try:
        return (datetime.fromisoformat(timestamp) - datetime.now(UTC)).total_seconds()
    except (TypeError, ValueError):
        return 0.0


def _parse_retry_after(response: Record) -> float:
    header = response.get("retry_after") or ""
    return float(header) if re.fullmatch(SECONDS_PATTERN, header) else 0.0


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
