"""Minimal HTTP client that returns responses in the format ``RemoteService`` expects from its ``send`` function."""

import json
from collections.abc import Mapping
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from storetally.sources.paging import Record


def send_request(
    url: str, headers: Mapping[str, str], payload: Any = None, timeout: float = 60
) -> Record:
    """GET a URL, or POST a JSON payload. Any HTTP status returns a response; connection failures raise ``OSError``."""
    data = None if payload is None else json.dumps(payload).encode()
    request = Request(url, data, {"Content-Type": "application/json"})
    for name, value in headers.items():
        # These headers usually contain credentials, which must not be forwarded on a redirect to another host.
        request.add_unredirected_header(name, value)
    try:
        with _open(request, timeout) as response:
            return {
                "status": response.status,
                "body": response.read().decode(errors="replace"),
                "retry_after": response.headers.get("Retry-After"),
                "link": response.headers.get("Link"),
            }
    except HTTPException as error:
        raise ConnectionError(f"The response from {request.host} broke off.") from error


def _open(request: Request, timeout: float) -> Any:
    try:
        return urlopen(request, timeout=timeout)
    except HTTPError as error_response:
        return error_response
