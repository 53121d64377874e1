"""Requesting feed pages from inside a task.

Executors receive this module with the task, so it imports nothing from the rest of the library.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa

# The public route for daily generator outages of the U.S. Energy Information Administration.
DEFAULT_ENDPOINT = (
    "https://api.eia.gov/v2/nuclear-outages/generator-nuclear-outages/data"
)

STATUS_OK = 200
AUTH_ERROR_STATUSES = (401, 403)

ATTEMPT_ARROW_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "page_offset": pa.int64(),
        "attempt": pa.int32(),
        "waited_seconds": pa.int64(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)

_BODY_CHARACTERS_PER_BATCH = 2**20
_ATTEMPTS_PER_BATCH = 1000
_PAGE_CHUNK_SIZE = 32

# A page to request: its run's settings and its ``page_offset``.
PageRequest = Mapping[str, Any]
# Status and body. The status is None when the network failed.
Response = tuple[int | None, str | None]
# Answers the numbered attempt at a page.
Transport = Callable[[PageRequest, int], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends one request per attempt. A run's ``parameters`` map, if any, is added to the URL."""

    api_key: str = field(repr=False)
    endpoint: str = DEFAULT_ENDPOINT
    timeout_seconds: int = 30

    def __call__(self, page: PageRequest, attempt: int) -> Response:
        query = {
            **dict(page.get("parameters") or {}),
            "api_key": self.api_key,
            "offset": page["page_offset"],
            "length": page["max_limit"],
        }
        url = self.endpoint + ("&" if "?" in self.endpoint else "?") + urlencode(query)
        try:
            with urlopen(url, timeout=self.timeout_seconds) as response:
                status = response.status
                body = response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None
        # An answer may echo the request, and the key must not be landed with it.
        return status, body.replace(json.dumps(self.api_key), '"withheld"')


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _count_records(body: str | None) -> int | None:
    """Count a page's records, or give None if the body is not well-formed JSON."""
    try:
        page = json.loads(body or "", parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    match page:
        case {"response": {"data": list(records)}}:
            return len(records)
    return 0


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[PageRequest]:
    """Unpack a few pages at a time, since recorded bodies are much larger as Python text."""
    for batch in batches:
        for first in range(0, batch.num_rows, _PAGE_CHUNK_SIZE):
            yield from batch.slice(first, _PAGE_CHUNK_SIZE).to_pylist()


@dataclass(frozen=True)
class PageRequester:
    """Requests a task's pages in order, with retries, and reports every attempt.

    With ``stop_at_end``, the task leaves out a run's pages past one that ended its feed.
    """

    transport: Transport
    sleep: Callable[[float], None] = time.sleep
    stop_at_end: bool = True

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended_run, pending, characters = None, [], 0
        for page in _iter_pages(batches):
            if self.stop_at_end and page["run_id"] == ended_run:
                continue
            attempts, record_count = self.request(page)
            if record_count < page["max_limit"]:
                ended_run = page["run_id"]
            pending += attempts
            characters += sum(len(attempt["body"] or "") for attempt in attempts)
            if (
                characters >= _BODY_CHARACTERS_PER_BATCH
                or len(pending) >= _ATTEMPTS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(pending, ATTEMPT_ARROW_SCHEMA)
                pending, characters = [], 0
        yield pa.RecordBatch.from_pylist(pending, ATTEMPT_ARROW_SCHEMA)

    def request(self, page: PageRequest) -> tuple[list[dict[str, Any]], int]:
        """Try a page until it is delivered, denied or out of attempts; also count its records.

        An HTTP error is tried again at once. A network error or an unreadable body is tried again
        after a wait that doubles with each attempt.
        """
        if page["max_retries"] < 1:
            raise ValueError(f"run {page['run_id']} allows no attempt at a page")
        attempts, wait = [], 0
        for number in range(1, page["max_retries"] + 1):
            if wait:
                self.sleep(wait)
            status, body = self.transport(page, number)
            now = datetime.now(UTC).replace(tzinfo=None)
            values = (
                page["run_id"],
                page["page_offset"],
                number,
                wait,
                now,
                status,
                body,
            )
            attempts.append(dict(zip(ATTEMPT_ARROW_SCHEMA.names, values, strict=True)))
            record_count = _count_records(body) if status == STATUS_OK else None
            if record_count is not None or status in AUTH_ERROR_STATUSES:
                return attempts, record_count or 0
            wait = (
                page["retry_delay"] << (number - 1)
                if status in (None, STATUS_OK)
                else 0
            )
        return attempts, 0
