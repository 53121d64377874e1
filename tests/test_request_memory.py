"""Test that a task's memory usage stays bounded regardless of how many pages it fetches."""

import tracemalloc

import pyarrow as pa

from idlewatt.sources.http import PageRequester
from tests.support import page, record


def pages(count: int, body: str | None) -> list[pa.RecordBatch]:
    common_fields = dict(run_id=1, max_limit=1, max_retries=1, retry_delay=0, body=body)
    return [
        pa.RecordBatch.from_pylist(
            [dict(page_offset=n, **common_fields) for n in range(count)]
        )
    ]


def test_response_bodies_are_streamed_with_bounded_memory():
    batches = pages(2000, page(record(1, name="x" * 10_000)))
    requester = PageRequester(lambda request, attempt: (200, request["body"]))
    tracemalloc.start()
    try:
        attempt_count = sum(batch.num_rows for batch in requester(batches))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert attempt_count == 2000
    assert peak_bytes < batches[0].nbytes / 4


def test_attempts_without_body_are_flushed_in_bounded_batches():
    requester = PageRequester(lambda request, attempt: (503, None), stop_at_end=False)
    assert [batch.num_rows for batch in requester(pages(2500, None))] == [
        1000,
        1000,
        500,
    ]
