"""A paginated source backed by an HTTP endpoint."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from civicmill.sources.inputs import ATTEMPT_SCHEMA
from civicmill.sources.paged import Paging

Transport = Callable[[str, float], tuple[int, str]]

_ATTEMPT_FIELDS = {
    "run_id": pa.int64(),
    "page_offset": pa.int64(),
    "attempt": pa.int32(),
    "received_at": pa.timestamp("us"),
    "outcome": pa.string(),
    "http_status": pa.int32(),
    "body": pa.string(),
}


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Return the response status and body, including for HTTP errors. Raises if no response is received."""
    try:
        response = urlopen(
            Request(url, headers={"Accept": "application/json"}),
            timeout=timeout_seconds,
        )
    except HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def _attempt_request(transport: Transport, url: str, paging: Paging) -> dict[str, Any]:
    try:
        status, body = transport(url, paging.timeout_seconds)
    except (OSError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        return {"outcome": "timeout" if timed_out else "connection_error"}
    return {"outcome": "response", "http_status": status, "body": body}


def _fetch_pages(
    endpoint: str,
    transport: Transport,
    paging: Paging,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for request in (row for batch in batches for row in batch.to_pylist()):
        # The endpoint's pagination parameters.
        query = {
            "$limit": request["page_limit"],
            "$offset": request["page_offset"],
            "$order": request["page_order"],
        }
        url = f"{endpoint}{'&' if '?' in endpoint else '?'}{urlencode(query)}"
        attempts = []
        while len(attempts) < paging.attempts and not any(
            "body" in attempt for attempt in attempts
        ):
            time.sleep(paging.retry_delay_seconds if attempts else 0)
            result = _attempt_request(transport, url, paging)
            now = datetime.now(UTC).replace(tzinfo=None)
            attempts.append(
                {**request, **result, "attempt": len(attempts) + 1, "received_at": now}
            )
        yield pa.RecordBatch.from_pylist(attempts, pa.schema(_ATTEMPT_FIELDS))


@dataclass(frozen=True)
class HttpSource:
    """A single extraction run against a live endpoint.

    Attributes:
        connections: maximum number of tasks calling the endpoint concurrently, to respect its rate limit.
        outage_pages: number of consecutive failed pages that counts as an outage. Intermittent failures never do.
        transport: ``(url, timeout) -> (status, body)``; override it to add authentication.
    """

    spark: SparkSession
    endpoint: str
    run_id: int
    connections: int = 4
    outage_pages: int = 10
    transport: Transport = http_get

    def _progress(self, fetched: DataFrame, paging: Paging) -> tuple[int, int, int]:
        """Return counts of pages requested, records remaining, and failed pages since the last successful one."""
        return fetched.selectExpr(
            "count(*)",
            f"if(any(records = 0), 0, greatest({paging.max_records} - coalesce(sum(records), 0), 0))",
            f"count(*) - coalesce(max(page_offset div {paging.page_size} + 1) FILTER (WHERE records >= 0), 0)",
        ).first()

    def has_gone_down(self, fetched: DataFrame, paging: Paging) -> bool:
        _, remaining_records, consecutive_failures = self._progress(fetched, paging)
        return remaining_records > 0 and consecutive_failures >= self.outage_pages

    def next_pages(self, fetched: DataFrame | None, paging: Paging) -> DataFrame | None:
        requested_pages = 0
        remaining_records = paging.max_records
        if fetched is not None:
            requested_pages, remaining_records, consecutive_failures = self._progress(
                fetched, paging
            )
            if (
                not requested_pages
                or not remaining_records
                or consecutive_failures >= self.outage_pages
            ):
                return None
        remaining_pages = math.ceil(remaining_records / paging.page_size)
        return self.spark.range(
            requested_pages, requested_pages + remaining_pages
        ).select(
            lit(self.run_id).cast("bigint").alias("run_id"),
            (col("id") * paging.page_size).alias("page_offset"),
        )

    def ask(self, requests: DataFrame, paging: Paging) -> DataFrame:
        fetch = partial(_fetch_pages, self.endpoint, self.transport, paging)
        return requests.repartition(self.connections).mapInArrow(fetch, ATTEMPT_SCHEMA)
