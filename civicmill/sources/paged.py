"""Extract complaints from a paginated JSON source. Pages are fetched and validated on executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from civicmill.operators.latest import keep_latest
from civicmill.operators.ordered import with_preceding_sum
from civicmill.operators.unpack import with_array_length
from civicmill.runtime.scratch import intermediates

PAGE_KEY = ["run_id", "page_offset"]

_PAGES_PER_BLOCK = 10_000


@dataclass(frozen=True)
class Paging:
    """Pagination, record limit and retry settings for a run."""

    page_size: int = 1_000
    max_records: int = 10_000
    order: str = "created_date DESC"
    attempts: int = 3
    retry_delay_seconds: float = 5
    timeout_seconds: float = 30


DEFAULT_PAGINATION = Paging()


class SourceUnavailableError(ConnectionError):
    """Raised when the source stops responding before a run completes."""


class PageSource(Protocol):
    """Interface for a paginated data source."""

    def next_pages(self, fetched: DataFrame | None, paging: Paging) -> DataFrame | None:
        """Return the ``run_id`` and ``page_offset`` of the pages to request after ``fetched``, if any."""

    def ask(self, requests: DataFrame, paging: Paging) -> DataFrame:
        """Fetch pages and return the attempt log. ``requests`` also includes ``page_limit`` and ``page_order``."""

    def has_gone_down(self, fetched: DataFrame, paging: Paging) -> bool:
        """Return whether pagination ended only because the source stopped responding."""


@dataclass(frozen=True)
class RecordedSource:
    """Page source that replays an attempt log to reprocess past runs offline."""

    attempts: DataFrame

    def next_pages(self, fetched: DataFrame | None, paging: Paging) -> DataFrame | None:
        return self.attempts.select(PAGE_KEY).distinct() if fetched is None else None

    def ask(self, requests: DataFrame, paging: Paging) -> DataFrame:
        return self.attempts.join(requests, PAGE_KEY, "left_semi")

    def has_gone_down(self, fetched: DataFrame, paging: Paging) -> bool:
        return False


def resolve_page_results(
    attempts: DataFrame, paging: Paging = DEFAULT_PAGINATION
) -> DataFrame:
    """Reduce the attempt log to one ``result`` per page: unreachable, http_error, invalid_json, empty or ok.

    The first response within the attempt limit is final, even if it is an error; only timeouts and
    connection errors are retried. ``records`` is null for the three failure results.
    """
    responses = attempts.selectExpr(
        *PAGE_KEY,
        "received_at",
        "(http_status < 400) IS TRUE AS accepted",
        f"if(outcome = 'response' AND attempt BETWEEN 1 AND {paging.attempts}, attempt, NULL) AS answered_attempt",
        "body",
    )
    with_counts = with_array_length(responses, "body", "length")
    return keep_latest(with_counts, PAGE_KEY, ["-answered_attempt"]).selectExpr(
        *PAGE_KEY,
        f"coalesce(answered_attempt, {paging.attempts}) AS attempts",
        """CASE WHEN answered_attempt IS NULL THEN 'unreachable'
                WHEN NOT accepted THEN 'http_error'
                WHEN length IS NULL THEN 'invalid_json'
                WHEN length = 0 THEN 'empty'
                ELSE 'ok' END AS result""",
        "if(answered_attempt IS NOT NULL AND accepted, length, NULL) AS records",
        "received_at",
        "body",
    )


def find_pages_past_run_end(
    pages: DataFrame, paging: Paging = DEFAULT_PAGINATION
) -> DataFrame:
    """Return the keys of pages that follow a run's first empty page or the page that reaches ``max_records``."""
    progress = when(col("result") == "empty", paging.max_records).otherwise(
        col("records")
    )
    block = expr(f"page_offset div {paging.page_size * _PAGES_PER_BLOCK}")
    running_totals = with_preceding_sum(
        pages, ["run_id"], block, "page_offset", progress, "progress"
    )
    return running_totals.filter(col("progress") >= paging.max_records).select(PAGE_KEY)


@contextmanager
def pulled_pages(
    spark: SparkSession,
    source: PageSource,
    paging: Paging = DEFAULT_PAGINATION,
    skip_runs: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the page results of every available run, including failures. Valid only inside the ``with`` block.

    Pages are fetched in parallel batches until the source has none left to request. Each batch is
    materialized immediately because a live source could return different data on recomputation.
    """
    with intermediates(spark) as materialize:
        fetched = None
        while (pages := source.next_pages(fetched, paging)) is not None:
            if skip_runs is not None:
                pages = pages.join(skip_runs, "run_id", "left_anti")
            requests = pages.withColumns(
                {"page_limit": lit(paging.page_size), "page_order": lit(paging.order)}
            )
            batch = materialize(
                resolve_page_results(source.ask(requests, paging), paging)
            )
            fetched = batch if fetched is None else fetched.union(batch)
        # Materialize the excess page keys so their size is known and the anti join usually avoids shuffling bodies.
        yield fetched.join(
            materialize(find_pages_past_run_end(fetched, paging)), PAGE_KEY, "left_anti"
        )
