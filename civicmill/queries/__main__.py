"""Lists the predefined queries with their descriptions, or runs one on a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from civicmill.queries import (
    assurance,
    builds,
    estimates,
    ingestion,
    modelling,
    reports,
    streams,
)
from civicmill.runtime.runner import discover_queries, run_query_cli

QUERIES = discover_queries(
    ingestion, modelling, builds, assurance, reports, streams, estimates
)


def main(argv: Sequence[str] | None = None) -> None:
    run_query_cli("python -m civicmill.queries", __doc__, QUERIES, argv)


if __name__ == "__main__":
    main()
