"""Lists the corpus queries with what each is for, or runs one on a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from civicmill.llm import queries
from civicmill.runtime.runner import discover_queries, run_query_cli

QUERIES = discover_queries(queries)


def main(argv: Sequence[str] | None = None) -> None:
    run_query_cli("python -m civicmill.llm", __doc__, QUERIES, argv)


if __name__ == "__main__":
    main()
