"""Running functions of ``(spark, folder)`` from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from civicmill.runtime.session import build_session

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """The modules' own public functions that need a session and a folder, and nothing else."""

    def required(function: Callable) -> list[str]:
        return [
            name
            for name, p in inspect.signature(function).parameters.items()
            if p.default is p.empty
        ]

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if required(function) == ["spark", "folder"]
    }


def run_query_cli(
    command: str,
    about: str,
    queries: Mapping[str, Query],
    arguments: Sequence[str] | None,
) -> None:
    listing = "\n".join(
        f"  {name:<29}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog=command,
        description=about,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries, metavar="query")
    parser.add_argument("folder", help="holds the input tables, each as <name>.parquet")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its start is shown",
    )
    options = parser.parse_args(arguments)
    result = queries[options.query](
        SparkSession.getActiveSession() or build_session(), options.folder
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
