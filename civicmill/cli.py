"""The jobs as commands, for a scheduler or a shell.

A command exits with 1 if the data is at fault, and with 2 if a table or the source is missing, busy or down.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery

from civicmill.learning.labels import BoroughLocator, CategorySuggester
from civicmill.learning.timing import LateResolution, ResponseHours
from civicmill.learning.training import Learner
from civicmill.models.vocabulary import BOROUGHS
from civicmill.plans.build import MODEL_STAGES, STAGES, Build, StageResult, any_errors
from civicmill.plans.gold import apply_lookup_edits
from civicmill.plans.ingest import ingest, load_new_files
from civicmill.plans.reports import REPORTS, report
from civicmill.plans.silver import backfill_history
from civicmill.plans.stored import StoredModels
from civicmill.plans.upkeep import compact, quarantine_rejects
from civicmill.plans.withdrawal import roll_back_loads
from civicmill.quality.checks import failing_values, has_errors, run_checks
from civicmill.quality.declared import SchemaViolation
from civicmill.quality.loads import freshness
from civicmill.quality.profile import summarize_runs
from civicmill.quality.suites import LAYERS, layer_checks
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import materialized
from civicmill.runtime.session import build_session
from civicmill.sources.lookups import read_lookup_files
from civicmill.sources.paged import DEFAULT_PAGINATION, Paging, SourceUnavailableError
from civicmill.sources.replay import read_bronze_stream
from civicmill.sources.table import ConcurrentWriteError
from civicmill.sources.warehouse import (
    BRONZE,
    FILE_LOG,
    PAGE_LOG,
    Warehouse,
    WarehouseBusyError,
)
from civicmill.sources.web import HttpSource
from civicmill.streaming.arrivals import (
    get_malformed_files,
    source_to_dashboard,
    watch_landing,
)
from civicmill.streaming.models import follow_complaints, follow_gold, follow_history
from civicmill.streaming.monitors import (
    follow_address_sessions,
    follow_emergencies,
    follow_load_quality,
)

log = logging.getLogger(__name__)

# A command returns whether it found an error.
Command = Callable[[Warehouse, Namespace], bool | None]

LEARNERS: dict[str, Callable[[StoredModels], Learner]] = {
    ResponseHours.name: lambda _: ResponseHours(),
    LateResolution.name: lambda _: LateResolution(),
    CategorySuggester.name: lambda stored: CategorySuggester(
        stored.complaint_type_lookup
    ),
    BoroughLocator.name: lambda stored: BoroughLocator(stored.borough_lookup),
}

STREAMS: dict[str, Callable[[StoredModels], Callable[..., StreamingQuery]]] = {
    "complaints": lambda _: follow_complaints,
    "gold": lambda stored: partial(follow_gold, as_of=stored.as_of),
    "history": lambda _: follow_history,
    "load_quality": lambda stored: partial(
        follow_load_quality, borough_lookup=stored.borough_lookup
    ),
    "emergencies": lambda stored: partial(
        follow_emergencies, type_lookup=stored.complaint_type_lookup
    ),
    "address_sessions": lambda _: follow_address_sessions,
}

_MAX_DISPLAY_ROWS = 200
_EXPECTED_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    WarehouseBusyError,
    ConcurrentWriteError,
    SourceUnavailableError,
)


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows)


def _show_file_outcomes(outcomes: DataFrame) -> None:
    _show(
        outcomes.groupBy("outcome").agg(
            count("*").alias("files"), F.sum("rows_loaded").alias("rows_loaded")
        )
    )


def _show_stages(results: Sequence[StageResult]) -> bool:
    for outcome in results:
        print(
            f"{outcome.stage:<23}{outcome.result:<9}rows={outcome.stage_rows} failed_checks={outcome.failed_checks}"
        )
    return any_errors(results)


def _resolve_landing_folder(warehouse: Warehouse, options: Namespace) -> Folder:
    return (
        Folder(warehouse.spark, options.landing)
        if options.landing
        else warehouse.landing
    )


def _build_source(
    warehouse: Warehouse, options: Namespace
) -> tuple[HttpSource, Paging]:
    run_id = int(f"{options.as_of:%Y%m%d%H%M%S}")
    source = HttpSource(warehouse.spark, options.endpoint, run_id, options.connections)
    return source, Paging(options.page_size, options.max_records)


def _run(warehouse: Warehouse, options: Namespace) -> bool:
    """The whole chain: ingest, then build if anything new was loaded."""
    source, paging = _build_source(warehouse, options)
    build = Build(
        warehouse, options.as_of, checks=layer_checks(boroughs=options.boroughs)
    )
    return _show_stages(
        source_to_dashboard(
            source,
            _resolve_landing_folder(warehouse, options),
            options.as_of,
            build,
            paging,
        )
    )


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Pull pages from the source, land them and load them into bronze."""
    source, paging = _build_source(warehouse, options)
    _show_file_outcomes(
        ingest(
            warehouse,
            source,
            _resolve_landing_folder(warehouse, options),
            options.as_of,
            paging,
        )
    )
    _show(
        summarize_runs(warehouse.read(PAGE_LOG).filter(col("run_id") == source.run_id))
    )


def _load(warehouse: Warehouse, options: Namespace) -> None:
    """Load the landed files that bronze doesn't hold yet."""
    _show_file_outcomes(
        load_new_files(
            warehouse, _resolve_landing_folder(warehouse, options), options.as_of
        )
    )


def _watch(warehouse: Warehouse, options: Namespace) -> None:
    """Stream landed files into bronze, and list the malformed ones."""
    watch_landing(
        warehouse,
        _resolve_landing_folder(warehouse, options),
        _now,
        interval=options.interval,
    ).awaitTermination()
    if warehouse.table(FILE_LOG).exists:
        _malformed(warehouse, options)


def _malformed(warehouse: Warehouse, _options: Namespace) -> None:
    """List the landed files that were turned down, also while a watch is running."""
    _show(get_malformed_files(warehouse))


def _follow(warehouse: Warehouse, options: Namespace) -> None:
    """Keep a table current from a folder in which bronze rows arrive as Parquet files."""
    follow = STREAMS[options.job](StoredModels(warehouse, options.as_of))
    follow(
        warehouse,
        read_bronze_stream(warehouse.spark, options.inbox),
        interval=options.interval,
    ).awaitTermination()


def _adopt(warehouse: Warehouse, options: Namespace) -> None:
    """Start bronze from existing Parquet data, without copying it."""
    warehouse.table(BRONZE).adopt(options.parquet)


def _lookups(warehouse: Warehouse, options: Namespace) -> bool:
    """Load the CSV lookups, and apply them to the dimensions and the summary if those are built."""
    outcomes = apply_lookup_edits(
        warehouse,
        read_lookup_files(Folder(warehouse.spark, options.folder)),
        options.as_of,
    )
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome}")
    return any(outcome.startswith("rejected") for outcome in outcomes.values())


def _build(warehouse: Warehouse, options: Namespace) -> bool:
    """Build and check silver, gold and history."""
    build = Build(
        warehouse,
        options.as_of,
        full_refresh=options.full_refresh,
        by_model=options.by_model,
        gated=not options.keep_going,
        checks=layer_checks(boroughs=options.boroughs),
    )
    return _show_stages(build.resume() if options.resume else build.run(options.stages))


def _backfill(warehouse: Warehouse, _options: Namespace) -> None:
    """Rebuild the history from bronze, as if a snapshot had followed every load."""
    with warehouse.exclusive("build"):
        print(f"{backfill_history(warehouse).count()} versions")


def _check(warehouse: Warehouse, options: Namespace) -> bool:
    """Run the data checks on the stored tables, each whatever the others find."""
    checks = layer_checks(options.layers, options.boroughs)
    models = StoredModels(warehouse, options.as_of).needed_by(checks)
    if options.values:
        _show(failing_values(checks, models).orderBy(desc("value_rows")))
    with materialized(warehouse.spark, run_checks(checks, models)) as results:
        _show(results.orderBy("model", "rule", "target"))
        return has_errors(results)


def _freshness(warehouse: Warehouse, options: Namespace) -> None:
    """Tell whether bronze is stale."""
    _show(freshness(warehouse.read(BRONZE), options.as_of))


def _report(warehouse: Warehouse, options: Namespace) -> None:
    """Compute a report from the stored tables."""
    _write_or_show(report(warehouse, options.name, options.as_of), options)


def _train(warehouse: Warehouse, options: Namespace) -> None:
    """Fit and store a model, and show its quality on held-out complaints."""
    stored = StoredModels(warehouse, options.as_of)
    learner = LEARNERS[options.model](stored)
    learner.train(warehouse, stored.enrich_complaints)
    _show(learner.stored_quality(warehouse))


def _score(warehouse: Warehouse, options: Namespace) -> None:
    """Apply a stored model to the current complaints."""
    stored = StoredModels(warehouse, options.as_of)
    _write_or_show(
        LEARNERS[options.model](stored).score(warehouse, stored.enrich_complaints),
        options,
    )


def _publish(warehouse: Warehouse, options: Namespace) -> None:
    """Name all models in the catalog as <layer>.<name>, once and for all later writes, and optionally query them."""
    print("\n".join(warehouse.publish()))
    if options.sql:
        _write_or_show(warehouse.spark.sql(options.sql), options)


def _compact(warehouse: Warehouse, _options: Namespace) -> None:
    """Rewrite bronze by load day without twice-loaded records."""
    _show(compact(warehouse).orderBy("load_day", ascending=False))


def _withdraw(warehouse: Warehouse, options: Namespace) -> None:
    """Take the loads of some days out of bronze, and undo their effect on gold and history."""
    _write_or_show(
        roll_back_loads(warehouse, options.first_day, options.last_day, options.as_of),
        options,
    )


def _quarantine(warehouse: Warehouse, _options: Namespace) -> None:
    """Set aside the bronze rows that staging drops."""
    _show(
        quarantine_rejects(warehouse, warehouse.read(BRONZE)).groupBy("reason").count()
    )


def _retired(warehouse: Warehouse, options: Namespace) -> None:
    """List the data folders that only old versions of a table use. Nothing is removed."""
    print(
        "\n".join(warehouse.table(options.table).retired_folders(options.keep_versions))
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        action: Command, *option_groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        about = action.__doc__
        command = commands.add_parser(
            name, help=about, description=about, parents=[common, *option_groups]
        )
        command.set_defaults(action=action)
        return command

    common, source, landing, checks, stream, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument("warehouse", help="the folder that holds all tables")
    common.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=_now(),
        help="the run's clock; give the same one to retry a run",
    )
    source.add_argument("endpoint", help="the URL of the paged source")
    source.add_argument("--page-size", type=int, default=DEFAULT_PAGINATION.page_size)
    source.add_argument(
        "--max-records", type=int, default=DEFAULT_PAGINATION.max_records
    )
    source.add_argument("--connections", type=int, default=HttpSource.connections)
    landing.add_argument(
        "--landing", help="the landing folder; inside the warehouse by default"
    )
    checks.add_argument(
        "--boroughs",
        nargs="+",
        default=BOROUGHS,
        help="the borough names that checks accept",
    )
    stream.add_argument(
        "--interval",
        help="keep running at this pace, such as '1 minute'; else end once caught up",
    )
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else its start is shown",
    )

    add(_run, source, landing, checks)
    add(_ingest, source, landing)
    add(_load, landing)
    add(_watch, landing, stream)
    add(_malformed)
    following = add(_follow, stream)
    following.add_argument("job", choices=STREAMS)
    following.add_argument("inbox")
    add(_adopt).add_argument("parquet")
    add(_lookups).add_argument(
        "folder", help="holds borough_lookup.csv and complaint_type_lookup.csv"
    )
    building = add(_build, checks)
    which = building.add_mutually_exclusive_group()
    which.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES | MODEL_STAGES,
        help="only these stages, or models",
    )
    which.add_argument(
        "--resume",
        action="store_true",
        help="continue the run with this clock where it stopped",
    )
    building.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild staging and the fact from nothing",
    )
    building.add_argument(
        "--by-model",
        action="store_true",
        help="check sources too; skip only dependent models",
    )
    building.add_argument(
        "--keep-going",
        action="store_true",
        help="report failed checks without stopping",
    )
    add(_backfill)
    checking = add(_check, checks)
    checking.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    checking.add_argument(
        "--values", action="store_true", help="also show the values behind the failures"
    )
    add(_freshness)
    add(_report, output).add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    add(_train).add_argument("model", choices=LEARNERS)
    add(_score, output).add_argument("model", choices=LEARNERS)
    add(_publish, output).add_argument("--sql")
    add(_compact)
    withdrawing = add(_withdraw, output)
    withdrawing.add_argument("first_day", type=date.fromisoformat)
    withdrawing.add_argument("last_day", type=date.fromisoformat)
    add(_quarantine)
    retiring = add(_retired)
    retiring.add_argument("table", help="such as gold/fact")
    retiring.add_argument("--keep-versions", type=int, default=3)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civicmill").setLevel(logging.INFO)
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), options.warehouse
    )
    try:
        return 1 if options.action(warehouse, options) else 0
    except (SchemaViolation, *_EXPECTED_ERRORS) as error:
        log.error("%s", error)
        return 1 if isinstance(error, SchemaViolation) else 2
