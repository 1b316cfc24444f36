"""Build orchestration: bronze to silver, gold and history, with data quality gates between stages."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from civicmill.models.star import Lookups
from civicmill.operators.latest import keep_latest
from civicmill.plans.gold import (
    build_borough_dimension,
    build_fact,
    build_summary,
    build_type_dimension,
)
from civicmill.plans.increments import ALL_LOADS, get_recent_loads
from civicmill.plans.lookups import store_lookups
from civicmill.plans.silver import refresh_staging, snapshot_history
from civicmill.plans.stored import StoredModels
from civicmill.quality.checks import Check, count_and_check
from civicmill.quality.loads import freshness
from civicmill.quality.suites import layer_checks
from civicmill.runtime.folders import Folder
from civicmill.runtime.session import run_in_parallel
from civicmill.sources.warehouse import BRONZE, Warehouse

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """Models that are built and checked together, and the upstream stages that must succeed first."""

    models: tuple[str, ...]
    after: tuple[str, ...] = ()


# The daily build: stages run sequentially, so an error skips all downstream stages.
STAGES = {
    "staging": Stage(("stage_complaints",)),
    "enriched": Stage(("enrich_complaints",), after=("staging",)),
    "dimensions": Stage(("dim_borough", "dim_complaint_type"), after=("enriched",)),
    "fact": Stage(("fact",), after=("dimensions",)),
    "summary": Stage(("daily_summary",), after=("fact",)),
    "history": Stage(("history",), after=("summary",)),
}

# Upstream dependencies of every model, including bronze and the lookups.
_MODEL_DEPENDENCIES = {
    "complaints_raw": (),
    "borough_lookup": (),
    "complaint_type_lookup": (),
    "flatten_complaints": ("complaints_raw",),
    "history": ("complaints_raw",),
    "stage_complaints": ("flatten_complaints",),
    "enrich_complaints": ("stage_complaints",),
    "dim_borough": ("stage_complaints", "borough_lookup"),
    "dim_complaint_type": ("stage_complaints", "complaint_type_lookup"),
    "fact": ("enrich_complaints", "dim_borough", "dim_complaint_type"),
    "daily_summary": ("fact", "dim_borough", "dim_complaint_type"),
}
MODEL_STAGES = {
    model: Stage((model,), parents) for model, parents in _MODEL_DEPENDENCIES.items()
}

_JOURNAL = "builds"


@dataclass(frozen=True)
class StageResult:
    """The outcome of a stage: pass, warn, error or skipped."""

    stage: str
    result: str
    stage_rows: int | None = None
    checks_run: int | None = None
    failed_checks: int | None = None


def any_errors(results: Sequence[StageResult]) -> bool:
    """Return whether any error-severity check failed in a run."""
    return any(outcome.result == "error" for outcome in results)


@dataclass(frozen=True)
class Build:
    """A single build run, starting from the warehouse's bronze table.

    Attributes:
        as_of: the logical run time, used for ages, audit timestamps and history. Also identifies the run in the journal.
        through: only loads up to this cutoff time are visible to the run.
        lookups: if given, overwrite the stored lookups before anything is built.
        full_refresh: rebuild staging and the fact table from scratch. History is never rebuilt.
        by_model: use `MODEL_STAGES` instead of `STAGES`. This also checks bronze and the lookups, and an error
            skips only the models downstream of the failed one.
        gated: whether a failed error-severity check blocks downstream stages.
        checks: data quality checks, each run after the stage that builds its model.
    """

    warehouse: Warehouse
    as_of: datetime
    through: datetime = ALL_LOADS
    lookups: Lookups | None = None
    full_refresh: bool = False
    by_model: bool = False
    gated: bool = True
    checks: Sequence[Check] = tuple(layer_checks())

    @property
    def stages(self) -> Mapping[str, Stage]:
        return MODEL_STAGES if self.by_model else STAGES

    def run(self, stages: Collection[str] | None = None) -> list[StageResult]:
        """Build and check the given stages (all by default) in order. Skipped stages keep their last published tables."""
        stages = self.stages if stages is None else stages
        if unknown := set(stages) - set(self.stages):
            raise ValueError(
                f"Unknown stages {sorted(unknown)}; choose from {list(self.stages)}."
            )
        with self.warehouse.exclusive("build"):
            if self.lookups:
                store_lookups(self.warehouse, self.lookups)
            return run_in_parallel(
                self.warehouse.spark,
                lambda: self._run_stages(stages),
                self._report_freshness,
            )[0]

    def resume(self) -> list[StageResult]:
        """Resume the run with this ``as_of`` from its first incomplete stage, using only persisted state."""
        journal = self._journal
        stage_order = list(self.stages)
        num_completed = 0
        for filename in journal.names():
            outcome = StageResult(**journal.read_json(filename)["outcome"])
            stage_index = stage_order.index(outcome.stage)
            if stage_index <= num_completed:
                num_completed = (
                    stage_index if self._stops_the_next(outcome) else stage_index + 1
                )
        return self.run(stage_order[num_completed:])

    def _run_stages(self, selected_stages: Collection[str]) -> list[StageResult]:
        results, blocked_stages = [], set()
        models = StoredModels(self.warehouse, self.as_of, self.through)
        for name, stage in self.stages.items():
            if blocked_stages.intersection(stage.after):
                blocked_stages.add(name)
            if name in selected_stages:
                results.append(
                    StageResult(name, "skipped")
                    if name in blocked_stages
                    else self._run_stage(name, models)
                )
                self._record(results[-1])
                if self._stops_the_next(results[-1]):
                    blocked_stages.add(name)
        return results

    def _run_stage(self, name: str, models: StoredModels) -> StageResult:
        model_names = self.stages[name].models
        run_in_parallel(
            self.warehouse.spark,
            *(partial(self._build, model, models) for model in model_names),
        )
        checks = [check for check in self.checks if check.model in model_names]
        row_count, failed_checks = count_and_check(
            models.row_for_row(model_names), checks, models.needed_by(checks)
        )
        for check in failed_checks:
            log.warning(
                "Check %s(%s) on %s: %d failures.",
                check.rule,
                check.target,
                check.model,
                check.failures,
            )
        result = (
            "error"
            if any(check.severity == "error" for check in failed_checks)
            else "warn" if failed_checks else "pass"
        )
        return StageResult(name, result, row_count, len(checks), len(failed_checks))

    def _stops_the_next(self, outcome: StageResult) -> bool:
        return outcome.result == "skipped" or (self.gated and outcome.result == "error")

    def _report_freshness(self) -> None:
        recent_loads_df = get_recent_loads(
            self.warehouse.table(BRONZE), min(self.through, self.as_of)
        )
        report = freshness(recent_loads_df, self.as_of).first()
        level = logging.INFO if report.result == "pass" else logging.WARNING
        log.log(
            level,
            "Bronze freshness: %s, last loaded at %s.",
            report.result,
            report.last_loaded_at,
        )

    def _build(self, model: str, models: StoredModels) -> None:
        """Materialize the model. This is a no-op for views, and for bronze and the lookups, which are already stored."""
        warehouse, as_of = self.warehouse, self.as_of
        if model == "stage_complaints":
            refresh_staging(warehouse, self.through, self.full_refresh)
        elif model == "dim_borough":
            build_borough_dimension(
                warehouse, models.stage_complaints, models.borough_lookup, as_of
            )
        elif model == "dim_complaint_type":
            build_type_dimension(
                warehouse, models.stage_complaints, models.complaint_type_lookup, as_of
            )
        elif model == "fact":
            build_fact(warehouse, models.enrich_complaints, as_of, self.full_refresh)
        elif model == "daily_summary":
            build_summary(warehouse, as_of)
        elif model == "history":
            snapshot_history(warehouse, as_of, self.through)

    @property
    def _journal(self) -> Folder:
        mode = "models" if self.by_model else "stages"
        return (
            self.warehouse.folder / f"{_JOURNAL}/{self.as_of:%Y%m%dT%H%M%S.%f}-{mode}"
        )

    def _record(self, outcome: StageResult) -> None:
        journal = self._journal
        entry_index = len(journal.names())
        content = {
            "run_at": self.as_of.isoformat(),
            "entry": entry_index,
            "outcome": asdict(outcome),
        }
        journal.create_json(f"{entry_index:06d}.json", content)
        log.info("Stage %s: %s.", outcome.stage, outcome.result)


def read_build_journal(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome of each stage for every run."""
    schema = (
        "run_at string, entry int, "
        "outcome struct<stage: string, result: string, stage_rows: bigint, checks_run: bigint, failed_checks: bigint>"
    )
    entries_df = warehouse.spark.read.json(
        warehouse.folder.uri_of(_JOURNAL), schema, recursiveFileLookup=True
    )
    outcomes_df = entries_df.selectExpr(
        "cast(run_at AS timestamp_ntz) AS run_at", "outcome.*", "entry"
    )
    return keep_latest(outcomes_df, ["run_at", "stage"], ["entry"]).drop("entry")
