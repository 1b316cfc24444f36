"""Fault injection for recovery drills: interrupt a build to verify that a restart produces the same tables."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from civicmill.plans.build import Build
from civicmill.sources.table import Table
from civicmill.sources.warehouse import PARTITIONERS, Warehouse


class SimulatedFailure(Exception):
    """Raised to simulate a cluster failure."""


class _FailOnPublish(Table):
    def _publish(self, *_: object) -> None:
        raise SimulatedFailure


class FailingWarehouse(Warehouse):
    """A warehouse in which writes to one table fail after the files are written but before they are published."""

    def __init__(self, warehouse: Warehouse, failing_table: str):
        super().__init__(warehouse.spark, warehouse.folder.uri)
        self.failing_table = failing_table

    def table(self, name: str) -> Table:
        if name == self.failing_table:
            return _FailOnPublish(self.folder / name, PARTITIONERS.get(name))
        return super().table(name)


def stop_after(build: Build, stage: str) -> None:
    """Run the build up to and including ``stage``."""
    stage_order = list(build.stages)
    build.run(stage_order[: stage_order.index(stage) + 1])


def stop_while_writing(build: Build, table_name: str) -> None:
    """Run the build until the table's new files are written but not yet committed."""
    with suppress(SimulatedFailure):
        replace(build, warehouse=FailingWarehouse(build.warehouse, table_name)).run()
