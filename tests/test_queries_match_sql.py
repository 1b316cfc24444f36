"""Tests that each query with a SQL equivalent matches that SQL on the sample and edge-case datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from civicmill.sources.inputs import Inputs
from tests.compare import assert_same_table, run_sql


def _cases() -> Iterator[tuple[str, tuple]]:
    for area in ("builds", "streams", "modelling", "assurance", "ingestion", "reports"):
        statements = vars(import_module(f"civicmill.queries.{area}_sql"))
        for name, query in vars(import_module(f"civicmill.queries.{area}")).items():
            if name.islower() and name.upper() in statements:
                yield name, (query, statements[name.upper()])


CASES = dict(_cases())


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inputs(request: pytest.FixtureRequest) -> Inputs:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, inputs: Inputs
) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return CASES[name][0](inputs.spark, inputs.folder).toArrow()

    selected = dict.fromkeys(
        i.callspec.params["name"]
        for i in request.session.items
        if i.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=8)
    yield {name: pool.submit(run_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(name: str, inputs: Inputs, results: dict[str, Future]):
    expected = run_sql(CASES[name][1], inputs.folder)
    assert_same_table(results[name].result(), expected)
