"""Tests for ingesting API pages into landing files and bronze. Endpoint, responses and corrupt files are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from functools import partial
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

from civicmill.cli import main
from civicmill.plans.ingest import LOAD_SIGNALS, extract, ingest, load_new_files
from civicmill.plans.upkeep import compact
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import materialize, get_shared_folder
from civicmill.sources.files import list_files, read_files, write_files
from civicmill.sources.landing import land_pages, with_page_filenames
from civicmill.sources.paged import Paging, SourceUnavailableError, pulled_pages
from civicmill.sources.warehouse import BRONZE, PAGE_LOG
from civicmill.sources.web import HttpSource, http_get
from civicmill.streaming.arrivals import watch_landing
from tests.awkward import FILE_NAMES
from tests.rows import (
    at,
    collect_multiset,
    bronze,
    make_df,
    collect_as_dict,
    make_bronze_row,
)

PAGINATION = Paging(page_size=2, max_records=6, retry_delay_seconds=0)
LOADED_AT = at("2026-05-01 05:00")


def page(offset):
    return json.dumps(
        [{"unique_key": str(offset), "note": "é"}, {"unique_key": str(offset + 1)}],
        indent=3,
    )


def source(spark, scripted_responses=None, **options):
    """Create a stubbed HTTP source that replays each offset's scripted responses, then returns a full page."""
    responses = {
        offset: [*(scripted_responses or {}).get(offset, []), (200, page(offset))]
        for offset in range(0, 300, 2)
    }

    def transport(url, _timeout):
        query = parse_qs(urlsplit(url).query)
        if (query["$limit"], query["$order"]) != (["2"], ["created_date DESC"]):
            raise ValueError(url)
        response = responses[int(query["$offset"][0])].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return HttpSource(
        spark,
        "https://city.invalid/requests.json",
        run_id=1,
        transport=transport,
        **options,
    )


def materialize_pulled_pages(http_source, pagination=PAGINATION):
    with pulled_pages(http_source.spark, http_source, pagination) as pages_df:
        return materialize(pages_df)


def landed(warehouse):
    return sorted(Path(warehouse.landing.uri.removeprefix("file:")).rglob("*.json"))


def test_retries_only_connection_errors_and_fetches_extra_pages_after_failures(spark):
    responses = {
        0: [TimeoutError(), ConnectionError()],
        2: [TimeoutError()] * 3,
        4: [(500, page(4))],
        6: [(200, "[{")],
    }
    assert collect_as_dict(
        materialize_pulled_pages(source(spark, responses)),
        "page_offset",
        "attempts",
        "result",
    ) == {
        0: (3, "ok"),
        2: (3, "unreachable"),
        4: (1, "http_error"),
        6: (1, "invalid_json"),
        8: (1, "ok"),
        10: (1, "ok"),
    }


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_rate_limit_error(request, timeout):
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", None, BytesIO(b"slow down")
        )

    monkeypatch.setattr("civicmill.sources.web.urlopen", raise_rate_limit_error)
    assert http_get("https://city.invalid/requests.json", 1) == (429, "slow down")


def test_pagination_stops_at_first_empty_page(spark):
    pages_df = materialize_pulled_pages(source(spark, {2: [(200, "[]")]}))
    assert collect_as_dict(pages_df, "page_offset", "result") == {0: "ok", 2: "empty"}


def test_intermittent_failures_do_not_stop_pagination_early(spark):
    flaky_source = source(spark, dict.fromkeys(range(0, 300, 20), [(503, "")]))
    pages_df = materialize_pulled_pages(
        flaky_source, Paging(page_size=2, max_records=200)
    )
    assert collect_multiset(pages_df, "result") == {("ok",): 100, ("http_error",): 12}


def test_outage_leaves_ingest_incomplete_until_rerun(spark, warehouse):
    unavailable_source = source(
        spark, dict.fromkeys(range(2, 100), [(503, "")]), outage_pages=3
    )
    with pytest.raises(SourceUnavailableError):
        ingest(warehouse, unavailable_source, warehouse.landing, LOADED_AT, PAGINATION)
    assert len(landed(warehouse)) == 1 and not warehouse.table(PAGE_LOG).exists
    ingest(warehouse, source(spark), warehouse.landing, LOADED_AT, PAGINATION)
    assert len(landed(warehouse)) == 3 and warehouse.read(BRONZE).count() == 6


def test_ingest_command_fails_during_outage(warehouse, monkeypatch):
    make_unavailable_source = partial(
        HttpSource, outage_pages=2, transport=lambda *_: (503, "")
    )
    make_unavailable_source.connections = 1
    monkeypatch.setattr("civicmill.cli.HttpSource", make_unavailable_source)
    assert (
        main(["ingest", warehouse.folder.uri, "https://city.invalid/requests.json"])
        == 2
    )


def test_ingest_leaves_no_page_payloads_in_shared_folder(spark, warehouse):
    files_before = set(Path(get_shared_folder(spark)).rglob("*.parquet"))
    ingest(warehouse, source(spark), warehouse.landing, LOADED_AT, PAGINATION)
    new_files = set(Path(get_shared_folder(spark)).rglob("*.parquet")) - files_before
    assert not any(
        {"body", "content", "records"} & set(pq.read_schema(file).names)
        for file in new_files
    )


def test_incremental_loads_do_not_scan_existing_bronze_rows(spark, warehouse, tmp_path):
    def write_landing_file(name):
        write_files(
            warehouse.landing,
            make_df(spark, "filename string, content string", [(name, "[{}]")]),
        )

    def run_load():
        return collect_as_dict(
            load_new_files(warehouse, warehouse.landing, LOADED_AT),
            "filename",
            "outcome",
            "bronze_rows",
        )

    bronze(spark, *[make_bronze_row("1", file="old.json")] * 2).coalesce(
        1
    ).write.parquet(str(tmp_path / "adopted"))
    warehouse.table(BRONZE).adopt(str(tmp_path / "adopted"))
    write_landing_file("old.json")
    assert run_load() == {"old.json": ("skipped", 2)}
    [bronze_file] = (tmp_path / "adopted").glob("*.parquet")
    original_bytes = bronze_file.read_bytes()
    # Corrupt the file so that any scan of it fails.
    bronze_file.write_bytes(b"?" * len(original_bytes))
    write_landing_file("streamed.json")
    watch_landing(warehouse, warehouse.landing, lambda: LOADED_AT).awaitTermination()
    write_landing_file("new.json")
    assert run_load() == {
        "old.json": ("skipped", 2),
        "streamed.json": ("skipped", 1),
        "new.json": ("loaded", 1),
    }
    bronze_file.write_bytes(original_bytes)
    compact(warehouse)
    assert run_load() == dict.fromkeys(
        ["old.json", "streamed.json", "new.json"], ("skipped", 1)
    )


def test_read_partition_count_scales_with_input_size(spark, warehouse):
    files_df = spark.range(1_000).selectExpr(
        "string(id) AS path", "100000000L AS size_bytes"
    )
    assert read_files(
        warehouse.landing, files_df
    ).rdd.getNumPartitions() == pytest.approx(750, rel=0.01)


def test_landing_and_loading_are_idempotent_across_restarts(spark, warehouse):
    land_pages(
        warehouse.landing,
        with_page_filenames(materialize_pulled_pages(source(spark))).filter(
            "page_offset = 0"
        ),
    )
    extract(warehouse, source(spark), warehouse.landing, PAGINATION)
    assert Counter(file.read_text() for file in landed(warehouse)) == Counter(
        map(page, (0, 2, 4))
    )
    for outcome in ("loaded", "skipped"):
        report_df = ingest(
            warehouse, source(spark), warehouse.landing, LOADED_AT, PAGINATION
        )
        assert collect_multiset(report_df, "outcome", "bronze_rows") == {
            (outcome, 2): 3
        }
    record_index_by_key = collect_as_dict(
        warehouse.read(BRONZE),
        "int(get_json_object(raw_data, '$.unique_key'))",
        "record_index",
    )
    assert record_index_by_key == {key: key % 2 for key in range(6)}
    assert len((warehouse.folder / LOAD_SIGNALS).names()) == 1


def test_files_with_unusual_names_round_trip(spark, warehouse):
    files = {name: f"[{name}]" * position for position, name in enumerate(FILE_NAMES)}
    write_files(
        warehouse.landing,
        make_df(spark, "filename string, content string", files.items()),
    )
    assert (
        collect_as_dict(
            read_files(warehouse.landing, list_files(warehouse.landing)),
            "filename",
            "content",
        )
        == files
    )


def test_externally_landed_files_load_only_when_complete(spark, warehouse, tmp_path):
    day_dir = tmp_path / "landing/source/2026-05-01"
    day_dir.mkdir(parents=True)
    contents = {
        "batch0_05:00:00.json": b"[{}, {}]",
        "cut.json": b"[{}",
        "latin.json": b'["\xe9"]',
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (day_dir / name).write_bytes(content)

    def run_load():
        report_df = load_new_files(
            warehouse, Folder(spark, str(tmp_path / "landing")), LOADED_AT
        )
        return collect_as_dict(
            report_df, "substring_index(filename, '/', -1)", "outcome"
        )

    assert run_load() == {
        "batch0_05:00:00.json": "loaded",
        "cut.json": "rejected",
        "latin.json": "rejected",
    }
    (day_dir / "cut.json").write_text("[{}]")
    assert run_load() == {
        "batch0_05:00:00.json": "skipped",
        "cut.json": "loaded",
        "latin.json": "rejected",
    }
    assert warehouse.read(BRONZE).count() == 3
