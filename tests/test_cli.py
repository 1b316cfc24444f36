"""End-to-end CLI tests, from file ingestion to reporting."""

from __future__ import annotations

import json
from decimal import Decimal

from civicmill.cli import main
from civicmill.plans.silver import stored_history
from civicmill.queries.__main__ import main as run_query
from tests.rows import (
    BOROUGH_HEADER,
    TYPE_HEADER,
    bronze,
    collect_as_dict,
    make_bronze_row,
)


def test_builds_report_from_landed_files(spark, tmp_path, capsys):
    def run_cli(command, *args):
        return main(
            [
                command,
                str(tmp_path / "warehouse"),
                *map(str, args),
                "--as-of",
                "2026-02-01T06:00",
            ]
        )

    seeds_dir = tmp_path / "seeds"
    landing_dir = tmp_path / "landing"
    seeds_dir.mkdir()
    landing_dir.mkdir()
    (seeds_dir / "borough_lookup.csv").write_text(
        f"{BOROUGH_HEADER}Harbour,HB,Coast,200000,3.5\n"
    )
    (seeds_dir / "complaint_type_lookup.csv").write_text(
        f"{TYPE_HEADER}Leak,Water,false,true\n"
    )
    records = [
        {"unique_key": key, "created_date": "2026-01-30", "borough": "HARBOUR"}
        for key in "aabc"
    ]
    (landing_dir / "page.json").write_text(json.dumps(records))

    assert run_cli("report", "monthly_trend") == 2
    assert run_cli("lookups", seeds_dir) == 0
    assert run_cli("load", "--landing", landing_dir) == 0
    assert run_cli("watch", "--landing", landing_dir) == 0
    assert run_cli("build") == 1
    assert run_cli("check", "--layers", "staging", "--values") == 1
    assert "Harbour" in capsys.readouterr().out
    assert run_cli("build", "--resume", "--boroughs", "Harbour") == 0
    assert run_cli("check", "--boroughs", "Harbour") == 0
    for maintenance_command in ("freshness", "compact", "quarantine", "backfill"):
        assert run_cli(maintenance_command) == 0
    assert run_cli("retired", "bronze/complaints_raw", "--keep-versions", 1) == 0
    assert "complaints_raw/data/" in capsys.readouterr().out
    assert (
        run_cli("report", "complaints_per_capita", "--output", tmp_path / "report") == 0
    )
    rates = collect_as_dict(
        spark.read.parquet(str(tmp_path / "report")),
        "borough_name",
        "complaints_per_100k",
    )
    assert rates == {"Harbour": Decimal("1.50")}


def test_follow_command_streams_inbox_into_history(spark, warehouse, tmp_path):
    bronze(
        spark, make_bronze_row("1"), make_bronze_row("1", "2026-01-03", status="Closed")
    ).write.parquet(str(tmp_path / "inbox"))
    assert (
        main(["follow", warehouse.folder.uri, "history", str(tmp_path / "inbox")]) == 0
    )
    assert collect_as_dict(stored_history(warehouse), "status", "day(valid_to)") == {
        "Open": 3,
        "Closed": None,
    }


def test_runs_query_by_name(spark, sample, tmp_path):
    run_query(["load_report", sample.folder, "--output", str(tmp_path / "loads")])
    rows_per_load = collect_as_dict(
        spark.read.parquet(str(tmp_path / "loads")), "extracted_at", "rows_loaded"
    )
    assert sum(rows_per_load.values()) == sample.bronze.count()
