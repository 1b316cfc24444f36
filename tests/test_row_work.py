"""Tests that optimisations avoid unnecessary per-row computation without changing results."""

from __future__ import annotations

from itertools import product

from civicmill.functions.text import title_case
from civicmill.operators.marks import (
    build_row_bitmaps,
    split_by_bitmaps,
    with_row_positions,
)
from civicmill.quality.loads import freshness
from tests.rows import at, collect_multiset, make_df, collect_as_dict


def plan_lines(df, capsys):
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_split_by_bitmaps_avoids_per_row_bitmap_slicing(spark, tmp_path, capsys):
    spark.range(0, 70_000, 1, 1).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    # Cover bitmap words with all bits set, and each bit position as the only set bit in a word.
    predicate = "id < 128 OR id % 65 = 0 OR id IN (32767, 32768, 69999)"
    matched_df, unmatched_df = split_by_bitmaps(
        df, build_row_bitmaps(with_row_positions(df).filter(predicate), "'any'")
    )
    assert collect_multiset(matched_df) == collect_multiset(df.filter(predicate))
    assert collect_multiset(unmatched_df) == collect_multiset(
        df.filter(f"NOT ({predicate})")
    )
    assert not any(
        "Filter" in line and "substr" in line
        for line in plan_lines(unmatched_df, capsys)
    )


def test_freshness_computes_age_per_load_not_per_record(spark, capsys):
    loads_df = spark.range(1_000).selectExpr(
        "make_timestamp_ntz(2026, 1, nullif(id % 4, 0), 0, 0, 0) AS extracted_at"
    )
    report_df = freshness(loads_df, at("2026-01-02 06:00"))
    plan = plan_lines(report_df, capsys)
    shuffle_indices = [
        i
        for i, line in enumerate(plan)
        if "Exchange hashpartitioning(extracted_at" in line
    ]
    assert shuffle_indices and all(
        i < shuffle_indices[0] for i, line in enumerate(plan) if " div " in line
    )
    assert collect_as_dict(report_df, "last_loaded_at", "result") == {
        at("2026-01-02"): "pass"
    }


def test_title_case_uses_initcap_for_plain_words(spark, capsys):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("iI z", repeat=length)
    ]
    actual = collect_as_dict(
        make_df(spark, "text string", [(text,) for text in texts]),
        "text",
        title_case("text"),
    )
    assert actual == {text: text.title() for text in texts}
    assert any(
        "initcap" in line
        for line in plan_lines(
            spark.range(1).selectExpr(title_case("string(id)")), capsys
        )
    )
