"""Tests for CSV lookups, which replace their tables atomically. Malformed files are synthetic test data."""

from __future__ import annotations

import csv
import io
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from civicmill.queries.builds import lookup_edit_refresh
from civicmill.queries.ingestion import load_lookups
from civicmill.queries.modelling_sql import DAILY_SUMMARY
from civicmill.sources.inputs import INPUT_SCHEMAS
from civicmill.sources.lookups import BOROUGH_LOOKUP_SCHEMA
from tests.compare import assert_same_table, run_sql
from tests.rows import BOROUGH_HEADER, at, collect_multiset, make_df, lookups


def files(spark, **contents):
    return make_df(spark, INPUT_SCHEMAS["lookup_files"], contents.items())


def reference_parse_csv(content):
    header, *rows = filter(None, csv.reader(io.StringIO(content, newline="")))
    if header[0] == "borough_name":
        return [
            (*row[:3], int(row[3]), Decimal(row[4]) if row[4] else None) for row in rows
        ]
    return [(*row[:2], *(flag.lower() == "true" for flag in row[2:])) for row in rows]


def parse_sample_lookups(sample):
    edits = pq.read_table(sample.location("lookup_files")).to_pylist()
    return {edit["lookup_name"]: reference_parse_csv(edit["content"]) for edit in edits}


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ("", "the file is empty"),
        (BOROUGH_HEADER.upper(), "wrong header"),
        (BOROUGH_HEADER + "A,AA,North,1", "wrong number of fields"),
        (BOROUGH_HEADER + "A,AA,North,1,2,", "wrong number of fields"),
        (BOROUGH_HEADER + "A,AAA,North,1,2", "bad borough_code"),
        (BOROUGH_HEADER + 'A,AA,"",1,2', "bad county_name"),
        (BOROUGH_HEADER + "A,AA,North,1.5,2", "bad population_2020"),
        (BOROUGH_HEADER + "A,AA,North,1,10000", "bad area_sq_mi"),
        (BOROUGH_HEADER + "A,AA,North,1,1.234", "bad area_sq_mi"),
        (BOROUGH_HEADER + 'A,AA,North,1,"2', "misplaced quote"),
        (BOROUGH_HEADER + "A,AA,North,1,2\nA,BB,South,1,2", "repeated borough_name"),
    ],
)
def test_parse_reports_validation_errors(spark, content, fault):
    parsed_df = BOROUGH_LOOKUP_SCHEMA.parse(files(spark, borough_lookup=content))
    assert set(collect_multiset(parsed_df.filter("fault IS NOT NULL"), "fault")) == {
        (fault,)
    }


def test_load_lookups_matches_reference_parser(spark, sample):
    rows = parse_sample_lookups(sample)
    boroughs = [("borough_lookup", *row, *[None] * 3) for row in rows["borough_lookup"]]
    types = [
        ("complaint_type_lookup", row[0], *[None] * 4, *row[1:])
        for row in rows["complaint_type_lookup"]
    ]
    assert collect_multiset(load_lookups(spark, sample.folder)) == Counter(
        boroughs + types
    )


def test_summary_refresh_after_lookup_edits_matches_full_rebuild(spark, sample):
    edited_df = make_df(
        spark,
        INPUT_SCHEMAS["complaint_type_lookup"],
        parse_sample_lookups(sample)["complaint_type_lookup"],
    )
    expected = run_sql(
        DAILY_SUMMARY, sample.folder, complaint_type_lookup=edited_df.toArrow()
    )
    assert_same_table(lookup_edit_refresh(spark, sample.folder).toArrow(), expected)
