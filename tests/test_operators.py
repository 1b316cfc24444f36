"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from civicmill.operators.components import connected_components
from civicmill.operators.joins import join_lookup
from civicmill.operators.latest import flag_latest, keep_latest
from civicmill.operators.merge import Upsert, filter_above_high_water_mark
from civicmill.operators.ordered import with_next_event, with_preceding_sum
from civicmill.operators.percentiles import exact_percentiles
from civicmill.operators.sessions import Sessionizer
from civicmill.operators.spelling import fuzzy_match_names
from tests.rows import at, collect_multiset, make_df, collect_as_dict

START = at("2026-03-07")


def test_percentiles_match_numpy(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.randrange(-5, 40) for _ in range(rng.choice([1, 2, 3, 11, 400]))]
        for key in range(40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1}
    df = make_df(spark, "key int, value bigint", [*rows, (None, None)])
    actual = collect_as_dict(
        exact_percentiles(df, ["key"], "value", quantiles), "key", *quantiles
    )
    assert actual.pop(None) == (None,) * len(quantiles)
    assert actual == {
        key: pytest.approx(np.quantile(group, list(quantiles.values())))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_connected_components_match_label_propagation(spark, edges_per_chunk):
    rng = random.Random(1)
    chain = list(pairwise(range(1_000, 1_400)))
    star = [(2_000, leaf) for leaf in range(1_900, 2_100)]
    edges = [
        *chain,
        *star,
        *((rng.randrange(100), rng.randrange(100)) for _ in range(60)),
    ]
    expected = {node: node for edge in edges for node in edge}
    while any(expected[a] != expected[b] for a, b in edges):
        for a, b in edges:
            expected[a] = expected[b] = min(expected[a], expected[b])
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2), edges_per_chunk
    )
    assert collect_as_dict(components_df, "node", "component") == expected


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_limit_matches_plain_join(spark, how):
    df = make_df(
        spark,
        "key string, n int",
        [(key, n % 50) for n in range(90) for key in ("hot", f"k{n}", None)],
    )
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("k1", "b"), ("unused", "c"), (None, "d")],
    )
    assert collect_multiset(
        join_lookup(df, lookup_df, "key", how, broadcast_limit=0)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_exactly_one_row_per_key_is_flagged_as_latest(spark):
    df = make_df(
        spark, "key int, version int", [(n % 3, n % 4 or None) for n in range(300)]
    )
    flagged_df = flag_latest(df, ["key"], ["version"], "is_latest")
    assert collect_multiset(flagged_df.drop("is_latest")) == collect_multiset(df)
    assert collect_multiset(
        flagged_df.filter("is_latest"), "key", "version"
    ) == Counter([(0, 3), (1, 3), (2, 3)])
    assert collect_multiset(keep_latest(df, ["key"], ["version"])) == Counter(
        [(0, 3), (1, 3), (2, 3)]
    )


def test_upsert_adds_new_columns_and_preserves_target_only_columns(spark):
    target_df = make_df(
        spark,
        "id int, status string, retired string",
        [(1, "old", "a"), (2, "old", "b")],
    )
    updates_df = make_df(
        spark, "id int, status string, added string", [(2, None, "x"), (3, "new", "y")]
    )
    assert collect_as_dict(
        Upsert(["id"]).combine(target_df, updates_df),
        "id",
        "status",
        "retired",
        "added",
    ) == {
        1: ("old", "a", None),
        2: (None, "b", "x"),
        3: ("new", None, "y"),
    }


def test_high_water_mark_is_exclusive(spark):
    timestamps = [(START + timedelta(microseconds=n),) for n in range(3)]
    source_df = make_df(spark, "loaded timestamp_ntz", timestamps)
    target_df = make_df(spark, "loaded timestamp_ntz", timestamps[:2])
    assert collect_multiset(
        filter_above_high_water_mark(source_df, target_df, "loaded")
    ) == Counter(timestamps[2:])
    assert collect_multiset(
        filter_above_high_water_mark(source_df, target_df.limit(0), "loaded")
    ) == Counter(timestamps)


def test_running_totals_carry_across_blocks(spark):
    rows = [
        (key, position, position % 7 or None)
        for key in "ab"
        for position in range(0, 100, 3)
    ]
    df = make_df(spark, "key string, place int, n int", rows)
    totals_df = with_preceding_sum(
        df, ["key"], expr("place div 10"), "place", col("n"), "total"
    )
    assert collect_as_dict(totals_df, "(key, place)", "total") == {
        (key, position): sum(n or 0 for k, p, n in rows if k == key and p < position)
        for key, position, _ in rows
    }


def test_next_event_matches_brute_force_search(spark):
    rng = random.Random(2)
    keyed_timestamps = {
        (rng.choice("ab"), START + timedelta(minutes=rng.randrange(3_000)))
        for _ in range(300)
    }
    rows = [
        (key, timestamp, rng.choice([None, None, None, "event"]))
        for key, timestamp in sorted(keyed_timestamps)
    ]
    timeline_df = make_df(spark, "key string, moment timestamp_ntz, event string", rows)
    assert collect_as_dict(
        with_next_event(timeline_df, ["key"], "moment", "event", "next"),
        "(key, moment)",
        "next.moment",
    ) == {
        (key, timestamp): min(
            (ts for k, ts, event in rows if k == key and event and ts > timestamp),
            default=None,
        )
        for key, timestamp in keyed_timestamps
    }


def test_late_event_merges_two_sessions(spark):
    sessionizer = Sessionizer("key", gap_seconds=3_600)

    def make_spans(*minutes):
        events = [("a", START + timedelta(minutes=minute)) for minute in minutes]
        return sessionizer.spans(
            make_df(spark, "key string, moment timestamp_ntz", events), "moment"
        )

    sessions_df = sessionizer.start(make_spans(0, 0, 120, 181))
    assert collect_as_dict(sessions_df, "hour(first_at)", "events") == {
        0: 2,
        2: 1,
        3: 1,
    }
    assert collect_as_dict(
        sessionizer.affected(sessions_df, make_spans(60)), "hour(first_at)", "events"
    ) == {0: 2, 2: 1}
    assert collect_as_dict(
        sessionizer.combine(sessions_df, make_spans(60)), "hour(first_at)", "events"
    ) == {0: 4, 3: 1}


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matching_agrees_with_pairwise_edit_distance(spark, max_edits):
    def edit_distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, start=1):
            previous, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
        return row[-1]

    rng = random.Random(3)
    texts, names = (
        {"".join(rng.choices("abé", k=rng.randrange(9))) for _ in range(150)}
        for _ in range(2)
    )
    matches_df = fuzzy_match_names(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "name string", zip(names)),
        [],
        max_edits,
    )
    assert collect_as_dict(matches_df, "(text, name)", "edits") == {
        (text, name): edits
        for text in texts
        for name in names
        if (edits := edit_distance(text, name)) <= max_edits
    }
