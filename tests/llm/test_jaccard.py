"""Test the sketch bounds and check near-duplicate groups against an all-pairs reference implementation."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm.jaccard import (
    BLOCK_WEIGHT,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from civicmill.llm.parity import (
    BAND_BITS,
    Bands,
    build_bit_sketches,
    find_spanning_edges,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    documents,
    apply_random_edits,
    reference_duplicate_groups,
    random_words,
    with_colliding_columns,
)
from tests.rows import collect_multiset


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.integers(50, 100), st.integers(1, 1_100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_more_signatures_than_can_be_dropped(
    threshold_percent, overlap, left_fraction, seed
):
    bands = Bands(threshold_percent)
    max_differences = bands.most_differences(overlap)
    shingles = np.random.default_rng(seed).integers(
        0, 2**64, overlap + max_differences, np.uint64
    )
    num_left_only = round(left_fraction * max_differences)
    left = shingles[: overlap + num_left_only]
    right = shingles[num_left_only:]
    shared_by_band = Counter(
        (
            np.intersect1d(bands.signatures(left), bands.signatures(right))
            % 2**BAND_BITS
        ).tolist()
    )
    assert any(count > bands.spare(band) for band, count in shared_by_band.items())
    assert (
        np.bitwise_count(np.bitwise_xor(*build_bit_sketches([left, right]))).sum()
        <= max_differences
    )
    assert find_spanning_edges([left, right], np.arange(2), bands) == [(0, 1)]


def generate_near_duplicate_corpus(rng):
    """Generate groups on both sides of the threshold, a long transitive chain, a large cluster and shared boilerplate."""
    word_lists = []
    for length in (1, 2, 3, 4, 5, 8, 20, 35, 64, 68, 130, 260, 3_000):
        base = random_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, length // 25 + 1))
            for _ in range(6)
        ] + [base[: length * 6 // 7]]
    chain_words = random_words(rng, 400)
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    cluster_base = random_words(rng, 150)
    boilerplate = random_words(rng, 80)
    word_lists += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    word_lists += [
        boilerplate + random_words(rng, rng.randint(3, 40)) for _ in range(80)
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS
        + ["É  one TWO", "É\none two", "é one two"]
    )
    rows = list(
        zip([None, *rng.choices(range(-99, 999), k=len(texts) - 1)], texts, strict=True)
    )
    return rows + rows[5:15]


@pytest.mark.parametrize(
    ("width", "percent", "block_weight"),
    [(4, 85, BLOCK_WEIGHT), (4, 85, 4_000), (5, 80, 2_500)],
)
def test_groups_match_all_pairs_reference(spark, width, percent, block_weight):
    rows = generate_near_duplicate_corpus(random.Random(block_weight))
    groups_df = find_near_duplicate_groups(
        with_colliding_columns(documents(spark, rows)),
        width,
        percent,
        block_weight=block_weight,
    )
    assert collect_multiset(groups_df) == reference_duplicate_groups(
        rows, width, percent
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    expected = [
        (3, at_threshold),
        (9, below_threshold),
        (None, "own"),
        (1, None),
        (2, ""),
    ]
    rows = [(5, full_text), (3, at_threshold), (None, full_text), *expected]
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    )
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(expected)
    assert colliding_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
