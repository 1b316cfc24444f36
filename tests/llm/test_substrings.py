"""Identical windows get the same anchor regardless of context, and only duplicate spans are removed."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm.recompression import compute_window_anchors
from civicmill.llm.substrings import BLOCK_WINDOWS, remove_duplicate_substrings
from civicmill.llm.words import splitmix64_finalize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    colliding_columns_preserved,
    documents,
    apply_random_edits,
    reference_deduplicated_words,
    random_words,
    with_colliding_columns,
    split_words,
)
from tests.rows import collect_as_dict

MOTIFS = st.lists(
    st.tuples(st.lists(st.integers(1, 6), min_size=1, max_size=9), st.integers(1, 12)),
    max_size=8,
)


@settings(deadline=None, max_examples=40, database=None)
@given(MOTIFS, st.sampled_from([1, 2, 7, 20, 50]))
def test_anchor_depends_only_on_window_contents(motifs, width):
    word_hashes = splitmix64_finalize(
        np.array(
            [word for motif, repeats in motifs for word in motif * repeats], np.uint64
        )
    )
    expected = [
        compute_window_anchors(word_hashes[start : start + width], width)[0]
        for start in range(len(word_hashes) - width + 1)
    ]
    assert compute_window_anchors(word_hashes, width).tolist() == expected


def test_anchors_are_sparse_and_rarely_collide():
    independent_sequences = splitmix64_finalize(
        np.random.default_rng(0).zipf(1.2, (2, 200_000)).astype(np.uint64)
    )
    anchors, other_anchors = (
        compute_window_anchors(word_hashes, 50) for word_hashes in independent_sequences
    )
    assert np.mean(anchors[1:] != anchors[:-1]) < 1 / 12
    assert np.isin(anchors, other_anchors).mean() < 0.01


def generate_overlapping_documents(rng):
    """Generate documents from shared passages, with duplicates, near-duplicates, repeated words and periodic text."""
    passages = [
        random_words(rng, 300),
        random_words(rng, 300, vocabulary=2),
        ["la"] * 300,
        ["a", "b", "c"] * 100,
    ]
    word_lists = []
    for _ in range(150):
        words = []
        for passage in rng.choices(passages, k=rng.randint(1, 4)):
            start = rng.randrange(200)
            words += (
                random_words(rng, rng.randrange(4))
                + passage[start : start + rng.choice([10, 49, 50, 51, 100])]
            )
        word_lists += [words, apply_random_edits(rng, words, rng.randrange(3))]
    long_doc = random_words(rng, 2 * BLOCK_WINDOWS)
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        long_doc[BLOCK_WINDOWS - 30 : BLOCK_WINDOWS + 30],
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    ids = [None, None, *rng.choices(range(-50, 400), k=len(texts) - 2)]
    rows = list(zip(ids, texts, strict=True))
    return rows + rows[:20]


@pytest.mark.parametrize("width", [5, 50])
def test_deduplication_matches_brute_force_reference(spark, width):
    rows = generate_overlapping_documents(random.Random(width))
    expected = Counter(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            " ".join(retained_words),
        )
        for (doc_id, text), retained_words in zip(
            rows, reference_deduplicated_words(rows, width), strict=True
        )
    )
    deduped_rows = remove_duplicate_substrings(documents(spark, rows), width).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
            for row in deduped_rows
        )
        == expected
    )


def test_deduplication_preserves_whitespace_and_input_columns(spark):
    texts = [
        " a b c\n",
        "Intro:\n\na  b\tc then\nmore ",
        "x\ty a b c\n",
        "a b c",
        "A b c",
        "p q r p q r",
        None,
        "",
    ]
    deduped_df = remove_duplicate_substrings(
        with_colliding_columns(documents(spark, enumerate(texts))), window_words=3
    )
    expected_changes = {1: "Intro:\n\nthen\nmore ", 2: "x\ty", 3: ""}
    assert (
        collect_as_dict(deduped_df, "doc_id", "text")
        == dict(enumerate(texts)) | expected_changes
    )
    assert collect_as_dict(
        deduped_df.filter("n_removed > 0"), "doc_id", "removed_spans"
    ) == {1: [(1, 4)], 2: [(2, 5)], 3: [(0, 3)]}
    assert colliding_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
