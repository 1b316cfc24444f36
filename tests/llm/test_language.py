"""Test lattice sums against enumerated segmentations, and language identification on synthetic languages."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civicmill.llm.language import fit_languages, identify_languages, filter_by_language
from civicmill.llm.lattice import PART_BYTES, Lattice, PieceTrie
from civicmill.llm.queries import LANGUAGE_VOCABULARY
from civicmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.rows import collect_multiset, make_df, collect_as_dict

PROBABILITIES = {
    b"a": 0.3,
    b"b": 0.2,
    b"c": 0.05,
    b"ab": 0.15,
    b"ba": 0.1,
    b"aa": 0.1,
    b"abab": 0.06,
    b"bcb": 0.04,
}
LANGUAGES = ("xa", "xb", "xc")
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def segmentations(word):
    if not word:
        yield []
    for piece in PROBABILITIES:
        if word.startswith(piece):
            yield from ([piece, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_match_enumerated_segmentations():
    words = [b"abab", b"", b"c", b"aaaaaaa", b"babcbaabab", b"ba"]
    word_counts = np.arange(1, 7)
    likelihoods, expected_counts = [], Counter()
    for word, count in zip(words, word_counts, strict=True):
        paths = [
            (pieces, math.prod(map(PROBABILITIES.get, pieces)))
            for pieces in segmentations(word)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for piece, probability in (
            (piece, probability) for pieces, probability in paths for piece in pieces
        ):
            expected_counts[piece] += count * probability / likelihoods[-1]
    lattice = Lattice(PieceTrie(list(PROBABILITIES)), pa.array(words))
    log_probs = np.log(list(PROBABILITIES.values()))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(log_probs, word_counts) == pytest.approx(
        [expected_counts[piece] for piece in PROBABILITIES]
    )


def test_every_byte_of_a_very_long_word_is_scored():
    length = 3 * PART_BYTES + 5
    lattice = Lattice(PieceTrie(list(PROBABILITIES)), pa.array([b"c" * length]))
    assert lattice.log_likelihoods(
        np.log(list(PROBABILITIES.values()))
    ) == pytest.approx([length * math.log(0.05)])


def labelled_documents(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            generate_synthetic_text(rng, LANGUAGES[doc_id % 3], 40),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(120)
    ]
    edge_case_rows = [
        (None, generate_synthetic_text(rng, "xa", 9), "xa"),
        (1, None, "xd"),
        (2, "unlabelled", None),
        (3, "vague", "und"),
        rows[0],
    ]
    return with_colliding_columns(
        make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        labelled_documents(spark),
        resolve_tokenizer_path(LANGUAGE_VOCABULARY),
        documents_per_language=25,
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(1)
    expected = {
        generate_synthetic_text(rng, language, 6): language
        for language in LANGUAGES * 30
    }
    expected[generate_synthetic_text(rng, "xb", 9).upper()] = "xb"
    expected[
        f"{generate_synthetic_text(rng, 'xa', 20_000)} {generate_synthetic_text(rng, 'xc', 90_000)}"
    ] = "xc"
    assert model.languages == list(LANGUAGES)
    assert (
        collect_as_dict(
            identify_languages(documents(spark, enumerate(expected)), model),
            "text",
            "lang_pred",
        )
        == expected
    )


def test_model_is_independent_of_partitioning(spark, model):
    repartitioned_df = labelled_documents(spark).repartition(5)
    refitted_model = fit_languages(
        repartitioned_df,
        resolve_tokenizer_path(LANGUAGE_VOCABULARY),
        documents_per_language=25,
    )
    assert np.allclose(
        refitted_model.log_probabilities, model.log_probabilities, atol=1e-4
    )
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(
        [1] * 3, abs=1e-3
    )


def test_handles_edge_case_rows(spark, model):
    df = with_colliding_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions_df = identify_languages(df, model)
    non_alpha_texts = {
        text for text in EDGE_CASE_TEXTS if not any(map(str.isalpha, text or ""))
    }
    assert collect_multiset(
        predictions_df.filter("lang_pred = 'und' AND score = 0"), "text"
    ) == {(text,): 2 for text in non_alpha_texts}
    assert predictions_df.filter(
        "lang_pred != 'und' AND score BETWEEN 0.33 AND 1"
    ).count() == 2 * (8 - len(non_alpha_texts))
    assert colliding_columns_preserved(predictions_df)
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_unknown_script_has_low_confidence_and_is_filtered_out(spark, model):
    df = documents(spark, [(1, "ᚠ"), (2, "schein keitung"), (3, None)])
    assert identify_languages(df, model).filter("doc_id = 1").first().score < 0.65
    assert collect_multiset(filter_by_language(df, model)) == {(2, "schein keitung"): 1}


def test_empty_model_keeps_texts_containing_letters(spark):
    empty_model = fit_languages(
        make_df(spark, LABELLED_SCHEMA, []), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    df = documents(spark, [(1, "word"), (2, "123")])
    assert collect_multiset(
        identify_languages(df, empty_model), "lang_pred", "score"
    ) == {("und", 0): 2}
    assert collect_multiset(filter_by_language(df, empty_model)) == {(1, "word"): 1}
