"""Test exact metric counts, sketch merging and per-group quality thresholds. All low-quality texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from civicmill.llm.quality import (
    RELATIVE_ACCURACY,
    evaluate_quality,
    filter_by_quality,
    compute_document_metrics,
    merge_sketches,
    estimate_quartiles,
    sketch,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    colliding_columns_preserved,
    plain_counts,
    random_words,
    with_colliding_columns,
)
from tests.rows import collect_multiset, make_df, collect_as_dict

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def corpus(spark, rows):
    return make_df(spark, "doc_id long, text string, lang string, source string", rows)


def generate_markup_text(rng, num_words=80):
    return " ".join(
        f"<{word}>" for word in generate_synthetic_text(rng, "xa", num_words).split()
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\n",
        " \n",
        "\r\n",
        "é#",
        "|\t",
        "\u00a0",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)),
        "a b c " * 500_000,
    ]
    metrics_df = compute_document_metrics(
        corpus(spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)])
    )
    assert collect_as_dict(metrics_df, "row.doc_id", *COUNT_COLUMNS) == dict(
        enumerate(map(plain_counts, texts))
    )


def test_base_rules_at_boundary_values(spark):
    rng = random.Random(1)
    repeated_words = [f"c{i}" for i in range(15)]
    expected_failed = {
        " ".join(random_words(rng, 19)): True,
        " ".join(random_words(rng, 20)): False,
        " ".join(repeated_words + random_words(rng, 70) + repeated_words): False,
        " ".join(repeated_words + random_words(rng, 69) + repeated_words): True,
    }
    metrics_df = compute_document_metrics(
        corpus(spark, [(0, text, "xa", "s") for text in expected_failed])
    )
    assert collect_as_dict(metrics_df, "row.text", "base_failed") == expected_failed


def test_sketches_merge_exactly_and_estimate_quartiles_within_tolerance(spark):
    rng = random.Random(2)
    texts = [
        generate_synthetic_text(rng, rng.choice(["xa", "xb"]), 25) for _ in range(401)
    ]
    metrics_df = compute_document_metrics(
        corpus(
            spark,
            [
                (doc_id, text, "xa", f"s{doc_id % 3}")
                for doc_id, text in enumerate(texts)
            ],
        )
    )
    partial_sketches_df = sketch(metrics_df.filter("row.doc_id < 100")).union(
        sketch(metrics_df.filter("row.doc_id >= 100"))
    )
    assert collect_multiset(
        merge_sketches(partial_sketches_df), "to_json(struct(*))"
    ) == collect_multiset(sketch(metrics_df), "to_json(struct(*))")
    estimated = (
        estimate_quartiles(partial_sketches_df)
        .filter("size(scope) = 0 AND signal = 'word_length'")
        .first()
    )
    exact = np.quantile(
        [len(text.replace(" ", "")) / 25 for text in texts], [0.25, 0.5, 0.75]
    )
    assert [
        estimated.lower_quartile,
        estimated.median,
        estimated.upper_quartile,
    ] == pytest.approx(exact, rel=RELATIVE_ACCURACY)


def test_detects_outliers_per_source_and_keeps_clean_documents(spark):
    rng = random.Random(3)
    news_rows = [
        (i, generate_synthetic_text(rng, "xa", rng.randint(20, 300)), "xa", "news")
        for i in range(600)
    ]
    markup_rows = [
        (1_000 + i, generate_markup_text(rng), "xa", None) for i in range(120)
    ]
    outlier_docs = {
        -1: (generate_markup_text(rng), "news", ["symbols"]),
        -2: (generate_markup_text(rng), "too small to trust", ["symbols"]),
        -3: (generate_synthetic_text(rng, "xa", 80).upper(), "news", ["capitals"]),
        -4: (" ".join(map(str, range(1_000, 1_080))), "news", ["letterless_words"]),
        -5: (
            " ".join(
                word * 12 for word in generate_synthetic_text(rng, "xa", 80).split()
            ),
            "news",
            ["word_length"],
        ),
        -6: (
            "".join(f"{word}\nbuy\nnow\n" for word in random_words(rng, 30, 10**6)),
            "news",
            ["repeated_lines"],
        ),
        -7: (
            "".join(f"{word} " * 4 for word in random_words(rng, 30)),
            "news",
            ["doubled_words"],
        ),
    }
    df = corpus(
        spark,
        [
            *news_rows,
            *markup_rows,
            *(
                (doc_id, text, "xa", source)
                for doc_id, (text, source, _) in outlier_docs.items()
            ),
        ],
    )
    assert collect_as_dict(
        evaluate_quality(df).filter("NOT kept"), "doc_id", "outliers"
    ) == {k: v[2] for k, v in outlier_docs.items()}

    next_batch_df = corpus(
        spark,
        [
            (1, generate_markup_text(rng), "xa", "news"),
            (2, generate_markup_text(rng), "xa", None),
        ],
    )
    evaluated_df = evaluate_quality(
        next_batch_df, earlier_sketches=sketch(compute_document_metrics(df))
    )
    assert collect_as_dict(evaluated_df, "doc_id", "kept") == {1: False, 2: True}


def test_handles_edge_case_and_duplicate_rows(spark):
    clean_row = (None, generate_synthetic_text(random.Random(4), "xb", 50), None, None)
    df = with_colliding_columns(
        corpus(
            spark,
            [
                clean_row,
                clean_row,
                *((7, text, "xa", None) for text in EDGE_CASE_TEXTS),
            ],
        )
    )
    df = df.selectExpr("*", "'mine' AS kept")
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns and colliding_columns_preserved(
        filtered_df
    )
    assert collect_multiset(
        filtered_df, "doc_id", "text", "lang", "source", "kept"
    ) == {(*clean_row, "mine"): 2}
    assert evaluate_quality(corpus(spark, [])).isEmpty()
