"""Test that each stage removes the bad records injected for it and preserves clean documents. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

import corpus_pipeline
from civicmill.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    colliding_columns_preserved,
    with_colliding_columns,
)
from tests.rows import collect_multiset, make_df, collect_as_dict

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows):
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, lang, "web", text and len(text) or None)
            for doc_id, text, lang in rows
        ],
    )


def test_each_stage_removes_its_injected_bad_records(spark):
    rng = random.Random(0)
    clean_docs = {
        doc_id: (generate_synthetic_text(rng, language, 200), language)
        for doc_id, language in enumerate(["xa", "xb", "xc"] * 20)
    }
    duplicate_passage = " ".join(clean_docs[3][0].split()[40:100])
    unique_text = generate_synthetic_text(rng, "xa", 100)
    bad_docs = {
        100: ("too short", "xa"),
        101: (
            " ".join(
                f"{word}###" for word in generate_synthetic_text(rng, "xa", 99).split()
            ),
            "xa",
        ),
        200: (" ".join("".join(rng.choices("ᚠᚢᚦᚨᚱ", k=5)) for _ in range(40)), None),
        300: clean_docs[0],
        301: (f"{clean_docs[1][0]} and a short postscript", "xb"),
        400: (f"{unique_text} intro {duplicate_passage}", "xa"),
        401: (duplicate_passage, "xa"),
    }
    rows = [(doc_id, *document) for doc_id, document in (clean_docs | bad_docs).items()]
    docs_df = with_colliding_columns(corpus(spark, [*rows, rows[7]]))
    input_dtypes = docs_df.dtypes
    removed_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs_df = collect_multiset(docs_df, "doc_id"), materialize(
            stage(spark, docs_df, "")
        )
        removed_ids_by_stage.append(
            {doc_id for (doc_id,) in input_ids - collect_multiset(docs_df, "doc_id")}
        )
        assert docs_df.dtypes == input_dtypes
    assert removed_ids_by_stage == [
        {100, 101},
        {200},
        {7, 300, 301},
        {401},
    ] and colliding_columns_preserved(docs_df)
    expected = {doc_id: text for doc_id, (text, _) in clean_docs.items()} | {
        400: f"{unique_text} intro"
    }
    assert collect_as_dict(docs_df, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, stage):
    clean_text = generate_synthetic_text(random.Random(1), "xb", 60)
    rows = [
        *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, clean_text, "xb"),
        (None, clean_text, "xb"),
    ]
    actual_ids = collect_multiset(
        stage(spark, with_colliding_columns(corpus(spark, rows)), "").filter(
            "doc_id IS DISTINCT FROM 7"
        ),
        "doc_id",
    )
    all_ids = [*range(7), None, None]
    expected_ids_by_stage = {
        "quality_rules": [None, None],
        "language_id": [3, 4, 5, None, None],
        "jaccard_join": all_ids[:-1],
    }
    assert actual_ids == Counter(zip(expected_ids_by_stage.get(name, all_ids)))


@pytest.mark.parametrize("size", [0, 5])
def test_run_packs_retained_documents_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch, size
):
    rng = random.Random(2)
    rows = [
        (doc_id, generate_synthetic_text(rng, "xc", 1_500), "xc")
        for doc_id in range(size)
    ]
    corpus(spark, rows + rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    sizes_df = packed_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum(octet_length("ids")).alias("bytes")
    )
    assert collect_as_dict(sizes_df, "doc_id", "bytes / doc_tokens") == dict.fromkeys(
        range(size), 4
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    ) == collect_multiset(packed_df)
