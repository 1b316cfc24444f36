"""Test that joining BPE encodings is associative and exact, and that full-text encodings match tiktoken."""

from __future__ import annotations

import random
from collections import Counter

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from civicmill.llm.bpe import TreeEncoder, decode_tokens, encode_texts
from civicmill.llm.queries import BPE_VOCABULARY
from civicmill.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.rows import make_df, collect_as_dict


@pytest.fixture(scope="module")
def encoder():
    return TreeEncoder(read_ranks(resolve_tokenizer_path(BPE_VOCABULARY)))


@settings(deadline=None, max_examples=500, database=None)
@given(st.text() | st.text(" \n\t'sltredthing01.\x1c\x85\u00a0é"))
def test_encoding_matches_tiktoken(encoder, library_bpe, text):
    assert encoder.encode(text).tolist() == library_bpe.encode_ordinary(text)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.tuples(*[st.text("ab", max_size=40)] * 3),
)
def test_join_forms_a_monoid_for_arbitrary_ranks(merges, parts):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = TreeEncoder(ranks)
    full_text = "".join(parts)
    first, second, third = (encoder.reduce(part.encode()) for part in parts)
    joined = encoder.join(encoder.join(first, second), third)
    assert (
        joined
        == encoder.join(first, encoder.join(second, third))
        == encoder.join((), joined)
    )
    # The trailing full stop never merges, and prevents tiktoken from looking up the whole text as a single token.
    reference_encoder = tiktoken.Encoding(
        "random", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    assert list(joined) == reference_encoder.encode_ordinary(f"{full_text}.")[:-1]


def test_join_can_change_tokens_far_from_the_boundary():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    encoder = TreeEncoder(ranks)
    assert encoder.join(encoder.reduce(b"a"), encoder.reduce(b"a" * 1_000)) == (
        256,
    ) * 500 + (ord("a"),)


def test_round_trips_edge_case_long_and_duplicate_rows(spark, library_bpe):
    rng = random.Random(0)
    ranks_path = resolve_tokenizer_path(BPE_VOCABULARY)
    long_word = generate_synthetic_text(rng, "xb", 5_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "<|endoftext|>",
        " " + "=" * 9_001,
        long_word,
        generate_synthetic_text(rng, "xc", 100_000),
    ]
    rows = [(i % 3 or None, text) for i, text in enumerate(texts)]
    decoded_df = decode_tokens(
        encode_texts(with_colliding_columns(documents(spark, rows)), ranks_path),
        ranks_path,
    )
    expected = [
        (doc_id, tuple(library_bpe.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), row.decoded) for row in decoded_df.collect()
    ) == Counter(expected)
    assert colliding_columns_preserved(decoded_df.drop("token_ids", "decoded"))
    assert decode_tokens(
        encode_texts(documents(spark, []), ranks_path), ranks_path
    ).isEmpty()


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(spark):
    ranks_path = resolve_tokenizer_path(BPE_VOCABULARY)
    token_ids_df = make_df(
        spark,
        "key int, token_ids array<int>",
        [(0, None), (1, []), (2, [64, None, -1, 10**6, 65])],
    )
    assert collect_as_dict(
        decode_tokens(token_ids_df, ranks_path), "key", "string(decoded)"
    ) == {0: "", 1: "", 2: "a\ufffd\ufffd\ufffdb"}
    # Synthetic input containing an invalid UTF-8 byte (0xFF).
    invalid_utf8_df = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        decode_tokens(encode_texts(invalid_utf8_df, ranks_path), ranks_path)
        .select("decoded")
        .first()[0]
        == "a\ufffdb".encode()
    )
