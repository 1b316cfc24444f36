"""Test that each bin-packing placement minimises the sum of squares and that packed sequences preserve all tokens."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicmill.llm.packing import (
    LevelArray,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from civicmill.llm.queries import PACKING_TOKENIZER
from civicmill.llm.token_ids import ID_TYPE, token_ids
from civicmill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_synthetic_text,
    colliding_columns_preserved,
    documents,
    with_colliding_columns,
)
from tests.rows import collect_multiset, make_df, collect_as_dict


def test_placement_minimises_sum_of_squares():
    rng = random.Random(0)
    levels = LevelArray(20)
    level_by_sequence = Counter()

    def compute_placement_cost(level, length):
        level_counts = Counter(level_by_sequence.values())
        level_counts.update({level: -1, level + length: 1})
        return sum(level_counts[partial_level] ** 2 for partial_level in range(1, 20))

    for length in rng.choices([2, 3, 7, 7, 11, 20], k=1_000):
        candidate_levels = [
            level for level in {0, *level_by_sequence.values()} if level + length <= 20
        ]
        best_level = min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        sequence_id, offset = levels.place(length)
        assert offset == best_level == level_by_sequence[sequence_id]
        level_by_sequence[sequence_id] += length
    with pytest.raises(ValueError, match="from 1 to 20"):
        levels.place(21)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    fragments = [
        *"aAΣσİ'sé1 \n\t\x01\x1c\x85\u00a0\u0301雪🙂.",
        "<|endoftext|>",
        "the",
        " \x01 ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_synthetic_text(rng, "xb", 9_000)]
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    encoded_df = documents(spark, enumerate(texts)).withColumn(
        "ids", token_ids(spark, "text", resolve_tokenizer_path(name))
    )
    actual = {
        doc_id: np.frombuffer(ids, ID_TYPE).tolist()
        for doc_id, ids in collect_as_dict(encoded_df, "doc_id", "ids").items()
    }
    assert actual == {
        doc_id: reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in enumerate(texts)
    }


def test_sequences_contain_every_token_once_with_low_padding(spark, library_tokenizer):
    rng = random.Random(2)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    generate_synthetic_text(rng, "xa", rng.randrange(60))
                    for _ in range(1_500)
                ),
            ]
        )
    ]
    rows += [(None, "twice"), (None, "twice"), rows[20]]
    pieces_df = tokenize_into_pieces(
        with_colliding_columns(documents(spark, rows)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        end_id=1,
        capacity=64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, lane_pieces=1_000)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=2**31, capacity=64).collect()
    }

    def unpack_piece(piece):
        assert piece.offset in sequences[piece.sequence_id].boundaries
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[piece.offset :][
            : piece.length
        ]
        return piece.doc_id, piece.doc_tokens, piece.start, tuple(ids.tolist())

    tokenized_docs = [
        (
            doc_id,
            (*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 1),
        )
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert Counter(map(unpack_piece, packed_df.collect())) == Counter(expected)
    assert collect_multiset(
        pack_pieces(pieces_df.repartition(5), capacity=64, lane_pieces=1_000)
    ) == collect_multiset(packed_df)
    total_tokens = sum(len(ids) for _, ids in tokenized_docs)
    assert (
        sum(
            (np.frombuffer(row.ids, ID_TYPE) != 2**31).sum()
            for row in sequences.values()
        )
        == total_tokens
    )
    assert {len(row.ids) for row in sequences.values()} == {
        64 * 4
    } and total_tokens >= 0.97 * 64 * len(sequences)


def test_plan_does_not_sort_token_payloads(spark, capsys):
    pack_pieces(
        make_df(spark, "length int, ids string", [(2, "ab"), (1, "c")]), capacity=4
    ).explain("formatted")
    sort_nodes = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if re.match(r"\s*\(\d+\) Sort", node)
    ]
    assert len(sort_nodes) == 1 and "row#" not in sort_nodes[0]


def test_drops_empty_pieces_and_preserves_other_columns(spark):
    packed_df = pack_pieces(
        with_colliding_columns(
            make_df(spark, "length int", [(2,), (2,), (None,), (0,)])
        ),
        capacity=4,
    )
    assert collect_multiset(packed_df, "sequence_id", "offset") == {
        (0, 0): 1,
        (0, 2): 1,
    } and colliding_columns_preserved(packed_df)
    assert pack_pieces(
        tokenize_into_pieces(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), end_id=1
        )
    ).isEmpty()
