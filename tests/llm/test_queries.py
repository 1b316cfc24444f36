"""Validate each corpus query on the sample tables against SQL, a reference implementation, a library or held-out labels."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from html import unescape
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from civicmill.llm import queries, queries_sql
from civicmill.llm.__main__ import QUERIES, main
from tests.compare import assert_same_table
from tests.llm.corpus import (
    plain_counts,
    reference_duplicate_groups,
    reference_deduplicated_words,
    split_words,
)


@pytest.fixture(scope="module")
def result(spark, sample):
    def run_query(query):
        return query(spark, sample.folder).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES.values()}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def tables(sample):
    return {
        name: pq.read_table(sample.location(name))
        for name in ("documents", "pages", "embeddings", "labels")
    }


@pytest.fixture(scope="module")
def texts(tables):
    return to_tuples(tables["documents"], "doc_id", "text")


def to_tuples(table, *columns):
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_filter, queries_sql.URL_VERDICTS),
        (queries.substring_dedup, queries_sql.WORDS_LEFT_AFTER_REPEATS),
    ],
    ids=["url_filter", "substring_dedup"],
)
def test_query_matches_sql(result, tables, query, sql):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        assert_same_table(result(query), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize("query", [queries.slot_sharding, queries.url_filter])
def test_sharding_and_url_filter_plans_are_jvm_only(spark, sample, capsys, query):
    query(spark, sample.folder).explain("formatted")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop|SinglePartition|html",
        capsys.readouterr().out,
    )


def test_slot_sharding(result, texts):
    shards = result(queries.slot_sharding)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert sorted(to_tuples(shards, "doc_id", "size", "text_crc32")) == sorted(expected)
    shard_stats = (
        shards.group_by("shard")
        .aggregate([("size", "sum"), ("slot", "list")])
        .sort_by("shard")
        .to_pydict()
    )
    assert shard_stats["shard"] == list(range(40)) and max(
        shard_stats["size_sum"]
    ) <= 1.02 * min(shard_stats["size_sum"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_stats["slot_list"]
    )


def test_language_id(result, tables):
    labels = dict(to_tuples(tables["documents"], "doc_id", "lang"))
    rows = to_tuples(result(queries.language_id))
    assert {doc_id: held_out for doc_id, held_out, *_ in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                prediction == labels[doc_id]
                for doc_id, held_out, prediction, _ in rows
                if held_out
            ]
        )
        >= 0.97
    )
    assert all(0 <= score <= 1 for *_, score in rows)


def test_quality_rules(result, tables, texts):
    evaluated = result(queries.quality_rules)
    assert sorted(row[:6] for row in to_tuples(evaluated)) == sorted(
        (doc_id, *plain_counts(text)) for doc_id, text in texts
    )
    passed_by_id = dict(to_tuples(evaluated, "doc_id", "kept"))
    passed_by_label = defaultdict(list)
    for doc_id, label in to_tuples(tables["labels"], "doc_id", "quality"):
        passed_by_label[label].append(passed_by_id[doc_id])
    assert np.mean(passed_by_label[1]) >= 0.95 and np.mean(passed_by_label[0]) <= 0.15


def test_substring_dedup(result, texts):
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained_words),
            digest(" ".join(retained_words)),
        )
        for (doc_id, text), retained_words in zip(
            texts, reference_deduplicated_words(texts, 50), strict=True
        )
    ]
    assert sorted(to_tuples(result(queries.substring_dedup))) == sorted(expected)


def test_html_extraction(result, tables):
    def extract_visible_words(html):
        visible_html = re.sub(
            r"<(script|style|title)>.*?</\1>|<!--.*?-->", "", html, flags=re.DOTALL
        )
        return unescape(
            re.sub("<[^>]*>?", " ", visible_html.replace("<li>", " - "))
        ).split()

    expected = {
        page_id: extract_visible_words(html)
        for page_id, html in to_tuples(tables["pages"], "page_id", "html")
    }
    assert {
        page_id: text.split()
        for page_id, text in to_tuples(
            result(queries.html_extraction), "page_id", "text"
        )
    } == expected


def test_prefix_forest_neighbours(result, tables):
    ids, vectors = map(
        np.array,
        zip(*to_tuples(tables["embeddings"], "vec_id", "embedding"), strict=True),
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = ids[
        np.argsort(9 * np.eye(len(ids)) - unit_vectors @ unit_vectors.T)[:, :5]
    ]
    expected_pairs = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids, nearest_ids, strict=True)
        if query_id % 50 == 0
        for vec_id in neighbour_ids
    }
    actual_pairs = to_tuples(
        result(queries.prefix_forest_neighbours), "query_id", "vec_id"
    )
    assert len(actual_pairs) == len(expected_pairs) and len(
        expected_pairs.intersection(actual_pairs)
    ) >= 0.9 * len(expected_pairs)


def test_sequence_packing(result, texts, library_tokenizer):
    packed_rows = to_tuples(result(queries.sequence_packing))
    expected = []
    sequences = defaultdict(list)
    for doc_id, text in texts:
        ids = np.array(
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        pieces = {
            start: ids[start : start + 2048] for start in range(0, len(ids), 2048)
        }
        expected += [
            (doc_id, start, len(piece), zlib.crc32(piece), len(ids))
            for start, piece in pieces.items()
        ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    for _, _, length, _, _, sequence_id, offset in packed_rows:
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*sorted(pieces), strict=True) for pieces in sequences.values()
    ):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert sum(row[2] for row in packed_rows) >= 0.97 * 2048 * len(sequences)


def test_jaccard_join(result, texts):
    assert Counter(
        to_tuples(result(queries.jaccard_join))
    ) == reference_duplicate_groups(texts, 4, 85)


def test_bpe_round_trip(result, texts, library_bpe):
    encoded = [
        (doc_id, text or "", library_bpe.encode_ordinary(text or ""))
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text))
        for doc_id, text, ids in encoded
    ]
    assert sorted(to_tuples(result(queries.bpe_round_trip))) == sorted(expected)


def test_cli_runs_query_by_name(sample, tables, tmp_path):
    main(["html_extraction", sample.folder, "--output", str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(tables["pages"])
