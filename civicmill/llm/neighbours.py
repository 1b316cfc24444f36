"""Approximate nearest-neighbour search on embeddings by cosine similarity, using a sharded hash-prefix forest.

Rows are hash-partitioned evenly into shards of bounded size, regardless of clustering. Each task builds one shard's
forest and streams the queries through it, and the per-shard top-k results are merged. The vectors are shuffled once,
and candidate pairs stay local to each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from civicmill.llm.forest import (
    MAX_TREES,
    BruteForceIndex,
    PrefixForest,
    rescale_vectors,
)

SHARD_ROWS = 8_192
TREES = 128
TARGET_RECALL = 0.98
PROBES = 128

_RUN_KEY = ["shard", "dimensions", "is_query"]

_Index = Callable[[np.ndarray, np.ndarray, int], BruteForceIndex]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _iter_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Split each batch into runs of rows with the same `_RUN_KEY`, and yield each run's key, ids and vectors."""
    for batch in batches:
        keys = np.stack([batch[name].to_numpy() for name in _RUN_KEY], axis=1)
        run_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, end in pairwise([*run_starts.tolist(), len(batch)]):
            values = batch["vector"][start:end].flatten().to_numpy().astype(np.float64)
            yield keys[start].tolist(), batch["id"][
                start:end
            ].to_numpy(), rescale_vectors(values.reshape(end - start, -1))


def _search_partition(
    build: _Index, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index, index_key = None, None
    for (*group_key, is_query), runs in groupby(
        _iter_runs(batches), key=lambda run: run[0]
    ):
        if not is_query:
            _, ids, vectors = zip(*runs, strict=True)
            index = build(np.concatenate(ids), np.concatenate(vectors), count)
            index_key = group_key
        elif group_key == index_key:
            for _, ids, queries in runs:
                rows, scores = zip(
                    *map(index.best_of, index.candidates(queries), ids, queries),
                    strict=True,
                )
                columns = [
                    np.repeat(ids, list(map(len, rows))),
                    index.ids[np.concatenate(rows)],
                    np.concatenate(scores),
                ]
                yield pa.record_batch(columns, names=["query_id", "id", "score"])


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    build: _Index,
    count: int,
    shard_rows: int,
    id_column: str,
    vector_column: str,
) -> DataFrame:
    if count < 1:
        raise ValueError("Ask for at least one neighbour.")
    num_shards = max(1, -(-vectors.count() // shard_rows))
    valid_vectors = _select_valid_vectors(vectors, id_column, vector_column).distinct()
    valid_queries = _select_valid_vectors(queries, id_column, vector_column).distinct()
    sharded = valid_vectors.select(
        "*", pmod(xxhash64("id", "vector"), num_shards).cast("int"), lit(0)
    )
    replicated = valid_queries.select(
        "*", explode(sequence(lit(0), lit(num_shards - 1))), lit(1)
    )
    combined = (
        sharded.union(replicated)
        .toDF("id", "vector", "shard", "is_query")
        .withColumn("dimensions", size("vector"))
    )
    ordered = combined.repartitionById(num_shards, "shard").sortWithinPartitions(
        *_RUN_KEY, "id", "vector"
    )
    shard_results = ordered.mapInArrow(
        partial(_search_partition, build, count), "query_id long, id long, score double"
    )
    merged = (
        shard_results.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = merged.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    )
    return ranked.filter(col("rank") <= count)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    trees: int = TREES,
    target_recall: float = TARGET_RECALL,
    probes: int = PROBES,
    shard_rows: int = SHARD_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``count`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, id and ``score``.

    Every row is indexed. Each shard tunes its candidate count so that a sample of at most ``probes`` of its
    rows reaches ``target_recall`` against brute force. Scores are exact cosine similarities in double precision, and
    ties go to the smaller id. A query returns fewer rows only if there are fewer candidates.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite value, are ignored.
    Only vectors of the same dimension are compared. Rows with the query's id are excluded as self-matches. Duplicate
    ids on either side count once, with their highest score. If either input is empty, the result is empty.
    """
    if not 0 < trees < MAX_TREES or probes < 1:
        raise ValueError(
            f"Need at least one probe, and from 1 to {MAX_TREES - 1} trees."
        )
    build_forest = partial(
        PrefixForest, trees=trees, recall=target_recall, probes=probes
    )
    return _search_shards(
        vectors, queries, build_forest, count, shard_rows, id_column, vector_column
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 5,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the recall of ``results`` against a brute-force search, or 1 if the queries have no true neighbours."""
    ground_truth = _search_shards(
        vectors, queries, BruteForceIndex, count, SHARD_ROWS, id_column, vector_column
    )
    hits = results.select("query_id", id_column, lit(1.0).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", id_column], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall
