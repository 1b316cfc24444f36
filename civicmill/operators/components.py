"""Connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, monotonically_increasing_id

from civicmill.operators.joins import join_skewed
from civicmill.runtime.scratch import materialize, materialized

EDGES_PER_CHUNK = 2_000_000


def _iter_chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch_slice in (
        batch[start : start + size]
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        buffer.append(batch_slice)
        row_count += len(batch_slice)
        if row_count >= size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_roots(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges, mapping every node to the smallest node id in its local component."""
    for edges in _iter_chunks(batches, size):
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[parent]})


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, identified by the component's smallest node id.

    ``edges`` has two bigint columns. Each pass contracts the graph within bounded chunks of edges, in
    parallel. A node that appears in several chunks links their roots, and those links form the much
    smaller graph for the next pass. The result is exact for paths of any length. Convergence is fastest
    when adjacent nodes have close ids. Every pass is materialized to the shared scratch directory.
    """
    labels_by_pass = []
    find_roots = partial(_find_local_roots, edges_per_chunk)
    canonical_edges = edges.select(
        least(*edges.columns).alias("low"), greatest(*edges.columns).alias("high")
    )
    with materialized(edges.sparkSession, canonical_edges) as edges:
        while not labels_by_pass or not edges.isEmpty():
            roots = edges.orderBy("low", "high").mapInArrow(
                find_roots, "node long, root long"
            )
            min_root = F.min("root").over(Window.partitionBy("node"))
            roots = materialize(roots.withColumn("component", min_root).distinct())
            labels_by_pass.append(roots.filter("root = component").drop("root"))
            edges = (
                roots.filter("root != component")
                .selectExpr("component AS low", "root AS high")
                .distinct()
            )
    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        merged = join_skewed(
            previous_labels,
            labels.toDF("component", "merged_into"),
            "component",
            ["node"],
        )
        labels = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def assign_node_ids(df: DataFrame, *order_columns: str) -> DataFrame:
    """Add a unique ``node`` id that increases with ``order_columns``. The result is materialized to keep ids stable."""
    return materialize(
        df.orderBy(*order_columns).withColumn("node", monotonically_increasing_id())
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to the output of `assign_node_ids`. Each isolated node is its own component."""
    labeled = nodes.join(connected_components(edges), "node", "left")
    return labeled.withColumn("component", coalesce("component", "node"))
