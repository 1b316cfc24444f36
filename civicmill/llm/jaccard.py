"""Exact near-duplicate grouping, using a Jaccard similarity join on parity sketches of word shingles.

1. Documents with identical shingle sets are deduplicated into one node, so exact copies add no further work.
2. Nodes are matched on sketch signatures within each size band. Each node drops its most frequent signatures, which
   separates documents that share only boilerplate and, by the bounds in `parity`, causes no false negatives.
3. Signature buckets with the same minimum node id merge into a candidate group. Every similar pair shares a group.
4. Tasks search bounded tiles of the candidate groups, prefilter by Hamming distance and verify on the full sets.
   They emit only edges that merge components, so no step materializes all pairs of a group.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from civicmill.llm.frames import (
    broadcast_if_small,
    nest_columns,
    join_null_safe,
    stored_steps,
    unnest_columns,
)
from civicmill.llm.parity import (
    BAND_BITS,
    Bands,
    build_shingle_sets,
    find_spanning_edges,
)
from civicmill.llm.words import chunked_udf, compute_offsets, make_struct_array
from civicmill.operators.components import connected_components
from civicmill.operators.joins import join_skewed, with_group_totals
from civicmill.runtime.scratch import Materializer, materialize, materialized

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# A task holds two blocks at a time. A node's weight is its shingle count plus a constant, which also caps row count.
BLOCK_WEIGHT = 1_000_000
_NODE_WEIGHT = 1_000

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEY = ["doc_id", "variant"]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    offsets = compute_offsets(np.array(list(map(len, arrays)))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64))


def _sketch_texts(width: int, bands: Bands, texts: pa.Array) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, width)
    return make_struct_array(
        n_shingles=np.array(list(map(len, shingle_sets))),
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        ),
        signatures=_to_list_array(list(map(bands.signatures, shingle_sets))),
    )


def _build_candidate_groups(
    nodes: DataFrame, bands: Bands, store: Materializer
) -> DataFrame:
    """Return (``leader``, ``node``) rows such that any two similar nodes share a leader."""
    signatures = nodes.select("node", explode("signatures").alias("signature"))
    node_count = count("*").alias("holders")
    shared = with_group_totals(
        signatures, ["signature"], ["node"], [node_count], "holders > 1", store
    )
    with_band = shared.withColumn("band", pmod("signature", 2**BAND_BITS).cast("int"))
    frequency_window = Window.partitionBy("node", "band").orderBy(
        desc("holders"), "signature"
    )
    num_to_drop = lit([bands.spare(band) for band in range(2**BAND_BITS)])[col("band")]
    ranked = with_band.withColumn("place", row_number().over(frequency_window))
    pruned = store(
        ranked.filter(col("place") > num_to_drop).select("signature", "node")
    )
    with_leader = with_group_totals(
        pruned,
        ["signature"],
        ["node"],
        [node_count, F.min("node").alias("leader")],
        "holders > 1",
    )
    return store(with_leader.select("leader", "node").distinct())


def _search_tile(bands: Bands, tile: pa.Table) -> pa.Table:
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.values.to_numpy().view(np.uint64)
    shingle_sets = [
        shingles[start:end] for start, end in pairwise(shingle_lists.offsets.to_numpy())
    ]
    edges = np.array(
        find_spanning_edges(shingle_sets, tile["component"].to_numpy(), bands), np.int64
    ).reshape(-1, 2)
    return pa.table(list(tile["node"].to_numpy()[edges.T]), names=["one", "other"])


def _search_tiles(tiles: DataFrame, shingle_sets: DataFrame, bands: Bands) -> DataFrame:
    with_shingles = tiles.select("leader", "tile", "node", "component").join(
        shingle_sets.select("node", "shingles"), "node"
    )
    return with_shingles.groupBy("leader", "tile").applyInArrow(
        lambda tile: _search_tile(bands, tile), "one long, other long"
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return pmod(xxhash64("leader", "node"), num_blocks)


def _build_ring_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the next. This connects dense groups and is exhaustive for up to three blocks."""
    block = _assign_block("blocks")
    tiles = when(
        col("blocks") > 2, array(block, (block + 1) % col("blocks"))
    ).otherwise(array(lit(0)))
    return members.withColumn("tile", explode(tiles)).withColumn(
        "component", col("node")
    )


def _build_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair all blocks of each candidate group, skipping pairs that lie entirely within its largest ``component``."""
    weights = members.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / block_weight).alias("settled_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("open_blocks"),
    )
    with_layout = join_skewed(
        members, layouts.filter("open_blocks > 0"), "leader", ["node"], "inner"
    )
    in_largest = col("component") == col("largest")
    open_blocks = col("open_blocks")
    block = when(in_largest, open_blocks + _assign_block("settled_blocks")).otherwise(
        _assign_block(open_blocks)
    )
    partner_blocks = sequence(
        lit(0), open_blocks + when(in_largest, 0).otherwise(col("settled_blocks")) - 1
    )
    paired = with_layout.withColumn(
        "partner", explode(array_remove(partner_blocks, block))
    )
    return paired.withColumn(
        "tile", shiftleft(least(block, "partner"), 32) + greatest(block, "partner")
    )


def _find_components(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    bands: Bands,
    block_weight: int,
    store: Materializer,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` with at least one edge."""
    with_weight = candidates.join(shingle_sets.select("node", "weight"), "node")
    num_blocks = ceil(F.sum("weight") / block_weight).alias("blocks")
    members = store(with_group_totals(with_weight, ["leader"], ["node"], [num_blocks]))
    components = connected_components(
        _search_tiles(_build_ring_tiles(members), shingle_sets, bands)
    )
    large_groups = members.filter("blocks > 3")
    if large_groups.isEmpty():
        return components
    labelled = store(
        large_groups.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    return connected_components(
        components.union(
            _search_tiles(
                _build_remaining_tiles(labelled, block_weight), shingle_sets, bands
            )
        )
    )


def _document_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEY)


def _deduplicate_shingle_sets(
    texts: DataFrame, width: int, bands: Bands, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return documents with their set's ``digest``, and one ``node`` per non-empty set with its ``first`` document."""
    schema = "n_shingles long, digest binary, signatures array<long>"
    sketch_udf = chunked_udf(lambda: partial(_sketch_texts, width, bands), schema)
    with materialized(
        texts.sparkSession,
        texts.select(*_DOCUMENT_KEY, inline(array(sketch_udf("text")))),
    ) as sketches:
        first_doc = F.min(_document_sort_key()).alias("first")
        signatures = first("signatures").alias("signatures")
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc, signatures)
        )
        return store(sketches.drop("signatures")), store(
            nodes.withColumn("node", monotonically_increasing_id())
        )


def _group_documents(
    texts: DataFrame, width: int, bands: Bands, block_weight: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``variant`` and ``n_shingles``, and its group's canonical document, ``first``."""
    if width < 1:
        raise ValueError("A shingle needs at least one word.")
    shingle_udf = chunked_udf(
        lambda: lambda chunk: _to_list_array(build_shingle_sets(chunk, width)),
        "array<long>",
    )

    with stored_steps(texts.sparkSession) as store:
        doc_digests, nodes = _deduplicate_shingle_sets(texts, width, bands, store)
        candidates = _build_candidate_groups(nodes, bands, store)

        # Shingle sets are larger than their texts, so recompute them for the few nodes in a candidate group.
        candidate_keys = store(
            nodes.join(candidates, "node", "semi").select(
                "node", "first.doc_id", "first.variant"
            )
        )
        candidate_texts = join_null_safe(
            texts, broadcast_if_small(candidate_keys), _DOCUMENT_KEY
        ).dropDuplicates(["node"])
        shingle_sets = candidate_texts.select(
            "node", shingle_udf("text").alias("shingles")
        )
        shingle_sets = store(
            shingle_sets.withColumn("weight", size("shingles") + _NODE_WEIGHT)
        )

        components = _find_components(
            candidates, shingle_sets, bands, block_weight, store
        )
        matched_nodes = store(nodes.select("node", "first").join(components, "node"))
        with_canonical = with_group_totals(
            matched_nodes, ["component"], ["node"], [F.min("first").alias("earliest")]
        )
        groups = nodes.join(with_canonical.select("node", "earliest"), "node", "left")
        groups = groups.select("digest", coalesce("earliest", "first").alias("first"))
        grouped = join_skewed(doc_digests, groups, "digest", _DOCUMENT_KEY)
        return materialize(
            grouped.select(
                *_DOCUMENT_KEY,
                "n_shingles",
                coalesce("first", _document_sort_key()).alias("first"),
            )
        )


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return documents.select(id_column, xxhash64(text_column), text_column).toDF(
        *_DOCUMENT_KEY, "text"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each input row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``percent``; see
    `build_shingle_sets`. The result is exact, barring 64-bit fingerprint collisions. Work is quadratic only when many
    documents fall just below the threshold and stay unconnected, and is then distributed over tiles.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id are separate
    documents. Rows with a null id match normally, but ``component_id`` is null only if every id in the group is null.
    """
    grouped = _group_documents(
        _select_texts(documents, id_column, text_column),
        shingle_words,
        Bands(percent),
        block_weight,
    )
    return grouped.select(
        col("doc_id").alias(id_column),
        "n_shingles",
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group: one with the minimum id, nulls last."""
    grouped = _group_documents(
        _select_texts(documents, id_column, text_column),
        shingle_words,
        Bands(percent),
        BLOCK_WEIGHT,
    )
    canonical_keys = grouped.select(
        struct("first.doc_id", "first.variant").alias("document")
    ).distinct()
    join_key = struct(
        col(id_column).alias("doc_id"), xxhash64(text_column).alias("variant")
    )
    return unnest_columns(
        nest_columns(documents, document=join_key)
        .join(canonical_keys, "document", "semi")
        .dropDuplicates(["document"])
    )
