"""Pack tokenized documents into fixed-length training sequences, using online sum-of-squares bin packing.

A level array counts the open sequences at each fill level. Each piece is assigned to the level that minimises the sum
of the squared counts. This keeps a few sequences open at many levels, so most later pieces find an exact fit.

Pieces are hash-partitioned into lanes, which are packed independently. A lane's only state is its level array and
the ids of its open sequences, and its result is deterministic. Packing uses only piece lengths: the tokens are
joined to their placements afterwards, so no task sorts or buffers them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from civicmill.llm.frames import nest_columns, unnest_columns
from civicmill.llm.token_ids import ID_TYPE, token_ids
from civicmill.llm.words import make_struct_array
from civicmill.runtime.scratch import materialize

SEQUENCE_TOKENS = 2048

# Only sequences still open at the end of a lane need padding, so larger lanes waste less.
LANE_PIECES = 50_000

# Long pieces are packed first, leaving short ones to fill the gaps. The sort uses coarse length buckets, since the
# algorithm works best when lengths are mixed.
_LENGTH_CLASSES = 16
_LANE_SHIFT = 32


class LevelArray:
    """Sum-of-squares bin packer that tracks one lane's open sequences by fill level."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        # Change in the sum of squares when a sequence is removed from, or added to, each level. Empty and full
        # sequences aren't counted, and removing from a level with no sequences has infinite cost.
        self._leaving = np.full(capacity + 1, np.inf)
        self._arriving = np.ones(capacity + 1)
        self._leaving[0] = self._arriving[capacity] = 0
        self._waiting: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _change(self, level: int, delta: int) -> None:
        count = self._counts[level] = self._counts[level] + delta
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._arriving[level] = 1 + 2 * count

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence id and offset. Ties go to the highest fill level."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have from 1 to {self._capacity} tokens, not {length}."
            )
        max_level = self._capacity - length
        level = max_level - int(
            (self._leaving[: max_level + 1] + self._arriving[length:])[::-1].argmin()
        )
        if level:
            sequence_id = self._waiting[level].pop()
            self._change(level, -1)
        else:
            sequence_id, self._opened = self._opened, self._opened + 1
        if level < max_level:
            self._waiting[level + length].append(sequence_id)
            self._change(level + length, 1)
        return sequence_id, level


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only those that exceed ``capacity``.

    Returns one row per piece: the id, ``start`` (its token offset in the document), ``length``, ``doc_tokens``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields just ``end_id``. Rows with null or duplicate
    ids are processed normally.
    """
    end_token = lit(np.array(end_id, ID_TYPE).tobytes())
    ids = concat(
        token_ids(documents.sparkSession, text_column, tokenizer_path), end_token
    )
    tokenized = documents.select(
        col(id_column).alias("id"), explode(array(ids)).alias("ids")
    )
    with_token_count = tokenized.withColumn(
        "doc_tokens", (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    )
    pieces = transform(
        sequence(lit(0), col("doc_tokens") - 1, lit(capacity)),
        lambda start: struct(
            start.alias("start"),
            least(col("doc_tokens") - start, lit(capacity)).alias("length"),
            substring(
                "ids",
                (start * ID_TYPE.itemsize + 1).cast("int"),
                capacity * ID_TYPE.itemsize,
            ).alias("ids"),
        ),
    )
    exploded = with_token_count.select("id", "doc_tokens", inline(pieces))
    return exploded.select(
        col("id").alias(id_column), "start", "length", "doc_tokens", "ids"
    )


def _lane_placement_column(capacity: int) -> Column:
    """Return a column of each piece's lane-local ``sequence`` and ``offset``. Expects one sorted lane per partition."""

    def place_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = LevelArray(capacity)
        for lengths in batches:
            sequence_ids, offsets = np.array(
                [packer.place(length) for length in lengths.to_pylist()]
            ).T.copy()
            yield make_struct_array(sequence=sequence_ids, offset=offsets)

    # Placement depends on all earlier pieces. Marking it nondeterministic stops Spark dropping the sort or moving a filter.
    return arrow_udf(place_pieces, "sequence long, offset long").asNondeterministic()(
        "length"
    )


def _compute_placements(
    pieces: DataFrame, capacity: int, lane_pieces: int
) -> DataFrame:
    """Return each piece's ``sequence_id`` and ``offset``. ``piece`` breaks sort ties, so retries are deterministic."""
    num_lanes = max(1, -(-pieces.count() // lane_pieces))
    with_lane = pieces.withColumn("lane", pmod("arrival", num_lanes).cast("int"))
    length_bucket = floor(col("length") * _LENGTH_CLASSES / capacity)
    ordered = with_lane.repartitionById(num_lanes, "lane").sortWithinPartitions(
        length_bucket.desc(), "arrival", "piece"
    )
    sequence_id = shiftleft(col("lane").cast("long"), _LANE_SHIFT) + col(
        "place.sequence"
    )
    with_placement = ordered.withColumn("place", _lane_placement_column(capacity))
    return with_placement.select(
        "piece", sequence_id.alias("sequence_id"), "place.offset"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, lane_pieces: int = LANE_PIECES
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Pieces are contiguous from offset 0.

    ``length`` must be at most ``capacity``. A hash of a piece's values determines its lane and order, which shuffles
    the corpus independently of partitioning. Sequence ids are unique but not consecutive. Pieces with a null or zero
    length are dropped. Duplicate rows are each packed. An empty input gives an empty result.
    """
    hashable_columns = (
        col("row")[name]
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    non_empty = nest_columns(pieces, length=col("length")).filter("length > 0")
    with_keys = non_empty.withColumns(
        {"arrival": xxhash64(*hashable_columns), "piece": monotonically_increasing_id()}
    )
    materialized_pieces = materialize(with_keys)
    placements = _compute_placements(
        materialized_pieces.drop("row"), capacity, lane_pieces
    )
    return unnest_columns(
        materialized_pieces.join(placements.hint("shuffle_hash"), "piece"),
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate packed pieces into padded training sequences, one row per ``sequence_id``.

    ``ids`` holds ``capacity`` little-endian uint32 values: ``n_tokens`` tokens followed by padding.
    ``boundaries`` lists the start offset of each piece, for attention masks and position resets.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    concatenated = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    padded = rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
    )
