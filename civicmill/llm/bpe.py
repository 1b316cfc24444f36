"""Byte-level BPE encoding and decoding, implemented as tree reductions.

Encodings form a monoid: the encoding of two concatenated byte strings can be derived from the encoding of each. A
string is therefore encoded by encoding its halves and joining them, and recurring halves are cached per task.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every adjacent pair is
the encoding of its own bytes, because the first merge across any boundary would also occur in that pair alone. Both
halves already satisfy this, so only a window around their boundary is re-encoded. The window doubles until it forms
valid pairs with the adjacent tokens, which guarantees that all remaining tokens are unchanged. Merges never cross
matches of the split pattern, so their encodings are simply concatenated.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from civicmill.llm.frames import expand_struct
from civicmill.llm.vocabularies import read_ranks
from civicmill.llm.words import (
    Kernel,
    chunked_udf,
    compute_offsets,
    sanitize_utf8,
    make_struct_array,
)

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits on the entry count and key length of each per-task cache.
MAX_CACHE_ENTRIES = 250_000
_MAX_CACHE_KEY_LENGTH = 64

_LEAF_TOKENS = 512

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Memoization cache that stops adding entries once full. Frequent keys appear early, so nothing is evicted."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: str | bytes | Tokens) -> object:
        result = self._compute(key)
        if len(self) < MAX_CACHE_ENTRIES and len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = result
        return result


class TreeEncoder:
    """BPE encoder that merges the adjacent pair with the lowest rank in ``ranks`` first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        self._windows, self._halves, self._matches = (
            _BoundedCache(self._merge),
            _BoundedCache(self.reduce),
            _BoundedCache(self._encode_match),
        )

    def _merge(self, window: Tokens) -> Tokens:
        """Re-encode the bytes of the tokens in ``window`` from scratch."""
        data = b"".join(map(self._spelling.__getitem__, window))
        get_rank = self._ranks.get
        size = len(data)
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 1, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if token_ends[start] != boundary or token_ends[boundary] != end:
                continue
            token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_ends[end]))
        return tuple(
            get_rank(data[start:end])
            for start, end in enumerate(token_ends[:size])
            if end
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        cache = self._windows
        boundary_pair = left[-1:] + right[:1]
        radius = 1
        if len(boundary_pair) < 2 or cache[boundary_pair] == boundary_pair:
            return left + right
        while True:
            prefix = left[:-radius]
            window = cache[left[-radius:] + right[:radius]]
            suffix = right[radius:]
            left_pair = prefix[-1:] + window[:1]
            right_pair = window[-1:] + suffix[:1]
            if (not prefix or cache[left_pair] == left_pair) and (
                not suffix or cache[right_pair] == right_pair
            ):
                return prefix + window + suffix
            radius *= 2

    def reduce(self, data: bytes) -> Tokens:
        """Encode bytes by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        # Long runs of one character merge from the left in powers of two, so split at a power of two to stay aligned.
        mid = (
            len(data) // 2
            if len(data) <= _MAX_CACHE_KEY_LENGTH
            else 1 << (len(data) - 1).bit_length() - 1
        )
        return self.join(self._halves[data[:mid]], self._halves[data[mid:]])

    def _encode_match(self, match: str) -> bytes:
        data = match.encode()
        return array(
            "i", (self._ranks[data],) if data in self._ranks else self.reduce(data)
        ).tobytes()

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._matches.__getitem__, self._split(text))), np.int32
        )


def _concat_token_bytes(token_bytes: np.ndarray) -> bytes:
    """Concatenate token bytes recursively. Unlike encoding, decoding needs no boundary handling."""
    if len(token_bytes) <= _LEAF_TOKENS:
        return b"".join(token_bytes.tolist())
    mid = len(token_bytes) // 2
    return _concat_token_bytes(token_bytes[:mid]) + _concat_token_bytes(
        token_bytes[mid:]
    )


def _make_encode_kernel(ranks: Broadcast, pattern: str) -> Kernel:
    encoder = TreeEncoder(ranks.value, pattern)

    def encode(texts: pa.Array) -> pa.Array:
        encoded = [encoder.encode(text) for text in texts.to_pylist()]
        offsets = compute_offsets(np.array(list(map(len, encoded)))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(encoded))

    return encode


def _make_decode_kernel(ranks: Broadcast) -> Kernel:
    unknown_id = max(ranks.value.values()) + 1
    id_to_bytes = np.full(unknown_id + 1, "\N{REPLACEMENT CHARACTER}".encode(), object)
    for token, rank in ranks.value.items():
        id_to_bytes[rank] = token

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = id_to_bytes[
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        ]
        offsets = compute_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                _concat_token_bytes(token_bytes[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )

    return decode


def _make_round_trip_kernel(ranks: Broadcast, pattern: str) -> Kernel:
    encode = _make_encode_kernel(ranks, pattern)
    decode = _make_decode_kernel(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return make_struct_array(token_ids=ids, decoded=decode(ids))

    return encode_and_decode


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each full text, encoding each match of ``pattern`` independently. Requires no shuffle.

    There are no special tokens. Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. Matches may
    be of any length. Each input row produces one output row.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    encode_udf = chunked_udf(partial(_make_encode_kernel, ranks, pattern), "array<int>")
    return documents.withColumn(
        "token_ids", explode(F.array(encode_udf(sanitize_utf8(text_column))))
    )


def decode_tokens(
    encoded_df: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column. It is binary because a sequence may end mid-character.

    A null or empty list yields empty bytes. A null or out-of-vocabulary id decodes to the bytes of U+FFFD.
    """
    ranks = encoded_df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return encoded_df.withColumn(
        "decoded",
        chunked_udf(partial(_make_decode_kernel, ranks), "binary")(col(ids_column)),
    )


def round_trip(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one Python worker per task, to verify a vocabulary is lossless."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    round_trip_udf = chunked_udf(
        partial(_make_round_trip_kernel, ranks, pattern),
        "token_ids array<int>, decoded binary",
    )
    return expand_struct(documents, round_trip_udf(sanitize_utf8(text_column)))
