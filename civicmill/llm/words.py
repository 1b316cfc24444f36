"""Array helpers for text-processing tasks: chunking, word tokenization and rolling hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Intermediate arrays are several times the size of the input text, and are fastest when they fit in the CPU cache.
CHUNK_SIZE = 2 * 1024**2

Kernel = Callable[[pa.Array], pa.Array]


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_size`` text bytes or list elements, without splitting rows."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    chunk_starts = np.flatnonzero(
        np.diff(compute_offsets(sizes)[:-1] // chunk_size, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(values)])
    )


def chunked_udf(
    kernel_factory: Callable[[], Kernel], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that calls ``kernel_factory`` once per task and applies the kernel to each chunk."""

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for values in batches:
            kernel = kernel or kernel_factory()
            for chunk_slice in iter_chunk_slices(values):
                yield kernel(values[chunk_slice])
        # Workers are reused across tasks, so the pool would otherwise hold on to freed memory during later stages.
        pa.default_memory_pool().release_unused()

    return arrow_udf(run_kernel, return_type)


def sanitize_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 with U+FFFD and null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def compute_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within its segment, given consecutive segment sizes."""
    segment_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - compute_offsets(sizes)[segment_indices],
    )


def build_range_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair. ``left`` must already contain hashes."""
    return splitmix64_finalize(left * np.uint64(0x9E3779B97F4A7C15) + right)


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


class TokenizedTexts:
    """The words of a batch of texts, flattened and dictionary-encoded as ``ids`` into a per-batch ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.ids: np.ndarray = encoded.indices.to_numpy()
        self.offsets = compute_offsets(is_word)[token_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        sums = np.zeros(len(self.counts), np.result_type(word_values, np.int64))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            word_values, self.offsets[:-1][has_words], dtype=sums.dtype
        )
        return sums

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``width`` words within a text."""
        text_indices, positions = get_segment_indices(
            np.maximum(self.counts - width + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions


def has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)
