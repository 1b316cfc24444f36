"""Recompression of word sequences, which maps identical passages to identical symbols regardless of position.

Each level first replaces every run of a repeated symbol with a new symbol. It then partitions the symbols into a left
and a right class, and replaces every adjacent left-right pair with a new symbol. A symbol's name is a hash of what it
replaces, and its class is one bit of that hash, so all tasks of a job agree on both without sharing a dictionary.

Near the ends of a passage, symbols depend on the surrounding text. Each symbol therefore tracks its context: the range
of words inspected to form it. A symbol whose context lies inside a window appears in every copy of that window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from civicmill.llm.words import combine

LEVELS = 8

# Symbols of this many words rarely recur by chance. Longer ones are no better as anchors, and fit fewer windows.
MIN_ANCHOR_LENGTH = 10
_NAME_BITS = 64 - MIN_ANCHOR_LENGTH.bit_length()


class _Symbols(NamedTuple):
    """A parsed sequence. Symbol ``i`` spans words ``bounds[i]:bounds[i + 1]`` and has context ``low[i]:high[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def having_seen(
        self, depends_on_prev: np.ndarray, depends_on_next: np.ndarray
    ) -> _Symbols:
        """Extend each symbol's context to include the neighbours it depends on. Masks have one entry per boundary."""
        low, high = self.low.copy(), self.high.copy()
        for extended, original, extremum in (
            (low, self.low, np.minimum),
            (high, self.high, np.maximum),
        ):
            extremum(
                extended[1:],
                np.where(depends_on_prev, original[:-1], original[1:]),
                out=extended[1:],
            )
            extremum(
                extended[:-1],
                np.where(depends_on_next, original[1:], original[:-1]),
                out=extended[:-1],
            )
        # Words outside the sequence are unknown, so no window may use the first or last symbol.
        low[0], high[-1] = -1, self.bounds[-1] + 1
        return _Symbols(self.names, self.bounds, low, high)

    def joined(self, merge_mask: np.ndarray) -> tuple[_Symbols, np.ndarray]:
        """Merge symbols across the boundaries in ``merge_mask``. Also return each group's start and the final end."""
        offsets = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        low = self.low[offsets[:-1]]
        high = self.high[offsets[:-1]]
        merged_indices = np.flatnonzero(merge_mask) + 1
        group_indices = merged_indices - np.arange(1, len(merged_indices) + 1)
        np.minimum.at(low, group_indices, self.low[merged_indices])
        np.maximum.at(high, group_indices, self.high[merged_indices])
        return (
            _Symbols(self.names[offsets[:-1]], self.bounds[offsets], low, high),
            offsets,
        )


def _compress_runs(
    symbols: _Symbols, word_hashes: np.ndarray
) -> tuple[_Symbols, np.ndarray]:
    """Replace each run with a single symbol. Return the compressed sequence and the indices of the new symbols."""
    first_words = word_hashes[symbols.bounds[:-1]]
    last_words = word_hashes[symbols.bounds[1:] - 1]
    # A neighbour's nearest word is usually enough to show it differs. Its full context is needed only otherwise.
    extended = symbols.having_seen(
        last_words[1:] == last_words[:-1], first_words[1:] == first_words[:-1]
    )
    np.minimum(extended.low, extended.bounds[:-1] - 1, out=extended.low)
    np.maximum(extended.high, extended.bounds[1:] + 1, out=extended.high)
    compressed, offsets = extended.joined(symbols.names[1:] == symbols.names[:-1])
    run_lengths = np.diff(offsets)
    new_indices = np.flatnonzero(run_lengths > 1)
    compressed.names[new_indices] = combine(
        compressed.names[new_indices], run_lengths[new_indices].astype(np.uint64)
    )
    return compressed, new_indices


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, np.ndarray]:
    """Merge each adjacent left-right pair. Return the compressed sequence and the indices of the new symbols."""
    is_left = symbols.names & np.uint64(1 << level) == 0
    compressed, offsets = symbols.having_seen(~is_left[1:], is_left[:-1]).joined(
        is_left[:-1] & ~is_left[1:]
    )
    new_indices = np.flatnonzero(np.diff(offsets) > 1)
    compressed.names[new_indices] = combine(
        compressed.names[new_indices], symbols.names[offsets[new_indices] + 1]
    )
    return compressed, new_indices


def _max_over_covering_ranges(
    fallback: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each position, return the maximum of its fallback and the values of all inclusive ranges covering it."""
    powers = np.frexp(ends - starts + 1)[1] - 1
    maxima = np.zeros_like(fallback)
    for power in range(powers.max(initial=0), -1, -1):
        # From here on, maxima[i] applies to the 2**power positions starting at i.
        size = 1 << power
        range_indices = np.flatnonzero(powers == power)
        maxima[size:] = np.maximum(maxima[size:], maxima[:-size])
        np.maximum.at(maxima, starts[range_indices], values[range_indices])
        np.maximum.at(maxima, ends[range_indices] - size + 1, values[range_indices])
    return np.maximum(maxima, fallback)


def compute_window_anchors(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an anchor for each sliding window of ``width`` words: the hash of one high-level symbol inside it.

    The anchor is the longest symbol whose context lies within the window, falling back to the first word. It depends
    only on the window's words, so identical windows always share an anchor, and adjacent windows usually do.
    """
    n_windows = len(word_hashes) - width + 1
    if n_windows <= 0:
        return word_hashes[:0]
    bounds = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = _Symbols(word_hashes, bounds, bounds[:-1], bounds[1:])
    candidates = []

    def add_candidates(compressed: _Symbols, indices: np.ndarray) -> _Symbols:
        starts = np.maximum(compressed.high[indices] - width, 0)
        ends = np.minimum(compressed.low[indices], n_windows - 1)
        valid = np.flatnonzero(starts <= ends)
        indices = indices[valid]
        lengths = np.minimum(
            compressed.bounds[indices + 1] - compressed.bounds[indices],
            MIN_ANCHOR_LENGTH,
        ).astype(np.uint64)
        candidates.append(
            (
                starts[valid],
                ends[valid],
                lengths << _NAME_BITS | compressed.names[indices] >> 64 - _NAME_BITS,
            )
        )
        return compressed

    for level in range(LEVELS):
        symbols = add_candidates(*_compress_runs(symbols, word_hashes))
        symbols = add_candidates(*_compress_pairs(symbols, level))
    return _max_over_covering_ranges(
        word_hashes[:n_windows] >> 64 - _NAME_BITS,
        *map(np.concatenate, zip(*candidates, strict=True)),
    )
