"""Parity sketches of shingle sets, and the bounds that make a similarity join on them exact.

Sketches are built by XOR, so shingles common to two sets cancel out. Each position where two sketches differ implies
a shingle in only one set, so their Hamming distance is a lower bound on the size of the symmetric difference. This
holds for both single-bit buckets, which prefilter candidates, and 64-bit buckets, which provide the join keys.

Sets in the same size band use the same number of buckets. If two sets meet the similarity threshold, at most
`Bands.most_differences` buckets differ, so by the pigeonhole principle any larger selection has a matching bucket.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicmill.llm.words import (
    TokenizedTexts,
    combine,
    splitmix64_finalize,
    compute_rolling_hashes,
)

# Number of low-order signature bits that store the band.
BAND_BITS = 5


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, ASCII-lowercased, as sorted 64-bit fingerprints.

    A text with fewer than ``width`` words becomes a single shingle, and a text with no words has none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    word_hashes = words.fingerprints()
    shingles = compute_rolling_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
        else:
            shingle_sets.append(
                combine(
                    compute_rolling_hashes(word_hashes[start:end], end - start),
                    np.uint64(end - start),
                )
            )
    return shingle_sets


@dataclass(frozen=True)
class Bands:
    """Size bands and bounds for a join at a Jaccard threshold of ``percent``. Band ``b`` covers sizes up to ``2**b``."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError(
                f"The similarity must be from 50 to 100 percent, not {self.percent}."
            )

    def most_differences(self, size: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def of(self, size: int) -> range:
        """Return the bands of a set and of its smallest possible match. Two sets join in the smaller one's band."""
        min_match_size = -(-size * self.percent // 100)
        return range((min_match_size - 1).bit_length(), (size - 1).bit_length() + 1)

    def spare(self, band: int) -> int:
        """Return the number of extra signatures a set emits so that its most frequent ones can be dropped later."""
        return 4 + self.most_differences(1 << band) // 4

    def parts(self, band: int) -> int:
        """Return the bucket count: enough for the band's largest set, plus headroom to avoid emitting empty buckets."""
        min_buckets = (
            self.most_differences((100 << band) // self.percent) + 1 + self.spare(band)
        )
        return min_buckets + min_buckets // 7

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return signatures of the set's fullest sketch buckets. Matching sets share more than `spare` in some band.

        Identical buckets hold the same number of shingles, so all sets rank them in the same order, and only
        differing buckets can displace a shared one from the selection.
        """
        band_signatures = [shingles[:0]]
        for band in self.of(len(shingles)) if len(shingles) else ():
            sketch = np.zeros(self.parts(band), np.uint64)
            bucket_ids = ((shingles >> 32) * np.uint64(len(sketch)) >> 32).view(
                np.int64
            )
            np.bitwise_xor.at(sketch, bucket_ids, shingles)
            ranked_buckets = np.argsort(
                -np.bincount(bucket_ids, minlength=len(sketch)), kind="stable"
            )
            selected = ranked_buckets[
                : self.most_differences(len(shingles)) + 1 + self.spare(band)
            ]
            band_signatures.append(
                splitmix64_finalize(sketch[selected] + selected.view(np.uint64))
                << BAND_BITS
                | np.uint64(band)
            )
        return np.concatenate(band_signatures)

    def within_reach(
        self, difference: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets with this symmetric difference and sum of sizes meet the Jaccard threshold."""
        return difference * (100 + self.percent) <= total_size * (100 - self.percent)


def build_bit_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of 64-bit words per set, in which each shingle flips one bit. Sized to keep collisions rare."""
    num_words = max(map(len, shingle_sets)) // 8 + 1
    shingles = np.concatenate(shingle_sets)
    word_indices = np.repeat(
        np.arange(len(shingle_sets)) * num_words, list(map(len, shingle_sets))
    ) + ((shingles >> 6) % num_words).view(np.int64)
    sketches = np.zeros(len(shingle_sets) * num_words, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(shingle_sets), num_words)


def find_spanning_edges(
    shingle_sets: list[np.ndarray], components: np.ndarray, bands: Bands
) -> list[tuple[int, int]]:
    """Return a minimal list of verified edges that connects all matching sets, given their known ``components``.

    Sets that are already connected are never compared, so a group of near-duplicates costs one check per member.
    """
    sketches = build_bit_sketches(shingle_sets)
    sizes = np.array(list(map(len, shingle_sets)))
    components = components.copy()
    edges = []
    for i in range(len(shingle_sets) - 1):
        candidates = i + np.flatnonzero(components[i:] != components[i])
        hamming_distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            bands.within_reach(hamming_distances, sizes[candidates] + sizes[i])
        ].tolist():
            if components[j] == components[i]:
                continue
            difference = len(
                np.setxor1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            if bands.within_reach(difference, sizes[i] + sizes[j]):
                components[components == components[j]] = components[i]
                edges.append((i, j))
    return edges
