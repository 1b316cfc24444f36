"""A hash-prefix forest (LSH Forest) index over the vectors of one shard.

Each tree hashes a vector to a long signature of random-hyperplane bits and is stored as a sorted array of those
hashes, so a subtree is a contiguous range. A query descends to its longest matching prefix in each tree, then all
trees ascend synchronously, deepest first, until enough candidates are collected. Prefixes are therefore long in dense
regions and short in sparse ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HASH_BITS = 48
MAX_TREES = 2 ** (62 - HASH_BITS)

_HASH_BATCH_SIZE = 512


def nearest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the top ``count`` scores, keeping the best score per id. Ties go to the smaller id."""
    for top_k in (count, len(scores)):
        cutoff = (
            np.partition(scores, -top_k)[-top_k] if 0 < top_k < len(scores) else -np.inf
        )
        indices = np.flatnonzero(scores >= cutoff)
        indices = indices[np.lexsort((ids[indices], -scores[indices]))]
        indices = indices[np.sort(np.unique(ids[indices], return_index=True)[1])]
        if len(indices) >= count:
            break
    return indices[:count]


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


class BruteForceIndex:
    """Exact index over one shard that treats every row as a candidate for every query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids = ids
        self.vectors = vectors
        self.count = count
        self._norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        return (np.arange(len(self.ids)) for _ in queries)

    def best_of(
        self, rows: np.ndarray, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest neighbours among ``rows`` and their cosine similarities, excluding ``query_id``."""
        rows = rows[self.ids[rows] != query_id]
        scores = np.einsum("ij,j->i", self.vectors[rows], query) / (
            self._norms[rows] * np.sqrt(query @ query)
        )
        top_indices = nearest(scores, self.ids[rows], self.count)
        return rows[top_indices], scores[top_indices]


class PrefixForest(BruteForceIndex):
    """Approximate index over one shard whose candidates share the longest hash prefixes with the query.

    The candidate budget is calibrated by running brute-force search for up to ``probes`` of the shard's own rows
    and choosing the smallest budget that reaches the target ``recall`` on them.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        count: int,
        trees: int,
        recall: float,
        probes: int,
    ):
        super().__init__(ids, vectors, count)
        self._planes = np.random.default_rng(0).standard_normal(
            (vectors.shape[1], trees * HASH_BITS), np.float32
        )
        # Prefix each hash with its tree index so all trees share one array and can be searched in one call.
        self._tree_marks = np.arange(trees) << HASH_BITS
        hashes = np.concatenate(list(self._hash_strings(vectors))).T.ravel()
        order = np.argsort(hashes)
        self._strings = np.concatenate(
            [[-1 << HASH_BITS], hashes[order], [trees << HASH_BITS]]
        )
        self._rows = np.concatenate([[0], order % len(ids), [0]]).astype(np.int32)
        self.budget = self._measured_budget(recall, probes)

    def _hash_strings(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of hashes, with one hash per vector per tree."""
        for start in range(0, len(vectors), _HASH_BATCH_SIZE):
            sign_bits = (
                vectors[start : start + _HASH_BATCH_SIZE].astype(np.float32)
                @ self._planes
                > 0
            )
            packed = np.zeros((len(sign_bits), len(self._tree_marks), 8), np.uint8)
            packed[:, :, : HASH_BITS // 8] = np.packbits(sign_bits).reshape(
                len(sign_bits), -1, HASH_BITS // 8
            )
            yield packed.view("<i8")[:, :, 0] | self._tree_marks

    def _ascend(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the mask of visited rows after each step up the trees, until all rows are visited."""
        visited = np.zeros(len(self.ids), bool)
        low = high = np.searchsorted(self._strings, hashes)
        while not visited.all():
            adjacent_hashes = self._strings[np.stack([low - 1, high])]
            dropped_bits = int(
                (adjacent_hashes ^ hashes).view(np.uint64).min()
            ).bit_length()
            prefixes = hashes >> dropped_bits << dropped_bits
            next_low, next_high = np.searchsorted(
                self._strings, [prefixes, prefixes + (1 << dropped_bits)]
            )
            ends = np.concatenate([low, next_high])
            sizes = np.concatenate([low - next_low, next_high - high])
            visited[
                self._rows[
                    np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
                ]
            ] = True
            low, high = next_low, next_high
            yield visited

    def _measured_budget(self, recall: float, probes: int) -> int:
        all_rows = np.arange(len(self.ids))
        sample = np.random.default_rng(0).permutation(all_rows)[:probes]
        required_budgets = []
        for row, hashes in zip(
            sample,
            np.concatenate(list(self._hash_strings(self.vectors[sample]))),
            strict=True,
        ):
            missing, _ = self.best_of(all_rows, self.ids[row], self.vectors[row])
            num_visited = 0
            for visited in self._ascend(hashes):
                required_budgets += [num_visited + 1] * np.count_nonzero(
                    visited[missing]
                )
                missing = missing[~visited[missing]]
                num_visited = np.count_nonzero(visited)
                if not len(missing):
                    break
        # Even with duplicate ids, this many rows contain enough distinct ids besides the query's own.
        min_rows = (
            np.sort(np.unique(self.ids, return_counts=True)[1])[-self.count :].sum() + 1
        )
        return int(
            max(
                np.quantile(required_budgets or [0], recall, method="higher"),
                min_rows,
                len(self._tree_marks),
            )
        )

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for hashes in (
            hashes for batch in self._hash_strings(queries) for hashes in batch
        ):
            for visited in self._ascend(hashes):
                if np.count_nonzero(visited) >= self.budget:
                    break
            yield np.flatnonzero(visited)
