"""Segmentation lattices over a subword vocabulary, with forward-backward sums over all segmentations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from civicmill.llm.words import compute_offsets, get_segment_indices

# Each pass takes one vectorised step per byte of the longest word, so longer words are scored in chunks of this size.
PART_BYTES = 1024


class PieceTrie:
    """Byte-level trie of vocabulary pieces. Node 0 is the root, and is also returned for a missing transition."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [prefix_to_node[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1)
        self.piece_at[[prefix_to_node[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        return self._edges.get_indexer(nodes << 8 | next_bytes) + 1


class Lattice:
    """Segmentation lattice for a batch of words, vectorised across words at each byte position.

    A state is a (word, byte position) pair. Words are ranked by descending length, so those that reach a given
    position always come first, and their states at that position are contiguous.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        words = words.cast(pa.large_binary())
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset :][
            : len(words) + 1
        ]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        word_index, chunk_index = get_segment_indices(
            -(-np.diff(offsets) // PART_BYTES)
        )
        starts = offsets[word_index] + chunk_index * PART_BYTES
        lengths = np.minimum(offsets[word_index + 1] - starts, PART_BYTES)
        order = np.argsort(-lengths.astype(np.int16), kind="stable")
        starts, lengths = starts[order], lengths[order]

        self._words = len(words)
        self._owner = word_index[order]
        self._reaching = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        self._first_state = compute_offsets(self._reaching)
        self._final_states = self._first_state[lengths] + np.arange(len(lengths))
        self._edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        rank = source = node = np.zeros(0, np.int64)
        for pos, num_active in enumerate(self._reaching[1:]):
            extendable = np.flatnonzero((node > 0) & (rank < num_active))
            rank = np.concatenate([rank[extendable], np.arange(num_active)])
            source = np.concatenate(
                [source[extendable], self._first_state[pos] + np.arange(num_active)]
            )
            node = trie.step(
                np.concatenate([node[extendable], np.zeros(num_active, np.int64)]),
                data[starts[rank] + pos],
            )
            piece = trie.piece_at[node]
            matches = np.flatnonzero(piece >= 0)
            self._edges.append((rank[matches], source[matches], piece[matches]))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each state's forward log-probability, marginalised over all segmentations that reach it."""
        log_alpha = np.zeros(self._first_state[-1])
        for pos, (rank, source, piece) in enumerate(self._edges):
            num_active = self._reaching[pos + 1]
            log_scale = log_alpha[self._first_state[pos] :][:num_active]
            terms = np.exp(
                log_alpha[source] + log_probabilities[piece] - log_scale[rank]
            )
            log_alpha[self._first_state[pos + 1] :][:num_active] = log_scale + np.log(
                np.bincount(rank, terms)
            )
        return log_alpha

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return np.bincount(
            self._owner,
            self._forward(log_probabilities)[self._final_states],
            self._words,
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        log_alpha = self._forward(log_probabilities)
        state_counts = np.zeros(len(log_alpha))
        piece_counts = np.zeros(len(log_probabilities))
        state_counts[self._final_states] = word_counts[self._owner]
        for pos, (rank, source, piece) in reversed(list(enumerate(self._edges))):
            target = self._first_state[pos + 1] + rank
            edge_counts = state_counts[target] * np.exp(
                log_alpha[source] + log_probabilities[piece] - log_alpha[target]
            )
            state_counts[source] += edge_counts
            np.add.at(piece_counts, piece, edge_counts)
        return piece_counts
