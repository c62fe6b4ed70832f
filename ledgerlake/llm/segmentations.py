"""Marginalize over all subword segmentations of words under a vocabulary (Kudo, ACL 2018)."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerlake.llm.batches import (
    as_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_list_indices,
)

# Longer words are split into parts so that products of probabilities do not underflow.
PART_BYTES = 32


class Arcs(NamedTuple):
    """Lattice arcs, each a piece linking a word's state to a later one. At most one per word."""

    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray


class Vocabulary:
    """A trie of subword pieces. Every single byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        )
        transitions, terminal_nodes = {}, []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a file with one Base64-encoded piece and its rank per line."""
        return cls(
            [base64.b64decode(piece) for piece in Path(path).read_bytes().split()[::2]]
        )

    def __len__(self) -> int:
        return len(self.pieces)

    def arcs(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Arcs]:
        """Yield arcs for all occurrences of pieces in the words, by ascending start position.

        Word ``w`` has the states ``offsets[w] + w`` to ``offsets[w + 1] + w``.
        """
        lengths = np.diff(offsets)
        for start in range(lengths.max(initial=0)):
            words = np.flatnonzero(lengths > start)
            nodes = np.int64(0)
            end = start
            while len(words):
                nodes = (
                    self._steps.get_indexer(nodes * 256 + data[offsets[words] + end])
                    + 1
                )
                end += 1
                pieces = self._piece_at[nodes]
                matched_words = words[pieces >= 0]
                initial_states = offsets[matched_words] + matched_words
                yield Arcs(
                    matched_words,
                    initial_states + start,
                    initial_states + end,
                    pieces[pieces >= 0],
                )
                can_extend = (nodes > 0) & (lengths[words] > end)
                words = words[can_extend]
                nodes = nodes[can_extend]


class Lattice:
    """Segmentation lattice for a batch of words of at most ``PART_BYTES`` bytes each."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(words)
        self._arcs = list(vocabulary.arcs(data, offsets))
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = offsets[1:] + np.arange(len(words))
        self._n_states = len(data) + len(words)

    def likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's likelihood under each column of piece probabilities."""
        return self._forward(probabilities)[self._lasts]

    def expected_counts(
        self, probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, given word frequencies ``weights``."""
        forward = self._forward(probabilities)
        counts = np.zeros(len(probabilities))
        backward = np.zeros(self._n_states)
        backward[self._lasts] = weights / forward[self._lasts]
        for _, sources, targets, pieces in reversed(self._arcs):
            arc_backward = probabilities[pieces] * backward[targets]
            backward[sources] += arc_backward
            np.add.at(counts, pieces, forward[sources] * arc_backward)
        return counts

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._n_states, *probabilities.shape[1:]))
        forward[self._firsts] = 1
        for _, sources, targets, pieces in self._arcs:
            arc_forward = forward.take(sources, axis=0) * probabilities.take(
                pieces, axis=0
            )
            forward[targets] = forward.take(targets, axis=0) + arc_forward
        return forward


def split_word_parts(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split words every ``PART_BYTES`` bytes; return the parts and each word's offset into them."""
    data, offsets = get_bytes_and_offsets(words)
    n_parts = -(-np.diff(offsets) // PART_BYTES)
    word_indices, part_indices = get_list_indices(n_parts)
    part_offsets = np.append(
        offsets[word_indices] + part_indices * PART_BYTES, len(data)
    )
    return as_binary_array(data, part_offsets), lengths_to_offsets(n_parts)
