"""Vectorized all-pairs set comparison within one tile, without building a list of pairs."""

import numpy as np
import pyarrow as pa

from ledgerlake.llm.batches import get_bytes_and_offsets, run_start_mask

_MATRIX_CELLS = 4_000_000


class Tile:
    """A batch of rows with a ``side`` and ``earlier`` buckets. Matrices are ``left`` by ``right``."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._rows = rows
        sides = rows["side"].to_numpy()
        self.left = np.flatnonzero(sides <= 0)
        self.right = np.flatnonzero(sides >= 0)
        self._has_one_block = not sides.any()

    def first_meetings(self, pair_mask: np.ndarray) -> np.ndarray:
        """Filter ``pair_mask`` to unique pairs that do not share an earlier bucket."""
        if self._has_one_block:
            pair_mask = pair_mask & (self.left[:, None] < self.right)
        if not pair_mask.any():
            return pair_mask
        earlier_buckets = self._rows["earlier"]
        lengths = earlier_buckets.value_lengths().to_numpy()
        return pair_mask & (
            self.overlaps(earlier_buckets.flatten().to_numpy(), lengths)[0] == 0
        )

    def agreements(self) -> np.ndarray:
        """Count the matching sketch bytes for each pair."""
        sketches = get_bytes_and_offsets(self._rows["sketch"])[0].reshape(
            self._rows.num_rows, -1
        )
        right_sketches = sketches[self.right]
        counts = np.zeros((len(self.left), len(self.right)), np.uint8)
        chunk_size = max(1, _MATRIX_CELLS // max(1, right_sketches.size))
        for start in range(0, len(counts), chunk_size):
            is_equal = (
                sketches[self.left[start : start + chunk_size], None] == right_sketches
            )
            counts[start : start + chunk_size] = is_equal.view(np.uint8).sum(
                axis=2, dtype=np.uint8
            )
        return counts

    def overlaps(
        self, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token set intersection sizes for pairs of different rows, and per-row set sizes."""
        order = np.argsort(tokens, kind="stable")
        rows = np.repeat(np.arange(len(lengths)), lengths)[order]
        is_new_token = run_start_mask(tokens[order])
        is_distinct = is_new_token | run_start_mask(rows)
        rows = rows[is_distinct]
        is_new_token = is_new_token[is_distinct]
        set_sizes = np.bincount(rows, minlength=len(lengths))

        is_shared = ~(is_new_token & np.append(is_new_token, True)[1:])
        rows = rows[is_shared]
        columns = np.cumsum(is_new_token[is_shared]) - 1
        n_columns = columns[-1] + 1 if len(columns) else 0
        intersection_sizes = np.zeros((len(self.left), len(self.right)))
        chunk_size = max(1, min(n_columns, _MATRIX_CELLS // len(lengths)))
        for start in range(0, n_columns, chunk_size):
            entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
            incidence = np.zeros((len(lengths), chunk_size), np.float32)
            incidence[rows[entries], columns[entries] - start] = 1
            intersection_sizes += incidence[self.left] @ incidence[self.right].T
        return intersection_sizes, set_sizes

    def partner_weights(self, pair_mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each row's neighbours in ``pair_mask``."""
        sums = np.zeros(len(weights), np.int64)
        sums[self.left] += pair_mask @ weights[self.right]
        sums[self.right] += weights[self.left] @ pair_mask
        return sums

    def hubs(self, pair_mask: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Label each row with the minimum id in its connected component, using pairs as edges."""
        left_indices, right_indices = np.nonzero(pair_mask)
        endpoints = (self.left[left_indices], self.right[right_indices])
        labels = ids.copy()
        while (labels[endpoints[0]] != labels[endpoints[1]]).any():
            np.minimum.at(labels, endpoints[0], labels[endpoints[1]])
            np.minimum.at(labels, endpoints[1], labels[endpoints[0]])
        return labels
