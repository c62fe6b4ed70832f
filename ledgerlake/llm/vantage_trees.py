"""Maximum inner product search over one shard using vantage-point trees (Yianilos, SODA 1993).

The inner product is not a metric, so vectors are scaled into the unit ball and mapped onto the
sphere with an extra coordinate. A unit query's nearest neighbour there has the largest inner
product (Bachrach et al., RecSys 2014). Low-norm vectors would cluster at the pole, so each norm
band gets its own tree. Queries traverse a tree as a batch, making each leaf one matrix product.
"""

from typing import NamedTuple

import numpy as np

from ledgerlake.llm.batches import as_row_keys, get_list_indices

_BAND_RATIO = 1.25
_N_PROBES = 128
# Floating-point tolerances: absolute for distances on the sphere, relative for inner products.
_DISTANCE_SLACK = 1e-6
_PRODUCT_SLACK = 1e-12


class Vectors(NamedTuple):
    """Ids and their finite, non-zero vectors, stored as the rows of a float64 matrix."""

    ids: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Select rows by index or boolean mask."""
        return Vectors(self.ids[rows], self.values[rows])


class _BoundedSubtree(NamedTuple):
    """A subtree with the minimum and maximum distance of its points from the vantage point."""

    nearest: float
    farthest: float
    tree: "_Split | Vectors"


class _Split(NamedTuple):
    vantage: np.ndarray
    inner: _BoundedSubtree
    outer: _BoundedSubtree


class TopKCandidates:
    """Tracks the top ``k`` candidates for each query, breaking ties by ascending id."""

    def __init__(self, queries: Vectors, k: int) -> None:
        self.queries = queries
        self.lengths = np.linalg.norm(queries.values, axis=1)
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.n_compared = 0

    def offer(self, query_indices: np.ndarray, leaf: Vectors, max_norm: float) -> None:
        """Update the given queries' top k from a leaf whose norms are at most ``max_norm``."""
        k = self.scores.shape[1]
        products = self.queries.values[query_indices] @ leaf.values.T
        products[self.queries.ids[query_indices, None] == leaf.ids] = -np.inf
        self.n_compared += products.size
        thresholds = self.scores[query_indices, -1]
        if len(leaf.ids) > k and (unfilled := np.isinf(thresholds)).any():
            thresholds[unfilled] = np.partition(products[unfilled], -k, axis=1)[:, -k]
        thresholds -= _PRODUCT_SLACK * max_norm * self.lengths[query_indices]
        rows, columns = np.nonzero(products > thresholds[:, None])
        # Recompute sums left to right so identical vectors score the same regardless of position.
        terms = self.queries.values[query_indices[rows]] * leaf.values[columns]
        self._merge(
            query_indices[rows],
            leaf.ids[columns],
            np.cumsum(terms, axis=1, out=terms)[:, -1],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of all results."""
        rows, ranks = np.nonzero(self.scores > -np.inf)
        return self.queries.ids[rows], self.ids[rows, ranks], self.scores[rows, ranks]

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        updated_rows = np.unique(rows)
        rows = np.concatenate([np.repeat(updated_rows, k), rows])
        ids = np.concatenate([self.ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self.scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.scores[updated_rows] = (
            ids[top_indices],
            scores[top_indices],
        )


def search_shard(
    shard: Vectors, queries: Vectors, k: int, relaxation: float, leaf_size: int
) -> TopKCandidates:
    """Return each query's top ``k`` vectors in the shard, excluding those with its own id.

    A subtree is pruned if the triangle inequality shows that none of its points is closer than the
    query's current k-th best distance divided by ``relaxation``. A value of 1 gives exact results.
    """
    top_k = TopKCandidates(queries, k)
    shard = _prune_duplicate_vectors(shard, k)
    norms = np.linalg.norm(shard.values, axis=1)
    bands = np.log(norms.max() / norms) // np.log(_BAND_RATIO)
    for band in np.unique(bands):
        _BandSearch(shard.take(bands == band), top_k, relaxation, leaf_size).run()
    return top_k


def calibrate_relaxation(
    shard: Vectors,
    queries: Vectors,
    k: int,
    relaxation: float,
    leaf_size: int,
    min_recall: float,
) -> float:
    """Return ``relaxation``, reduced toward 1 if needed to reach ``min_recall``.

    Recall is measured against brute force on a sample of queries. Relaxation hurts recall most
    when a query's neighbours are far from it but close to each other.
    """
    sample_queries = queries.take(
        np.random.default_rng(0).permutation(len(queries.ids))[:_N_PROBES]
    )

    def search_sample(factor: float, max_leaf_size: int) -> set[tuple]:
        return set(
            zip(*search_shard(shard, sample_queries, k, factor, max_leaf_size).found())
        )

    exact = search_sample(1, len(shard.ids))
    for factor in (1 + (relaxation - 1) / 4**step for step in range(3)):
        if factor == 1 or len(
            search_sample(factor, leaf_size) & exact
        ) >= min_recall * len(exact):
            return factor
    return 1


class _BandSearch:
    def __init__(
        self, band: Vectors, top_k: TopKCandidates, relaxation: float, leaf_size: int
    ) -> None:
        self._band, self._ranking = band, top_k
        self._relaxation = relaxation
        self._leaf_size = leaf_size
        norms = np.linalg.norm(band.values, axis=1)
        self._longest = norms.max()
        extra_coords = np.sqrt(1 - (norms / self._longest) ** 2)
        self._points = np.column_stack([band.values / self._longest, extra_coords])
        self._directions = top_k.queries.values / top_k.lengths[:, None]
        self._random = np.random.default_rng(0)

    def run(self) -> None:
        """Search each query's primary leaf first to tighten the radius, then search the rest."""
        tree = self._build(np.arange(len(self._points)))
        query_indices = np.arange(len(self._directions))
        for is_primary_pass in (True, False):
            on_primary_path = np.ones(len(query_indices), bool)
            self._visit(
                tree,
                query_indices,
                np.zeros(len(query_indices)),
                on_primary_path,
                is_primary_pass,
            )

    def _build(self, rows: np.ndarray) -> _Split | Vectors:
        if len(rows) <= self._leaf_size:
            return self._band.take(rows)
        vantage = self._points[self._random.choice(rows)]
        distances = _cosine_to_euclidean(self._points[rows] @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (
            _BoundedSubtree(*distances[half[[0, -1]]], self._build(rows[half]))
            for half in halves
        )
        return _Split(vantage, *children)

    def _visit(
        self,
        tree: _Split | Vectors,
        query_indices: np.ndarray,
        bounds: np.ndarray,
        on_primary_path: np.ndarray,
        is_primary_pass: bool,
    ) -> None:
        """Search ``tree``, pruning by ``bounds``, each query's lower bound on distance to it."""
        top_k = self._ranking
        cosines = top_k.scores[query_indices, -1] / (
            top_k.lengths[query_indices] * self._longest
        )
        active = (bounds - _DISTANCE_SLACK) * self._relaxation <= _cosine_to_euclidean(
            cosines
        )
        active &= cosines <= 1 + _DISTANCE_SLACK
        is_leaf = isinstance(tree, Vectors)
        if is_primary_pass or is_leaf:
            active &= on_primary_path == is_primary_pass
        query_indices = query_indices[active]
        bounds = bounds[active]
        on_primary_path = on_primary_path[active]
        if not len(query_indices):
            return
        if is_leaf:
            top_k.offer(query_indices, tree, self._longest)
            return
        distances = _cosine_to_euclidean(
            self._directions[query_indices] @ tree.vantage[:-1]
        )
        is_inside = distances <= tree.inner.farthest
        for child, is_primary in ((tree.inner, is_inside), (tree.outer, ~is_inside)):
            child_bounds = np.maximum(
                child.nearest - distances, distances - child.farthest
            )
            self._visit(
                child.tree,
                query_indices,
                np.maximum(bounds, child_bounds),
                on_primary_path & is_primary,
                is_primary_pass,
            )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _prune_duplicate_vectors(shard: Vectors, k: int) -> Vectors:
    """Keep the ``k + 1`` smallest ids per distinct vector: the top k plus a possible self-match."""
    _, groups, sizes = np.unique(
        as_row_keys(shard.values), return_inverse=True, return_counts=True
    )
    _, ranks = get_list_indices(sizes)
    return shard.take(np.lexsort((shard.ids, groups))[ranks <= k])
