"""Tests for vantage-point tree search against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.neighbours import (
    TreeSearchConfig,
    find_nearest_neighbours,
    compute_recall,
)
from ledgerlake.llm.vantage_trees import Vectors, calibrate_relaxation, search_shard
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns
from tests.rows import frame

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k):
    """Return the top-k ``(query_id, rank, vec_id, score)`` rows per query, using indices as IDs."""
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return neighbours


def generate_vectors(kind):
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(3000, 6))
    return {
        "plain": gaussian,
        "lengths of all sizes": gaussian * np.exp(rng.normal(0, 2, (3000, 1))),
        "clusters": rng.normal(size=(30, 6))[rng.integers(30, size=3000)]
        + 0.1 * gaussian,
        "copies and ties": rng.choice([-1.0, 1.0], size=(3000, 4)),
    }[kind]


@pytest.mark.parametrize(
    "kind", ["plain", "lengths of all sizes", "clusters", "copies and ties"]
)
def test_unrelaxed_search_is_exact_and_relaxation_reduces_comparisons(kind):
    shard = Vectors(np.arange(3000), generate_vectors(kind))
    query_vectors = shard.take(np.arange(0, 3000, 30))
    expected = [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_knn(shard.values, query_vectors.ids, 10)
    ]
    factors = 1, calibrate_relaxation(
        shard, query_vectors, 10, 1.5, 16, TreeSearchConfig().min_recall
    )
    exact, relaxed = (
        search_shard(shard, query_vectors, 10, factor, leaf_size=16)
        for factor in factors
    )
    assert list(zip(*exact.found())) == expected
    assert len(set(zip(*relaxed.found())) & set(expected)) >= 0.9 * len(expected)
    assert relaxed.n_compared <= exact.n_compared < 0.5 * 3000 * 100
    assert kind != "plain" or relaxed.n_compared < 0.8 * exact.n_compared


def test_search_across_shards_and_blocks_matches_brute_force(spark):
    embeddings = np.random.default_rng(1).normal(size=(600, 5)).astype(np.float32)
    embeddings[::3] = embeddings[0]
    vectors_df = frame(spark, EMBEDDING_SCHEMA, list(enumerate(embeddings.tolist())))
    config = TreeSearchConfig(relaxation=1, leaf_size=8, shard_rows=150, block_rows=20)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 7, config
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_knn(
        embeddings.astype(float), range(0, 600, 10), 7
    )


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_embeddings, 10),
        (None, [1.0, 1.0]),
        *[(1, [1.0, 0.0])] * 2,
        (2, [-2.0, 1.0]),
        (3, [-2.0, 1.0]),
        (4, [1.0] * 5000),
    ]
    vectors_df = with_conflicting_columns(frame(spark, EMBEDDING_SCHEMA, rows))
    assert collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df, 20)) == [
        (1, 1, 2, -2.0),
        (1, 2, 3, -2.0),
        (2, 1, 3, 5.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, -2.0),
    ]
    empty_df = frame(spark, EMBEDDING_SCHEMA, [])
    assert find_nearest_neighbours(empty_df, vectors_df, 20).isEmpty()
    assert find_nearest_neighbours(vectors_df, empty_df, 20).isEmpty()


def test_production_config_reaches_90_percent_recall(spark, large_tables):
    vectors_df = queries.load_corpus_table(spark, large_tables, "embeddings")
    embeddings = np.array(
        [vector for _, vector in collect_sorted_rows(vectors_df, "vec_id", "embedding")]
    )
    ground_truth = brute_force_knn(embeddings, range(0, len(embeddings), 20), 20)
    ground_truth = frame(
        spark, "query_id long, rank int, vec_id long, score double", ground_truth
    )
    neighbours_df = queries.embedding_neighbours(spark, large_tables)
    assert neighbours_df.dtypes == ground_truth.dtypes
    assert neighbours_df.count() == ground_truth.count()
    assert compute_recall(neighbours_df, ground_truth) >= 0.9
    assert compute_recall(ground_truth.filter("rank <= 5"), ground_truth) == 0.25
