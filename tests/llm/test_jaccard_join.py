"""Tests for near-duplicate clusters and link counts against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ledgerlake.llm import chosen_paths, queries
from ledgerlake.llm.chosen_paths import ChosenPaths, sample_tokens
from ledgerlake.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from ledgerlake.llm.words import mix64
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import frame
from tests.settings import simulate_large_tables


def brute_force_jaccard_clusters(texts, threshold=0.8):
    """Return ``(doc_id, class_id, n_links)`` for each text, using its index as the document ID."""
    word_lists = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in word_lists
    ]
    cluster_ids, n_links = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            word_lists[a]
            and n_shared / (len(shingles[a]) + len(shingles[b]) - n_shared) >= threshold
        ):
            n_links.update((a, b))
            target_id, source_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, n_links[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_sketch_collision_rate_matches_jaccard_similarity():
    starts = (np.arange(500)[:, None] * 1000 + [0, 10]).ravel()
    tokens = mix64((starts[:, None] + np.arange(90)).ravel().astype(np.uint64))
    roots, sketches = sample_tokens(tokens, np.arange(1001) * 90, n_roots=16)
    assert (sketches[::2] == sketches[1::2]).mean() == pytest.approx(0.8, abs=0.02)
    assert (roots[::2] == roots[1::2]).mean() == pytest.approx(0.8**2, abs=0.02)


def test_higher_target_recall_increases_runs_and_lowers_min_agreement():
    low_recall = ChosenPaths(target_recall=0.8)
    high_recall = ChosenPaths(target_recall=0.9999)
    assert (low_recall.n_runs, high_recall.n_runs, ChosenPaths(threshold=1).n_runs) == (
        1,
        4,
        1,
    )
    assert (
        high_recall.min_agreement
        < low_recall.min_agreement
        < 0.8 * chosen_paths.SKETCH_BYTES
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = generate_words("drift", 200)
    at_threshold = generate_words("at", 104)
    below_threshold = generate_words("under", 104)
    docs_df = documents(
        spark,
        at_threshold,
        at_threshold[:84],
        below_threshold,
        below_threshold[:83],
        *(words[start : start + 100] for start in (30, 0, 20, 10)),
        "Two  Words",
        "two\nwords",
        "two words too",
    )
    actual = [row[1:] for row in collect_sorted_rows(cluster_near_duplicates(docs_df))]
    assert actual[:4] == [(0, 1), (0, 1), (2, 0), (3, 0)]
    assert actual[4:] == [(4, 1), (4, 1), (4, 2), (4, 2), (8, 1), (8, 1), (10, 0)]


def test_finds_all_links_with_skewed_buckets_and_shared_passage(spark, monkeypatch):
    rng = random.Random(0)
    base = generate_words("base", 120)
    passage = generate_words("passage", 40)
    with_passage = [passage + generate_words(seed, 45) for seed in range(120)]
    texts = [
        *(
            replace_words(base, *rng.sample(range(120), rng.randint(1, 2)))
            for _ in range(120)
        ),
        *[generate_words("copied", 30)] * 120,
        *with_passage,
        *(replace_words(words, 60) for words in with_passage[:30]),
    ]
    rng.shuffle(texts)
    split_calls = []
    original_split = chosen_paths._split
    monkeypatch.setattr(
        chosen_paths,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    with simulate_large_tables(spark):
        clusters_df = cluster_near_duplicates(
            documents(spark, *texts), ChosenPaths(bucket_size=32)
        )
        assert collect_sorted_rows(clusters_df) == brute_force_jaccard_clusters(
            list(map(" ".join, texts))
        )
    assert len(split_calls) > 1


def test_handles_edge_case_rows(spark, odd_rows):
    long_text = dict(odd_rows)[50]
    rows = [
        *odd_rows,
        (70, ""),
        (71, f"{long_text} more"),
        (71, "else"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, rows))
    cluster_by_linked_row = {
        (50, long_text): 50,
        (71, f"{long_text} more"): 50,
        (60, dict(rows)[60]): 60,
    }
    assert Counter(collect_sorted_rows(cluster_near_duplicates(docs_df))) == Counter(
        (
            row[0],
            cluster_by_linked_row.get(row, row[0]),
            int(row in cluster_by_linked_row),
        )
        for row in rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(rows) - Counter(
        collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ) == Counter(list(cluster_by_linked_row)[1:])


def test_empty_input_returns_no_clusters(no_documents):
    assert cluster_near_duplicates(no_documents).isEmpty()


def test_sample_data_clusters_match_brute_force(spark, sample_tables):
    texts = collect_sorted_rows(
        queries.load_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    expected = brute_force_jaccard_clusters([text for _, text in texts])
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, sample_tables)) == expected
    )
