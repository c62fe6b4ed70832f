"""Tests for chaining, alignment and passage removal against naive DP and brute-force references."""

import random
from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries
from ledgerlake.llm.alignment import Aligner
from ledgerlake.llm.chaining import Match, find_best_chains, merge_seeds
from ledgerlake.llm.passages import remove_repeated_passages
from ledgerlake.llm.seeds import select_minimizers
from ledgerlake.llm.words import split_words, hash_word_windows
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

HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, database=None)
MATCHES = st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9))


def gap_between(earlier, later):
    return later.start - earlier.end + later.source_start - earlier.source_end


def edit_distance(text, source):
    row = list(range(len(source) + 1))
    for word in text:
        prev_row, row = row, [row[0] + 1]
        for i, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[i] + (word != source_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_remaining_words(docs_df):
    rows = collect_sorted_rows(
        remove_repeated_passages(docs_df), "document.doc_id", "text"
    )
    return [text.split() for _, text in rows]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("aB \n\u2003é", max_size=12)))
def test_words_are_split_on_whitespace_and_hashed_case_insensitively(texts):
    words = split_words(texts)
    expected = [word for text in texts for word in text.lower().split()]
    assert [b - a for a, b in pairwise(words.offsets)] == [
        len(text.split()) for text in texts
    ]
    assert words.hashes.tolist() == [split_words([word]).hashes[0] for word in expected]
    assert len(set(words.hashes.tolist())) == len(set(expected))


def test_minimizers_have_bounded_gaps_and_are_independent_of_other_texts():
    def get_minimizer_positions(*texts):
        words = split_words([" ".join(text) for text in texts])
        windows = hash_word_windows(words.hashes, words.offsets, 8)
        minimizers = select_minimizers(windows, 8)
        return windows.positions[minimizers[windows.texts[minimizers] == 1]].tolist()

    baseline = get_minimizer_positions([], generate_words(0, 2000))
    assert baseline == get_minimizer_positions(
        generate_words(1, 33), generate_words(0, 2000), generate_words(2, 9)
    )
    assert max(b - a for a, b in pairwise(baseline)) <= 8 and len(baseline) < 2000 / 4


def test_merges_adjacent_seeds_on_same_diagonal():
    seeds = [(0, 10), (2, 40), (4, 14), (9, 19)]
    assert merge_seeds(seeds, width=4) == [(0, 10, 8), (2, 40, 4), (9, 19, 4)]


@HYPOTHESIS_SETTINGS
@given(st.lists(MATCHES, min_size=1, max_size=25, unique=True).map(sorted))
def test_first_chain_score_matches_naive_dp_optimum(matches):
    scores = {}
    for match in matches:
        predecessors = [
            m
            for m in scores
            if m.end <= match.start and m.source_end <= match.source_start
        ]
        gains = (
            scores[prev] - 0.25 * gap_between(prev, match) for prev in predecessors
        )
        scores[match] = match.length + max([0, *gains])

    chains = find_best_chains(matches, gap_cost=0.25, max_gap=100)
    total_gap = sum(gap_between(*pair) for pair in pairwise(chains[0]))
    assert sum(match.length for match in chains[0]) - 0.25 * total_gap == max(
        scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == matches


@HYPOTHESIS_SETTINGS
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_gap_alignment_matches_edit_distance(text, source):
    extension = Aligner(max_error=0.2, max_burst=100, reach=0).extend(text, source)
    assert extension.n_edits_through == edit_distance(text, source)


def test_keeps_first_occurrence_and_removes_only_long_repeats(spark):
    min_length_passage = generate_words("fifty", 50)
    short_passage = generate_words("short", 49)
    fuzzy_passage = generate_words("fuzzy", 120)
    edited_passage = replace_words(fuzzy_passage, 30, 31, 100)
    edited_passage[60:62] = []
    edited_passage[80:80] = ["inserted"]
    fillers = [generate_words(seed, 30) for seed in range(8)]
    actual = get_remaining_words(
        documents(
            spark,
            fillers[0]
            + min_length_passage
            + fillers[1]
            + short_passage
            + fillers[2]
            + fuzzy_passage
            + min_length_passage,
            fillers[3]
            + [word.upper() for word in min_length_passage]
            + fillers[4]
            + min_length_passage,
            short_passage + fillers[5],
            fillers[6] + edited_passage + fillers[7],
            fuzzy_passage[:55] + fillers[6] + fuzzy_passage[65:],
            random.Random(0).sample(fuzzy_passage, 120),
        )
    )
    assert len(actual[0]) == 359 and len(actual[5]) == 120
    assert actual[1:5] == [
        fillers[3] + fillers[4],
        short_passage + fillers[5],
        fillers[6] + fillers[7],
        fillers[6],
    ]


def test_reports_passage_offsets_edit_count_and_source(spark):
    passage = generate_words("reported", 60)
    edited_passage = " ".join(replace_words(passage, 30))
    docs_df = documents(spark, passage, f"🙂 Before.\n{edited_passage}\n\nAfter.")
    _, (_, text, passages) = collect_sorted_rows(remove_repeated_passages(docs_df))
    assert text == "🙂 Before.\nAfter."
    assert passages == [(10, 10 + len(edited_passage), 60, 1, 0)]


def test_detects_passage_when_fragments_appear_in_earlier_documents(spark):
    passage = generate_words("quoted", 60)
    texts = [
        passage[:40] + generate_words(0, 30),
        generate_words(1, 30) + passage[20:],
        *(generate_words(seed, 30) + passage for seed in (2, 3, 4)),
    ]
    assert get_remaining_words(documents(spark, *texts)) == [
        *texts[:3],
        generate_words(3, 30),
        generate_words(4, 30),
    ]


def test_detects_passage_when_fragments_appear_earlier_in_source(spark):
    passage = generate_words("announced", 60)
    source = (
        passage[20:]
        + generate_words(0, 70)
        + passage[:40]
        + generate_words(1, 70)
        + passage
    )
    actual = get_remaining_words(
        documents(spark, source, generate_words(2, 30) + passage)
    )
    assert actual == [source, generate_words(2, 30)]


def test_keeps_one_copy_of_high_frequency_passage(spark):
    passage = generate_words("common", 70)
    fillers = [
        [f"{word}{seed}" for word in generate_words(seed, 40)] for seed in range(300)
    ]
    texts = [words[:20] + passage + words[20:] for words in fillers]
    with simulate_large_tables(spark):
        actual = get_remaining_words(
            documents(spark, *texts, *[["ha"] * 3000] * 2).repartition(5)
        )
    assert actual == [texts[0], *fillers[1:], ["ha"] * 3000, []]


def test_handles_edge_case_rows(spark, odd_rows, no_documents):
    long_text = dict(odd_rows)[50]
    duplicate_text = " ".join(generate_words("twice", 80))
    unchanged_rows = [
        *odd_rows,
        (None, long_text),
        (70, duplicate_text),
        (70, duplicate_text),
        (71, "same id"),
    ]
    docs_df = with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, [*unchanged_rows, (71, f"new {long_text}")])
    )
    result_df = remove_repeated_passages(docs_df)
    assert Counter(
        collect_sorted_rows(result_df, "document.doc_id", "text")
    ) == Counter([*unchanged_rows, (71, "new ")])
    assert result_df.select("document.*").columns == docs_df.columns
    assert remove_repeated_passages(no_documents).isEmpty()


def test_removes_all_50_word_repeats_and_keeps_unique_text_in_sample_data(
    spark, sample_tables
):
    texts = collect_sorted_rows(
        queries.load_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    actual = collect_sorted_rows(
        queries.texts_without_repeats(spark, sample_tables), "doc_id", "passages"
    )
    seen_hashes, n_repeats = set(), 0
    for (_, text), (doc_id, passages) in zip(texts, actual, strict=True):
        words, removed_positions = text.lower().split(), set()
        for start, end, n_words, n_edits, source_id in passages:
            removed_positions.update(
                range(len(text[:start].split()), len(text[:end].split()))
            )
            source_words = set(texts[source_id][1].lower().split())
            n_new_words = sum(
                word not in source_words for word in text[start:end].lower().split()
            )
            assert (
                source_id < doc_id
                and n_words >= 50
                and n_new_words <= n_edits <= 0.2 * n_words
            )
        window_hashes = [hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)]
        repeat_starts = [
            i
            for i, window_hash in enumerate(window_hashes)
            if window_hash in seen_hashes
        ]
        assert all(
            removed_positions.issuperset(range(i, i + 50)) for i in repeat_starts
        )
        seen_hashes.update(window_hashes)
        n_repeats += len(repeat_starts)
    assert n_repeats > 1000
