"""Tests that packing places every token exactly once in a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgerlake.llm import queries
from ledgerlake.llm.cutting_stock import (
    plan_patterns,
    solve_lp_relaxation,
    split_patterns_by_padding,
)
from ledgerlake.llm.packing import (
    TOLERANCE,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from ledgerlake.llm.tokenizing import TOKEN_ID
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, generate_words, with_conflicting_columns
from tests.rows import frame
from tests.settings import simulate_large_tables


def validate_and_get_sequence_lengths(packed_df, capacity):
    """Assert that pieces are contiguous and within capacity; return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return list(sequence_lengths.values())


def test_linear_program_reaches_known_optimum():
    histogram = {45: 97, 36: 610, 31: 395, 14: 211}
    lp_solution = solve_lp_relaxation(histogram, 100, tolerance=0)
    assert sum(count for _, count in lp_solution) == pytest.approx(452.25, abs=0.01)
    assert sum(count for _, count in plan_patterns(histogram, 100, tolerance=0)) == 453


def test_column_generation_outperforms_first_fit_decreasing():
    # First-fit decreasing needs 11,000 sequences for this histogram.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert sum(count for _, count in plan_patterns(histogram, 100, tolerance=0)) == 9000


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 32), st.one_of(st.integers(0, 5), st.integers(0, 10**11))
    )
)
def test_patterns_cover_length_histogram_exactly(histogram):
    packed_counts = Counter()
    patterns = plan_patterns(histogram, 32, tolerance=0)
    for pieces, n_sequences in patterns:
        assert isinstance(n_sequences, int) and n_sequences > 0
        assert sum(length * n for length, n in pieces.items()) <= 32
        packed_counts.update({length: n * n_sequences for length, n in pieces.items()})
    assert packed_counts == Counter(histogram)
    optimum = sum(count for _, count in solve_lp_relaxation(histogram, 32, tolerance=0))
    assert sum(count for _, count in patterns) <= math.ceil(optimum) + len(histogram)


@pytest.mark.parametrize("n_documents", [3000, 30_000, 3_000_000])
def test_packing_is_near_optimal_with_many_distinct_lengths(n_documents):
    lengths = (
        np.random.default_rng(0).lognormal(6.2, 0.9, n_documents).astype(int) % 1024 + 1
    )
    patterns = plan_patterns(Counter(lengths.tolist()), 1024, TOLERANCE)
    assert sum(count for _, count in patterns) < 1.005 * lengths.sum() / 1024


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="1 to 8"):
        plan_patterns({9: 1}, 8, tolerance=0)


def test_ranks_skewed_piece_lengths_across_partitions(spark):
    length_expr = "if(id % 3 = 0, 4, 3) AS length"
    pieces_df = spark.range(3000).selectExpr("id AS doc_id", "0 AS start", length_expr)
    with simulate_large_tables(spark):
        packed_df = place_pieces(with_conflicting_columns(pieces_df), capacity=10)
        assert validate_and_get_sequence_lengths(packed_df, 10) == [10] * 1000
    assert set(collect_sorted_rows(packed_df, "row", "rank")) == {("extra", "extra")}


def test_packs_edge_case_rows_without_losing_tokens(
    odd_documents, odd_rows, tokenizer_path, library_ids
):
    packed_df = pack_documents(odd_documents, tokenizer_path, end_id=0, capacity=64)
    validate_and_get_sequence_lengths(packed_df, 64)
    tokenized_docs = [
        (doc_id, np.array([*library_ids(text), 0], TOKEN_ID))
        for doc_id, text in odd_rows
    ]
    assert Counter(
        collect_sorted_rows(packed_df, "doc_id", "start", "doc_tokens", "ids")
    ) == Counter(
        (doc_id, start, len(ids), ids[start : start + 64].tobytes())
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(0, 10**6), max_size=4))
def test_padding_is_bounded_for_any_length_distribution(histogram):
    patterns = plan_patterns(histogram, 32, TOLERANCE)
    padded, unpadded = split_patterns_by_padding(patterns, 32, max_padding=0.01)
    assert sorted(padded + unpadded, key=str) == sorted(patterns, key=str)
    n_unpadded = sum(pattern.n_tokens * pattern.n_sequences for pattern in unpadded)
    n_sequences = sum(count for _, count in padded) + math.ceil(n_unpadded / 32)
    assert (
        32 * n_sequences
        < 1.01 * sum(length * n for length, n in histogram.items()) + 32
    )


def test_splits_pieces_only_in_patterns_with_excess_padding(spark):
    rows = [
        (doc_id, 0, length) for doc_id, length in enumerate([6, 6, 6, 6, 6, 6, 4, 10])
    ]
    rows = [(*row, np.arange(row[2], dtype=TOKEN_ID).tobytes()) for row in rows]
    schema = "doc_id long, start long, length long, ids binary"
    pieces_df = with_conflicting_columns(frame(spark, schema, rows))
    packed_df = place_pieces(pieces_df, capacity=10)
    assert validate_and_get_sequence_lengths(packed_df, 10) == [10] * 5
    split_pieces = collect_sorted_rows(
        packed_df.filter(col("start") > 0), "doc_id", "start", "ids", "rank"
    )
    assert [
        (*row[:2], np.frombuffer(row[2], TOKEN_ID).tolist(), row[3])
        for row in split_pieces
    ] == [
        (2, 4, [4, 5], "extra"),
        (4, 2, [2, 3, 4, 5], "extra"),
    ]
    assert place_pieces(pieces_df, capacity=10, max_padding=math.inf).count() == len(
        rows
    )


def test_packs_duplicates_just_over_half_capacity_efficiently(
    spark, tmp_path, library_ids
):
    texts = [" the" * 520] * 40 + [
        " ".join(generate_words(i, 50 * i)) for i in range(12)
    ]
    documents(spark, *texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = queries.packed_pieces(spark, str(tmp_path))
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert packed_df.dtypes == [(column, "bigint") for column in columns]
    assert (
        np.mean(validate_and_get_sequence_lengths(packed_df, 1024)[:-1]) > 0.98 * 1024
    )
    tokenized_docs = [np.array([*library_ids(text), 0], TOKEN_ID) for text in texts]
    end_offsets = Counter()
    for doc_id, start, length, checksum in collect_sorted_rows(packed_df, *columns[:4]):
        assert start == end_offsets[doc_id]
        end_offsets[doc_id] += length
        assert checksum == zlib.crc32(
            tokenized_docs[doc_id][start : end_offsets[doc_id]]
        )
    assert list(end_offsets.values()) == list(map(len, tokenized_docs))


def test_empty_input_returns_no_sequences(no_documents, tokenizer_path):
    assert assemble_sequences(
        pack_documents(no_documents, tokenizer_path, 0), 1
    ).isEmpty()


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer_path
):
    packed_df = pack_documents(
        documents(spark, "a b c", "a b c d e"), tokenizer_path, 0, capacity=8
    )
    sequences = collect_sorted_rows(
        assemble_sequences(packed_df, 1, capacity=8), "doc_ids", "offsets", "ids"
    )
    assert [
        (*row[:2], np.frombuffer(row[2], TOKEN_ID).tolist()) for row in sequences
    ] == [
        ([0], [0], [64, 275, 269, 0]),
        ([1], [0], [64, 275, 269, 288, 304, 0, 1, 1]),
    ]


def test_packs_sample_data_with_under_one_percent_padding(
    spark, sample_tables, library_ids
):
    packed_df = queries.packed_pieces(spark, sample_tables)
    assert np.mean(validate_and_get_sequence_lengths(packed_df, 1024)) > 0.99 * 1024
    texts = collect_sorted_rows(
        queries.load_corpus_table(spark, sample_tables, "documents"), "doc_id", "text"
    )
    tokenized_docs = [
        (doc_id, np.array([*library_ids(text), 0], TOKEN_ID)) for doc_id, text in texts
    ]
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == [
        (doc_id, start, zlib.crc32(ids[start : start + 1024]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 1024)
    ]
