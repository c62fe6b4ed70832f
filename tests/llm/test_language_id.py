"""Tests for the forward algorithm against exhaustive segmentation, and for held-out accuracy."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import queries
from ledgerlake.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
    keep_known_languages,
)
from ledgerlake.llm.segmentations import Lattice, Vocabulary
from ledgerlake.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns
from tests.rows import frame

LABELLED_TEXT_SCHEMA = "text string, lang string"


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def pieces_path():
    return resolve_tokenizer_path(queries.LANGUAGE_VOCABULARY_FILE)


@pytest.fixture(scope="module")
def model(spark, pieces_path):
    rows = [
        ("The weather is fine, and the children are playing in the garden.", "en"),
        *[("Das Wetter ist schön, und die Kinder spielen im Garten.", "de")] * 2,
        ("These words have no label.", None),
        (None, "fr"),
        ("12 345", "es"),
    ]
    return fit_language_model(
        with_conflicting_columns(frame(spark, LABELLED_TEXT_SCHEMA, rows)), pieces_path
    )


def test_lattice_sums_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"aba", b"abab", b"bb"])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)))
    words = [b"ababab", b"a", b"bbbba\xff"]
    weights = np.array([2.0, 1.0, 5.0])
    likelihoods = []
    counts = np.zeros(len(vocabulary))
    for word, weight in zip(words, weights):
        segmentations = [
            (piece_ids, probabilities[piece_ids].prod())
            for piece_ids in enumerate_segmentations(word, vocabulary.pieces)
        ]
        likelihoods.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(counts, piece_ids, weight * probability / likelihoods[-1])

    lattice = Lattice(vocabulary, pa.array(words))
    np.testing.assert_allclose(lattice.likelihoods(probabilities), likelihoods)
    np.testing.assert_allclose(lattice.expected_counts(probabilities, weights), counts)


def test_trains_only_on_labelled_rows_containing_letters(model):
    assert model.languages == ["de", "en"]
    np.testing.assert_allclose(model.probabilities.sum(axis=0), 1)


def test_scores_full_text_and_rejects_unseen_scripts(spark, model):
    mixed_text = "Die Kinder spielen. " * 500 + "THE CHILDREN ARE PLAYING. " * 2000
    docs_df = documents(
        spark, "Die Kinder im Garten", mixed_text, "Дети играют в саду", "!!!"
    )
    predictions = collect_sorted_rows(identify_languages(docs_df, model))
    assert [language for _, language, _ in predictions[:2]] == ["de", "en"]
    english_share = pytest.approx(4 * 2000 / (4 * 2000 + 3 * 500), abs=0.05)
    assert [round(score, 2) for *_, score in predictions] == [1, english_share, 0, 0]
    filtered_df = keep_known_languages(with_conflicting_columns(docs_df), model)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(docs_df.filter("doc_id < 2"))
    )


def test_handles_edge_case_rows(odd_documents, odd_rows, no_documents, model):
    predictions = collect_sorted_rows(identify_languages(odd_documents, model))
    assert Counter(
        (doc_id, language == UNDETERMINED) for doc_id, language, _ in predictions
    ) == Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in odd_rows
    )
    assert all(
        0 <= score <= (language != UNDETERMINED) for _, language, score in predictions
    )
    assert identify_languages(no_documents, model).isEmpty()


def test_breaks_language_ties_alphabetically(spark, pieces_path):
    tied_model = fit_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, [("same", "y"), ("same", "x")]), pieces_path
    )
    ((_, language, score),) = collect_sorted_rows(
        identify_languages(documents(spark, "same"), tied_model)
    )
    assert language == "x" and math.isclose(score, 0.5, abs_tol=0.01)


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, pieces_path
):
    empty_model = fit_language_model(
        frame(spark, LABELLED_TEXT_SCHEMA, []), pieces_path
    )
    docs_df = documents(spark, "Some words", "123")
    assert collect_sorted_rows(identify_languages(docs_df, empty_model)) == [
        (0, "und", 0.0),
        (1, "und", 0.0),
    ]
    assert collect_sorted_rows(
        keep_known_languages(docs_df, empty_model), "doc_id"
    ) == [(0,)]


def test_held_out_accuracy_exceeds_97_percent(spark, sample_tables):
    docs_df = queries.load_corpus_table(spark, sample_tables, "documents")
    labels = dict(collect_sorted_rows(docs_df, "doc_id", "lang"))
    predictions = collect_sorted_rows(queries.document_languages(spark, sample_tables))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == language
                for doc_id, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
