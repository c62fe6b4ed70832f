"""Language identification using unigram models over a fixed subword vocabulary.

Each language has its own distribution over subword pieces. A word's likelihood is the sum over all
its segmentations, and a text's likelihood is the product over its words. Words are runs of letters,
lowercased and prefixed with a space. Probabilities are fitted by expectation maximisation (EM).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    get,
    lit,
    pmod,
    xxhash64,
)

from ledgerlake.llm.batches import (
    BatchColumns,
    as_list_array,
    as_matrix,
    bounded_slices,
    get_bytes_and_offsets,
    sum_lists,
    long_column,
    map_batches,
    map_texts,
    prepare_workers,
    release_memory,
    sanitize_text,
)
from ledgerlake.llm.chunks import (
    CHUNKED_BATCH_BYTES,
    Chunks,
    ChunkCache,
    split_into_chunks,
)
from ledgerlake.llm.segmentations import Lattice, Vocabulary, split_word_parts
from ledgerlake.runtime import materialize, working_tables

UNDETERMINED = "und"
# Together with the vocabulary size, this bounds the model size.
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_WORD_SEPARATOR = r"[^\p{L}\p{M}]+"
# Fraction of each language's probability mass distributed uniformly over all pieces.
_SMOOTHING = 0.01
# Likelihood ratio above which a word is attributed to another language.
_DECISIVE_ODDS = 10_000
# Size limit per lattice, measured as word bytes times number of languages.
_MAX_LATTICE_CELLS = 1_000_000


@dataclass
class LanguageModel:
    """A unigram model with a document prior and a column of piece probabilities per language."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its confidence score for each non-null text.

        The score is the language's posterior probability times the fraction of the text not
        attributed to another language. A uniform background model is included in the posterior,
        so text that resembles no known language scores near 0.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        chunks = split_into_chunks(texts)
        chunk_scores = as_matrix(
            self._scores_of(chunks.distinct), len(self.languages) + 1
        )
        model_scores = [
            sum_lists(column.take(chunks.codes), chunks.offsets)
            for column in chunk_scores.T
        ]
        scores = np.column_stack(model_scores) + np.log(
            np.append(self.priors, self.priors.min())
        )
        best = scores[:, :-1].argmax(axis=1)
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        posteriors = odds[np.arange(len(best)), best] / odds.sum(axis=1)
        foreign_fractions = _compute_foreign_fractions(chunk_scores, chunks, best)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return labels[np.where(has_letter, best, -1)], has_letter * posteriors * (
            1 - foreign_fractions
        )

    @cached_property
    def _scores_of(self) -> ChunkCache:
        uniform = np.full(len(self.vocabulary), 1 / len(self.vocabulary))
        probabilities = np.column_stack([self.probabilities, uniform])
        return ChunkCache(
            partial(_compute_log_likelihoods, self.vocabulary, probabilities)
        )


def fit_language_model(
    documents: DataFrame,
    vocabulary_path: str,
    texts_per_language: int = 5_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``(text, lang)`` rows that have a label and at least one letter.

    Languages with more than ``texts_per_language`` rows are downsampled to that expected size by
    text hash. Duplicate texts count once. If there are no valid rows, the model has no languages.
    ``vocabulary_path`` points to a rank file of byte-level pieces.
    """
    labelled = documents.select(col("lang").cast("string"), sanitize_text()).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    vocabulary = Vocabulary.from_rank_file(vocabulary_path)
    uniform = np.full((len(vocabulary), len(doc_counts)), 1 / len(vocabulary))
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(vocabulary, list(doc_counts), priors, uniform)
    if doc_counts:
        language_id = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
            "int"
        )
        hash_bucket = pmod(
            xxhash64("text"), get(lit(list(doc_counts.values())), language_id)
        )
        sample = labelled.filter(hash_bucket < texts_per_language)
        with working_tables(documents.sparkSession):
            chunk_counts = _count_chunks(
                sample.select(language_id.alias("language"), "text").distinct()
            )
            for _ in range(iterations):
                model.probabilities = _run_em_step(model, chunk_counts)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each ``(doc_id, text)`` row, using the full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties are broken by language name. Duplicate rows and rows with a null id are
    processed normally, and empty input produces empty output. No shuffle is required.
    """
    prediction = _predict_language(documents, model)
    return documents.select(long_column("doc_id"), prediction).select(
        "doc_id", "prediction.*"
    )


def keep_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter to rows whose ``text`` is in a known language with a score of at least ``min_score``.

    A model with no languages cannot classify text, so it only drops texts with no letters.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(_LETTER))
    prediction = _predict_language(documents, model)
    is_known = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["score"] >= min_score
    )
    return documents.filter(is_known)


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(documents.sparkSession)
    # Broadcast a copy to exclude any scores cached on the driver.
    broadcast_model = documents.sparkSession.sparkContext.broadcast(replace(model))
    # Use smaller batches for more languages, since each distinct chunk has a score per language.
    batch_bytes = CHUNKED_BATCH_BYTES // (1 + len(model.languages) // 16)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.empty(len(texts), object)
        scores = np.zeros(len(texts))
        for start, end in bounded_slices(
            pc.binary_length(texts).to_numpy(), batch_bytes
        ):
            labels[start:end], scores[start:end] = broadcast_model.value.predict(
                texts[start:end]
            )
        release_memory()
        columns = [pa.array(labels, pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(sanitize_text()).alias("prediction")


def _count_chunks(sample: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        chunks = split_into_chunks(batch["text"])
        language_ids = np.repeat(batch["language"].to_numpy(), np.diff(chunks.offsets))
        pairs = chunks.codes.astype(np.int64) * MAX_LANGUAGES + language_ids
        pairs, counts = np.unique(pairs, return_counts=True)
        return [
            pairs % MAX_LANGUAGES,
            chunks.distinct.take(pairs // MAX_LANGUAGES),
            counts,
        ]

    counts = map_texts(
        sample, count_batch, "language int, chunk string, n long", CHUNKED_BATCH_BYTES
    )
    return materialize(counts.groupBy("language", "chunk").agg(F.sum("n").alias("n")))


def _run_em_step(model: LanguageModel, chunk_counts: DataFrame) -> np.ndarray:
    """Run one EM step, collecting at most one row per language and piece to the driver."""
    broadcast_model = chunk_counts.sparkSession.sparkContext.broadcast(model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[BatchColumns]:
        vocabulary = broadcast_model.value.vocabulary
        probabilities = broadcast_model.value.probabilities
        counts = np.zeros(probabilities.shape)
        for batch in batches:
            for language_id in pc.unique(batch["language"]).to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language_id))
                parts, offsets = _split_word_parts(language_rows["chunk"])
                weights = np.repeat(language_rows["n"].to_numpy(), np.diff(offsets))
                piece_probs = probabilities[:, language_id].copy()
                for span, lattice in _iter_lattices(vocabulary, parts, 1):
                    counts[:, language_id] += lattice.expected_counts(
                        piece_probs, weights[span]
                    )
        yield [*np.nonzero(counts), counts[counts != 0]]

    expected_counts = map_batches(
        chunk_counts, compute_expected_counts, "piece int, language int, n double"
    )
    totals = (
        expected_counts.groupBy("piece", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.full(model.probabilities.shape, np.finfo(float).tiny)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    return (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)


def _compute_foreign_fractions(
    chunk_scores: np.ndarray, chunks: Chunks, language_ids: np.ndarray
) -> np.ndarray:
    """Return the piece-weighted fraction of each text that is far likelier in another language."""
    language_scores = chunk_scores[:, :-1]
    weights = -chunk_scores[:, -1]
    is_foreign = language_scores < language_scores.max(axis=1, keepdims=True) - np.log(
        _DECISIVE_ODDS
    )
    predicted_ids = np.repeat(language_ids.astype(np.uint8), np.diff(chunks.offsets))
    weights = weights.take(chunks.codes)
    totals = sum_lists(weights, chunks.offsets)
    weights *= is_foreign[chunks.codes, predicted_ids]
    return np.minimum(sum_lists(weights, chunks.offsets) / np.maximum(totals, 1), 1)


def _compute_log_likelihoods(
    vocabulary: Vocabulary, probabilities: np.ndarray, chunks: pa.Array
) -> pa.Array:
    parts, offsets = _split_word_parts(chunks)
    scores = np.zeros((len(parts), probabilities.shape[1]))
    for span, lattice in _iter_lattices(vocabulary, parts, probabilities.shape[1]):
        scores[span] = np.log(lattice.likelihoods(probabilities))
    return as_list_array(sum_lists(scores, offsets))


def _split_word_parts(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split chunks into word parts that fit a lattice. Return the parts and per-chunk offsets."""
    runs = pc.split_pattern_regex(
        pc.utf8_lower(chunks.cast(pa.string())), _WORD_SEPARATOR
    )
    letters = runs.flatten()
    words = pc.if_else(
        pc.equal(letters, ""), "", pc.binary_join_element_wise(" ", letters, "")
    )
    parts, part_offsets = split_word_parts(words)
    return parts, part_offsets[runs.offsets.to_numpy()]


def _iter_lattices(
    vocabulary: Vocabulary, parts: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    sizes = np.diff(get_bytes_and_offsets(parts)[1])
    for start, end in bounded_slices(sizes, _MAX_LATTICE_CELLS // n_models):
        yield slice(start, end), Lattice(vocabulary, parts[start:end])
