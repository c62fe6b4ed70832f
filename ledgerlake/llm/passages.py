"""Remove long passages that are exact or near duplicates of text in an earlier document.

Seed matches (anchors) link each document to earlier ones. Anchors are chained per source document,
only the relevant source excerpt is fetched, and an alignment along the chain identifies passages.

Anchors point to a seed's first occurrence, so they miss the true source if each part of a passage
appeared separately before it. Anchored regions that no alignment covers therefore get a second,
exact-match lookup using passage-length windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from ledgerlake.llm.alignment import Aligner
from ledgerlake.llm.batches import (
    BatchColumns,
    as_binary_array,
    bounded_slices,
    long_column,
    map_batches,
    map_texts,
    lengths_to_offsets,
    release_memory,
    sanitize_text,
)
from ledgerlake.llm.chaining import Match, find_best_chains, merge_seeds
from ledgerlake.llm.seeds import (
    SEED_SCHEMA,
    join_first_occurrences,
    select_minimizers,
    build_seed_columns,
)
from ledgerlake.llm.words import (
    WORDS_BATCH_BYTES,
    mix64,
    split_words,
    hash_word_windows,
)
from ledgerlake.operators.joins import split_by_bloom_filter, prepare_for_skew_join
from ledgerlake.runtime import materialize, materialize_and_clean_up

_WORD_DTYPE = np.dtype("<u4")
_CHAIN_SCHEMA = (
    "doc_id long, source_id long, excerpt_start int, excerpt_words int, "
    "n_matched int, matches array<array<int>>"
)
_ALIGNED_SCHEMA = (
    "doc_id long, text_hash long, spans array<struct<start int, end int, n_edits int, "
    "source_id long>>, unexplained array<struct<start int, run long>>"
)
_PASSAGES_TYPE = (
    "array<struct<start long, end long, n_words long, n_edits long, source_id long>>"
)


@dataclass(frozen=True)
class PassageRules:
    """A passage has at least ``min_words`` words and an edit rate of at most ``max_error``.

    More than ``max_burst`` consecutive edits end a passage. Seeds are ``seed_words`` words long; an
    exact match of ``2 * seed_words - 1`` words is guaranteed to contain one. ``gap_cost`` is the
    chaining penalty per skipped word, relative to a score of 1 per matched word.
    """

    min_words: int = 50
    max_error: float = 0.2
    max_burst: int = 6
    seed_words: int = 8
    gap_cost: float = 0.1

    def __post_init__(self) -> None:
        if not (0 < self.max_error < 1 and 4 <= 4 * self.seed_words <= self.min_words):
            raise ValueError(
                f"A passage must span four seeds and allow some error: {self}"
            )


class Passage(NamedTuple):
    """A code point range ``start:end`` that duplicates text from the document ``source_id``."""

    start: int
    end: int
    n_words: int
    n_edits: int
    source_id: int


def remove_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return ``(document, text, passages)`` for each input row of ``(doc_id, text, ...)``.

    ``document`` is the original row. ``text`` has the ``passages``, which may overlap, and their
    trailing whitespace removed. Words are split on whitespace and compared case-insensitively.
    No run of ``min_words`` words is retained in more than one document.

    A passage is kept in the document with the lowest id, so repeats within one document and
    duplicate rows with the same id are kept too. Null texts, short texts and rows with a null id
    pass through unchanged. Empty input produces empty output.
    """
    texts = documents.select(long_column("doc_id"), "text").filter(
        col("doc_id").isNotNull()
    )
    spans = materialize_and_clean_up(
        documents.sparkSession, partial(_find_repeated_spans, texts, rules)
    )
    rows = documents.select(long_column("doc_id"), struct("*").alias("document"))
    candidates, unaffected = split_by_bloom_filter(rows, spans, "doc_id")
    deduplicated = _cut_passages(
        sanitize_text("document.text"), sort_array("spans")
    ).alias("cut")
    text = coalesce("cut.text", "document.text").alias("text")
    return (
        candidates.withColumn("text_hash", xxhash64("document.text"))
        .join(spans, ["doc_id", "text_hash"], "left")
        .select("document", deduplicated)
        .select("document", text, "cut.passages")
        .union(
            unaffected.select("document", "document.text", array().cast(_PASSAGES_TYPE))
        )
    )


def _find_repeated_spans(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return ``(doc_id, text_hash, spans)`` per text with a passage; spans use word offsets."""
    chains = materialize_and_clean_up(
        texts.sparkSession,
        lambda: _build_chains(
            join_first_occurrences(_sample_seeds(texts, rules)), rules
        ),
    )
    aligned = materialize(_align_chains(chains, texts, rules))
    return (
        aligned.select("doc_id", "text_hash", inline("spans"))
        .unionByName(_find_repeated_runs(aligned, rules))
        .groupBy("doc_id", "text_hash")
        .agg(collect_set(struct("start", "end", "n_edits", "source_id")).alias("spans"))
    )


def _sample_seeds(texts: DataFrame, rules: PassageRules) -> DataFrame:
    def sample_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"].to_pylist())
        windows = hash_word_windows(words.hashes, words.offsets, rules.seed_words)
        minimizers = select_minimizers(windows, rules.seed_words)
        has_min_words = np.diff(words.offsets) >= rules.min_words
        minimizers = minimizers[has_min_words[windows.texts[minimizers]]]
        return build_seed_columns(batch["doc_id"].to_numpy(), windows, minimizers)

    return map_texts(
        texts.select("doc_id", sanitize_text()),
        sample_batch,
        SEED_SCHEMA,
        WORDS_BATCH_BYTES,
    )


def _build_chains(anchors: DataFrame, rules: PassageRules) -> DataFrame:
    """Build chains per document. A document has fewer anchors than words, so they fit in a row."""

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            anchor_lists = batch["anchors"]
            anchor_matrix = np.column_stack(
                [field.to_numpy() for field in anchor_lists.values.flatten()]
            )
            doc_bounds = pairwise(anchor_lists.offsets.to_pylist())
            chain_rows = [
                (doc_id, *chain)
                for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), doc_bounds)
                for chain in _build_document_chains(anchor_matrix[start:end], rules)
            ]
            if chain_rows:
                yield [list(column) for column in zip(*chain_rows)]

    sorted_anchors = sort_array(
        collect_list(struct("position", "source_position", "source_id"))
    )
    by_document = (
        anchors.repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_anchors.alias("anchors"))
    )
    return map_batches(
        by_document.filter(size("anchors") > 1), chain_batches, _CHAIN_SCHEMA
    )


def _build_document_chains(anchors: np.ndarray, rules: PassageRules) -> Iterator[tuple]:
    """Build chains in regions where anchors, from any source, span at least ``min_words / 2``.

    Shorter regions are common phrases and short lines. Source positions are relative to the start
    of the source excerpt.
    """
    split_points = (
        np.flatnonzero(np.diff(anchors[:, 0]) > rules.min_words + rules.seed_words) + 1
    )
    for region in np.split(anchors, split_points):
        if 2 * (region[-1, 0] - region[0, 0] + rules.seed_words) < rules.min_words:
            continue
        for source_id, source_anchors in groupby(
            sorted(region.tolist(), key=itemgetter(2)), itemgetter(2)
        ):
            matches = merge_seeds(
                (anchor[:2] for anchor in source_anchors), rules.seed_words
            )
            for chain in find_best_chains(matches, rules.gap_cost, 2 * rules.min_words):
                excerpt_start = max(0, chain[0].source_start - rules.min_words)
                excerpt_words = chain[-1].source_end + rules.min_words - excerpt_start
                relative_matches = [
                    [start, source_start - excerpt_start, length]
                    for start, source_start, length in chain
                ]
                yield source_id, excerpt_start, excerpt_words, sum(
                    match.length for match in chain
                ), relative_matches


def _align_chains(
    chains: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each text's aligned word spans and the anchored runs that they do not cover."""

    def hash_words(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"].to_pylist())
        return [
            *batch.columns[:2],
            as_binary_array(words.hashes.astype(_WORD_DTYPE), words.offsets),
        ]

    def get_word_hashes(join_key: str) -> DataFrame:
        candidates, _ = split_by_bloom_filter(
            texts.toDF(join_key, "text"), chains, join_key
        )
        candidates = candidates.select(
            join_key, xxhash64("text").alias("text_hash"), sanitize_text()
        )
        schema = f"{join_key} long, text_hash long, words binary"
        return map_texts(candidates, hash_words, schema, WORDS_BATCH_BYTES)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for batch in batches:
            alignments = (
                _align_document(*(value.as_py() for value in row), rules)
                for row in zip(batch["doc_id"], batch["words"], batch["chains"])
            )
            yield [batch["doc_id"], batch["text_hash"], *map(list, zip(*alignments))]

    first_byte = col("excerpt_start") * _WORD_DTYPE.itemsize + 1
    excerpt = substring(
        "words", first_byte, col("excerpt_words") * _WORD_DTYPE.itemsize
    )
    chain = struct("n_matched", "source_id", "matches", excerpt.alias("excerpt")).alias(
        "chain"
    )
    by_document = (
        chains.join(get_word_hashes("source_id"), "source_id")
        .select("doc_id", chain)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("chain"), asc=False).alias("chains"))
    )
    # Force a shuffle: broadcasting the chains instead would make each task hold two Python workers.
    doc_words = get_word_hashes("doc_id").repartition("doc_id")
    return map_batches(
        doc_words.join(by_document, "doc_id"), align_batches, _ALIGNED_SCHEMA
    )


def _align_document(
    doc_id: int, word_bytes: bytes, chains: list[dict], rules: PassageRules
) -> tuple[list[tuple], list[tuple]]:
    """Align the longest chains first, keeping passage-length alignments that cover new words."""
    words = np.frombuffer(word_bytes, _WORD_DTYPE)
    text, spans = words.tolist(), []
    is_anchored, is_covered = np.zeros((2, len(text)), bool)
    aligner = Aligner(rules.max_error, rules.max_burst, reach=rules.min_words)
    for chain in chains:
        source = np.frombuffer(chain["excerpt"], _WORD_DTYPE).tolist()
        # Seed hashes can collide, so verify each match word by word.
        matches = [
            match
            for match in map(Match._make, chain["matches"])
            if match.end <= len(text)
            and text[match.start : match.end]
            == source[match.source_start : match.source_end]
        ]
        if not matches:
            continue
        for start, _, length in matches:
            is_anchored[
                max(0, start - rules.seed_words) : start + length + rules.seed_words
            ] = True
        search_range = slice(
            max(0, matches[0].start - aligner.reach), matches[-1].end + aligner.reach
        )
        if chain["source_id"] == doc_id or is_covered[search_range].all():
            continue
        for start, end, n_edits in aligner.along(matches, text, source):
            if end - start >= rules.min_words and not is_covered[start:end].all():
                is_covered[start:end] = True
                spans.append((start, end, n_edits, chain["source_id"]))
    return spans, _find_uncovered_runs(words, is_anchored, is_covered, rules.min_words)


def _find_uncovered_runs(
    words: np.ndarray, is_anchored: np.ndarray, is_covered: np.ndarray, width: int
) -> list[tuple[int, int]]:
    """Return ``(start, hash)`` per ``width``-word run that is fully anchored, not fully covered."""

    def rolling_all(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[width:] - prefix_sums[:-width] == width

    starts = np.flatnonzero(rolling_all(is_anchored) & ~rolling_all(is_covered))
    if not len(starts):
        return []
    run_hashes = hash_word_windows(
        mix64(words.astype(np.uint64)), np.array([0, len(words)]), width
    ).hashes
    return list(zip(starts.tolist(), run_hashes[starts].view(np.int64).tolist()))


def _find_repeated_runs(aligned: DataFrame, rules: PassageRules) -> DataFrame:
    """Return uncovered runs that also occur under a lower document id, as spans with no edits."""
    runs = aligned.select("doc_id", "text_hash", inline("unexplained"))
    run_sources = runs.groupBy("run").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    return (
        runs.join(prepare_for_skew_join(run_sources.filter("source_id < last")), "run")
        .filter("source_id < doc_id")
        .withColumns({"end": col("start") + rules.min_words, "n_edits": lit(0)})
        .drop("run", "last")
    )


def _cut_passages(text: Column, spans: Column) -> Column:
    """Return a struct of the remaining text (null if nothing was removed) and the passages."""
    passage_list_type = pa.list_(pa.struct(dict.fromkeys(Passage._fields, pa.int64())))

    @arrow_udf(f"text string, passages {_PASSAGES_TYPE}")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        chunks = []
        for start, end in bounded_slices(
            pc.binary_length(texts).to_numpy(), WORDS_BATCH_BYTES
        ):
            strings = texts[start:end].to_pylist()
            passage_lists = list(
                _spans_to_passages(strings, span_lists[start:end].to_pylist())
            )
            stripped_texts = [
                _strip_passages(string, passages) if passages else None
                for string, passages in zip(strings, passage_lists)
            ]
            columns = [
                pa.array(stripped_texts, pa.string()),
                pa.array(passage_lists, passage_list_type),
            ]
            chunks.append(pa.StructArray.from_arrays(columns, ["text", "passages"]))
        release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return remove_spans.asNondeterministic()(text, spans)


def _spans_to_passages(
    texts: list[str], span_lists: list[list[dict] | None]
) -> Iterator[list[Passage]]:
    words = split_words(texts)
    for text_start, word_range, spans in zip(
        words.origins, pairwise(words.offsets), span_lists
    ):
        starts, ends = (
            words.starts[slice(*word_range)] - text_start,
            words.ends[slice(*word_range)] - text_start,
        )
        yield [
            Passage(starts[start], ends[end - 1], end - start, n_edits, source_id)
            for start, end, n_edits, source_id in _merge_runs(spans or [])
        ]


def _merge_runs(spans: list[dict]) -> list[list[int]]:
    """Merge consecutive sorted spans that have no edits, share a source and end one word apart."""
    merged = []
    for start, end, n_edits, source_id in map(dict.values, spans):
        if merged and not n_edits and merged[-1][1:] == [end - 1, 0, source_id]:
            merged[-1][1] = end
        else:
            merged.append([start, end, n_edits, source_id])
    return merged


def _strip_passages(text: str, passages: list[Passage]) -> str:
    segments = [text[: passages[0].start]]
    position = passages[0].end
    for passage in passages[1:]:
        segments.append(text[position : passage.start].lstrip())
        position = max(position, passage.end)
    return "".join([*segments, text[position:].lstrip()])
