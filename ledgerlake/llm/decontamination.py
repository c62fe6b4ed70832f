"""Detect benchmark items in documents, either verbatim or with different numbers, names and units.

Both sides are tokenized as literal text and as templates, and their windows are joined by hash.
A template match counts only if its slots are substituted consistently: values that are equal in the
item must be equal in the document, and distinct values must stay distinct.

A window may occur in many documents and many items. To limit join fan-out, each document is first
reduced to a trace: its windows that occur in the benchmark, with slot values encoded in order of
first appearance. Copies of a passage produce the same trace even if their values differ, so traces
are deduplicated before being joined to the items.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerlake.llm.batches import (
    concat_columns,
    long_column,
    map_texts,
    lengths_to_offsets,
    run_start_mask,
    sanitize_text,
)
from ledgerlake.llm.question_templates import Tokens, tokenize_literal_and_template
from ledgerlake.llm.words import WORDS_BATCH_BYTES, mix64, hash_word_windows
from ledgerlake.operators.joins import salted_join
from ledgerlake.runtime import materialize, materialize_and_clean_up

# Cap the Bloom filter at 32 MB. A very large benchmark only sends more false positives to the join.
_MAX_FILTER_WORDS = 2**22
# Bit offsets of the four hash fields that select which bits to set in a filter word.
_FILTER_SHIFTS = (32, 38, 44, 50)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for detecting benchmark contamination.

    A document is contaminated if matching windows cover at least ``min_words`` words of an item, or
    the entire item. Windows span ``window`` tokens, or the whole item if it is shorter. Items below
    ``min_item_words`` are skipped as too generic. ``min_consistency`` is the minimum fraction of an
    occurrence's slots that must follow a one-to-one substitution of the item's values.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5
    min_consistency: float = 0.8

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_words <= self.window:
            raise ValueError(f"A window must hold the shortest item: {self}")


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Flag each ``(doc_id, text)`` document that matches an ``(item_id, text)`` benchmark item.

    Returns one row per input row with ``doc_id``, ``contaminated`` and ``n_items``, plus details of
    the best match (most matched words, ties broken by lowest ID): ``item_id``, ``matched_words``,
    ``coverage`` of the item, and ``reparameterised`` (true if some words match only as a template).

    Null and empty texts never match on either side. Duplicate documents and documents with a null
    ID are evaluated normally. Duplicate items count once, and item IDs may be null. An empty
    benchmark flags nothing, and an empty ``documents`` input produces an empty result.
    """
    rows = documents.select(long_column("doc_id"), _row_key())
    return rows.join(
        _find_contaminated_rows(documents, benchmark, rules), "row_key", "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.matched_words", lit(0)).alias("matched_words"),
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated_keys = materialize_and_clean_up(
        documents.sparkSession,
        lambda: _find_contaminated_rows(documents, benchmark, rules).select("row_key"),
    )
    rows = documents.select(_row_key(), struct("*").alias("row"))
    return rows.join(contaminated_keys, "row_key", "left_anti").select("row.*")


def _row_key() -> Column:
    return xxhash64("doc_id", "text").alias("row_key")


def _find_contaminated_rows(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return ``(row_key, n_items, best)`` for each contaminated document."""
    items = materialize(_extract_item_windows(benchmark, rules))
    traces = materialize(_build_match_traces(documents, items))
    windows = materialize(
        traces.dropDuplicates(["trace"]).select("trace", inline("windows"))
    )
    trace_scores = materialize(
        _score_traces(salted_join(windows, items, ["window"]), rules)
    )
    return traces.join(trace_scores, "trace").select("row_key", "n_items", "best")


def _build_match_traces(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each document's ``windows`` that occur in the benchmark and hash them as ``trace``.

    The size of each collected array is bounded by the document's length.
    """
    matched = _extract_document_windows(documents, items).join(
        items, "window", "left_semi"
    )
    by_row = matched.groupBy("row_key").agg(
        sort_array(collect_set(struct("window", "position", "values"))).alias(
            "windows"
        ),
        F.min("position").alias("origin"),
    )
    relative_windows = transform(
        "windows",
        lambda window: window.withField("position", window.position - col("origin")),
    )
    windows = by_row.select("row_key", relative_windows.alias("windows"))
    return windows.withColumn("trace", xxhash64("windows"))


def _score_traces(matches: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Return ``(trace, n_items, best)`` for each trace that meets the contamination thresholds.

    The size of each intermediate array is bounded by the item's length.
    """

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    group_keys = ("trace", "item_key", "item_id", "item_words")
    # Template windows belong to the same occurrence if they share a document-to-item offset.
    occurrence = (col("position") - col("item_position")).alias("occurrence")
    occurrences = matches.groupBy(*group_keys, occurrence).agg(
        collect_set(struct("first_word", "last_word")).alias("spans"),
        collect_union(arrays_zip("slots", "item_values", "values")).alias("fillings"),
    )
    words = flatten(transform("spans", lambda s: sequence(s.first_word, s.last_word)))
    n_verbatim = when(col("occurrence").isNull(), size("words")).otherwise(0)
    hits = (
        occurrences.where(_slot_consistency() >= rules.min_consistency)
        .withColumn("words", array_distinct(words))
        .groupBy(*group_keys)
        .agg(
            size(collect_union(col("words"))).cast("long").alias("matched_words"),
            F.max(n_verbatim).alias("verbatim_words"),
        )
        .where(col("matched_words") >= least("item_words", lit(rules.min_words)))
    )
    coverage = (col("matched_words") / col("item_words")).alias("coverage")
    is_variant = (col("matched_words") > col("verbatim_words")).alias("reparameterised")
    summary = struct(
        -col("matched_words"), "item_id", "matched_words", coverage, is_variant
    )
    return hits.groupBy("trace").agg(
        count("*").alias("n_items"), F.min(summary).alias("best")
    )


def _slot_consistency() -> Column:
    """Return the fraction of an occurrence's slots that follow a one-to-one substitution.

    An occurrence with no slots scores 1.
    """

    def n_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    old = col("fillings.item_values")
    new = col("fillings.values")
    n_conflicts = n_distinct(arrays_zip(old, new)) - least(
        n_distinct(old), n_distinct(new)
    )
    return 1 - n_conflicts / greatest(size("fillings"), lit(1))


def _extract_item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for is_template, tokens in enumerate(
            tokenize_literal_and_template(batch["text"].to_pylist())
        ):
            word_offsets = tokens.word_bounds[tokens.offsets]
            widths = np.minimum(np.diff(tokens.offsets), rules.window)
            for width in range(rules.min_item_words, rules.window + 1):
                windows = hash_word_windows(tokens.hashes, tokens.offsets, width)
                is_candidate = (widths[windows.texts] == width) & (
                    windows.remaining >= width
                )
                indices, is_slot, values = _select_usable_windows(
                    tokens, is_candidate, width, is_template
                )
                item_indices = windows.texts[indices]
                positions = windows.positions[indices]
                yield [
                    *batch.drop_columns(["text"]).take(item_indices).columns,
                    np.diff(word_offsets)[item_indices],
                    windows.hashes[indices].view(np.int64),
                    np.full(len(indices), width),
                    positions,
                    tokens.word_bounds[indices] - word_offsets[item_indices],
                    tokens.word_bounds[indices + width]
                    - word_offsets[item_indices]
                    - 1,
                    _select_slot_values(positions[:, None] + np.arange(width), is_slot),
                    _select_slot_values(values, is_slot),
                ]

    item_key = xxhash64("item_id", "text").alias("item_key")
    return map_texts(
        benchmark.select(item_key, long_column("item_id"), sanitize_text()).distinct(),
        lambda batch: concat_columns(process_batch(batch)),
        "item_key long, item_id long, item_words long, window long, width int, item_position int, "
        "first_word int, last_word int, slots array<int>, item_values array<long>",
        WORDS_BATCH_BYTES,
    )


def _extract_document_windows(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Extract document windows, pruning them with a benchmark Bloom filter before the shuffle.

    Verbatim windows match regardless of location, so their position is null.
    """
    n_windows, widths = items.agg(count("*"), collect_set("width")).first()
    bloom_bc = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, n_windows)
    )

    def process_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for is_template, tokens in enumerate(
            tokenize_literal_and_template(batch["text"].to_pylist())
        ):
            for width in widths or [1]:
                windows = hash_word_windows(tokens.hashes, tokens.offsets, width)
                is_candidate = _may_contain(bloom_bc.value, windows.hashes)
                is_candidate &= windows.remaining >= width
                indices, is_slot, values = _select_usable_windows(
                    tokens, is_candidate, width, is_template
                )
                text_indices = windows.texts[indices]
                values[is_slot] = _factorize_per_text(
                    values[is_slot], text_indices[np.nonzero(is_slot)[0]]
                )
                yield [
                    batch["row_key"].take(text_indices),
                    windows.hashes[indices].view(np.int64),
                    pa.array(windows.positions[indices], mask=~is_slot.any(axis=1)),
                    _select_slot_values(values, is_slot),
                ]

    return map_texts(
        documents.select(_row_key(), sanitize_text()),
        lambda batch: concat_columns(process_batch(batch)),
        "row_key long, window long, position int, values array<long>",
        WORDS_BATCH_BYTES,
    )


def _select_usable_windows(
    tokens: Tokens, is_candidate: np.ndarray, width: int, is_template: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, slot masks and slot values of usable candidates, one row per window.

    Template windows are dropped if they have no slots (equivalent to a verbatim window) or are more
    than half slots (too generic to match on).
    """
    indices = np.flatnonzero(is_candidate)
    values = tokens.values[indices[:, None] + np.arange(width)].view(np.int64)
    if is_template:
        n_slots = np.count_nonzero(values, axis=1)
        is_usable = (n_slots > 0) & (2 * n_slots <= width)
        indices = indices[is_usable]
        values = values[is_usable]
    return indices, values != 0, values


def _factorize_per_text(values: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Encode each text's distinct values as 0-based codes in order of first appearance.

    ``texts`` holds the text index of each value and must be sorted in ascending order.
    """
    codes, _ = pd.factorize(values + mix64(texts.astype(np.uint64)).view(np.int64))
    return codes - np.maximum.accumulate(codes * run_start_mask(texts))


def _select_slot_values(matrix: np.ndarray, is_slot: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_slot.sum(axis=1)), matrix[is_slot]
    )


def _build_bloom_filter(items: DataFrame, n_windows: int) -> np.ndarray:
    words = np.zeros(min(4 << n_windows.bit_length(), _MAX_FILTER_WORDS), np.int64)
    bits = (
        expr(f"shiftleft(1L, int(window >> {shift} & 63))") for shift in _FILTER_SHIFTS
    )
    word_masks = (
        items.groupBy(pmod("window", len(words)))
        .agg(bit_or(reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)))
        .toArrow()
    )
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return words.view(np.uint64)


def _may_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom_filter.take(hashes.view(np.int64) & (len(bloom_filter) - 1))
    candidates = np.flatnonzero(words)
    for shift in _FILTER_SHIFTS:
        bit = (hashes[candidates] >> np.uint64(shift)) & np.uint64(63)
        candidates = candidates[(words[candidates] >> bit) & np.uint64(1) == 1]
    mask = np.zeros(len(hashes), bool)
    mask[candidates] = True
    return mask
