"""Sample word windows (seeds) from each document and find their first occurrence in the corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, first

from ledgerlake.llm.batches import run_start_mask
from ledgerlake.llm.words import Windows
from ledgerlake.runtime import materialize

SEED_SCHEMA = "seed long, doc_id long, position int, lead_id long, lead_position int"

_NO_WINDOW = np.iinfo(np.uint64).max


def select_minimizers(windows: Windows, width: int) -> np.ndarray:
    """Return indices of full windows with the minimum hash in some run of ``width`` windows.

    Two texts that share ``2 * width - 1`` consecutive words therefore share a seed in that range.
    When the same window repeats consecutively, only about one in every ``width`` is selected.
    """
    is_full = windows.remaining >= width
    hashes = np.where(is_full, windows.hashes, _NO_WINDOW)
    minima = np.pad(hashes, width - 1, constant_values=_NO_WINDOW)
    for combine in (np.minimum, np.maximum):
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = combine(minima[step:], minima[:-step])
            covered = covered + step
    minimizers = np.flatnonzero(is_full & (hashes == minima))
    position_buckets = windows.positions[minimizers] // width
    is_new = (
        run_start_mask(hashes[minimizers])
        | run_start_mask(position_buckets)
        | run_start_mask(windows.texts[minimizers])
    )
    return minimizers[is_new]


def build_seed_columns(
    doc_ids: np.ndarray, windows: Windows, window_indices: np.ndarray
) -> list:
    """Build the ``SEED_SCHEMA`` columns for the selected windows of one batch.

    A seed's first occurrence in the batch is its lead. Later occurrences have a null ``seed`` and
    reference the lead instead.
    """
    seeds = windows.hashes[window_indices].view(np.int64)
    doc_ids, positions = (
        doc_ids[windows.texts[window_indices]],
        windows.positions[window_indices],
    )
    order = np.lexsort((doc_ids, seeds))
    is_first = run_start_mask(seeds[order])
    lead_indices = np.empty_like(order)
    lead_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    is_lead = lead_indices == np.arange(len(lead_indices))
    lead_columns = (
        pa.array(column[lead_indices], mask=is_lead) for column in (doc_ids, positions)
    )
    return [pa.array(seeds, mask=~is_lead), doc_ids, positions, *lead_columns]


def join_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Return ``(doc_id, position, source_id, source_position)`` for each repeat of a seed.

    Each occurrence is joined only to the first, so a seed yields fewer anchors than occurrences.
    Only leads are shuffled by seed: one row per batch, regardless of the seed's frequency.
    """
    seeds = materialize(seeds)
    seed_window = (
        Window.partitionBy("seed")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_repeat = expr("source_id != doc_id OR source_position != position")
    lead_anchors = materialize(
        seeds.filter(col("seed").isNotNull())
        .select(
            "doc_id",
            "position",
            first("doc_id").over(seed_window).alias("source_id"),
            first("position").over(seed_window).alias("source_position"),
        )
        .filter(is_repeat)
    )
    lead_sources = lead_anchors.toDF(
        "lead_id", "lead_position", "source_id", "source_position"
    )
    non_lead_anchors = (
        seeds.filter(col("lead_id").isNotNull())
        .join(lead_sources, ["lead_id", "lead_position"], "left")
        .select(
            "doc_id",
            "position",
            coalesce("source_id", "lead_id").alias("source_id"),
            coalesce("source_position", "lead_position").alias("source_position"),
        )
    )
    return lead_anchors.union(non_lead_anchors.filter(is_repeat))
