"""Packing of tokenized documents into training sequences with minimal padding.

Documents longer than a sequence are split into pieces. Spark builds a histogram of piece lengths,
and a small linear program turns it into packing patterns. Each piece's rank among pieces of the
same length then determines its sequence and offset.

Some length distributions pack poorly, such as many duplicates that each fill just over half a
sequence. The patterns with the most padding are then concatenated without padding and split at
sequence boundaries.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    substring,
    when,
)

from ledgerlake.llm.batches import (
    as_binary_array,
    long_column,
    map_texts,
    get_list_indices,
    release_memory,
    sanitize_text,
)
from ledgerlake.llm.cutting_stock import (
    Pattern,
    plan_patterns,
    split_patterns_by_padding,
)
from ledgerlake.llm.tokenizing import TOKEN_ID, broadcast_encoder
from ledgerlake.operators.numbering import number_rows
from ledgerlake.runtime import materialize

CAPACITY = 1024
# Optimality gap at which the linear program stops, as a fraction of the sequence count.
TOLERANCE = 0.001
# Maximum padding per token allowed in order to avoid splitting pieces.
MAX_PADDING = 0.01

# Use small batches, since token ids are larger than their text and are all returned to Spark.
_BATCH_BYTES = 2 * 1024**2
_CACHE_BYTES = 20 * 1024**2
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_pattern",
    "first_position",
    "stride",
)


class _Ranking(NamedTuple):
    """Materialized pieces, their ranks by length, and a histogram of piece lengths."""

    pieces: DataFrame
    ranks: DataFrame
    histogram: Mapping[int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Pack documents with ``split_documents`` and ``place_pieces``, retaining the token ids."""
    pieces = split_documents(documents, tokenizer_path, end_id, capacity)
    return place_pieces(pieces, capacity, max_padding=max_padding)


def split_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Split ``(doc_id, text)`` rows into ``(doc_id, start, length, ids, doc_tokens)`` pieces.

    Each document is tokenized, terminated with ``end_id`` and split every ``capacity`` tokens. Null
    or empty text yields only ``end_id``. Duplicate rows and null ids are processed normally.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, _CACHE_BYTES)

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder.get().encode(batch["text"], end_id)
        release_memory()
        n_tokens = np.diff(offsets)
        row_indices, piece_indices = get_list_indices(-(-n_tokens // capacity))
        starts = piece_indices * capacity
        bounds = np.append(offsets[row_indices] + starts, len(ids))
        pieces = as_binary_array(ids, bounds)
        return [
            batch["doc_id"].take(row_indices),
            starts,
            np.diff(bounds),
            pieces,
            n_tokens[row_indices],
        ]

    return map_texts(
        documents.select(long_column("doc_id"), sanitize_text()),
        tokenize_and_split,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
        _BATCH_BYTES,
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    tolerance: float = TOLERANCE,
    max_padding: float = MAX_PADDING,
    digest: Column | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row of ``(doc_id, start, length, ids, ...)``.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of
    equal length are ordered by ``doc_id`` and ``start``; duplicate rows each get their own
    position. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are
    preserved. Empty input produces empty output.

    Total padding is less than ``max_padding`` per token plus one sequence. If needed to meet this
    bound, some pieces are split into two rows. Set ``max_padding`` to infinity to disable this.

    If given, the ``digest`` expression replaces ``ids`` in the output. The token ids are then
    neither materialized nor shuffled, unless pieces must be split, which recomputes ``pieces``.
    """

    def apply_digest(df: DataFrame) -> DataFrame:
        return df if digest is None else df.withColumn("ids", digest)

    ranking = _rank_pieces(apply_digest(pieces))
    patterns = plan_patterns(ranking.histogram, capacity, tolerance)
    padded, unpadded = split_patterns_by_padding(patterns, capacity, max_padding)
    slots = list(_iter_slots(padded, unpadded, ranking.histogram, capacity))
    columns = ("piece.*", "sequence_id", "offset")
    if not unpadded:
        return _assign_positions(ranking, slots, capacity).select(*columns)
    ranking_with_ids = ranking if digest is None else _rank_pieces(pieces)
    return apply_digest(
        _split_overflowing_pieces(
            _assign_positions(ranking_with_ids, slots, capacity), capacity
        ).select(*columns)
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Build ``(sequence_id, ids, n_tokens, doc_ids, offsets)`` from ``pack_documents`` output.

    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which is already a
    valid batch shape. ``offsets`` holds each piece's start position, for attention masks.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, TOKEN_ID).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(token_ids, (padded_length * TOKEN_ID.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _rank_pieces(pieces: DataFrame) -> _Ranking:
    piece_struct = struct("*").dropFields("sequence_id", "offset").alias("piece")
    materialized = materialize(
        pieces.select(piece_struct, monotonically_increasing_id().alias("row"))
    )
    keys = materialized.select("piece.length", "piece.doc_id", "piece.start", "row")
    return _Ranking(
        materialized, *number_rows(keys, keys.columns, "rank", start=0, kind="length")
    )


def _iter_slots(
    padded: list[Pattern],
    unpadded: list[Pattern],
    histogram: Mapping[int, int],
    capacity: int,
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each piece length in each pattern.

    Positions are global token offsets across all sequences. Repeats of a pattern are ``stride``
    tokens apart.
    """
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    strides = [capacity] * len(padded) + [pattern.n_tokens for pattern in unpadded]
    pattern_start = 0
    for (piece_counts, n_repeats), stride in zip(padded + unpadded, strides):
        position = pattern_start
        for length, per_pattern in sorted(piece_counts.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_pattern * n_repeats
            yield length, first_rank, next_rank[length], per_pattern, position, stride
            position += per_pattern * length
        pattern_start += n_repeats * stride


def _assign_positions(
    ranking: _Ranking, slots: list[tuple[int, ...]], capacity: int
) -> DataFrame:
    """Return each piece's start position as ``(piece, sequence_id, offset)``."""
    # Each pricing step adds at most one pattern per length, so capacity bounds this table's size.
    slot_columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    spark = ranking.pieces.sparkSession
    slot_table = spark.createDataFrame(pa.table(list(slot_columns), _SLOT_COLUMNS))
    position_expr = (
        "first_position + turn div per_pattern * stride + turn % per_pattern * length"
    )
    positions = (
        ranking.ranks.join(broadcast(slot_table), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn("turn", col("rank") - col("first_rank"))
        .select("row", expr(position_expr).alias("position"))
    )
    return ranking.pieces.join(positions, "row").selectExpr(
        "piece",
        f"position div {capacity} AS sequence_id",
        f"position % {capacity} AS offset",
    )


def _split_overflowing_pieces(placed_pieces: DataFrame, capacity: int) -> DataFrame:
    """Split pieces at sequence boundaries, moving overflow to the start of the next sequence."""
    head_length = least("piece.length", capacity - col("offset"))
    parts = placed_pieces.withColumn("fitting", head_length).selectExpr(
        "piece",
        """stack(2,
            0L, fitting, sequence_id, offset,
            fitting, piece.length - fitting, sequence_id + 1, 0L
        ) AS (skipped, length, sequence_id, offset)""",
    )
    part_start = col("skipped")
    length = col("length")
    ids = substring(
        "piece.ids", part_start * TOKEN_ID.itemsize + 1, length * TOKEN_ID.itemsize
    )
    part = (
        col("piece")
        .withField("start", col("piece.start") + part_start)
        .withField("length", length)
        .withField("ids", ids)
    )
    return parts.filter(length > 0).select(part.alias("piece"), "sequence_id", "offset")
