"""Helpers for handling skewed join keys and pre-filtering join inputs."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from ledgerlake.functions.columns import any_of
from ledgerlake.runtime import materialize

ROWS_PER_PIECE = 2000

# Maximum number of 64-bit words (one per row) in the Bloom filter, regardless of key count.
BLOOM_FILTER_WORDS = 2**20

_UNBOUNDED_PARTITIONS = 2**31 - 1


def prepare_for_skew_join(grouped: DataFrame) -> DataFrame:
    """Keep a DataFrame that was just grouped by the join key eligible for AQE skew handling.

    AQE splits a hot key only if both sides come directly from a shuffle. A grouped side would skip
    its shuffle, sending all of the other side's rows for that key to one task. This no-op coalesce
    makes Spark discard the known partitioning, so it shuffles and measures the side's actual size.
    """
    return grouped.coalesce(_UNBOUNDED_PARTITIONS)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, by whether its integer ``key_col`` may be in ``keys``.

    The second DataFrame is guaranteed to have no matches, so only the first needs to be joined.
    This helps with selective joins on wide rows. The filter is a bitmap of bounded size; a key
    range wider than the bitmap only adds false positives to the first DataFrame.
    """
    word_index = pmod(shiftright(key_col, 6), BLOOM_FILTER_WORDS)
    bit = call_function("shiftleft", lit(1).cast("long"), pmod(key_col, 64).cast("int"))
    bloom_filter = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = coalesce(col("_bits").bitwiseAND(bit) != 0, lit(False))
    return joined.filter(might_match).select(df.columns), joined.filter(
        ~might_match
    ).select(df.columns)


def build_key_range_filter(
    keys: DataFrame, key_col: str, max_ranges: int = 256
) -> Column:
    """Build a predicate covering all the distinct ``keys`` that can be pushed down to skip pages.

    Uses up to ``max_ranges`` equal-frequency ranges. With few keys, each gets its own range.
    """
    percentiles = ", ".join(str((i + 1) / max_ranges) for i in range(max_ranges))
    boundaries = keys.agg(
        percentile_approx(key_col, expr(f"array({percentiles})"))
    ).first()[0]
    boundaries = from_json(
        lit(json.dumps(sorted(set(boundaries or [])))), "array<bigint>"
    )
    range_index = size(F.filter(boundaries, lambda boundary: boundary < col(key_col)))
    ranges = keys.groupBy(range_index).agg(F.min(key_col), F.max(key_col)).collect()
    return any_of([col(key_col).between(lower, upper) for _, lower, upper in ranges])


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_piece: int = ROWS_PER_PIECE,
) -> DataFrame:
    """Inner join on ``keys``, using salting to handle keys that may be skewed on both sides.

    AQE detects skew by input size, so it misses keys with modest input but huge output. For each
    key that is hot on the left, both sides are hashed by row content into salt buckets of about
    ``rows_per_piece`` rows, and each pair of buckets is joined independently.

    ``left`` is counted eagerly, so materialize it first if it is expensive. Falls back to a plain
    join if it has no hot keys.
    """
    keys = list(keys)

    def count_salt_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            ceil(count("*") / rows_per_piece).alias(output_col)
        )

    hot_keys = count_salt_buckets(left, "_left").filter(col("_left") > 1)
    if hot_keys.isEmpty():
        return left.join(right, keys)
    salt_counts = materialize(
        hot_keys.join(count_salt_buckets(right, "_right"), keys, "left")
    )

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts = (
            prepare_for_skew_join(df)
            .join(salt_counts, keys, "left")
            .fillna({salt_col: 1, other_salt_col: 1})
        )
        return with_counts.select(
            *df.columns,
            pmod(xxhash64(*df.columns), salt_col).alias(salt_col),
            explode(sequence(lit(0), col(other_salt_col) - 1)).alias(other_salt_col),
        )

    salted_keys = [*keys, "_left", "_right"]
    # An explicit partition count stops AQE from coalescing small salt buckets back together.
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = add_salt(left, "_left", "_right").repartition(
        n_partitions, *salted_keys
    )
    return salted_left.join(add_salt(right, "_right", "_left"), salted_keys).drop(
        "_left", "_right"
    )
