"""Skew-aware repartitioning that lets several per-group operations share one shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    pmod,
    spark_partition_id,
    xxhash64,
)

PARTITIONS_PER_SPLIT = 2
# Fraction by which a partition may exceed the mean size. Caps it at 3/4 of an average input split.
MAX_EXCESS = 0.5
# Repartitioning is not worthwhile if map-side aggregation can drop this fraction of the rows.
MAX_DUPLICATE_RATIO = 1 / 3
# Row counts are collected per target partition, or in this many hash buckets if that is fewer.
MAX_BUCKETS = 4096


def partition_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda part: part,
) -> list[DataFrame]:
    """Split ``df`` into one or two DataFrames with disjoint groups, for aggregation by ``keys``.

    The first is repartitioned by ``group_cols``, which must be a subset of ``keys``. Aggregation
    and later per-group steps reuse that shuffle, and co-located rows compress better.

    Rows in skewed buckets are returned unshuffled as a second DataFrame, which Spark aggregates
    map-side and then shuffles by the full key. Repartitioning is skipped entirely if the input
    splits contain many duplicates.

    ``df`` is counted eagerly, so materialize it first if it is expensive. The counts affect only
    the plan, never the result. ``transform`` filters or converts each part after the count and
    before the shuffle; it must not modify ``group_cols``.
    """
    n_splits = df.rdd.getNumPartitions()
    if n_splits < 2:
        return [transform(df)]
    n_partitions = PARTITIONS_PER_SPLIT * n_splits
    n_buckets = min(n_partitions, MAX_BUCKETS)
    bucket = pmod(F.hash(*group_cols), n_buckets)
    bucket_stats = _collect_bucket_stats(df, bucket, keys)

    n_rows = sum(stats.n_rows for stats in bucket_stats)
    skew_threshold = n_rows / n_buckets + MAX_EXCESS * n_rows / n_partitions
    balanced = [stats for stats in bucket_stats if stats.n_rows <= skew_threshold]
    if sum(stats.n_repeats for stats in balanced) >= MAX_DUPLICATE_RATIO * sum(
        stats.n_rows for stats in balanced
    ):
        return [transform(df)]

    skewed_buckets = [
        stats.bucket for stats in bucket_stats if stats.n_rows > skew_threshold
    ]
    repartitioned = transform(df.filter(~bucket.isin(skewed_buckets))).repartition(
        n_partitions, *group_cols
    )
    return (
        [repartitioned, transform(df.filter(bucket.isin(skewed_buckets)))]
        if skewed_buckets
        else [repartitioned]
    )


def _collect_bucket_stats(
    df: DataFrame, bucket: Column, keys: Sequence[str]
) -> list[Row]:
    """Collect each bucket's row count and approximate count of duplicate keys within splits."""
    split_key_hash = xxhash64(spark_partition_id(), *keys)
    n_duplicates = count("*") - approx_count_distinct("key", rsd=0.1)
    return (
        df.select(bucket.alias("bucket"), split_key_hash.alias("key"))
        .groupBy("bucket")
        .agg(count("*").alias("n_rows"), n_duplicates.alias("n_repeats"))
        .collect()
    )
