"""Split and shuffle sizing that keeps tasks on flat tables small, regardless of table size.

Spark sizes a task by on-disk bytes, up to 128 MB by default. Flat rows take about 20x their Parquet
size in memory, and a task that sorts or groups them before a shuffle holds its entire split.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources.filesystem import estimate_stored_bytes

# Approximate on-disk size of one million flat rows.
SPLIT_BYTES = 8 * 1024**2
MAX_FILES_PER_SPLIT = 16
# With adaptive query execution, the second setting takes precedence when set.
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def read_with_small_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read a file ``scan`` in splits of at most ``SPLIT_BYTES``. Row groups are never split.

    Split size depends on the config of the session that created the scan, so it is created in a
    clone of ``spark`` to avoid affecting other scans. The result is bound to ``spark`` itself.
    """
    df = scan(spark)
    if estimate_stored_bytes(df) <= SPLIT_BYTES:
        return df
    session = _clone_session(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set(
        "spark.sql.files.openCostInBytes", SPLIT_BYTES // MAX_FILES_PER_SPLIT
    )
    small_splits_df = scan(session)
    if small_splits_df.rdd.getNumPartitions() <= df.rdd.getNumPartitions():
        return df
    # A union or a global view would also rebind the DataFrame, but would drop ``_metadata``.
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, small_splits_df._jdf.logicalPlan()),
        spark,
    )


def session_for_shuffle(df: DataFrame) -> SparkSession:
    """Return a session with at least one shuffle partition per input split of a table scan.

    Reuses the DataFrame's session if it has enough partitions, and clones it otherwise. Unlike
    ``repartition``, this sizes every shuffle in a query and keeps map-side aggregation of hot keys.
    """
    spark = df.sparkSession
    n_splits = math.ceil(estimate_stored_bytes(df) / SPLIT_BYTES)
    counts = _partition_counts(spark)
    if n_splits <= min(counts.values()):
        return spark
    session = _clone_session(spark)
    for name, count in counts.items():
        session.conf.set(name, max(count, n_splits))
    return session


def bypass_merge_partition_limit(spark: SparkSession) -> int | None:
    """Return the bypass merge threshold if the shuffle partition count exceeds it, else ``None``.

    Above the threshold, a task buffers its entire output in memory to sort it by partition.
    """
    threshold = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return threshold if 0 < threshold < max(_partition_counts(spark).values()) else None


def _partition_counts(spark: SparkSession) -> dict[str, int]:
    counts = {name: spark.conf.get(name) for name in _PARTITION_SETTINGS}
    return {name: int(count) for name, count in counts.items() if count}


def _clone_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
