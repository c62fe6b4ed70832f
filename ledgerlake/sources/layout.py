"""Writers that control a table's file layout."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from ledgerlake.functions.columns import ColumnOrName, column
from ledgerlake.sources.filesystem import Location

TARGET_FILE_BYTES = 128 * 1024**2


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` has visible entries besides part files.

    Spark clears the directory before overwriting, so a mistyped path could delete unrelated data.
    """
    for name in Location(df.sparkSession, path).names():
        if not name.startswith("part-"):
            raise FileExistsError(
                f"{path} holds {name!r}, which is no file of a table to replace."
            )
    return df.write.mode("overwrite")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_rebalanced(
    df: DataFrame, path: str, stored_bytes: int, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Overwrite ``path`` with evenly sized files. ``stored_bytes`` is the Parquet size of ``df``.

    Round-robin repartitioning keeps uneven input files and key skew from affecting the output.
    """
    return write_table(
        df.repartition(max(1, math.ceil(stored_bytes / target_bytes))), path
    )


def clustered(df: DataFrame, sort_cols: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition ``df`` by ``sort_cols`` and sort within each partition."""
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def write_clustered(
    df: DataFrame, path: str, key: str, spread_by: ColumnOrName
) -> DataFrame:
    """Overwrite ``path`` with files clustered by ``key``, so that lookups can skip most files.

    A key with too many rows for one file is split by ``spread_by``, which must be deterministic.
    """
    clustered_df = clustered(
        df.withColumn("_spread", column(spread_by)), [key, "_spread"]
    )
    return write_table(clustered_df.drop("_spread"), path)
