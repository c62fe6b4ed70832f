"""Assign consecutive row numbers without moving a whole table or skewed group to one task."""

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from ledgerlake.functions.columns import ColumnOrName
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import checkpoint

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and the row count for each value of the ``kind`` column."""

    rows: DataFrame
    sizes: Counter


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 1,
    kind: str | None = None,
) -> NumberedRows:
    """Add row numbers from ``start`` as ``output_col``. The ``order_by`` sort must have no ties.

    Rows are range-partitioned, numbered within each partition, then offset by the sizes of the
    preceding partitions. Range bounds are sampled, so the sorted rows are checkpointed to ensure a
    retried task sees the same rows. One count is collected per partition and value of ``kind``,
    which should be a low-cardinality column.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_BITS).cast("int")
    partition_counts = Counter()
    kind_counts = Counter()
    for index, value, count in (
        sorted_df.groupBy(partition_id, kind or lit("")).count().collect()
    ):
        partition_counts[index] += count
        kind_counts[value] += count
    ordered_counts = (
        partition_counts[index] for index in range(max(partition_counts, default=0))
    )
    offsets_json = json.dumps(list(accumulate(ordered_counts, initial=start)))
    offset = get(from_json(lit(offsets_json), "array<bigint>"), partition_id)
    row_number = offset + col("_slot") % (1 << _ROW_BITS)
    return NumberedRows(
        sorted_df.withColumn(output_col, row_number).drop("_slot"), kind_counts
    )


def number_within_groups(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a 1-based row number ``output_col`` and ``group_size`` per non-null ``group_col``.

    Unlike a window function, this lets one group span any number of tasks.
    """
    numbered = number_rows(df, [group_col, *order_by], output_col).rows
    group_stats = numbered.groupBy(group_col).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    row_number = col(output_col) - col("_first") + 1
    return (
        numbered.join(prepare_for_skew_join(group_stats), group_col)
        .withColumn(output_col, row_number)
        .drop("_first")
    )
