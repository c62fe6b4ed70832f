"""Audit and repair SCD Type 2 dimensions: size, duplicate rows and keys, and invalid intervals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)

from ledgerlake.functions.columns import all_not_null
from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.snapshots import Dimension
from ledgerlake.operators.timelines import timeline_from_versions


def dimension_churn(dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Count opened, closed and active versions per dimension and change date.

    A load that closes far more versions than usual suggests an incomplete snapshot. Empty intervals
    are ignored. The running total is computed over one row per day.
    """
    boundary_columns = ["valid_from_date", "valid_to_date"]
    intervals = union_all(
        versions.select(lit(dimension.name).alias("dimension"), *boundary_columns)
        for dimension, versions in dimensions.items()
    )
    is_start = col("end") == "valid_from_date"
    cumulative_window = Window.partitionBy("dimension").orderBy("change_date")
    return (
        intervals.filter(col("valid_from_date") < col("valid_to_date"))
        .unpivot("dimension", boundary_columns, "end", "change_date")
        .filter(col("change_date") != lit(OPEN_END_DATE))
        .groupBy("dimension", "change_date")
        .agg(
            count_if(is_start).alias("n_opened"), count_if(~is_start).alias("n_closed")
        )
        .withColumn(
            "n_valid", F.sum(col("n_opened") - col("n_closed")).over(cumulative_window)
        )
    )


def find_duplicate_rows(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return versions stored more than once under different IDs, with their row counts."""
    return (
        versions.groupBy(
            *dimension.values, "valid_from_date", "valid_to_date", "is_current"
        )
        .agg(count("*").alias("n_rows"))
        .filter(col("n_rows") > 1)
    )


def find_duplicate_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return keys with multiple versions. This is normal history unless ``n_current`` exceeds 1."""
    return (
        versions.groupBy(*dimension.keys)
        .agg(count("*").alias("n_rows"), count_if("is_current").alias("n_current"))
        .filter(col("n_rows") > 1)
    )


def find_overlapping_intervals(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct validity intervals that overlap another version of the same key.

    With intervals sorted by start date, one overlaps if it is duplicated, starts before an earlier
    one ends, or ends after the next one starts. This avoids comparing versions pairwise.
    """
    start = col("valid_from_date")
    end = col("valid_to_date")
    key_window = Window.partitionBy(*dimension.keys).orderBy(start, end)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    overlaps = (
        (col("count") > 1)
        | (start < F.max(end).over(preceding_window))
        | (end > lead(start).over(key_window))
    )
    return (
        versions.filter(all_not_null(*dimension.keys) & (start < end))
        .groupBy(*dimension.keys, start, end)
        .count()
        .withColumn("overlaps", overlaps)
        .filter("overlaps")
        .drop("count")
    )


def find_interval_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and failed check of its key, validity interval or current flag."""
    start = col("valid_from_date")
    end = col("valid_to_date")
    violations = {
        "null_key": ~all_not_null(*dimension.keys),
        "empty_interval": end <= start,
        "flag_mismatch": col("is_current") != (end == lit(OPEN_END_DATE)),
        "overlap": col("overlaps"),
    }
    join_keys = [*dimension.keys, "valid_from_date", "valid_to_date"]
    return (
        versions.join(
            find_overlapping_intervals(versions, dimension), join_keys, "left"
        )
        .select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id_column).alias("version_id"),
            explode(
                array(*(when(cond, name) for name, cond in violations.items()))
            ).alias("fault"),
        )
        .filter(all_not_null("fault"))
    )


def repair_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild the dimension history without the violations above, dropping the ID column.

    Validity intervals take precedence over current flags. Overlaps are resolved by latest start
    date, then by highest ID. Adjacent intervals with equal values are merged into one version.
    """
    ranked_columns = [dimension.id_column, *dimension.tracked]
    spans = timeline_from_versions(versions, dimension.keys, ranked_columns)
    key_window = Window.partitionBy(*dimension.keys).orderBy("span_from")
    tracked_values = struct(*dimension.tracked)
    is_adjacent = equal_null("span_from", lag("span_to").over(key_window))
    extends_previous = is_adjacent & tracked_values.eqNullSafe(
        lag(tracked_values).over(key_window)
    )
    return (
        spans.withColumn("continues", extends_previous)
        .withColumn("run", count_if(~col("continues")).over(key_window))
        .groupBy(*dimension.values, "run")
        .agg(
            F.min("span_from").alias("valid_from_date"),
            F.max("span_to").alias("valid_to_date"),
        )
        .withColumn("is_current", col("valid_to_date") == lit(OPEN_END_DATE))
        .drop("run")
    )
