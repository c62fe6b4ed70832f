"""Point-in-time lookups that neither drop nor duplicate rows.

The lookup side is first reduced to a *timeline* of non-overlapping ``[span_from, span_to)`` spans
per key. A key has at most one span per calendar day regardless of its source row count, so a
lookup is a many-to-one join whose hot keys AQE can split.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    date_sub,
    explode,
    get,
    inline,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerlake.functions.columns import all_of, all_not_null, max_struct
from ledgerlake.functions.dates import OPEN_END_DATE
from ledgerlake.runtime import materialize

SPANS_PER_EPOCH = 16


def timeline_from_changes(
    changes: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Build a timeline in which each row is valid from ``date_col`` until the key's next row.

    Rows must be unique by key and date. Each key's last span has a null end.
    """
    next_change_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return changes.withColumn("span_to", next_change_date).withColumnRenamed(
        date_col, "span_from"
    )


def timeline_from_versions(
    versions: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build a dimension's timeline, taking ``value_cols`` from the version in effect on each date.

    Overlaps are resolved by latest start date, then by greatest values. Versions are deduplicated
    to one per interval before being collected per key, so the array size grows with the number of
    load dates rather than the number of rows.
    """
    start, end = "valid_from_date", "valid_to_date"
    intervals = (
        versions.filter(all_not_null(*keys) & (col(start) < col(end)))
        .groupBy(*keys, start, end)
        .agg(max_struct([start, *value_cols, end]).alias("version"))
        .groupBy(*keys)
        .agg(collect_list("version").alias("versions"))
        .withColumn(
            "cuts", sort_array(array_union(f"versions.{start}", f"versions.{end}"))
        )
    )

    def build_span(boundary: Column, index: Column) -> Column:
        active_versions = F.filter(
            "versions",
            lambda version: (version[start] <= boundary) & (boundary < version[end]),
        )
        return struct(
            boundary.alias("span_from"),
            get("cuts", index + 1).alias("span_to"),
            array_max(active_versions).alias("version"),
        )

    return (
        intervals.select(*keys, inline(transform("cuts", build_span)))
        .filter(all_not_null("version"))
        .select(
            *keys, "span_from", "span_to", *(f"version.{name}" for name in value_cols)
        )
    )


def join_as_of(
    df: DataFrame, timeline: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Left join each row to its key's timeline values as of ``date_col``.

    The join key includes an epoch (a date range bucket), so each row is compared with only a few of
    its key's spans regardless of history length.
    """
    timeline = materialize(timeline)
    boundaries = _epoch_boundaries(timeline, keys)
    last_day = coalesce(date_sub("span_to", 1), lit(OPEN_END_DATE))
    epochs = sequence(
        _epoch_index(col("span_from"), boundaries), _epoch_index(last_day, boundaries)
    )
    span_keys = {key: f"span_{key}" for key in keys}
    spans = timeline.withColumnsRenamed(span_keys).withColumn(
        "span_epoch", explode(epochs)
    )

    same_key = all_of(col(key) == col(span_key) for key, span_key in span_keys.items())
    same_epoch = _epoch_index(col(date_col), boundaries) == col("span_epoch")
    has_started = col("span_from") <= col(date_col)
    has_not_ended = isnull("span_to") | (col(date_col) < col("span_to"))
    joined = df.join(spans, same_key & same_epoch & has_started & has_not_ended, "left")
    return joined.drop("span_from", "span_to", "span_epoch", *span_keys.values())


def _epoch_boundaries(timeline: DataFrame, keys: Sequence[str]) -> list[date]:
    """Return the dates that split the longest history into epochs of ``SPANS_PER_EPOCH`` spans.

    Only one key's start dates are collected to the driver, at most one per calendar day.
    """
    start_dates = timeline.groupBy(*keys).agg(
        sort_array(collect_list("span_from")).alias("starts")
    )
    longest_history = start_dates.agg(max_by("starts", size("starts"))).first()[0] or []
    return longest_history[SPANS_PER_EPOCH::SPANS_PER_EPOCH]


def _epoch_index(
    date_col: Column, boundaries: Sequence[date], offset: int = 0
) -> Column:
    """Count the boundaries on or before ``date_col`` using a binary search expression."""
    if not boundaries:
        return lit(offset)
    middle = len(boundaries) // 2
    return when(
        date_col < lit(boundaries[middle]),
        _epoch_index(date_col, boundaries[:middle], offset),
    ).otherwise(_epoch_index(date_col, boundaries[middle + 1 :], offset + middle + 1))
