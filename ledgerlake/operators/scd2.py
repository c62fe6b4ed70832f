"""SCD Type 2 merge of validated snapshots into a dimension's current versions.

A version is valid over ``[valid_from_date, valid_to_date)``. Comparisons are null-safe. A load
*confirms* the values in its snapshot and *ends* all other values for the same keys, as well as
those of missing keys. Keys with conflicting snapshot rows are left unchanged.

Each distinct row of values is aggregated into two date bitmasks: the loads that confirm it and the
loads that end it. This takes one shuffle for all loads and never collects a key's rows in one task.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bitwise_not, coalesce, col, lit, struct, when

from ledgerlake.functions.date_sets import DateBitmask
from ledgerlake.functions.dates import OPEN_END_DATE, utc_timestamp_literal
from ledgerlake.operators.frames import column_names
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.operators.numbering import NumberedRows, number_rows
from ledgerlake.operators.snapshots import ACCEPTED, CONFLICTING_KEY, Dimension
from ledgerlake.runtime import materialize


class MergeResult(NamedTuple):
    """The versions that were current before the merge, and the new ones, which have no ids yet.

    All rows are still marked current. ``closed_on`` is the load date, if any, that closes each.
    """

    carried: DataFrame
    opened: DataFrame


def scd2_merge(
    current: DataFrame,
    snapshots: DataFrame,
    dates: Sequence[date],
    dimension: Dimension,
    close_missing: bool = True,
) -> MergeResult:
    """Merge the snapshots for ``dates`` into ``current`` in ascending date order.

    Use ``close_missing=False`` for partial snapshots, where a missing key is not a delete. Changes
    are materialized, so ``current`` is not shuffled as long as they are small enough to broadcast.
    """
    loads = DateBitmask(dates)
    changes = materialize(
        _detect_changes(current, snapshots, loads, dimension, close_missing)
    )
    return MergeResult(
        _carry_forward_versions(current, changes, loads, dimension),
        _open_new_versions(changes, loads, dimension),
    )


def close_versions(
    merged: DataFrame, as_of: Column | date = OPEN_END_DATE
) -> DataFrame:
    """Close versions whose ``closed_on`` is on or before ``as_of``. Defaults to all loads."""
    is_closed = coalesce(col("closed_on") <= lit(as_of), lit(False))
    valid_to = when(is_closed, col("closed_on")).otherwise(col("valid_to_date"))
    return merged.withColumns(
        {"valid_to_date": valid_to, "is_current": ~is_closed}
    ).drop("closed_on")


def as_current_versions(df: DataFrame, load_date: date) -> DataFrame:
    """Add validity columns that mark each row as current from ``load_date``."""
    validity = {
        "valid_from_date": load_date,
        "valid_to_date": OPEN_END_DATE,
        "is_current": True,
    }
    return df.withColumns({name: lit(value) for name, value in validity.items()})


def assign_version_ids(
    versions: DataFrame,
    dimension: Dimension,
    last_id: int,
    created_at: datetime | None = None,
) -> NumberedRows:
    """Assign ids after ``last_id`` by start date and key; set ``created_at`` if in the schema."""
    order_by = ["valid_from_date", *dimension.keys]
    df, counts_by_date = number_rows(
        versions, order_by, dimension.id_column, last_id + 1, kind=order_by[0]
    )
    if "created_at" in column_names(dimension.schema):
        df = df.withColumn("created_at", utc_timestamp_literal(created_at))
    return NumberedRows(df, counts_by_date)


def assign_new_key_ids(
    df: DataFrame, versions: DataFrame, dimension: Dimension, last_id: int
) -> DataFrame:
    """Assign ids after ``last_id`` to keys not in ``versions``, ordered by first batch and key."""
    keys = list(dimension.keys)
    new_keys = (
        df.groupBy(*keys)
        .agg(F.min("processing_date").alias("first_processing_date"))
        .join(versions.select(*keys).distinct(), keys, "left_anti")
    )
    order_by = ["first_processing_date", *keys]
    return number_rows(new_keys, order_by, dimension.id_column, start=last_id + 1).rows


def format_validity_dates(versions: DataFrame) -> DataFrame:
    """Format validity dates as YYYY-MM-DD strings, as ``OPEN_END_DATE`` overflows many clients."""
    date_cols = ("valid_from_date", "valid_to_date")
    return versions.withColumns({name: col(name).cast("string") for name in date_cols})


def _detect_changes(
    current: DataFrame,
    snapshots: DataFrame,
    loads: DateBitmask,
    dimension: Dimension,
    close_missing: bool,
) -> DataFrame:
    """Return changed values with ``is_held`` (in ``current``) and ``confirmed``/``ended`` masks."""

    def filter_by_verdict(verdict: str) -> DataFrame:
        df = snapshots.filter(col("verdict") == verdict)
        return df.select(*dimension.values, loads.only("processing_date").alias("load"))

    current_values = current.select(*dimension.values, lit(0).alias("load"))
    value_masks = (
        current_values.unionByName(filter_by_verdict(ACCEPTED))
        .groupBy(*dimension.values)
        .agg((F.min("load") == 0).alias("is_held"), bit_or("load").alias("confirmed"))
    )
    # A full snapshot applies to all non-conflicting keys; a partial one only to accepted keys.
    default_mask, verdict = (
        (loads.all, CONFLICTING_KEY) if close_missing else (0, ACCEPTED)
    )
    overrides = (
        filter_by_verdict(verdict)
        .groupBy(*dimension.keys)
        .agg(bit_or("load").alias("other"))
    )
    applicable_loads = coalesce("other", lit(0)).bitwiseXOR(default_mask)
    return (
        value_masks.join(prepare_for_skew_join(overrides), list(dimension.keys), "left")
        .withColumn("ended", applicable_loads.bitwiseAND(bitwise_not("confirmed")))
        .filter(~col("is_held") | (col("ended") != 0))
        .drop("other")
    )


def _carry_forward_versions(
    current: DataFrame, changes: DataFrame, loads: DateBitmask, dimension: Dimension
) -> DataFrame:
    """Add ``closed_on`` to every current version: the first load that ends its values, if any."""
    values = struct(*dimension.values)
    close_dates = changes.filter("is_held").select(
        values.alias("ended_values"), loads.first(col("ended")).alias("closed_on")
    )
    return current.join(close_dates, values == col("ended_values"), "left").drop(
        "ended_values"
    )


def _open_new_versions(
    changes: DataFrame, loads: DateBitmask, dimension: Dimension
) -> DataFrame:
    """Open a version whenever a load confirms values that were not current just before it."""
    confirmed = col("confirmed")
    ended = col("ended")
    ended_before = loads.before(ended, "load")
    was_confirmed_last = loads.before(confirmed, "load") > ended_before
    was_current = was_confirmed_last | (col("is_held") & (ended_before == 0))
    return (
        changes.select("*", loads.each().alias("valid_from_date", "load"))
        .filter(loads.share(confirmed, "load") & ~was_current)
        .select(
            *dimension.values,
            "valid_from_date",
            lit(OPEN_END_DATE).alias("valid_to_date"),
            lit(True).alias("is_current"),
            loads.first(ended - ended_before).alias("closed_on"),
        )
    )
