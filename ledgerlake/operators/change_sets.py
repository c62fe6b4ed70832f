"""Preview the changes that loading a snapshot would make to a dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledgerlake.operators.frames import union_all
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.operators.snapshots import ACCEPTED, Dimension

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def new_or_changed_rows(
    current: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return accepted snapshot rows that match no current version, using null-safe equality."""
    existing_rows = current.select(_values_struct(dimension)).distinct()
    incoming_rows = _filter_accepted(snapshot).select(_values_struct(dimension))
    return incoming_rows.join(existing_rows, "row", "left_anti").select("row.*")


def changed_rows(
    current: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return accepted snapshot rows that differ from any current version of their key.

    A row equals all versions of its key only if it equals both the minimum and the maximum, so the
    versions can be aggregated to one row per key before the join.
    """
    tracked = struct(*dimension.tracked)
    min_max_by_key = current.groupBy(*dimension.keys).agg(
        F.min(tracked).alias("least"), F.max(tracked).alias("greatest")
    )
    return (
        _filter_accepted(snapshot)
        .join(min_max_by_key, list(dimension.keys))
        .filter((tracked != col("least")) | (tracked != col("greatest")))
        .select(*dimension.values)
    )


def vanished_rows(
    current: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the values of current versions whose key contains a null or is not in the snapshot."""
    snapshot_keys = prepare_for_skew_join(snapshot.select(*dimension.keys).distinct())
    return current.select(*dimension.values).join(
        snapshot_keys, list(dimension.keys), "left_anti"
    )


def build_change_set(
    current: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the changes a load would apply, each tagged with an ``action``.

    A changed key produces both an INSERT and an UPDATE row.
    """
    detectors = {
        INSERT: new_or_changed_rows,
        UPDATE: changed_rows,
        DELETE: vanished_rows,
    }
    return union_all(
        detect(current, snapshot, dimension).select(
            lit(action).alias("action"), *dimension.values
        )
        for action, detect in detectors.items()
    )


def _filter_accepted(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(col("verdict") == ACCEPTED)


def _values_struct(dimension: Dimension) -> Column:
    return struct(*dimension.values).alias("row")
