"""Maintain type 2 slowly changing dimensions (SCD2) in the lake.

A load with changes rewrites the current versions and appends the versions it closed. Previously
closed versions are never rewritten, so load cost is independent of history length.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    when,
)

from ledgerlake.functions.dates import (
    date_array_literal,
    chunk_dates,
    validate_processing_dates,
)
from ledgerlake.operators.frames import filter_by_dates
from ledgerlake.operators.scd2 import (
    as_current_versions,
    close_versions,
    assign_version_ids,
    scd2_merge,
)
from ledgerlake.operators.snapshots import (
    ACCEPTED,
    CONFLICTING_KEY,
    NULL_KEY,
    VERDICTS,
    Dimension,
    validate_snapshots,
)
from ledgerlake.runtime import working_tables
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable
from ledgerlake.sources.versioned import SLICE, Version, VersionedTable

CURRENT = "current"
CLOSED = "closed"
# Maximum loads processed in one pass. Bounds both task output size and the work lost on failure.
LOADS_PER_PASS = 8

log = logging.getLogger(__name__)


class OutOfOrderLoadError(ValueError):
    """Raised when a snapshot predates the dimension's latest load and would corrupt its history."""


@dataclass(frozen=True)
class SnapshotStore:
    """Stores a dimension's validated snapshots by date and quarantines rejected rows."""

    lake: Lake
    dimension: Dimension

    @property
    def table(self) -> PartitionedTable:
        """The snapshot table, partitioned by verdict and processing date."""
        schema = f"{self.dimension.values_schema}, processing_date date, verdict string"
        name = f"snapshots/{self.dimension.name}"
        return self.lake.partitioned(name, schema, "verdict", "processing_date")

    def store(self, snapshots: DataFrame, dates: Sequence[date]) -> None:
        """Validate and write the snapshots for ``dates`` in a single pass."""
        validated = validate_snapshots(
            filter_by_dates(snapshots, dates), self.dimension
        )
        self.table.replace(validated, verdict=VERDICTS, processing_date=dates)

    def read(self, dates: Sequence[date]) -> DataFrame:
        """Read the rows a load needs: accepted rows and rows with conflicting keys."""
        return self.table.read(
            verdict=[ACCEPTED, CONFLICTING_KEY], processing_date=dates
        )

    def quarantine(self) -> DataFrame:
        """Return the rows with null or conflicting keys."""
        return self.table.read(verdict=[CONFLICTING_KEY, NULL_KEY])


@dataclass(frozen=True)
class DimensionStore:
    """A stored SCD2 dimension. Each load is published atomically."""

    lake: Lake
    dimension: Dimension

    @property
    def table(self) -> VersionedTable:
        """The stored versions. Its notes hold the greatest id and the dates loaded so far."""
        return self.lake.dimension(self.dimension.name)

    @property
    def snapshots(self) -> SnapshotStore:
        """The store of source snapshots for this dimension."""
        return SnapshotStore(self.lake, self.dimension)

    def read(self) -> DataFrame:
        """Read all versions, both current and closed."""
        return self.table.read()

    def current(self) -> DataFrame:
        """Read the current versions."""
        return self.table.read([CURRENT])

    def load_dates(self) -> list[date]:
        """Return the dates of completed loads in ascending order."""
        return _get_load_dates(self.table.latest())

    def create(self) -> None:
        """Create an empty, typed dimension table if it does not exist."""
        if not self.table.latest().number:
            self.reset()

    def reset(self) -> None:
        """Truncate the dimension and restart surrogate IDs at 1."""
        base = self.table.latest()
        self.table.publish(base, {}, replacing=base.folders, last_id=0, load_dates=[])

    def adopt(self, versions: DataFrame) -> None:
        """Bootstrap an empty dimension from external versions, preserving IDs and any bad data."""
        base = self.table.latest()
        if base.folders:
            raise ValueError(
                f"The {self.dimension.name} dimension already has versions."
            )
        draft = self.write_draft(self._spread(versions), _state_column())
        last_id = get_max_surrogate_id(versions, self.dimension)
        self.table.publish(base, draft, last_id=last_id, load_dates=[])

    def catch_up(
        self, rows: DataFrame, dates: Sequence[date], close_missing: bool = True
    ) -> None:
        """Snapshot and load flattened ``rows`` for ``dates``, from the last completed load on."""
        base = self.table.latest()
        pending_dates = sorted(set(dates).difference(_get_load_dates(base)[:-1]))
        if pending_dates:
            self._require_in_order(base, pending_dates[0])
            self.snapshots.store(self.dimension.snapshot(rows), pending_dates)
            self.load(pending_dates, close_missing)

    def resume(self, dates: Sequence[date], close_missing: bool = True) -> None:
        """Resume an interrupted run by loading stored snapshots for the dates not yet loaded."""
        self.load(sorted(set(dates).difference(self.load_dates())), close_missing)

    def load(
        self,
        load_dates: date | Sequence[date],
        close_missing: bool = True,
        created_at: datetime | None = None,
    ) -> None:
        """Merge stored snapshots in date order. Reloading the latest snapshot is idempotent."""
        for dates in chunk_dates(validate_processing_dates(load_dates), LOADS_PER_PASS):
            with working_tables(self.lake.spark):
                self._load_together(dates, close_missing, created_at)

    def append(
        self,
        rows: DataFrame,
        load_date: date,
        created_at: datetime | None = None,
        may_backdate: bool = False,
    ) -> None:
        """Insert rows as current versions, skipping keys that already have a current version.

        Keys must be unique and non-null. A version backdated to before the latest load may
        overlap a closed version with the same key.
        """
        base = self.table.latest()
        if not may_backdate:
            self._require_in_order(base, load_date)
        keys = list(self.dimension.keys)
        current = self.table.read([CURRENT], base)
        new_rows = rows.join(current.select(*keys).distinct(), keys, "left_anti")
        opened = assign_version_ids(
            as_current_versions(new_rows, load_date),
            self.dimension,
            _get_last_id(base),
            created_at,
        )
        draft = self.write_draft(
            self._spread(current.unionByName(opened.rows)), _state_column()
        )
        self._publish(base, draft, load_date, opened.sizes.total())

    def rewind(self, since: date) -> None:
        """Roll back loads on or after ``since``, e.g. after loading an incomplete snapshot.

        No data is written: the last table version without those loads is republished, so its
        folders must still exist. Surrogate IDs assigned by the rolled-back loads will be reused.
        """
        base = target = self.table.latest()
        while any(day >= since for day in _get_load_dates(target)):
            target = self.table.version(target.number - 1)
        if target != base:
            self.table.restore(base, target)
            log.info(
                "Took back the loads of dimension %s since %s.",
                self.dimension.name,
                since,
            )

    def write_draft(self, versions: DataFrame, slice_name: Column) -> dict[str, str]:
        """Stage a load's files. They are not visible to readers until published."""
        sliced = versions.withColumn(SLICE, slice_name)
        return self.table.write_draft(
            sliced.sortWithinPartitions(SLICE, *self.dimension.keys)
        )

    def _spread(self, versions: DataFrame) -> DataFrame:
        if self.dimension.is_clustered:
            return versions.repartitionByRange(
                *self.dimension.keys, self.dimension.id_column
            )
        return versions.hint("rebalance")

    def _load_together(
        self, dates: Sequence[date], close_missing: bool, created_at: datetime | None
    ) -> None:
        """Stage the dimension state after each load with changes, then publish loads in order."""
        base = self.table.latest()
        self._require_in_order(base, dates[0])
        current = self.table.read([CURRENT], base)
        snapshots = self.snapshots.read(dates)
        merged = scd2_merge(current, snapshots, dates, self.dimension, close_missing)
        opened = assign_version_ids(
            merged.opened, self.dimension, _get_last_id(base), created_at
        )
        versions = merged.carried.unionByName(opened.rows)
        change_dates = set(opened.sizes)
        if len(change_dates) < len(dates):
            change_dates.update(versions.agg(collect_set("closed_on")).first()[0])
        draft = (
            self._write_states(versions, sorted(change_dates), _get_last_id(base))
            if change_dates
            else {}
        )
        for day in dates:
            draft_keys = {
                CURRENT: f"{CURRENT}-{day}",
                f"{CLOSED}-{base.number + 1}": f"{CLOSED}-{day}",
            }
            folders = {
                name: draft[key] for name, key in draft_keys.items() if key in draft
            }
            base = self._publish(base, folders, day, opened.sizes[day])

    def _write_states(
        self, versions: DataFrame, dates: list[date], last_id: int
    ) -> dict[str, str]:
        load_date = col("load_date")
        is_existing = col(self.dimension.id_column) <= last_id
        # Replicate each version per load it belongs to. Explode after the shuffle to keep it small.
        versions_per_load = (
            self._spread(versions)
            .withColumn("load_date", explode(date_array_literal(dates)))
            .filter(is_existing | (col("valid_from_date") <= load_date))
            .filter(isnull("closed_on") | (load_date <= col("closed_on")))
        )
        slice_name = concat_ws("-", _state_column(), load_date)
        return self.write_draft(
            close_versions(versions_per_load, as_of=load_date), slice_name
        )

    def _publish(
        self, base: Version, draft: dict[str, str], day: date, n_opened: int
    ) -> Version:
        """Publish a load. An empty draft means no changes, so the current folder is retained."""
        load_dates = [
            load_date.isoformat() for load_date in sorted({*_get_load_dates(base), day})
        ]
        metadata = {"last_id": _get_last_id(base) + n_opened, "load_dates": load_dates}
        version = self.table.publish(
            base, draft, [CURRENT] if draft else [], **metadata
        )
        log.info(
            "Loaded %s into dimension %s: %d new.", day, self.dimension.name, n_opened
        )
        return version

    def _require_in_order(self, base: Version, load_date: date) -> None:
        latest_date = max(_get_load_dates(base), default=load_date)
        if load_date < latest_date:
            raise OutOfOrderLoadError(
                f"The {self.dimension.name} dimension is loaded up to {latest_date}; "
                f"{load_date} is older."
            )


def get_max_surrogate_id(versions: DataFrame, dimension: Dimension) -> int:
    """Return the maximum surrogate ID in ``versions``, or 0 if there is none."""
    return versions.agg(coalesce(F.max(dimension.id_column), lit(0))).first()[0]


def _state_column() -> Column:
    return when(col("is_current"), CURRENT).otherwise(CLOSED)


def _get_last_id(version: Version) -> int:
    return version.notes.get("last_id", 0)


def _get_load_dates(version: Version) -> list[date]:
    return [date.fromisoformat(day) for day in version.notes.get("load_dates", [])]
