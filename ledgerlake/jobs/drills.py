"""Fault-injection jobs that fail mid-write to test recovery on a lake's real file system."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerlake.functions.dates import validate_processing_dates
from ledgerlake.jobs.backfill import Backfill
from ledgerlake.jobs.dimensions import DimensionStore
from ledgerlake.jobs.refine import flatten_bronze, route_rows
from ledgerlake.sources.lake import SILVER


class InjectedFailure(Exception):
    """Raised to simulate a failure during a recovery drill."""


@dataclass(frozen=True)
class FaultInjectingBackfill(Backfill):
    """A backfill that fails on ``stop_on`` after writing silver rows but before dead letters."""

    stop_on: date

    def redo(self, day: date) -> None:
        if day == self.stop_on:
            routed = route_rows(flatten_bronze(self.lake, self.feed, [day]), self.feed)
            silver = routed.filter(col("route") == SILVER)
            self.lake.refined(self.feed).overwrite_partitions(silver)
            raise InjectedFailure(day)
        super().redo(day)


@dataclass(frozen=True)
class FaultInjectingDimensionStore(DimensionStore):
    """A dimension store whose ``stop_on`` load fails after writing only the current versions."""

    stop_on: date

    def load(
        self,
        load_dates: date | Sequence[date],
        close_missing: bool = True,
        created_at: datetime | None = None,
    ) -> None:
        dates = validate_processing_dates(load_dates)
        earlier_dates = [day for day in dates if day < self.stop_on]
        DimensionStore(self.lake, self.dimension).load(
            earlier_dates, close_missing, created_at
        )
        super().load(dates[len(earlier_dates) :], close_missing, created_at)

    def write_draft(self, versions: DataFrame, slice_name: Column) -> dict[str, str]:
        super().write_draft(versions.filter("is_current"), slice_name)
        raise InjectedFailure(self.stop_on)
