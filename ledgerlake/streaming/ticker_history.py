"""Maintain the SCD Type 2 ticker dimension from partial and out-of-order snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerlake.functions.date_sets import MAX_DATES
from ledgerlake.functions.dates import OPEN_END_DATE, chunk_dates
from ledgerlake.jobs.dimensions import SnapshotStore
from ledgerlake.operators.frames import processing_dates, union_all
from ledgerlake.operators.scd2 import close_versions, scd2_merge
from ledgerlake.operators.snapshots import TICKER
from ledgerlake.sources.schemas import VALIDITY
from ledgerlake.sources.versioned import SLICE, VersionedTable
from ledgerlake.streaming.job import BatchLog, StreamJob


class TickerHistory(StreamJob):
    """Maintains SCD2 ticker versions from flat listing rows.

    Late rows can reopen a version that an incomplete snapshot closed. Each micro-batch therefore
    rolls the history back to the batch's earliest date and replays the snapshots from there. When
    they arrive in order, only the latest is replayed. Versions have no surrogate keys, since these
    would not be stable across rollbacks.
    """

    name = "ticker_history"

    @property
    def pieces(self) -> BatchLog:
        """The partial snapshots, as received in each micro-batch."""
        schema = f"{TICKER.values_schema}, processing_date date"
        return self._log("pieces", schema, "processing_date")

    @property
    def snapshots(self) -> SnapshotStore:
        """The combined and validated snapshot for each date, with its quarantined rows."""
        return SnapshotStore(self.home, TICKER)

    @property
    def versions(self) -> VersionedTable:
        """The SCD2 versions, partitioned by ``valid_to_date``."""
        return self.home.versioned("versions", f"{TICKER.values_schema}, {VALIDITY}")

    def source(self, data_dir: str) -> DataFrame:
        return self._stream(data_dir, "listing_rows")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dates = processing_dates(batch_df)
        if not batch_dates:
            return
        self.pieces.append(TICKER.snapshot(batch_df), batch_id)
        self.snapshots.store(self.pieces.read(processing_date=batch_dates), batch_dates)
        self._replay(batch_dates)

    def result(self) -> DataFrame:
        return self.versions.read()

    def _replay(self, batch_dates: list[date]) -> None:
        base = self.versions.latest()
        dates = sorted(
            {*map(date.fromisoformat, base.notes.get("dates", [])), *batch_dates}
        )
        replay_dates = [day for day in dates if day >= batch_dates[0]]
        partitions = [day.isoformat() for day in (*replay_dates, OPEN_END_DATE)]
        versions_df = (
            self.versions.read(partitions, base)
            .filter(col("valid_from_date") < lit(batch_dates[0]))
            .withColumns({"valid_to_date": lit(OPEN_END_DATE), "is_current": lit(True)})
        )
        closed_dfs = []
        for chunk in chunk_dates(replay_dates, MAX_DATES):
            closed_dfs.append(versions_df.filter(~col("is_current")))
            merged_dfs = scd2_merge(
                versions_df.filter("is_current"),
                self.snapshots.read(chunk),
                chunk,
                TICKER,
            )
            versions_df = close_versions(union_all(merged_dfs))
        versions_df = union_all([*closed_dfs, versions_df])
        staged = self.versions.write_draft(
            versions_df.withColumn(SLICE, col("valid_to_date"))
        )
        self.versions.publish(
            base, staged, partitions, dates=[day.isoformat() for day in dates]
        )
