"""Shared infrastructure for streaming jobs: storage layout, checkpoints and idempotent appends."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.runtime import working_tables
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.partitioned import PartitionedTable, PartitionValues
from ledgerlake.sources.tables import read_table_stream


@dataclass(frozen=True)
class BatchLog:
    """An append-only table in which a replayed micro-batch overwrites its own partitions."""

    table: PartitionedTable

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Its rows must be identical on every retry."""
        self.table.overwrite_partitions(df.withColumn("batch_id", lit(batch_id)))

    def read(self, **scope: PartitionValues) -> DataFrame:
        """Read the given partitions, including the ``batch_id`` column."""
        return self.table.read(**scope)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that write to tables under ``streams/<name>`` in a lake.

    On restart, Spark replays the unfinished micro-batch with the same files and id. ``apply``
    must be idempotent to guarantee exactly-once results.
    """

    name: ClassVar[str]
    lake: Lake

    @property
    def home(self) -> Lake:
        """The lake subdirectory that holds this job's tables and checkpoints."""
        return replace(self.lake, root=self.lake.path(f"streams/{self.name}"))

    @abstractmethod
    def source(self, data_dir: str) -> DataFrame:
        """Return the job's source stream from a directory of input tables."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 minute"``, or else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = self.home.path("checkpoints")
        writer = stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**trigger)
        return writer.foreachBatch(self._apply_and_tidy_up).start()

    def catch_up(self, data_dir: str) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(self.source(data_dir)).awaitTermination()
        return self.result()

    def _apply_and_tidy_up(self, batch_df: DataFrame, batch_id: int) -> None:
        with working_tables(self.lake.spark):
            self.apply(batch_df, batch_id)

    def _stream(self, data_dir: str, table_name: str) -> DataFrame:
        return read_table_stream(self.lake.spark, data_dir, table_name)

    def _log(self, name: str, schema: str, *partition_by: str) -> BatchLog:
        schema = f"{schema}, batch_id bigint"
        return BatchLog(self.home.partitioned(name, schema, *partition_by, "batch_id"))
