"""Versioned Parquet tables with atomic, copy-on-write updates.

Parquet has no MERGE, and overwriting files in place loses data if the job fails midway. Each write
is therefore staged in a new directory and committed by a small marker file that references it. A
table is partitioned into named slices, such as months, and only the affected ones are rewritten.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlake.operators.frames import column_names, empty_frame
from ledgerlake.sources.filesystem import Location

SLICE = "slice"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed after this one read the table. This write was not committed."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's directory, plus writer-supplied metadata in ``notes``."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``root``. It is empty until the first commit."""

    spark: SparkSession
    root: str
    schema: str

    def latest(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, which allows a binary search. Streaming jobs commit too
        many versions to list them all.
        """
        upper_bound = 1
        while self._marker(upper_bound).exists():
            upper_bound *= 2
        numbers = range(upper_bound // 2 + 1, upper_bound)
        offset = bisect_left(
            numbers, True, key=lambda number: not self._marker(number).exists()
        )
        return self.version(upper_bound // 2 + offset)

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 is the empty table."""
        return (
            Version(**json.loads(self._marker(number).read_text()))
            if number
            else Version()
        )

    def read(
        self, partitions: Iterable[str] | None = None, at: Version | None = None
    ) -> DataFrame:
        """Read all or selected partitions as of version ``at``, which defaults to the latest."""
        folders = (at or self.latest()).folders
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        if not selected:
            return empty_frame(self.spark, self.schema)
        paths = [f"{self.root}/{folders[name]}" for name in sorted(selected)]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write_draft(self, df: DataFrame) -> dict[str, str]:
        """Stage uncommitted rows by their ``slice`` column and return the partition directories."""
        staging_dir = f"data/{uuid.uuid4().hex}"
        output_df = df.select(*column_names(self.schema), SLICE)
        output_df.write.partitionBy(SLICE).parquet(f"{self.root}/{staging_dir}")
        names = Location(self.spark, f"{self.root}/{staging_dir}").names()
        return {
            name.removeprefix(f"{SLICE}="): f"{staging_dir}/{name}" for name in names
        }

    def publish(
        self,
        base: Version,
        staged: Mapping[str, str],
        replacing: Iterable[str] = (),
        **notes: Any,
    ) -> Version:
        """Commit staged partitions on top of ``base``, failing if a newer version exists.

        Existing rows are dropped from the staged partitions and from those in ``replacing``.
        """
        retained = {
            name: base.folders[name] for name in base.folders.keys() - replacing
        }
        return self._announce(
            Version(base.number + 1, {**retained, **staged}, base.notes | notes)
        )

    def restore(self, base: Version, target: Version) -> Version:
        """Roll back to ``target`` by committing its data and metadata on top of ``base``."""
        for folder in target.folders.values():
            if not Location(self.spark, f"{self.root}/{folder}").any_name():
                raise FileNotFoundError(
                    f"Version {target.number} has lost {self.root}/{folder}."
                )
        return self._announce(replace(target, number=base.number + 1))

    def upsert(
        self,
        df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``df`` into the table, using ``merge_fn`` to reduce the rows to one per key.

        ``partition_expr`` must depend only on the key and have low cardinality, such as calendar
        months. Passing the affected ``partitions`` avoids an extra pass over ``df``.
        """
        base = self.latest()
        if not base.folders:
            partitions = []
        elif partitions is None:
            partitions = [
                row[0] for row in df.select(partition_expr).distinct().collect()
            ]
        combined_df = self.read(partitions, base).unionByName(
            df.select(*column_names(self.schema))
        )
        staged = self.write_draft(
            merge_fn(combined_df).withColumn(SLICE, partition_expr)
        )
        self.publish(base, staged, partitions, **notes)

    def unused_folders(self) -> list[str]:
        """List directories left by old versions or uncommitted writes, including running ones."""
        referenced = set(self.latest().folders.values())
        all_folders = (
            f"data/{write_id}/{name}"
            for write_id in Location(self.spark, f"{self.root}/data").names()
            for name in Location(self.spark, f"{self.root}/data/{write_id}").names()
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _announce(self, version: Version) -> Version:
        try:
            self._marker(version.number).publish_text(
                json.dumps(asdict(version), sort_keys=True)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} already has version {version.number}."
            ) from error
        return version

    def _marker(self, number: int) -> Location:
        return Location(self.spark, f"{self.root}/versions/{number:012d}.json")
