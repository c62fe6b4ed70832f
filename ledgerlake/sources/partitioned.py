"""Hive-style partitioned tables whose partitions are overwritten, never appended to."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import product, takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from ledgerlake.operators.frames import column_names, empty_frame
from ledgerlake.sources.filesystem import Location

PartitionValues = Sequence[str | int | date]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table stored under ``root``. Its schema includes the partition columns."""

    spark: SparkSession
    root: str
    schema: str
    partition_by: tuple[str, ...]
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return Location(self.spark, self.root).exists()

    def read(self, **scope: PartitionValues | None) -> DataFrame:
        """Read the given partitions. Omitted or ``None`` partition columns are not filtered.

        Filters on the leading partition columns prune directories before they are listed.
        """
        scope = {name: values for name, values in scope.items() if values is not None}
        paths = [
            path
            for path in self._folders(scope)
            if Location(self.spark, path).any_name()
        ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        df = reader.options(basePath=self.root, **self.options).load(paths)
        for name in scope.keys() - self._leading(scope):
            df = df.filter(F.col(name).isin(list(scope[name])))
        return df.select(*column_names(self.schema))

    def stream(self, batch_bytes: int, **scope: str) -> DataFrame:
        """Stream the matching partitions, reading about ``batch_bytes`` per micro-batch."""
        schema = StructType.fromDDL(self.schema)
        data_schema = StructType(
            [col for col in schema if col.name not in self.partition_by]
        )
        reader = self.spark.readStream.format(self.file_format).schema(data_schema)
        reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, **self.options
        )
        segments = (f"{name}={scope.get(name, '*')}" for name in self.partition_by)

        # Spark's partition discovery only works if the table exists when the stream starts.
        def extract_partition_value(name: str) -> Column:
            raw_value = regexp_extract("_metadata.file_path", f".*/{name}=([^/]*)/", 1)
            return raw_value.cast(schema[name].dataType).alias(name)

        stream_df = reader.load("/".join([self.root, *segments]))
        return stream_df.select("*", *map(extract_partition_value, self.partition_by))

    def replace(self, df: DataFrame, **scope: PartitionValues) -> None:
        """Overwrite the partitions in ``scope`` with ``df`` in a single pass.

        ``scope`` must list values for every partition column and cover all rows of ``df``. Other
        partitions are left untouched. Dynamic partition overwrite skips partitions with no new
        rows, so any that still contain their old files are then overwritten with an empty
        DataFrame.
        """
        if set(scope) != set(self.partition_by):
            raise ValueError(
                f"Give the values to replace for each of {self.partition_by}."
            )
        old_files = self._one_file_per_folder(scope)
        self.overwrite_partitions(df)
        for partition_dir, old_file in old_files.items():
            if Location(self.spark, f"{partition_dir}/{old_file}").exists():
                empty_df = empty_frame(self.spark, self.schema).drop(*self.partition_by)
                self._overwriting(empty_df).save(partition_dir)
        segments = (
            f"{name}={','.join(map(str, scope[name]))}" for name in self.partition_by
        )
        log.info("Replaced %s/%s.", self.root, "/".join(segments))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        writer = self._overwriting(df.select(*column_names(self.schema)))
        writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).save(self.root)

    def _overwriting(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )

    def _one_file_per_folder(
        self, scope: Mapping[str, PartitionValues]
    ) -> dict[str, str]:
        if not self.exists():
            return {}
        file_by_dir = {
            path: Location(self.spark, path).any_name() for path in self._folders(scope)
        }
        return {path: name for path, name in file_by_dir.items() if name}

    def _leading(self, scope: Mapping[str, PartitionValues]) -> list[str]:
        return list(takewhile(scope.__contains__, self.partition_by))

    def _folders(self, scope: Mapping[str, PartitionValues]) -> list[str]:
        segments = [
            [f"{name}={value}" for value in scope[name]]
            for name in self._leading(scope)
        ]
        return ["/".join([self.root, *parts]) for parts in product(*segments)]
