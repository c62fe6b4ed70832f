"""Helpers for reading Spark's runtime metrics from a query's executed plan."""

from collections.abc import Iterator

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def run_with_plan_nodes(df: DataFrame) -> tuple[pa.Table, list[JavaObject]]:
    """Run the query and return its result along with the nodes of its executed plan."""
    return df.toArrow(), list(_steps(df._jdf.queryExecution().executedPlan()))


def max_mean_rows_per_scan_task(nodes: list[JavaObject]) -> float:
    """Return the highest mean number of rows read per task across all Parquet scans."""
    return max(
        node.longMetric("numOutputRows").value() / node.inputRDD().getNumPartitions()
        for node in nodes
        if node.nodeName().startswith("Scan parquet")
    )


def count_shuffled_rows(nodes: list[JavaObject]) -> int:
    """Return the total number of rows written by all shuffles."""
    shuffles = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(node.longMetric("shuffleRecordsWritten").value() for node in shuffles)


def get_shuffle_partition_counts(nodes: list[JavaObject]) -> list[int]:
    """Return the number of output partitions for each shuffle."""
    return [node.numPartitions() for node in nodes if node.nodeName() == "Exchange"]


def has_buffered_shuffle(nodes: list[JavaObject]) -> bool:
    """Return whether any shuffle buffered its map output in memory before writing it."""
    shuffles = (
        node.shuffleDependency() for node in nodes if node.nodeName() == "Exchange"
    )
    return any(
        "BypassMerge" not in shuffle.shuffleHandle().toString() for shuffle in shuffles
    )


def _steps(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _steps(node.plan())
    for i in range(node.children().size()):
        yield from _steps(node.children().apply(i))
