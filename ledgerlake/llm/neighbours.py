"""Nearest-neighbour search by inner product, using per-shard vantage-point trees."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerlake.llm.batches import as_matrix, as_row_keys, long_column
from ledgerlake.llm.vantage_trees import Vectors, calibrate_relaxation, search_shard
from ledgerlake.runtime import ship_package

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class TreeSearchConfig:
    """Tree search settings. Each task processes one vector shard and one block of queries.

    A ``relaxation`` of 1 gives exact results. Larger values prune more of each tree, and each
    result's distance is within that factor of the true neighbour's at the same rank. Each task
    tests the factor on a sample of its queries and lowers it if recall is below ``min_recall``.
    """

    relaxation: float = 1.5
    min_recall: float = 0.96
    leaf_size: int = 128
    shard_rows: int = 16_384
    block_rows: int = 8_192

    def __post_init__(self) -> None:
        if min(self.relaxation, self.leaf_size, self.shard_rows, self.block_rows) < 1:
            raise ValueError(f"No setting may be under 1: {self}")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products.

    Both inputs are ``(vec_id, embedding)``. Scores are exact in double precision, ranks start at
    1, and ties go to the smaller ``vec_id``. Candidates are vectors with the query's dimension and
    a different id. If there are fewer than ``k``, all are returned; a query with none has no rows.

    Rows are ignored if their id is null, or their vector is null, empty, all zeros or has a null or
    non-finite component. Duplicate rows count once. Vectors are hash-partitioned by id, so
    identical embeddings are spread evenly across shards.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / config.block_rows))

    def search_cogroup(shard_table: pa.Table, block_table: pa.Table) -> pa.Table:
        if not shard_table.num_rows or not block_table.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        shard = _deduplicate_vectors(shard_table)
        block = _deduplicate_vectors(block_table)
        leaf_size = config.leaf_size
        relaxation = calibrate_relaxation(
            shard, block, k, config.relaxation, leaf_size, config.min_recall
        )
        ranking = search_shard(shard, block, k, relaxation, leaf_size)
        return pa.table(list(ranking.found()), schema=_NEIGHBOUR_SCHEMA)

    ship_package(vectors.sparkSession)
    group_keys = ("dimension", "shard", "block")
    shards = vectors.withColumn("shard", _hash_partition_id(n_shards)).withColumn(
        "block", _explode_partition_ids(n_blocks)
    )
    blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(n_shards)
    )
    candidates = (
        shards.groupBy(*group_keys)
        .cogroup(blocks.toDF(*blocks.columns).groupBy(*group_keys))
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true ``(query_id, vec_id)`` pairs retrieved, or 1 if none exist."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.select(join_keys).join(
        retrieved.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    n_hits, n_pairs = hits.agg(count("hit"), count("*")).first()
    return n_hits / n_pairs if n_pairs else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid.select(
        long_column("vec_id"), "embedding", size("embedding").alias("dimension")
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), n_partitions).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _deduplicate_vectors(table: pa.Table) -> Vectors:
    ids = table["vec_id"].to_numpy()
    values = as_matrix(
        table["embedding"].combine_chunks(), table["dimension"][0].as_py()
    )
    values = values.astype(np.float64)
    keys = as_row_keys(np.column_stack([ids, values.view(np.int64)]))
    return Vectors(ids, values).take(np.unique(keys, return_index=True)[1])
