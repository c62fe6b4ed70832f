"""Chosen Path bucketing for set similarity joins (Christiani, Pagh and Sivertsen, ICDE 2018).

A bucket is split by MinHash-sampling tokens from its sets, so two sets collide on a sample with
probability equal to their Jaccard similarity. Sets with the same samples form a child bucket. Each
split has several branches, so a similar pair is likely to share a bucket at any depth.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from ledgerlake.llm.words import mix64
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import materialize

SKETCH_BYTES = 128

# Each split requires a shuffle, so advance the paths by several tokens at a time.
_TOKENS_PER_SPLIT = 2
_DRAWS_PER_SKETCH = SKETCH_BYTES // _TOKENS_PER_SPLIT
_DENSITY_DRAWS = 32
# Split a bucket only if the expected fraction of remaining candidate pairs is below this value.
_SPLIT_SHARE_THRESHOLD = 0.8


@dataclass(frozen=True)
class ChosenPaths:
    """Parameters for the Chosen Path similarity join.

    Pairs with similarity equal to ``threshold`` are found with probability of approximately
    ``target_recall``. Recall is higher for more similar pairs.

    Buckets of up to ``bucket_size`` sets are compared by brute force. Larger buckets whose sets are
    too similar to split are partitioned into blocks, with one brute-force task per pair of blocks.
    Each block is limited to roughly ``bucket_size`` sets and ``block_tokens`` tokens.
    """

    threshold: float = 0.8
    target_recall: float = 0.99999
    bucket_size: int = 512
    block_tokens: int = 500_000

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.target_recall < 1):
            raise ValueError(
                f"The threshold must be 0.2 to 1, and the recall under 1: {self}"
            )

    @property
    def n_branches(self) -> int:
        """Branches per split needed for a similar pair to share 1.6 child buckets on average."""
        return math.ceil(1.6 / self.threshold**_TOKENS_PER_SPLIT)

    @property
    def n_runs(self) -> int:
        """Number of runs needed to keep the miss rate within half the false-negative budget."""
        survival = 1.0
        for _ in range(100):
            survival = (
                1
                - (1 - self.threshold**_TOKENS_PER_SPLIT * survival) ** self.n_branches
            )
        return math.ceil(
            math.log((1 - self.target_recall) / 2, max(1 - survival, 1e-300))
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching sketch bytes, based on the other half of the false-negative budget."""
        n, p = SKETCH_BYTES, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= (1 - self.target_recall) / 2 for probability in cdf)


def sample_tokens(
    tokens: np.ndarray, offsets: np.ndarray, n_roots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the root bucket keys and MinHash sketch of each set. Sets must be non-empty."""
    n_hashes = SKETCH_BYTES + n_roots * _TOKENS_PER_SPLIT
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | np.uint64(1)

    def compute_minhashes(values: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.minimum.reduceat(values * f, offsets[:-1]) for f in factors]
        )

    sketches = compute_minhashes(
        tokens.astype(np.uint32), multipliers[:SKETCH_BYTES].astype(np.uint32)
    )
    samples = mix64(compute_minhashes(tokens, multipliers[SKETCH_BYTES:]))
    roots = samples.reshape(-1, n_roots, _TOKENS_PER_SPLIT).sum(axis=2)
    return roots.view(np.int64), sketches.astype(np.uint8)


def build_comparison_tiles(sets: DataFrame, config: ChosenPaths) -> DataFrame:
    """Assign sets to tiles for brute-force comparison.

    ``sets`` must be materialized and have columns ``(node, n_tokens, roots, sketch)``.

    Returns ``(tile, side, node, sketch, earlier)``. Within a tile, compare side -1 against side 1,
    or side 0 against itself. ``earlier`` lists the set's buckets that sort before this tile's
    bucket, so each pair only needs to be processed in the first bucket it shares.
    """
    sorted_buckets = sort_array(collect_list(struct("path", "n_blocks"))).alias(
        "buckets"
    )
    buckets_by_node = (
        _find_leaf_buckets(sets, config).groupBy("node").agg(sorted_buckets)
    )
    memberships = buckets_by_node.join(sets, "node").select(
        "node", "sketch", "buckets", posexplode("buckets").alias("n_earlier", "bucket")
    )
    block_pairs = memberships.select(
        "node",
        "sketch",
        "bucket.path",
        F.slice("buckets.path", 1, "n_earlier").alias("earlier"),
        pmod(xxhash64("node"), "bucket.n_blocks").alias("block"),
        explode(sequence(lit(0), col("bucket.n_blocks") - 1)).alias("other"),
    )
    tile = xxhash64("path", least("block", "other"), greatest("block", "other"))
    side = signum(col("block") - col("other")).cast("int")
    return block_pairs.select(
        tile.alias("tile"), side.alias("side"), "node", "sketch", "earlier"
    )


def _find_leaf_buckets(sets: DataFrame, config: ChosenPaths) -> DataFrame:
    """Return ``(node, path, n_blocks)`` for leaf buckets, splitting all runs level by level."""
    roots = sets.select("node", "n_tokens", explode("roots").alias("path"))
    members = materialize(
        _with_bucket_sizes(roots).join(sets.select("node", "sketch"), "node")
    )
    leaves = []
    while not (buckets_to_split := _find_buckets_to_split(members, config)).isEmpty():
        leaves.append(members.join(buckets_to_split, "path", "left_anti"))
        children = _split(
            members.join(buckets_to_split, "path", "left_semi"), config.n_branches
        )
        members = materialize(_with_bucket_sizes(children))

    load = greatest(
        col("size") / config.bucket_size, col("tokens") / config.block_tokens
    )
    n_blocks = least(ceil(load), "size").alias("n_blocks")
    return union_all([*leaves, members]).select("node", "path", n_blocks)


def _find_buckets_to_split(members: DataFrame, config: ChosenPaths) -> DataFrame:
    """Return the ``path`` of each oversized bucket where a split would prune enough pairs."""
    pair_fraction = (_estimate_collision_rate() * config.n_branches).alias("pairs_left")
    oversized = (
        members.filter(col("size") > config.bucket_size)
        .groupBy("path")
        .agg(pair_fraction)
    )
    return materialize(
        oversized.filter(col("pairs_left") < _SPLIT_SHARE_THRESHOLD).select("path")
    )


def _with_bucket_sizes(members: DataFrame) -> DataFrame:
    """Add per-bucket set and token counts to each member, dropping singleton buckets."""
    sizes = members.groupBy("path").agg(
        count("*").alias("size"), F.sum("n_tokens").alias("tokens")
    )
    return members.join(prepare_for_skew_join(sizes.filter(col("size") > 1)), "path")


def _split(members: DataFrame, n_branches: int) -> DataFrame:
    def hash_child_path(branch: int) -> Column:
        seed = xxhash64("path", lit(branch))
        return xxhash64(
            seed, _get_sketch_draw(pmod(seed, _DRAWS_PER_SKETCH).cast("int"))
        )

    child_paths = explode(array(*map(hash_child_path, range(n_branches))))
    return members.select("node", "n_tokens", "sketch", child_paths.alias("path"))


def _get_sketch_draw(number: Column | int) -> Column:
    return substring("sketch", number * _TOKENS_PER_SPLIT + 1, _TOKENS_PER_SPLIT)


def _estimate_collision_rate() -> Column:
    """Estimate the fraction of a group's pairs that collide in one branch, using only sums.

    Each sample is hashed to a random sign. The product of two sets' signs is 1 when their samples
    match and has an expected value of 0 otherwise.
    """
    signs = (
        signum(xxhash64(_get_sketch_draw(index))) for index in range(_DENSITY_DRAWS)
    )
    second_moment = reduce(add, (F.sum(sign) ** 2 for sign in signs)) / _DENSITY_DRAWS
    size = count("*").cast("double")
    return (second_moment - size) / (size * (size - 1))
