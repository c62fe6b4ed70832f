"""Cosine similarity search using random-hyperplane locality-sensitive hashing (LSH).

A random hyperplane separates two vectors with probability ``angle / pi`` (Charikar, STOC 2002). A
*band* combines the sign bits of several hyperplanes, and only vectors that match on a whole band
become candidates. As the number of vectors grows, band width increases to keep buckets small, and
band count increases to hold the false negative rate constant. Buckets are never truncated, and
every returned pair is verified against its exact similarity.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    to_json,
)

from ledgerlake.functions.columns import all_of
from ledgerlake.functions.vectors import dot_product
from ledgerlake.models.return_vectors import build_return_vectors
from ledgerlake.operators.joins import salted_join
from ledgerlake.runtime import checkpoint

MISS_PROBABILITY = 0.001
SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
SKETCH_SIGMAS = 4.5
EARLIER_BANDS = 4


@dataclass(frozen=True)
class LshParams:
    """LSH banding parameters and the maximum Hamming distance between a pair's sketches."""

    band_bits: int
    n_bands: int
    max_sketch_distance: int

    @classmethod
    def for_search(cls, n_vectors: int, threshold: float) -> Self:
        """Choose parameters with a false negative rate of ``MISS_PROBABILITY`` at the threshold."""
        mismatch_prob = math.acos(threshold) / math.pi
        band_bits = max(8, n_vectors.bit_length())
        band_miss_prob = 1 - (1 - mismatch_prob) ** band_bits
        stddev = math.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        return cls(
            band_bits=band_bits,
            n_bands=math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob)),
            max_sketch_distance=math.ceil(
                SKETCH_BITS * mismatch_prob + SKETCH_SIGMAS * stddev
            ),
        )


def comoving_symbol_pairs(price_rows: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Find symbol pairs whose return vectors have a cosine similarity of at least ``threshold``."""
    return find_similar_pairs(build_return_vectors(price_rows), "symbol", threshold)


def find_similar_pairs(vectors: DataFrame, key_col: str, threshold: float) -> DataFrame:
    """Return ``(<key_col>_a, <key_col>_b, similarity)`` for pairs at or above ``threshold``.

    ``vector`` must hold unit vectors. Identical vectors are deduplicated for the search and
    expanded back into pairs in the result.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1.")
    hashed_vectors = checkpoint(
        vectors.select(key_col, "vector", md5(to_json("vector")).alias("id"))
    )
    distinct_vectors = checkpoint(
        hashed_vectors.select("id", "vector").dropDuplicates(["id"])
    )
    candidates = _find_candidate_pairs(
        distinct_vectors, LshParams.for_search(hashed_vectors.count(), threshold)
    )
    similar_pairs = (
        candidates.join(distinct_vectors.toDF("id_a", "vector_a"), "id_a")
        .join(distinct_vectors.toDF("id_b", "vector_b"), "id_b")
        .select("id_a", "id_b", dot_product("vector_a", "vector_b").alias("similarity"))
        .filter(col("similarity") >= threshold)
    )
    key_lookup = hashed_vectors.select("id", key_col)
    with_first_key = similar_pairs.join(key_lookup.toDF("id_a", "first"), "id_a")
    return (
        salted_join(key_lookup.toDF("id_b", "second"), with_first_key, ["id_b"])
        .filter((col("id_a") != col("id_b")) | (col("first") < col("second")))
        .select(
            least("first", "second").alias(f"{key_col}_a"),
            greatest("first", "second").alias(f"{key_col}_b"),
            "similarity",
        )
    )


def _find_candidate_pairs(vectors: DataFrame, params: LshParams) -> DataFrame:
    """Return distinct pairs ``id_a <= id_b`` that share a bucket and have similar sketches.

    The Hamming distance filter runs inside the join, so random collisions are cheap and emit no
    row. Pairs that already collided in the previous ``EARLIER_BANDS`` bands are also skipped, since
    near-duplicates would otherwise emit a row for every band.
    """
    word_indices = range(SKETCH_WORDS)
    lags = range(1, EARLIER_BANDS + 1)
    signatures = checkpoint(vectors.select("id", _signature(params).alias("signature")))

    def explode_bands(side: str) -> DataFrame:
        def previous_band(lag: int) -> Column:
            return get("signature.bands", col("band") - lag).alias(f"{side}_back{lag}")

        return signatures.select(
            "*", posexplode("signature.bands").alias("band", "pattern")
        ).select(
            "band",
            "pattern",
            col("id").alias(f"id_{side}"),
            *(
                get("signature.sketch", index).alias(f"{side}{index}")
                for index in word_indices
            ),
            *map(previous_band, lags),
        )

    xor_words = (
        col(f"a{index}").bitwiseXOR(col(f"b{index}")) for index in word_indices
    )
    is_within_distance = sum(map(bit_count, xor_words)) <= params.max_sketch_distance
    previous_bands_differ = all_of(
        col(f"a_back{lag}") != col(f"b_back{lag}") for lag in lags
    )
    is_new_collision = coalesce(previous_bands_differ, lit(True))
    return (
        salted_join(explode_bands("a"), explode_bands("b"), ["band", "pattern"])
        .filter(is_within_distance & is_new_collision & (col("id_a") <= col("id_b")))
        .select("id_a", "id_b")
        .distinct()
    )


def _signature(params: LshParams) -> Column:
    """Compute the band hashes and sketch of ``vector`` with one matrix product per Arrow batch."""
    band_bits = params.band_bits
    n_bands = params.n_bands
    sketch_bits = SKETCH_BITS

    @arrow_udf("struct<bands: array<bigint>, sketch: array<bigint>>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        def pack_bits(bits: np.ndarray, width: int) -> pa.Array:
            weights = np.left_shift(np.int64(1), np.arange(width))
            return pa.array(list(bits.reshape(len(bits), -1, width) @ weights))

        matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
        # The fixed seed gives every task the same hyperplanes.
        shape = (matrix.shape[1], sketch_bits + band_bits * n_bands)
        sign_bits = matrix @ np.random.default_rng(0).standard_normal(shape) > 0
        bands = pack_bits(sign_bits[:, sketch_bits:], band_bits)
        sketch = pack_bits(sign_bits[:, :sketch_bits], 64)
        return pa.StructArray.from_arrays([bands, sketch], ["bands", "sketch"])

    return compute_signatures("vector")
