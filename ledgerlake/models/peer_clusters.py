"""Peer groups of symbols, by k-means on their return vectors."""

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, from_json, lit, struct, transform

from ledgerlake.functions.vectors import distance
from ledgerlake.models.return_vectors import build_return_vectors
from ledgerlake.runtime import checkpoint

MIN_CONVERGED_FRACTION = 0.99


def cluster_symbols_by_returns(
    price_rows: DataFrame, n_clusters: int = 12
) -> DataFrame:
    """Each symbol's ``cluster_id``, and its ``distance`` from the mean of that cluster."""
    return cluster_vectors(build_return_vectors(price_rows), n_clusters).drop("vector")


def cluster_vectors(
    vectors: DataFrame, n_clusters: int, first_iterations: int = 30, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id`` and ``distance`` to rows with a ``vector``.

    The library's k-means makes the first iterations. Rows are then measured against the means of
    the clusters as they stand, and moved for as long as too many have a nearer one than their own.
    """
    vectors = checkpoint(vectors)
    if vectors.isEmpty():
        return vectors.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    points = vectors.withColumn("features", array_to_vector(col("vector")))
    # The default solver fails when there are fewer distinct points than clusters.
    learner = KMeans(k=n_clusters, maxIter=first_iterations, seed=seed, solver="row")
    members = (
        learner.fit(points)
        .setPredictionCol("cluster_id")
        .transform(points)
        .drop("features")
    )
    is_settled = col("distance") <= col("nearest.distance")
    while True:
        members = checkpoint(_with_centroid_distances(members))
        if (
            members.agg(avg(is_settled.cast("int"))).first()[0]
            >= MIN_CONVERGED_FRACTION
        ):
            return members.drop("nearest")
        members = members.withColumn("cluster_id", col("nearest.cluster_id"))


def _with_centroid_distances(members: DataFrame) -> DataFrame:
    """Add the ``distance`` from the own cluster's mean, and the ``nearest`` of the few means."""
    mean = Summarizer.mean(array_to_vector(col("vector")))
    means = {
        key: own.tolist()
        for key, own in members.groupBy("cluster_id").agg(mean).collect()
    }
    entries = json.dumps(
        [{"cluster_id": key, "mean": own} for key, own in means.items()]
    )
    distances = transform(
        from_json(lit(entries), "array<struct<cluster_id int, mean array<double>>>"),
        lambda one: struct(
            distance("vector", one["mean"]).alias("distance"),
            one.cluster_id.alias("cluster_id"),
        ),
    )
    own = F.filter("distances", lambda one: one.cluster_id == col("cluster_id"))[0]
    measures = {"distance": own["distance"], "nearest": array_min("distances")}
    return (
        members.withColumn("distances", distances)
        .withColumns(measures)
        .drop("distances")
    )
