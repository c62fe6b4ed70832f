"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from ledgerlake.operators.joins import prepare_for_skew_join
from ledgerlake.runtime import materialize, checkpoint, materialize_and_clean_up

_ORDERED_PASSES = 3


def components_from_memberships(
    memberships: DataFrame, node: str, link: str
) -> DataFrame:
    """Assign a ``component`` to each node, given distinct ``(node, link)`` rows.

    Nodes that share a link are connected, and each component is identified by a representative
    node. Nodes are connected to their link's minimum node rather than pairwise, so even a very
    large link needs only one edge per node.
    """
    memberships = checkpoint(memberships)
    hubs = (
        memberships.groupBy(link)
        .agg(F.min(node).alias("hub"), count("*").alias("n_nodes"))
        .filter(col("n_nodes") > 1)
    )
    edges = (
        memberships.join(prepare_for_skew_join(hubs), link)
        .select(node, "hub")
        .toDF("a", "b")
    )
    labels = connected_components(edges).withColumnRenamed("node", node)
    nodes = memberships.select(node).distinct()
    return nodes.join(labels, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge ``(a, b)`` to another node.

    In each pass, every node selects the first-ranked of itself and its neighbours as its parent,
    then merges into the node reached by following a few parent pointers. The first passes rank by
    node ID, which immediately contracts a star centred on its minimum node. Later passes use a
    pseudo-random order, which shrinks any graph by a constant fraction on average. The number of
    passes is therefore logarithmic even for long chains, and the first few dominate the cost.

    Each step is materialized as a table so that Spark can broadcast it based on its actual size. A
    checkpoint would propagate the size estimate, whose digit count multiplies with every pass until
    query planning stalls.
    """
    return materialize_and_clean_up(edges.sparkSession, partial(_contract_fully, edges))


def _contract_fully(edges: DataFrame) -> DataFrame:
    edges = _normalize_edges(edges)
    mappings = []
    while not edges.isEmpty():
        parents = _select_parents(edges, n_passes_done=len(mappings))
        mappings.append(materialize(_followed(_followed(parents, parents), parents)))
        edges = _contract_edges(edges, mappings[-1])

    labels = mappings.pop() if mappings else edges.toDF("node", "target")
    for mapping in reversed(mappings):
        labels = _followed(mapping, labels)
    return labels.withColumnRenamed("target", "component")


def _followed(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose two node-to-target mappings, keeping targets that are not in ``next_mapping``."""
    joined = mapping.join(next_mapping.toDF("target", "next_target"), "target", "left")
    return joined.select("node", coalesce("next_target", "target").alias("target"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _select_parents(edges: DataFrame, n_passes_done: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        if n_passes_done < _ORDERED_PASSES:
            return col(node)
        return xxhash64(lit(n_passes_done), node)

    min_endpoint = when(sort_key("a") <= sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    parent = min_by("offer", sort_key("offer")).alias("target")
    return materialize(candidates.groupBy("node").agg(parent))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(
        remapped.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
