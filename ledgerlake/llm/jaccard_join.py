"""Near-duplicate detection and clustering by Jaccard similarity of word n-grams.

Exact duplicates are collapsed first. Chosen Path hashing then partitions the distinct texts into
tiles, where sketches filter the candidates before any full text is loaded. Candidates are verified
exactly, and each tile emits one row per matched text, regardless of its number of matches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from ledgerlake.llm.batches import (
    as_binary_array,
    as_list_array,
    bounded_slices,
    long_column,
    map_groups,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
)
from ledgerlake.llm.chosen_paths import (
    SKETCH_BYTES,
    ChosenPaths,
    sample_tokens,
    build_comparison_tiles,
)
from ledgerlake.llm.set_tiles import Tile
from ledgerlake.llm.words import WORDS_BATCH_BYTES, split_words, hash_word_windows
from ledgerlake.operators.components import connected_components
from ledgerlake.operators.joins import split_by_bloom_filter, prepare_for_skew_join
from ledgerlake.runtime import materialize, materialize_and_clean_up

SHINGLE_WORDS = 5


def cluster_near_duplicates(
    documents: DataFrame,
    paths: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links)`` for each ``(doc_id, text)`` row.

    Two rows are linked if the Jaccard similarity of their shingles meets the threshold. Shingles
    are case-insensitive n-grams of whitespace-separated words; a shorter text is a single shingle.
    ``class_id`` is the minimum id in the row's connected component, and ``n_links`` counts its
    direct links, including those to exact duplicates.

    Repeated rows count as exact duplicates. Rows with a null id or no words have no links and use
    their own id as ``class_id``. Empty input produces empty output.
    """
    key = when(col("doc_id").isNotNull(), _text_key()).alias("key")
    doc_keys = documents.select(long_column("doc_id"), key)
    return doc_keys.join(
        _get_linked_texts(documents, paths, shingle_words), "key", "left"
    ).select(
        "doc_id",
        coalesce("first.doc_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    paths: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep one unmodified row with the minimum id per ``cluster_near_duplicates`` cluster."""
    doc_keys = documents.select(long_column("doc_id"), _text_key())
    is_first = (struct("doc_id", "key") == col("first")).alias("is_first")
    members = doc_keys.join(_get_linked_texts(documents, paths, shingle_words), "key")
    # Repartition to avoid skew: the join's partitioning puts all duplicates of a text in one task.
    members = members.select("doc_id", "key", is_first).repartition("doc_id")
    members = materialize(members.distinct())

    rows = documents.select(long_column("doc_id"), struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(rows, members, "doc_id")
    dedup_window = Window.partitionBy("doc_id", "key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated = (
        candidates.select("*", _text_key("row.text"))
        .join(members, ["doc_id", "key"], "left")
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("is_first").isNull() | (col("is_first") & (col("repeat") == 1)))
    )
    return unmatched.select("row").union(deduplicated.select("row")).select("row.*")


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes, including duplicates, and the shingle count per text."""
    hashes = []
    lengths = []
    strings = texts.to_pylist()
    for start, end in bounded_slices(
        [len(text) for text in strings], WORDS_BATCH_BYTES
    ):
        words = split_words(strings[start:end])
        windows = hash_word_windows(words.hashes, words.offsets, width)
        is_shingle = (windows.remaining >= width) | (windows.positions == 0)
        hashes.append(windows.hashes[is_shingle])
        lengths.append(np.bincount(windows.texts[is_shingle], minlength=end - start))
    return np.concatenate(hashes), np.concatenate(lengths)


def _text_key(text_col: str = "text") -> Column:
    return unhex(md5(col(text_col).cast("string"))).alias("key")


def _get_linked_texts(
    documents: DataFrame, paths: ChosenPaths, width: int
) -> DataFrame:
    """Return ``(key, n_links, first)`` for each text with at least one link.

    ``first`` is the minimum ``(doc_id, key)`` in the text's cluster.
    """
    return materialize_and_clean_up(
        documents.sparkSession, partial(_link_texts, documents, paths, width)
    )


def _link_texts(documents: DataFrame, paths: ChosenPaths, width: int) -> DataFrame:
    rows = documents.select(long_column("doc_id"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketches = _sketch_distinct_texts(rows, paths, width)
    candidates = materialize(
        _screen_candidates(build_comparison_tiles(sketches, paths), paths)
    )
    links = materialize(
        _verify_candidates(_with_texts(candidates, sketches, rows), paths, width)
    )

    components = connected_components(links.select("node", "hub").toDF("a", "b"))
    n_links = col("n_copies") - 1 + coalesce("n_similar", lit(0))
    linked = materialize(
        sketches.join(
            links.groupBy("node").agg(F.sum("n_similar").alias("n_similar")),
            "node",
            "left",
        )
        .filter(n_links > 0)
        .join(components, "node", "left")
        .select(
            "doc_id", "key", n_links.alias("n_links"), coalesce("component", "node")
        )
        .toDF("doc_id", "key", "n_links", "component")
    )
    representatives = linked.groupBy("component").agg(
        F.min(struct("doc_id", "key")).alias("first")
    )
    return linked.join(prepare_for_skew_join(representatives), "component").select(
        "key", "n_links", "first"
    )


def _sketch_distinct_texts(
    documents: DataFrame, paths: ChosenPaths, width: int
) -> DataFrame:
    """Return the node id, minimum ``doc_id``, row count and shingle samples per distinct text.

    Texts with no words are dropped.
    """
    n_roots = paths.n_runs * paths.n_branches

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles, lengths = hash_shingles(batch["text"], width)
        batch = batch.drop_columns(["text"]).filter(lengths > 0)
        lengths = lengths[lengths > 0]
        roots, sketches = sample_tokens(shingles, lengths_to_offsets(lengths), n_roots)
        sketches = as_binary_array(
            sketches.ravel(), np.arange(len(lengths) + 1) * SKETCH_BYTES
        )
        return [*batch.columns, lengths, as_list_array(roots), sketches]

    sketched = map_texts(
        documents.select("doc_id", _text_key(), sanitize_text()),
        sketch_batch,
        "doc_id long, key binary, n_tokens long, roots array<long>, sketch binary",
        WORDS_BATCH_BYTES,
    )
    distinct = sketched.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("n_copies"),
        *(any_value(name).alias(name) for name in ("n_tokens", "roots", "sketch")),
    )
    return materialize(distinct.withColumn("node", monotonically_increasing_id()))


def _screen_candidates(tiles: DataFrame, paths: ChosenPaths) -> DataFrame:
    """Return each text with a sketch match, and the tiles where its candidate pairs first occur."""
    min_agreement = paths.min_agreement

    def screen_tile(batch: pa.RecordBatch) -> list | None:
        tile = Tile(batch)
        pairs = tile.first_meetings(tile.agreements() >= min_agreement)
        if not pairs.any():
            return None
        is_candidate = (
            tile.partner_weights(pairs, np.ones(batch.num_rows, np.int64)) > 0
        )
        return batch.drop_columns(["sketch"]).filter(is_candidate).columns

    schema = "tile long, side int, node long, earlier array<long>"
    node_tiles = collect_list(struct("tile", "side", "earlier")).alias("tiles")
    return (
        map_groups(tiles, "tile", screen_tile, schema).groupBy("node").agg(node_tiles)
    )


def _with_texts(
    candidates: DataFrame, sketches: DataFrame, documents: DataFrame
) -> DataFrame:
    candidate_keys = candidates.join(
        sketches.select("node", "doc_id", "key", "n_copies"), "node"
    )
    candidate_docs, _ = split_by_bloom_filter(documents, candidate_keys, "doc_id")
    keyed = candidate_docs.select("doc_id", _text_key(), sanitize_text()).repartition(
        "doc_id", "key"
    )
    joined = keyed.dropDuplicates(["doc_id", "key"]).join(
        candidate_keys, ["doc_id", "key"]
    )
    return joined.select("node", "n_copies", "text", inline("tiles"))


def _verify_candidates(tiles: DataFrame, paths: ChosenPaths, width: int) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity.

    Return one row per tile and linked text, with the number of similar rows and a ``hub`` node
    that connects the text to its component.
    """

    def verify_tile(batch: pa.RecordBatch) -> list | None:
        tile = Tile(batch)
        nodes = batch["node"].to_numpy()
        intersections, sizes = tile.overlaps(*hash_shingles(batch["text"], width))
        similarities = intersections / (
            sizes[tile.left, None] + sizes[tile.right] - intersections
        )
        links = tile.first_meetings(similarities >= paths.threshold)
        if not links.any():
            return None
        n_similar = tile.partner_weights(links, batch["n_copies"].to_numpy())
        return [
            column[n_similar > 0]
            for column in (nodes, tile.hubs(links, nodes), n_similar)
        ]

    return map_groups(tiles, "tile", verify_tile, "node long, hub long, n_similar long")
