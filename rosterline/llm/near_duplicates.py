"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Two texts share an edge if the weighted Jaccard similarity of their word shingles meets a threshold, and each cluster is
a connected component. Signatures only generate candidates; every edge is verified on the full texts. Buckets are never
capped or expanded into all their pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with one leader, the best-connected node in its buckets. This resolves duplicate groups of any
   size with one comparison per member.
3. A bucket that still spans several clusters is unresolved. Its largest cluster is labelled ``host``, and the other
   nodes are flagged ``is_guest``. A guest node that shares too few shingles with all other clusters combined cannot
   match any of them and is pruned. This resolves documents that only have boilerplate in common.
4. The remaining guest nodes are compared with all nodes that have the same ``host``, in tiles of bounded size. Each
   tile emits only edges that connect two different clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_lists, as_struct, lengths_to_offsets
from rosterline.llm.darts import WeightedSets, band_keys, compute_signatures
from rosterline.llm.frames import (
    map_texts,
    row_key,
    select_by_row_key,
    with_struct_fields,
)
from rosterline.llm.texts import iter_chunks
from rosterline.operators.components import connected_components
from rosterline.operators.joins import join_lookup
from rosterline.session import IntermediateStore, materialize, setting

# Target mean block size. Each tile compares two blocks.
TILE_SHINGLES = 100_000
TILE_NODES = 128

_SKETCH_SCHEMA = "weight bigint, bands array<bigint>"
_SKETCH_CHUNK_BYTES = 1 << 17
_EDGE_SCHEMA = "source bigint, target bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    The probability that a pair shares no band is ``(1 - similarity ** band_rows) ** bands``. With the defaults, this
    false negative rate is 6 in 100,000 at the threshold, and less than 1 in 10**10 at a similarity of 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id``, ``class_size`` in rows, a ``keep`` flag and ``row_key`` for every input row.
    ``class_id`` is the smallest id in the cluster, and that row is the one to keep. Null ids sort last, and a hash
    breaks ties between different rows with the same id. Identical rows all get the same ``keep`` flag.

    Words are split on ASCII whitespace and compared without normalisation. A text shorter than one shingle matches
    only texts with the same words, so null, empty and blank texts form a single cluster.
    """
    similarity = similarity or SimilarityConfig()
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    sketch = map_texts(
        partial(_sketch, similarity=similarity),
        _SKETCH_SCHEMA,
        F.col("text"),
        chunk_bytes=_SKETCH_CHUNK_BYTES,
    )
    spark = docs.sparkSession
    # Disable auto-broadcast, since both sides of every join grow with the corpus. Spark estimates exploded bands and
    # shingles to be no larger than their input rows, and would collect hundreds of megabytes to broadcast them.
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), IntermediateStore(spark) as intermediates:
        sketches = intermediates.store(
            with_struct_fields(
                docs.select("doc_id", "text", row_key(), digest), sketch
            ).drop("text")
        )
        nodes = intermediates.store(_build_text_nodes(sketches))
        bucket_members = intermediates.store(_find_candidate_buckets(nodes))

        candidates = nodes.join(bucket_members, "node", "left_semi").select(
            "digest", "node", "weight"
        )
        texts = intermediates.store(
            docs.select(digest, "text")
            .dropDuplicates(["digest"])
            .join(candidates, "digest")
        )
        components = connected_components(
            _build_leader_edges(bucket_members, texts, similarity), intermediates.store
        )

        unresolved = intermediates.store(
            _find_unresolved_nodes(_with_component(bucket_members, components))
        )
        if not unresolved.isEmpty():
            remaining_candidates = intermediates.store(
                _prune_by_similarity_bound(unresolved, texts, similarity)
            )
            edges = intermediates.store(
                _build_tiled_edges(remaining_candidates, texts, similarity)
            )
            if not edges.isEmpty():
                components = connected_components(
                    edges.union(components), intermediates.store
                )
        return materialize(_label_rows(sketches, _with_component(nodes, components)))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return exactly one row, unchanged, from each cluster found by :func:`cluster_near_duplicates`."""
    representatives = (
        cluster_near_duplicates(docs, similarity)
        .filter("keep")
        .select("row_key", F.lit(1).alias("copies"))
    )
    return select_by_row_key(docs, representatives.dropDuplicates(["row_key"]))


def _sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    shingle_sets = WeightedSets.of_shingles(texts, similarity.shingle_words)
    keys = band_keys(
        compute_signatures(shingle_sets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    bands = as_lists(keys.reshape(-1), np.full(len(texts), similarity.bands))
    return as_struct(weight=shingle_sets.totals().astype(np.int64), bands=bands)


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Build one node per distinct text. Node ids are only stable once the result has been materialized."""
    texts = sketches.groupBy("digest").agg(
        F.min(
            F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")
        ).alias("first"),
        F.count("*").alias("copies"),
        F.first("weight").alias("weight"),
        F.first("bands").alias("bands"),
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``band`` key and bucket size ``count`` for each member of an LSH bucket with multiple nodes."""
    entries = nodes.select("node", F.explode("bands").alias("band"))
    return join_lookup(
        entries, entries.groupBy("band").count().filter("count > 1"), ["band"], "inner"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _build_leader_edges(
    bucket_members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Pick leaders by total bucket size: an original text or bare template is in all the large buckets of its variants.
    connectivity = bucket_members.groupBy("node").agg(
        F.sum("count").alias("reach"), F.collect_list("band").alias("bands")
    )
    leaders = (
        connectivity.select("reach", "node", F.explode("bands").alias("band"))
        .groupBy("band")
        .agg(F.max(F.struct("reach", "node")).node.alias("leader"))
    )
    pairs = (
        join_lookup(bucket_members, leaders, ["band"], "inner")
        .filter("node <> leader")
        .groupBy("node")
        .agg(F.mode("leader", deterministic=True).alias("leader"))
        .join(texts.select("node", "text"), "node")
        .join(texts.selectExpr("node AS leader", "text AS leader_text"), "leader")
    )
    return pairs.mapInArrow(partial(_verify_pairs, similarity=similarity), _EDGE_SCHEMA)


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            pairs = batch[chunk]
            left, right = (
                _hash_shingle_occurrences(pairs[column], similarity)
                for column in ("text", "leader_text")
            )
            intersection = [
                len(np.intersect1d(a.values, b.values, assume_unique=True))
                for a, b in zip(left, right)
            ]
            total_size = (
                left.value_lengths().to_numpy() + right.value_lengths().to_numpy()
            )
            edges = pa.record_batch(
                {"source": pairs["node"], "target": pairs["leader"]}
            )
            yield edges.filter(
                intersection / (total_size - intersection) >= similarity.threshold
            )


def _hash_shingle_occurrences(
    texts: pa.Array, similarity: SimilarityConfig
) -> pa.ListArray:
    """Return each text's shingle hashes, with a distinct hash for each occurrence of a repeated shingle."""
    text_idx, hashes, _ = WeightedSets.of_shingles(
        texts, similarity.shingle_words
    ).strips()
    return as_lists(hashes.view(np.int64), np.bincount(text_idx))


def _find_unresolved_nodes(bucket_members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple clusters, deduplicated per ``host`` rather than per bucket."""
    largest_components = (
        bucket_members.groupBy("band", "component")
        .count()
        .groupBy("band")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("count", "component")).component.alias("host"),
        )
        .filter("classes > 1")
    )
    return (
        join_lookup(bucket_members, largest_components, ["band"], "inner")
        .select("host", "node", "component")
        .distinct()
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop guest nodes that cannot meet the similarity threshold with any text in another cluster.

    The fraction of a text's shingles that occur in other clusters is an upper bound on that similarity.
    """
    is_guest = F.col("component") != F.col("host")
    nodes = unresolved.groupBy("node").agg(
        F.min("component").alias("component"), F.max(is_guest).alias("is_guest")
    )
    shingle_hash = F.explode_outer(
        map_texts(
            partial(_hash_shingle_occurrences, similarity=similarity),
            "array<bigint>",
            F.col("text"),
        )
    )
    shingles = texts.join(nodes, "node").select(
        "node", "component", "is_guest", shingle_hash.alias("strip")
    )

    shared_shingles = (
        shingles.groupBy("strip")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    shared_counts = (
        join_lookup(
            shingles.filter("is_guest"), shared_shingles, ["strip"], "left_semi"
        )
        .groupBy("node")
        .count()
    )
    return (
        unresolved.join(texts.select("node", "weight"), "node")
        .join(shared_counts, "node", "left")
        .filter(~is_guest | (F.col("count") / F.col("weight") >= similarity.threshold))
        .select("host", "node", "component", "weight", is_guest.alias("is_guest"))
    )


def _build_tiled_edges(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing candidates in tiles.

    For each ``host``, the guest nodes and then the cluster's own nodes are hash-partitioned into separate blocks.
    A tile pairs a guest block with any block of the same ``host``.
    """
    block_fraction = F.greatest(F.col("weight") / TILE_SHINGLES, F.lit(1 / TILE_NODES))
    block_counts = candidates.groupBy("host").agg(
        F.ceil(F.sum(F.when(F.col("is_guest"), block_fraction))).alias("guest_blocks"),
        F.ceil(F.sum(F.when(~F.col("is_guest"), block_fraction))).alias("own_blocks"),
    )
    block_expr = "IF(is_guest, pmod(xxhash64(node), guest_blocks), guest_blocks + pmod(xxhash64(node), own_blocks))"
    tiles = (
        join_lookup(
            candidates, block_counts.filter("guest_blocks > 0"), ["host"], "inner"
        )
        .join(texts.select("node", "text"), "node")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.expr(
                "explode(sequence(0, guest_blocks + IF(is_guest, own_blocks, 0) - 1))"
            ),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("host", "low", "high", "block", "component", "text")
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, similarity)

    return tiles.groupBy("host", "low", "high").applyInArrow(
        find_tile_edges, _EDGE_SCHEMA
    )


def _find_edges_in_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    shingles = _hash_shingle_occurrences(tile["text"].combine_chunks(), similarity)
    weights = shingles.value_lengths().to_numpy()
    offsets = lengths_to_offsets(weights)
    unique_shingles, shingle_idx = np.unique(
        shingles.values.to_numpy(), return_inverse=True
    )
    components = tile["component"].to_numpy().copy()

    sources, targets = [], []
    for row in np.flatnonzero(tile["block"].to_numpy() == tile["low"].to_numpy()):
        if (components == components[row]).all():
            break
        has_shingle = np.zeros(len(unique_shingles), np.int32)
        has_shingle[shingle_idx[offsets[row] : offsets[row + 1]]] = 1
        intersection = np.add.reduceat(has_shingle[shingle_idx], offsets[:-1])
        is_similar = (
            intersection / (weights + weights[row] - intersection)
            >= similarity.threshold
        )
        matched_components = np.setdiff1d(components[is_similar], components[row])
        sources += [components[row]] * len(matched_components)
        targets += matched_components.tolist()
        components[np.isin(components, matched_components)] = components[row]
    return pa.table(
        {
            "source": pa.array(sources, pa.int64()),
            "target": pa.array(targets, pa.int64()),
        }
    )


def _label_rows(df: DataFrame, nodes: DataFrame) -> DataFrame:
    clusters = nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = join_lookup(
        nodes.select("digest", "component"), clusters, ["component"], "inner"
    )
    return df.join(clusters_by_digest, "digest").selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "row_key = first.row_key AS keep",
        "row_key",
    )
