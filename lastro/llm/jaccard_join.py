"""Jaccard similarity self-join of documents over word n-grams, using MinHash LSH banding.

1. Collapse identical texts into one node, so exact duplicates add no further cost.
2. Shuffle nodes on their band hashes. Nodes that share a bucket are candidates. A passage common to
   many texts fills buckets with dissimilar texts, so an oversized bucket is split on its texts'
   rarest n-grams (prefix filtering), which loses no matches.
3. Group neighbouring candidates and split each group into blocks of bounded size. Two blocks form
   a tile if their groups share a bucket. Every candidate pair falls in exactly one tile, however
   large its bucket is, and a text is shuffled once per tile instead of once per pair.
4. Verify each tile's candidate pairs on their full n-gram sets. A tile emits a match count and one
   spanning forest edge per node, so pairs are never materialised as rows.
5. Compute the connected components of those edges to get the clusters.

A group with multiple blocks is first compared with its centre only. Jaccard distance obeys the
triangle inequality, so all texts within half the maximum distance of the centre match each other.
Such a clique needs no pairwise checks, which keeps the cost linear for a huge near-duplicate group.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from lastro.llm.batches import map_texts, iter_chunks
from lastro.llm.components import connected_components
from lastro.llm.frames import (
    MAX_ID,
    AliasedFrame,
    broadcast_if_small,
    join_wide_rows,
    text_bytes,
    text_digest,
)
from lastro.llm.minhash import Banding, band_hashes, jaccard_matrix, ngram_hashes
from lastro.llm.prefix_filter import build_prefix_buckets
from lastro.operators.keyed import lookup, union_all
from lastro.session import saved

_BLOCK_TEXTS = 512
# The side of a tile that a text belongs to. A block paired with itself is on both sides.
_LEFT, _BOTH, _RIGHT = range(3)
_TEXT_COLUMNS = ("node", "copies", "bands", "text")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of `n`-word shingles have a Jaccard index of at least `threshold`.
    Banding is chosen, within `max_hashes`, to find a pair exactly at the threshold with probability
    `recall`; more similar pairs have higher recall. A task verifies about two blocks of
    `block_bytes` of text at a time, and a bucket is split if more than `split_above` of its texts
    look unrelated. These two settings affect performance only and lose no matches.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_bytes: int = 2 << 20
    split_above: int = 256

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster (doc_id, text) rows, returning doc_id, class_id, class_size and n_links for each.

    `n_links` counts the other rows that match, including exact duplicates. A cluster is a connected
    component of matches, and `class_id` is its lowest doc_id, null only if all its ids are null.
    The whole text is tokenised on ASCII whitespace, without normalisation. The threshold is
    inclusive. A text of fewer than n words matches only texts with the same words, and a null or
    blank text matches nothing. Repeated rows count as exact duplicates. Other columns are ignored,
    and empty input returns no rows.
    """
    source = AliasedFrame(docs)
    texts = source.rows.select(source.doc_id.alias("doc_id"), source.text.alias("text"))
    clusters = _assign_clusters(AliasedFrame(texts), config)
    return clusters.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by `cluster_near_duplicates`.

    The row with the lowest doc_id is kept, with null ids last and ties broken by a row
    fingerprint. Rows without words are all kept, except that repeated rows are deduplicated.
    """
    source = AliasedFrame(docs)
    canonical_keys = (
        _assign_clusters(source, config).filter("is_first").select("row_key").distinct()
    )
    return source.join_back(canonical_keys)


def _assign_clusters(source: AliasedFrame, config: SimilarityConfig) -> DataFrame:
    n, banding = config.n, config.banding
    keyed = source.rows.select(
        source.row_key,
        source.doc_id.alias("doc_id"),
        text_digest(source.text).alias("digest"),
        text_bytes(source.text).alias("size"),
        source.text.alias("text"),
    )
    rows = map_texts(
        keyed, lambda texts: [band_hashes(texts, n, banding)], "bands array<long>"
    )
    rows = saved(rows)

    sort_key = struct(
        coalesce("doc_id", lit(MAX_ID)).alias("rank"), "row_key", "doc_id"
    )
    nodes = saved(
        rows.filter("size(bands) > 0")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("head"),
            first("size").alias("size"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    edges = saved(_find_verified_edges(source, nodes, config))
    roots = connected_components(edges.filter("root < node").select("node", "root"))
    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    clustered_nodes = (
        nodes.select("node", "digest", "copies", "head")
        .join(match_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("head").alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup(
        rows, lookup(clustered_nodes, clusters, ["root"]), ["digest"]
    ).selectExpr(
        "row_key",
        "doc_id",
        "if(node IS NULL, doc_id, leader.doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "node IS NULL OR row_key = leader.row_key AS is_first",
    )


def _find_verified_edges(
    source: AliasedFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return rows of a node, a partial match count (`partners`) and a `root` connected to it."""
    texts = source.rows.select(source.row_key, source.text.alias("text"))
    grouped = _group_candidates(nodes, _find_shared_buckets(nodes, texts, config))
    candidates = saved(join_wide_rows(texts, saved(grouped), "row_key"))
    members = _assign_blocks(candidates, config.block_bytes)
    multi_block_members = members.filter("n_blocks > 1")
    if not multi_block_members.count():
        return _verify_tiles(_replicate_to_tiles(members), config)

    # Move each clique into its own group, identified by a negative id.
    cliques = saved(_find_cliques(multi_block_members, candidates, config))
    regrouped = candidates.join(cliques.select("node", "clique"), "node", "left")
    regrouped = regrouped.withColumn("group", coalesce("clique", "group"))
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    clique_edges = lookup(cliques, totals, ["clique"]).selectExpr(
        "node", "root", "n - copies AS partners"
    )
    tiles = _replicate_to_tiles(_assign_blocks(regrouped, config.block_bytes))
    return _verify_tiles(tiles, config).unionByName(clique_edges)


def _find_shared_buckets(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, bucket, hub) for buckets with multiple nodes, where `hub` is the lowest node."""
    entries = nodes.select("node", "head.row_key", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n")
    )
    buckets = saved(buckets.filter("n > 1"))
    shared_buckets = entries.drop("row_key").join(
        broadcast_if_small(buckets.drop("n")), "bucket"
    )
    oversized = _find_oversized_buckets(entries, buckets, config)
    if oversized is None:
        return shared_buckets

    members = entries.join(oversized, "bucket", "left_semi").drop("bucket").distinct()
    member_texts = texts.join(broadcast_if_small(members), "row_key").drop("row_key")
    prefix_buckets = build_prefix_buckets(member_texts, config.n, config.threshold)
    return shared_buckets.join(oversized, "bucket", "left_anti").unionByName(
        prefix_buckets
    )


def _find_oversized_buckets(
    entries: DataFrame, buckets: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Return buckets with more than `split_above` unrelated texts, or None if there are none.

    Near-duplicates collide in many bands, and splitting would not separate them. A text counts as
    unrelated if it is in fewer large buckets than a pair at the threshold is expected to share.
    """
    large_buckets = buckets.filter(col("n") > config.split_above).select("bucket")
    if not large_buckets.count():
        return None
    banding = config.banding
    unrelated_nodes = (
        entries.join(broadcast_if_small(large_buckets), "bucket")
        .groupBy("node")
        .agg(collect_list("bucket").alias("large"))
        .filter(size("large") < banding.bands * config.threshold**banding.rows)
    )
    counts = (
        unrelated_nodes.select(explode("large").alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    oversized = saved(counts.filter(col("count") > config.split_above).select("bucket"))
    return broadcast_if_small(oversized) if oversized.count() else None


def _group_candidates(nodes: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return the nodes that share buckets, each with its shared `buckets` and a `group` id.

    The group id is the id of its centre, the lowest node within two bucket hops. Any grouping
    produces the same matches; this one keeps the number of tiles low.
    """
    per_node = shared_buckets.groupBy("node").agg(
        F.min("hub").alias("hub"), collect_set("bucket").alias("buckets")
    )
    node_buckets = saved(per_node).select(
        "node", "hub", explode("buckets").alias("bucket")
    )
    bucket_groups = node_buckets.groupBy("bucket").agg(F.min("hub").alias("group"))
    return (
        lookup(node_buckets, bucket_groups, ["bucket"])
        .groupBy("node")
        .agg(F.min("group").alias("group"), collect_list("bucket").alias("buckets"))
        .join(nodes.select("node", "head.row_key", "size", "copies", "bands"), "node")
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add the number of blocks each group needs (`n_blocks`) and each member's `block` index."""
    min_size = lit(block_bytes // _BLOCK_TEXTS)
    max_size = lit(block_bytes)
    group_bytes = F.sum(least(greatest("size", min_size), max_size))
    block_counts = members.groupBy("group").agg(
        ceil(group_bytes / block_bytes).alias("n_blocks")
    )
    joined = members.join(
        saved(block_counts.filter("n_blocks > 1")), "group", "left"
    ).fillna(1, "n_blocks")
    return joined.withColumn("block", pmod(xxhash64("node"), col("n_blocks")))


def _find_cliques(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, copies, clique) for nodes within half the maximum distance of the group centre."""
    blocks = members.select("group", "block").distinct()
    centres = candidates.withColumns(
        {"group": col("node"), "node": lit(-1).cast("long")}
    )
    tiles = union_all(
        df.select(
            struct("group", "block").alias("tile"),
            lit(side).alias("side"),
            *_TEXT_COLUMNS,
        )
        for side, df in {_LEFT: members, _RIGHT: centres.join(blocks, "group")}.items()
    )
    matches = _verify_tiles(
        tiles, replace(config, threshold=(1 + config.threshold) / 2)
    )
    clique_members = members.join(matches, "node", "left_semi")
    return clique_members.selectExpr("node", "copies", "~group AS clique")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member once per block of every group that shares a bucket with its group."""
    bucket_groups = members.select(
        explode("buckets").alias("bucket"), "group", "n_blocks"
    ).distinct()
    group_pairs = bucket_groups.join(
        bucket_groups.toDF("bucket", "other", "other_blocks"), "bucket"
    )
    pairs_to_verify = (
        group_pairs.filter("group >= 0 OR group != other")
        .drop("bucket", "n_blocks")
        .distinct()
    )
    other_block = explode(sequence(lit(0), col("other_blocks") - 1))
    block_key = struct("group", "block")
    other_key = struct(col("other").alias("group"), col("other_block").alias("block"))
    tile = array(least(block_key, other_key), greatest(block_key, other_key)).alias(
        "tile"
    )
    replicated = members.join(pairs_to_verify, "group").withColumn(
        "other_block", other_block
    )
    side = (
        when(block_key < other_key, _LEFT)
        .when(block_key > other_key, _RIGHT)
        .otherwise(_BOTH)
    )
    return replicated.select(tile, side.alias("side"), *_TEXT_COLUMNS)


def _verify_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: _verify_tile(tile, config), "node long, root long, partners long"
    )


def _verify_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Verify the candidate pairs between a tile's two blocks, or within its single block."""
    tile = tile.drop_columns(["tile"]).sort_by("side")
    nodes, copies, sides = (
        tile[name].to_numpy() for name in ("node", "copies", "side")
    )
    left = slice(np.searchsorted(sides, _RIGHT))
    right = slice(np.searchsorted(sides, _BOTH), None)

    hashes, counts = zip(
        *(ngram_hashes(chunk["text"], config.n) for chunk in iter_chunks(tile))
    )
    jaccard = jaccard_matrix(
        np.concatenate(hashes), np.concatenate(counts), left, right
    )
    share_bucket = np.zeros(jaccard.shape, bool)
    for band in (
        pc.list_flatten(tile["bands"]).to_numpy().reshape(len(nodes), -1).T.copy()
    ):
        share_bucket |= band[left, None] == band[None, right]

    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[left, right] = share_bucket & (jaccard >= config.threshold)
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    n_matches = adjacency @ copies
    edges = pa.table(
        {
            "node": nodes,
            "root": _find_component_roots(nodes, adjacency),
            "partners": n_matches,
        }
    )
    return edges.filter(n_matches > 0)


def _find_component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            unvisited[frontier], roots[frontier] = False, nodes[start]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
