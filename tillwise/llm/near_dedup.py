"""Near-duplicate detection with MinHash LSH, prefiltered by odd sketches and verified on the full shingle sets.

Each component needs only enough edges to stay connected, so buckets are never expanded into all pairs:

1. Collapse documents with identical shingle sets into one node.
2. Compare each node in an LSH bucket with the bucket's pivot (its smallest node). This resolves a large cluster of
   near duplicates with one comparison per node.
3. In buckets that still contain multiple components, prune nodes that share too few shingles with other components
   to reach the threshold.
4. Compare the remaining nodes outside the bucket's largest component with one tile of the bucket, then with
   progressively more. A node stops searching once it joins that component, and each tile returns only a spanning forest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillwise.llm.minhash import SHINGLE_SET_SCHEMA, SKETCH_SCHEMA, SimilarityConfig
from tillwise.llm.selection import select_documents, exclude_documents
from tillwise.llm.texts import documents, map_texts
from tillwise.llm.tiles import find_spanning_edges
from tillwise.plans.frames import with_column_no_inline
from tillwise.plans.graphs import connected_components
from tillwise.plans.skew import salted_join, with_group_totals
from tillwise.plans.staging import stage, stage_and_clean_up

# Approximate node count and shingle limit for one side of a tile.
TILE_NODES = 1_024
_TILE_SHINGLES = 1 << 20
# Growth factor for the range of tiles covered by each successive sweep.
_SWEEP_GROWTH = 16


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept), labelling each row with the smallest `doc_id` in its component.

    Text is split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle yields one shingle. Null,
    empty or blank text has no shingles and never matches. The similarity threshold is inclusive. Duplicate input
    rows are all returned, in the same group.
    """
    return stage_and_clean_up(
        docs.sparkSession,
        "near-duplicates",
        lambda: _assign_duplicate_groups(documents(docs), similarity),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each near-duplicate group, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter(~col("kept"))
    )


def _assign_duplicate_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    sketches = stage(map_texts(texts, similarity.sketches, SKETCH_SCHEMA), "sketches")
    has_words = col("n_shingles") > 0
    members = with_group_totals(
        sketches.filter(has_words), "set_id", "doc_id", node=(F.min, "doc_id")
    )
    members = stage(members.drop("set_id"), "members")

    components = _find_components(
        texts, members.filter(col("doc_id") == col("node")), similarity
    )
    min_nodes = with_group_totals(
        components, "component", "node", least=(F.min, "node")
    ).select("node", "least")
    assigned = salted_join(
        members.select("doc_id", "n_shingles", "node"),
        min_nodes,
        "node",
        "doc_id",
        "left",
    )
    all_docs = assigned.unionByName(
        sketches.filter(~has_words).select("doc_id", "n_shingles"),
        allowMissingColumns=True,
    )
    component_id = coalesce("least", "node", "doc_id")
    return all_docs.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _find_components(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (node, component) for nodes with at least one edge."""
    banded = nodes.select("node", explode("bands").alias("bucket"))
    bucket_aggs = {"pivot": (F.min, "node"), "size": (F.sum, lit(1))}
    buckets = stage(
        with_group_totals(banded, "bucket", "node", col("size") > 1, **bucket_aggs),
        "buckets",
    )

    candidates = stage(buckets.select("node").distinct(), "candidates")
    sketches = stage(
        nodes.join(candidates, "node").select("node", "sketch").distinct(),
        "candidate-sketches",
    )
    candidate_texts = select_documents(texts, candidates.toDF("doc_id"))
    # Both sides of these joins grow with the corpus, so hint a sort-merge join to get the same plan at any scale.
    shingle_sets = stage(
        map_texts(candidate_texts, similarity.shingle_sets, SHINGLE_SET_SCHEMA), "sets"
    ).hint("merge")

    non_pivots = buckets.filter(col("node") != col("pivot"))
    edges = _find_pivot_edges(non_pivots, sketches, shingle_sets, similarity)
    # Provisional labels suffice: the next steps only require that nodes with the same label are connected.
    labels = edges.groupBy(col("source").alias("node")).agg(
        F.min("target").alias("component")
    )
    unresolved = _relabel_components(
        non_pivots.filter(col("size") > 2).select("bucket", "node"), labels
    )
    candidate_members = _find_candidate_members(unresolved, shingle_sets, similarity)
    if candidate_members.isEmpty():
        return stage(connected_components(edges), "components")

    members = stage(
        _plan_bucket_tiles(candidate_members).join(sketches, "node"), "members"
    )
    first = 0
    last = 1
    while True:
        new_edges = _sweep_tiles(members, shingle_sets, first, last, similarity)
        edges = stage(edges.unionByName(new_edges).distinct(), "links")
        components = stage(connected_components(edges), "components")
        if (members := members.filter(col("tiles") > last)).isEmpty():
            return components
        members = salted_join(
            _relabel_components(members, components),
            components.toDF("main", "merged"),
            "main",
            "node",
            "left",
        )
        members = stage(
            members.withColumn("main", coalesce("merged", "main")).drop("merged"),
            "members",
        )
        first, last = last, last * _SWEEP_GROWTH


def _find_pivot_edges(
    non_pivots: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return (source, target) edges from nodes to their bucket pivots where the similarity meets the threshold."""

    def join_endpoints(pairs: DataFrame, node_features: DataFrame) -> DataFrame:
        """Join features to both endpoints. Only `target` needs salting: a source has at most one target per band."""
        pairs = salted_join(
            stage(pairs, "pairs"),
            node_features.toDF("target", "theirs"),
            "target",
            "source",
        )
        return pairs.join(node_features.toDF("source", "own"), "source")

    pivot_pairs = non_pivots.select(
        col("node").alias("source"), col("pivot").alias("target")
    ).distinct()
    candidates = (
        join_endpoints(pivot_pairs, sketches)
        .filter(similarity.is_plausible("own", "theirs"))
        .select(pivot_pairs.columns)
    )
    overlaps = with_column_no_inline(
        join_endpoints(candidates, shingle_sets),
        "common",
        size(array_intersect("own", "theirs")),
    )
    is_similar = similarity.is_reached(
        col("common").cast("long"), size("own"), size("theirs")
    )
    return stage(overlaps.filter(is_similar).select(pivot_pairs.columns), "links")


def _relabel_components(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = members.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_candidate_members(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members of multi-component buckets that could still match a node in another component.

    `outward` counts the shingles a node shares with other components, an upper bound on any such pair's intersection.
    """
    range_aggs = {"lowest": (F.min, "component"), "highest": (F.max, "component")}
    spans_components = col("lowest") < col("highest")
    members = stage(
        with_group_totals(
            members, "bucket", "node", spans_components, **range_aggs
        ).drop(*range_aggs),
        "divided",
    )
    if members.isEmpty():
        return members

    shingles = shingle_sets.join(
        members.select("node", "component").distinct(), "node"
    ).select(
        "node",
        "component",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = with_group_totals(
        shingles, "shingle", "node", spans_components, **range_aggs
    )
    members = members.join(
        shared_shingles.groupBy("node", "n_shingles").agg(count("*").alias("outward")),
        "node",
    )
    members = with_group_totals(
        stage(members, "outward"), "bucket", "node", smallest=(F.min, "n_shingles")
    )
    can_match = similarity.is_reached(
        col("outward"), col("n_shingles"), greatest("outward", "smallest")
    )
    return stage(members.filter(can_match).drop("smallest"), "contenders")


def _plan_bucket_tiles(members: DataFrame) -> DataFrame:
    """Add each bucket's largest component (`main`) and tile count (`tiles`), deduplicating buckets by node set."""
    # Aggregate by node first: a duplicate `doc_id` produces multiple rows that would cancel out in the XOR.
    nodes = members.groupBy("bucket", "component", "node").agg(
        F.sum(_tile_fraction()).alias("share")
    )
    component_stats = nodes.groupBy("bucket", "component").agg(
        F.sum("share").alias("share"), bit_xor(xxhash64("node")).alias("roll")
    )
    layout = component_stats.groupBy("bucket").agg(
        F.max(struct("share", "component"))["component"].alias("main"),
        ceil(F.sum("share")).alias("tiles"),
        count("*").alias("components"),
        bit_xor("roll").alias("roll"),
    )
    min_bucket = F.min(struct("bucket", "main", "tiles")).alias("one")
    layout = stage(
        layout.filter(col("components") > 1)
        .groupBy("roll")
        .agg(min_bucket)
        .select("one.*"),
        "layout",
    )
    return salted_join(members, layout, "bucket", "node")


def _sweep_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    first: int,
    last: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges from nodes outside each bucket's main component to nodes in the tile range [`first`, `last`)."""
    is_source = col("component") != col("main")
    node_hash = xxhash64("node")
    source_aggs = {"searching": (F.sum, when(is_source, _tile_fraction()))}
    members = with_group_totals(
        members, "bucket", "node", col("searching") > 0, **source_aggs
    )
    members = stage(members, "members").join(shingle_sets, "node")
    n_tile_rows = ceil("searching")

    tile_column = explode(sequence(lit(first), least("tiles", lit(last)) - 1))
    sources = members.filter(is_source).withColumns(
        {"row": pmod(node_hash, n_tile_rows), "column": tile_column}
    )
    targets = members.withColumn("column", pmod(node_hash, "tiles")).filter(
        col("column").between(first, last - 1)
    )
    targets = targets.withColumn("row", explode(sequence(lit(0), n_tile_rows - 1)))
    tile_members = sources.withColumn("is_source", lit(True)).unionByName(
        targets.withColumn("is_source", lit(False))
    )
    tiles = tile_members.groupBy("bucket", "row", "column")
    return tiles.applyInArrow(
        lambda tile: find_spanning_edges(tile, similarity), "source long, target long"
    )


def _tile_fraction() -> Column:
    """Return the fraction of one tile side's capacity that a node occupies."""
    return greatest(lit(1 / TILE_NODES), col("n_shingles") / _TILE_SHINGLES)
