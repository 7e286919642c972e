"""Graph algorithms on edge tables. Nodes are only aggregated or joined, never collected, regardless of degree."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwise.plans.skew import find_weighted_hot_keys, find_hot_keys, skew_join
from tillwise.plans.staging import stage

_STAGING_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected edges (source, target), labelling each component by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration merges every node into
    the node with the smallest hash among itself and its neighbours. The graph shrinks by a constant factor
    regardless of topology, so even a long chain takes O(log n) iterations. The first iteration compares IDs
    instead, which immediately collapses a star centred on its smallest node.
    """
    leader_mappings = []
    for iteration in count():
        edges = stage(edges.filter(col("source") != col("target")), "edges")
        if edges.isEmpty():
            break
        leader_mappings.append(stage(_find_min_neighbours(edges, iteration), "merges"))
        edges = _contract_edges(edges, leader_mappings[-1])

    components = edges.select(
        col("source").alias("node"), col("target").alias("component")
    )
    for leader_mapping in reversed(leader_mappings):
        joined_df = skew_join(
            leader_mapping,
            components.withColumnRenamed("node", "leader"),
            "leader",
            "node",
            "left",
        )
        components = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Run `steps` PageRank power iterations over (source, target, weight) and return (node, degree, score).

    Every edge must also appear reversed, so that each node has both incoming and outgoing edges.
    """
    nodes = edges.groupBy("source").agg(
        F.count("*").alias("degree"), F.sum("weight").alias("outflow")
    )
    nodes = stage(nodes, "nodes")
    node_count = max(nodes.count(), 1)
    hot_nodes = find_weighted_hot_keys(nodes, "source", col("degree"))
    probability = (col("weight") / col("outflow")).alias("share")
    transitions = stage(
        skew_join(edges, nodes, "source", "target", hot=hot_nodes).select(
            "source", "target", probability
        ),
        "shares",
    )

    scores = nodes.select("source", lit(1 / node_count).alias("score"))
    new_score = (1 - damping) / node_count + damping * F.sum(
        col("score") * col("share")
    )
    for step in range(1, steps + 1):
        contributions = skew_join(
            transitions, scores, "source", "target", hot=hot_nodes
        )
        scores = contributions.groupBy(col("target").alias("source")).agg(
            new_score.alias("score")
        )
        if step % _STAGING_INTERVAL == 0:
            scores = stage(scores, "scores")
    return nodes.join(scores, "source").select(
        col("source").alias("node"), "degree", "score"
    )


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration else col(endpoint)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    endpoints = edges.select(
        explode(array("source", "target")).alias("node"),
        least(build_sort_key("source"), build_sort_key("target")).alias("least"),
    )
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leader_mapping: DataFrame) -> DataFrame:
    joined_df = edges
    leader_columns = ("source_leader", "target_leader")
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        joined_df = skew_join(
            joined_df,
            leader_mapping.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            opposite,
            hot=find_hot_keys(edges, endpoint),
        )
    return joined_df.select(
        least(*leader_columns).alias("source"),
        greatest(*leader_columns).alias("target"),
    ).distinct()
