"""Graph algorithms implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation
after an executor failure to one step. Loops run to convergence, with no iteration limit that could
leave a result incomplete.

A `memberships` input holds distinct (`item`, `group`) rows, and items are connected if they share
a group. Item pairs are never materialized, so a group of n items takes n rows rather than n^2.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.joins import build_lookup
from wreckon.sources.scratch import IterativeCheckpoint, materialize

# Approximate cost of processing a removed row relative to rewriting a retained one.
_REMOVALS_PER_REWRITE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with a representative node as its `component`.

    Nodes with only self-loops are excluded. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): neighbours merge into a representative chosen by hash. The graph shrinks by a
    constant factor per iteration, so even a long chain needs only O(log n) iterations.
    """
    contractions = []
    checkpoint = IterativeCheckpoint(edges.sparkSession)
    remaining = checkpoint.replace(_normalize_edges(edges))
    while not remaining.isEmpty():
        representatives = materialize(
            _select_representatives(remaining, seed=len(contractions))
        )
        contractions.append(representatives)
        for endpoint in ("a", "b"):
            joined = remaining.join(
                representatives.withColumnRenamed("node", endpoint), endpoint
            )
            remaining = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        remaining = checkpoint.replace(_normalize_edges(remaining))

    labels = contractions.pop() if contractions else remaining.toDF("node", "component")
    for representatives in reversed(contractions):
        resolved = representatives.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. Unlabelled nodes form singleton components."""
    return df.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return endpoints.toDF("a", "b").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among its lowest-hash neighbour and that one's neighbours.

    The two-hop lookahead contracts a star subgraph in a single iteration.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    min_neighbours = build_lookup(
        symmetric_edges,
        ["node"],
        F.min_by("neighbour", hash_node("neighbour")).alias("via"),
    )
    representative = F.when(
        hash_node("beyond") < hash_node("via"), F.col("beyond")
    ).otherwise(F.col("via"))
    two_hop_paths = min_neighbours.join(min_neighbours.toDF("via", "beyond"), "via")
    return two_hop_paths.select("node", representative.alias("component"))


def item_components(memberships: DataFrame) -> DataFrame:
    """Return each `item` with its `component` and the number of `groups` in that component.

    Groups are the nodes, and each item adds edges from its groups to its minimum group ID. An
    item with a single group therefore adds no edge.
    """
    min_groups = materialize(
        memberships.groupBy("item").agg(F.min("group").alias("node"))
    )
    edges = memberships.join(min_groups, "item").select("group", "node").toDF("a", "b")
    labels = connected_components(edges)
    labels_with_size = labels.join(
        build_lookup(labels, ["component"], F.count("*").alias("groups")), "component"
    )
    return (
        with_component(min_groups, labels_with_size).fillna({"groups": 1}).drop("node")
    )


def bipartite_core(memberships: DataFrame, min_groups: int) -> DataFrame:
    """Return the largest subset with at least `min_groups` groups per item and two items per group.

    Each checkpointed row stores the *slack* of its item and group: degree minus required degree.
    An iteration shuffles and writes only removed rows. Retained rows are rewritten only once the
    iterations have cost as much as a rewrite, so a long tail doesn't keep rewriting a large core.
    """
    min_degrees = {"item": min_groups, "group": 2}
    core_checkpoint = IterativeCheckpoint(memberships.sparkSession)
    removed_checkpoint = IterativeCheckpoint(memberships.sparkSession)
    while True:
        memberships = core_checkpoint.replace(_with_slack(memberships, min_degrees))
        removed = removed_checkpoint.replace(memberships.filter("group_slack < 0"))
        budget = memberships.count() // _REMOVALS_PER_REWRITE
        prev_count = 0
        removed_count = removed.count()
        while prev_count < removed_count <= budget:
            budget -= removed_count
            removed = removed_checkpoint.replace(
                _flag_pruned_rows(memberships, removed).filter("doomed").drop("doomed")
            )
            prev_count = removed_count
            removed_count = removed.count()
        memberships = (
            _flag_pruned_rows(memberships, removed)
            .filter("NOT doomed")
            .select(*min_degrees)
        )
        if prev_count == removed_count:
            return memberships


def _with_slack(memberships: DataFrame, min_degrees: Mapping[str, int]) -> DataFrame:
    """Add `item_slack` and `group_slack`, dropping items with too few groups."""
    for side, min_degree in min_degrees.items():
        slack = build_lookup(
            memberships, [side], (F.count("*") - min_degree).alias(f"{side}_slack")
        )
        memberships = memberships.join(slack, side).filter("item_slack >= 0")
    return memberships


def _flag_pruned_rows(memberships: DataFrame, removed: DataFrame) -> DataFrame:
    """Flag rows as `doomed` if their item or group has more removed rows than its slack allows."""
    flagged = memberships
    for side in ("item", "group"):
        slack_exceeded = build_lookup(
            removed,
            [side],
            (F.count("*") > F.max(f"{side}_slack")).alias(f"{side}_spent"),
        )
        flagged = flagged.join(slack_exceeded.filter(f"{side}_spent"), side, "left")
    is_pruned = F.coalesce("item_spent", "group_spent", F.lit(False))
    return flagged.select(*memberships.columns, is_pruned.alias("doomed"))
