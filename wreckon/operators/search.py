"""Shortest paths over `memberships`: distinct (`item`, `group`) rows that connect a group's items.

Groups are the graph's nodes. Non-branching chains are first contracted into single edges by
pointer doubling (Wyllie, 1979), so a chain of n groups takes log n iterations instead of n. Each
search iteration then shuffles and writes only the rows adjacent to its frontier.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.operators.counting import union_by_name
from wreckon.operators.joins import build_lookup
from wreckon.sources.scratch import materialize

_ROUTE_COLUMNS = ["hops", "source"]
_TABLES_PER_MERGE = 8


@dataclass(frozen=True)
class _Graph:
    """A graph with (`group`, `to`, `length`) edges in `links` and hub memberships in `hubs`.

    A hub is an item in three or more groups. Its groups are never expanded into pairwise edges.
    """

    links: DataFrame
    hubs: DataFrame

    def offers(self, routes: DataFrame) -> DataFrame:
        """Return the shortest route to each group one edge or one hub beyond `routes`."""
        hub_routes = _select_shortest_routes(self.hubs.join(routes, "group"), "item")
        hub_routes = materialize(hub_routes.withColumn("hops", F.col("hops") + 1))
        return _select_shortest_routes(
            union_by_name(
                [_extend_routes(self.links, routes), self.hubs.join(hub_routes, "item")]
            ),
            "group",
        )


def shortest_hops_from(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `item` reachable from the items in `sources`, with its minimum `hops`.

    `source` is the smallest of the sources at that distance.
    """
    sources = materialize(sources.select("item", F.col("item").alias("source")))
    initial_routes = materialize(
        _select_shortest_routes(
            memberships.join(sources, "item").withColumn("hops", F.lit(1)), "group"
        )
    )
    graph = _build_graph(memberships)
    chain_nodes = _find_chain_nodes(graph, initial_routes)
    contracted_edges = _contract_chains(graph.links, chain_nodes)

    endpoint_routes = _find_shortest_routes(
        _Graph(materialize(contracted_edges.filter("NOT inner")), graph.hubs),
        initial_routes,
    )
    edges_into_chains = (
        contracted_edges.filter("inner")
        .select("to", "group", "length")
        .toDF("group", "to", "length")
    )
    group_routes = union_by_name(
        [endpoint_routes, _extend_routes(edges_into_chains, endpoint_routes)]
    )
    item_routes = union_by_name(
        [sources.withColumn("hops", F.lit(0)), memberships.join(group_routes, "group")]
    )
    return _select_shortest_routes(item_routes, "item")


def _select_shortest_routes(routes: DataFrame, key: str) -> DataFrame:
    return (
        routes.groupBy(key)
        .agg(F.min(F.struct(*_ROUTE_COLUMNS)).alias("route"))
        .select(key, "route.*")
    )


def _extend_routes(edges: DataFrame, routes: DataFrame) -> DataFrame:
    total_hops = F.col("hops") + F.col("length")
    return (
        edges.join(routes, "group")
        .select("to", total_hops, "source")
        .toDF("group", *_ROUTE_COLUMNS)
    )


def _build_graph(memberships: DataFrame) -> _Graph:
    """Build the graph, turning two-group items into bidirectional edges. Skip one-group items."""
    aggregations = [
        F.min("group").alias("a"),
        F.max("group").alias("b"),
        F.count("*").alias("groups"),
    ]
    items = materialize(
        memberships.groupBy("item").agg(*aggregations).filter("groups > 1")
    )
    pairs = items.filter("groups = 2").select("a", "b").distinct()
    edges = (
        pairs.union(pairs.select("b", "a"))
        .toDF("group", "to")
        .withColumn("length", F.lit(1))
    )
    hubs = memberships.join(items.filter("groups > 2"), "item", "left_semi")
    return _Graph(materialize(edges), materialize(hubs))


def _find_chain_nodes(graph: _Graph, initial_routes: DataFrame) -> DataFrame:
    """Return interior chain nodes: groups with exactly two edges, no hub and no source."""
    connections = union_by_name(
        [graph.links, graph.hubs.select("group"), initial_routes.select("group")]
    )
    has_only_two_edges = (F.count("*") == 2) & (F.count("to") == 2)
    return materialize(
        connections.groupBy("group")
        .agg(has_only_two_edges.alias("inner"))
        .filter("inner")
    )


def _contract_chains(edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each edge to the first non-chain node; `inner` marks those starting at a chain node.

    Each iteration appends to an unfinished path the path that continues from its end, doubling its
    length. If an iteration finishes no paths, only unreachable cycles of chain nodes remain.
    """
    paths = materialize(
        edges.join(chain_nodes, "group", "left")
        .join(chain_nodes.toDF("to", "open"), "to", "left")
        .fillna(False)
        .withColumns({"first_step": F.col("to"), "came_from": F.col("group")})
    )
    finished = []
    while not (newly_finished := paths.filter("NOT open")).isEmpty():
        finished.append(newly_finished)
        unfinished = paths.filter("open")
        next_paths = (
            union_by_name([unfinished, *finished])
            .filter("inner")
            .select(F.struct("*").alias("next"))
        )
        join_condition = F.expr("next.group = to AND next.first_step != came_from")
        updated_cols = {
            name: F.col("next")[name] for name in ("to", "came_from", "open")
        }
        updated_cols["length"] = F.col("length") + F.col("next.length")
        paths = materialize(
            unfinished.join(next_paths, join_condition)
            .withColumns(updated_cols)
            .drop("next")
        )
    return union_by_name([*finished, newly_finished]).select(
        "group", "to", "length", "inner"
    )


def _find_shortest_routes(graph: _Graph, initial_routes: DataFrame) -> DataFrame:
    """Find the shortest route to each group, relaxing its edges whenever its route improves."""
    frontier = initial_routes
    compacted = []
    recent = []
    while not frontier.isEmpty():
        recent.append(frontier)
        if len(recent) == _TABLES_PER_MERGE:
            compacted = [*compacted, materialize(union_by_name(recent))]
            recent = []
        # Materialize so Spark knows when this side is small and can avoid shuffling known routes.
        candidate_routes = materialize(graph.offers(frontier))
        known_routes = union_by_name(compacted + recent).join(
            candidate_routes, "group", "left_semi"
        )
        combined_routes = union_by_name(
            [known_routes, candidate_routes.withColumn("new", F.lit(True))]
        )
        best_routes = build_lookup(
            combined_routes,
            ["group"],
            F.min(F.struct(*_ROUTE_COLUMNS, "new")).alias("route"),
        )
        frontier = materialize(
            best_routes.select("group", "route.*").filter("new").drop("new")
        )
    return materialize(
        _select_shortest_routes(union_by_name([*compacted, *recent, frontier]), "group")
    )
