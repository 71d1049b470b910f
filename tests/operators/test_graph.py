"""Test the graph, search and overlap operators against brute-force set implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.support import create_df, collect_rows, values
from wreckon.operators import graph, overlap, search
from wreckon.sources.scratch import IterativeCheckpoint, materialize


def random_groups(seed: int, items: int, groups: int) -> dict[int, set[int]]:
    """Map items to random groups: many small groups and one with a third of the items."""
    random = Random(seed)
    item_groups = defaultdict(set)
    for group, size in enumerate([items // 3, *random.choices([1, 2, 2, 3], k=groups)]):
        for item in random.sample(range(items), size):
            item_groups[item].add(group)
    return dict(item_groups)


def make_membership_df(spark, item_groups: dict[int, set[int]]):
    pairs = [(item, group) for item, groups in item_groups.items() for group in groups]
    return materialize(create_df(spark, pairs, "item long, group long"))


def distances(item_groups: dict[int, set[int]], source: int) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for item in queue:
        for other in item_groups:
            if other not in hops and item_groups[item] & item_groups[other]:
                hops[other] = hops[item] + 1
                queue.append(other)
    return hops


def test_long_chain_forms_one_connected_component(spark):
    edges_df = (
        spark.range(3_000).filter("id != 1000").selectExpr("id AS a", "id + 1 AS b")
    )
    sizes_df = graph.connected_components(edges_df).groupBy("component").count()
    assert values(sizes_df, "count") == [1_001, 2_000]


def test_components_match_bfs_reachability(spark):
    item_groups = random_groups(1, items=150, groups=70)
    actual = collect_rows(
        graph.item_components(make_membership_df(spark, item_groups)),
        "item",
        "component",
        "groups",
    )
    assert [item for item, _, _ in actual] == sorted(item_groups)
    for item, component, group_count in actual:
        reachable = distances(item_groups, item).keys()
        assert {other for other, label, _ in actual if label == component} == reachable
        assert group_count == len(set().union(*map(item_groups.get, reachable)))


@pytest.mark.parametrize("seed", [2, 5])
def test_shortest_hops_match_bfs_and_break_ties_by_smallest_source(spark, seed):
    chain = {
        item: {item, item + 1} for item in [*range(1_000, 1_025), *range(2_000, 2_012)]
    }
    cycles = {
        base + n: {base + n, base + (n + 1) % 9}
        for base in (3_000, 4_000)
        for n in range(9)
    }
    # A long chain contracts to one edge, so it is traversed before a shorter path through hubs.
    shortcut = {
        5_000: {2_000, 5_000, -1},
        5_001: {5_000, 5_001, -2},
        5_002: {5_001, 2_011, -3},
    }
    item_groups = random_groups(seed, items=90, groups=50) | chain | cycles | shortcut
    item_groups[6_000] = item_groups[1_005]
    sources = [*sorted(item_groups)[:4], 1_000, 1_024, 2_000, 3_000]
    paths = defaultdict(list)
    for source in sources:
        for item, hops in distances(item_groups, source).items():
            paths[item].append((hops, source))

    sources_df = create_df(spark, zip(sources), "item long")
    hops_df = search.shortest_hops_from(
        make_membership_df(spark, item_groups), sources_df
    )
    assert collect_rows(hops_df) == sorted((item, *min(paths[item])) for item in paths)


def test_search_reaches_end_of_very_long_chain(spark):
    chain_df = make_membership_df(
        spark, {item: {item, item + 1} for item in range(5_000)}
    )
    hops_df = search.shortest_hops_from(chain_df, spark.range(1).toDF("item"))
    assert collect_rows(hops_df) == [(item, item, 0) for item in range(5_000)]


def test_bipartite_core_matches_iterative_pruning(spark):
    ladder = {item: {item, item + 1, -(item // 2)} for item in range(1_000, 1_008)}
    item_groups = random_groups(3, items=40, groups=70) | ladder

    def get_shared_groups(item: int, others: set[int]) -> set[int]:
        return item_groups[item] & set().union(
            *(item_groups[other] for other in others - {item})
        )

    core = set(item_groups)
    while low_degree_items := {
        item for item in core if len(get_shared_groups(item, core)) < 3
    }:
        core -= low_degree_items
    expected = sorted(
        (item, group) for item in core for group in get_shared_groups(item, core)
    )
    assert core and not core & ladder.keys()
    assert (
        collect_rows(
            graph.bipartite_core(make_membership_df(spark, item_groups), 3),
            "item",
            "group",
        )
        == expected
    )


def test_pruning_long_chain_does_not_rewrite_core(spark, monkeypatch):
    core = {item: {1, 2, 3} for item in range(2_000)}
    chain = {item: {item, item + 1, 1} for item in range(5_000, 5_010)}
    rows_written = []
    original_replace = IterativeCheckpoint.replace

    def replace_spy(self, df):
        checkpoint_df = original_replace(self, df)
        rows_written.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(IterativeCheckpoint, "replace", replace_spy)
    core_df = graph.bipartite_core(make_membership_df(spark, core | chain), 3)
    assert set(values(core_df, "item")) == core.keys()
    assert len(rows_written) > 10 and sum(rows_written) < 1.1 * 3 * len(core)


@pytest.mark.parametrize("at_least", [1, 2, 3])
def test_overlaps_match_brute_force(spark, at_least):
    item_groups = random_groups(4, items=18, groups=120)
    overlaps = {
        (a, b): len(item_groups[a] & item_groups[b])
        for a, b in combinations(range(18), 2)
    }
    pairs = [(*pair, count) for pair, count in overlaps.items() if count >= at_least]
    items = sorted({item for pair in pairs for item in pair[:2]})

    membership_df = make_membership_df(spark, item_groups)
    assert (
        pairs
        and collect_rows(overlap.overlapping_pairs(membership_df, at_least)) == pairs
    )
    assert values(overlap.overlapping_items(membership_df, at_least), "item") == items


def test_overlap_avoids_pair_explosion_in_large_groups(spark):
    items_df = spark.range(100_000).toDF("item")
    two_shared_groups_df = items_df.selectExpr(
        "item", "explode(array(-1, -2, item)) AS group"
    )
    three_shared_groups_df = items_df.selectExpr(
        "item", "explode(array(-1, -2, -3)) AS group"
    )
    assert overlap.overlapping_pairs(two_shared_groups_df, 3).isEmpty()
    assert overlap.overlapping_items(three_shared_groups_df, 3).count() == 100_000
