"""Find items that share several groups, without self-joining the largest groups.

The input has distinct (`item`, `group`) rows and is read more than once. The method is prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006): two items that share n groups still share one after
excluding either item's n - 1 largest groups. Candidate pairs are therefore generated from each
item's smaller groups only, then verified against the excluded groups. The result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.operators.joins import build_lookup
from wreckon.operators.tiling import tiled_join
from wreckon.sources.scratch import materialize


def keep_frequent(memberships: DataFrame, column: str, min_count: int) -> DataFrame:
    """Keep rows whose `column` value occurs in at least `min_count` rows."""
    counts = build_lookup(memberships, [column], F.count("*").alias("_rows"))
    return memberships.join(
        counts.filter(F.col("_rows") >= min_count), column, "left_semi"
    )


def overlapping_pairs(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return pairs `item` < `other` sharing at least `min_overlap` groups, counted in `shared`."""
    memberships = _filter_candidates(memberships, min_overlap)
    probe_items = materialize(_largest_groups(memberships, min_overlap))
    return _find_overlap_matches(
        memberships, probe_items, min_overlap, F.col("item") < F.col("other")
    )


def overlapping_items(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Return each `item` that shares at least `min_overlap` groups with any single other item.

    Items with identical largest groups qualify immediately and skip pair generation. This keeps
    the cost linear even when many items share several very large groups.
    """
    memberships = _filter_candidates(memberships, min_overlap)
    signatures = materialize(_largest_groups(memberships, min_overlap))
    signature_counts = build_lookup(
        signatures, ["largest"], F.count("*").alias("alike")
    )
    signatures = signatures.join(signature_counts, "largest")
    probe_items = signatures.filter(F.col("alike") == 1).drop("alike")
    matches = _find_overlap_matches(
        memberships, probe_items, min_overlap, F.col("item") != F.col("other")
    )
    return (
        signatures.filter(F.col("alike") > 1)
        .select("item")
        .union(matches.select("item").distinct())
    )


def _filter_candidates(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Keep rows that can contribute to an overlap and add their group's `size`."""
    frequent_memberships = materialize(keep_frequent(memberships, "item", min_overlap))
    group_sizes = build_lookup(
        frequent_memberships, ["group"], F.count("*").alias("size")
    )
    return materialize(
        frequent_memberships.join(group_sizes.filter(F.col("size") > 1), "group")
    )


def _largest_groups(memberships: DataFrame, k: int) -> DataFrame:
    """Collect each item's top `k` groups by descending size in `largest`; drop items with fewer."""
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "group")
    ranked = memberships.withColumn("place", F.row_number().over(size_window))
    sorted_groups = F.sort_array(F.collect_list(F.struct("place", "group")))["group"]
    return (
        ranked.filter(F.col("place") <= k)
        .groupBy("item")
        .agg(sorted_groups.alias("largest"))
        .filter(F.size("largest") == k)
    )


def _find_overlap_matches(
    memberships: DataFrame,
    probe_items: DataFrame,
    min_overlap: int,
    pair_filter: Column,
) -> DataFrame:
    """Pair each probe item with items that pass `pair_filter` and share >= `min_overlap` groups."""
    probe_items = probe_items.select(
        "item", F.slice("largest", 1, min_overlap - 1).alias("aside")
    )
    other_memberships = memberships.select(F.col("item").alias("other"), "group")
    prefix_memberships = memberships.join(probe_items, "item").filter(
        ~F.array_contains("aside", F.col("group"))
    )
    candidate_pairs = (
        tiled_join(
            [prefix_memberships, other_memberships], ["group"], screen=memberships
        )
        .filter(pair_filter)
        .groupBy("item", "other", "aside")
        .agg(F.count("*").alias("shared"))
    )
    groups_to_verify = candidate_pairs.select(
        "item", "other", "shared", F.explode_outer("aside").alias("group")
    )
    return (
        groups_to_verify.join(
            other_memberships.withColumn("found", F.lit(True)),
            ["other", "group"],
            "left",
        )
        .groupBy("item", "other")
        .agg((F.max("shared") + F.count("found")).alias("shared"))
        .filter(F.col("shared") >= min_overlap)
    )
