"""Equi-joins that tolerate skewed join keys.

The lookup side is reduced to one row per key before it is shuffled. Skewed partitions on the
preserved side are left for adaptive query execution (AQE) to split. Unless stated otherwise, keys
containing a null never match, and Spark broadcasts a side only if it finds it small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.functions.predicates import all_of, all_present


def build_lookup(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Build a lookup with one row of `aggregates` per non-null key, for joining to skewed data.

    Spark splits a skewed join only if both sides come directly from a shuffle, but the join would
    reuse a plain aggregate's output partitioning. Also grouping by the hash of the keys leaves
    the groups unchanged and forces Spark to reshuffle the aggregated rows.
    """
    key_hash = F.hash(*keys).alias("_spread")
    non_null_df = df.filter(all_present(keys))
    if aggregates:
        return non_null_df.groupBy(*keys, key_hash).agg(*aggregates).drop("_spread")
    return non_null_df.select(*keys, key_hash).distinct().drop("_spread")


def semi_join(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `df` whose key exists in `others`. Multiple matches don't duplicate rows."""
    return df.join(build_lookup(others, keys), list(keys), "left_semi")


def anti_join(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `df` with no matching key in `others`, including rows with null keys."""
    return df.join(build_lookup(others, keys), list(keys), "left_anti")


def flag_matches(
    df: DataFrame, others: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `others`."""
    matches = build_lookup(others, keys).withColumn(flag_col, F.lit(True))
    return df.join(matches, list(keys), "left").fillna({flag_col: False})


def distinct_after_join(joined: DataFrame) -> DataFrame:
    """Deduplicate a join result without preventing skew join optimization.

    A plain `distinct()` would reuse the join's partitioning, so Spark couldn't split partitions.
    """
    return joined.select(F.struct("*").alias("row")).distinct().select("row.*")


def null_safe_anti_join(
    df: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows of `df` with no match in `others` on `columns`, treating nulls as equal."""
    renamed = others.select(*columns).toDF(*[f"_other_{name}" for name in columns])
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in columns
    )
    return df.join(renamed, join_condition, "left_anti")
