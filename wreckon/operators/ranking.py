"""Top-k and ranking operators that avoid moving a whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_col: str, k: int, tie_break: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows by `order_col`, overall or `per` group, numbered from 1 in `place`.

    Ties are broken by ascending `tie_break`, nulls first, to make the result deterministic.
    """
    if per:
        row_number = F.row_number().over(
            Window.partitionBy(*per).orderBy(F.desc(order_col), tie_break)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= k)
    top_rows = df.orderBy(F.desc(order_col), F.asc_nulls_first(tie_break)).limit(k)
    sortable_row = F.struct(
        -F.col(order_col), tie_break, F.struct(*df.columns).alias("row")
    )
    sorted_rows = top_rows.agg(
        F.sort_array(F.collect_list(sortable_row))["row"].alias("rows")
    )
    numbered = sorted_rows.select(F.posexplode("rows").alias("index", "row"))
    return numbered.select("row.*", (F.col("index") + 1).alias("place"))


def filter_in_top_k(
    df: DataFrame, top_k_df: DataFrame, column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose `column` value appears in a `top_k` result. Nulls never match.

    `top_k_df` is broadcast, so the `per` columns must have low cardinality.
    """
    return df.join(
        F.broadcast(top_k_df.select(*per, column)), [*per, column], "left_semi"
    )


def flag_in_top_k(
    df: DataFrame, top_k_df: DataFrame, column: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking the rows that `filter_in_top_k` would keep."""
    flags = top_k_df.select(column, F.lit(True).alias(flag_col))
    return df.join(F.broadcast(flags), column, "left").fillna({flag_col: False})


def with_dense_rank(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add the dense rank by descending `count_col` as `rank_col`.

    Only the distinct counts are collected, ranked and broadcast. Counts that sum to n have at
    most sqrt(2n) + 1 distinct values: 1.4 million for a trillion rows.
    """
    distinct_counts = counts.agg(
        F.sort_array(F.collect_set(count_col), asc=False).alias("levels")
    )
    ranks = distinct_counts.select(F.posexplode("levels").alias("_index", count_col))
    ranked = counts.join(F.broadcast(ranks), count_col)
    return ranked.select(*counts.columns, (F.col("_index") + 1).alias(rank_col))


def filter_rank_range(
    counts: DataFrame,
    count_col: str,
    min_rank: int,
    max_rank: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Dense-rank by descending `count_col` as `place` and keep `min_rank` through `max_rank`."""
    group_rank = F.dense_rank().over(
        Window.partitionBy(*per).orderBy(F.desc(count_col))
    )
    ranked = (
        counts.withColumn("place", group_rank)
        if per
        else with_dense_rank(counts, count_col, "place")
    )
    return ranked.filter(F.col("place").between(min_rank, max_rank))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Return the rows with the highest `order_col` in each group, including ties.

    Spark also applies the rank filter before the shuffle, so only each task's top rows are shuffled.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(order_col))
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_cols`. Each task shuffles one row per key."""
    descending_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    numbered = df.withColumn("_number", F.row_number().over(descending_window))
    return numbered.filter(F.col("_number") == 1).drop("_number")
