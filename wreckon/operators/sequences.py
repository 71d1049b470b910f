"""Row numbers and lag values for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wreckon.sources.scratch import materialize


def with_position_and_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    lag_cols: Sequence[str],
    split: bool = True,
) -> DataFrame:
    """Add each row's 1-based `position` within its key and the preceding row as `previous`.

    `previous` is a struct of `lag_cols`, and is null for a key's first row. `order_cols` must
    uniquely identify the rows within a key.

    The table is range-partitioned into slices of roughly equal size, so a hot key spans many tasks.
    Each slice is numbered independently, then adjusted using offsets from the preceding slices.
    Callers that have ruled out hot keys with `has_hot_key` can skip this with `split=False`.
    """
    if not split:
        return _number_with_window(df, keys, order_cols, lag_cols)
    partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    numbered = materialize(
        _number_with_window(partitioned, ["_slice", *keys], order_cols, lag_cols)
    )
    numbered = numbered.withColumn("_key", F.struct(*keys))
    return numbered.join(
        F.broadcast(_compute_slice_offsets(numbered, lag_cols)),
        ["_slice", "_key"],
        "left",
    ).select(
        *df.columns,
        (F.col("position") + F.coalesce("_rows_before", F.lit(0))).alias("position"),
        F.coalesce("previous", "_row_before").alias("previous"),
    )


def _number_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    lag_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_cols)
    return df.select(
        "*",
        F.row_number().over(window).cast("long").alias("position"),
        F.lag(F.struct(*lag_cols)).over(window).alias("previous"),
    )


def _compute_slice_offsets(numbered: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
    """For each slice, return the previous slice's last key, with its running count and last row."""
    row = F.struct("_key", "position", F.struct(*lag_cols).alias("_row_before"))
    last_rows = (
        numbered.groupBy("_slice")
        .agg(F.max(row).alias("end"))
        .select("_slice", "end.*")
    )
    return last_rows.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        "_key",
        F.sum("position")
        .over(Window.partitionBy("_key").orderBy("_slice"))
        .alias("_rows_before"),
        "_row_before",
    )
