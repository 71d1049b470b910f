"""Summaries of bounded size: distinct counts, frequent values and medians."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def distinct_estimate(sketch: Column) -> Column:
    """The number of distinct values in a sketch.

    A sketch that was never merged estimates from the order in which its values came. Merging it
    with itself leaves only the registers, so equal sets of values always give equal estimates.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def frequent_values(df: DataFrame, column: str, share: float, name: str) -> DataFrame:
    """The values that fill at least `share` of the non-null rows, with their row count as `name`.

    A first pass keeps 2 / `share` counters per task (Misra and Gries, 1982), which no frequent
    value can escape. A second pass counts those candidates and lumps the rest together, so the
    long tail is never shuffled and the broadcast has a fixed number of rows.
    """
    values = df.select(column).dropna()
    candidates = values.freqItems([column], share / 2).toDF("candidates")
    candidates = candidates.select(F.explode("candidates").alias("candidate"))
    counts = (
        values.join(
            F.broadcast(candidates), F.col(column) == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .withColumn("share", F.expr("count / sum(count) OVER ()"))
    )
    frequent = counts.filter(F.col("candidate").isNotNull() & (F.col("share") >= share))
    return frequent.select(F.col("candidate").alias(column), F.col("count").alias(name))


def median_time(df: DataFrame, column: str) -> datetime | None:
    """A time that cuts the rows roughly in half, or None if there are none. Runs one job."""
    return df.agg(F.percentile_approx(column, 0.5, 100)).first()[0]
