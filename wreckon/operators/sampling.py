"""Stratified samples of exact size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.functions.lookups import mapped

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    key: str,
    stratum_col: str,
    sampling_intervals: Mapping[str, int],
    seed: int,
) -> DataFrame:
    """Sample one in `sampling_intervals[s]` rows of each stratum s, rounded up, adding a `weight`.

    `key` must be unique. The rows with the lowest hash of `seed` and `key` are selected, so the
    sample is independent of row order and partitioning.

    No stratum is fully sorted. Hashes are counted in 16,384 buckets per stratum, which bounds the
    broadcast size. Buckets below the cutoff are kept in full, and only the cutoff bucket is ranked.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), key))
    hashed = hashed.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))
    candidates = hashed.join(
        F.broadcast(_compute_bucket_quotas(hashed, stratum_col, sampling_intervals)),
        [stratum_col, "_bucket"],
    )

    is_fully_sampled = F.col("_quota") >= F.col("count")
    row_number = F.row_number().over(
        Window.partitionBy(stratum_col, "_bucket").orderBy("_lot", key)
    )
    cutoff_rows = candidates.filter(~is_fully_sampled).withColumn("_place", row_number)
    columns = [*df.columns, "weight"]
    return (
        candidates.filter(is_fully_sampled)
        .select(*columns)
        .union(cutoff_rows.filter(F.col("_place") <= F.col("_quota")).select(*columns))
    )


def _compute_bucket_quotas(
    hashed: DataFrame, stratum_col: str, sampling_intervals: Mapping[str, int]
) -> DataFrame:
    """Return the buckets to sample, with their `count` and the `_quota` left by earlier buckets."""
    stratum_size = F.sum("count").over(Window.partitionBy(stratum_col))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(stratum_col).orderBy("_bucket")
    )
    sample_size = F.ceil(stratum_size / mapped(stratum_col, sampling_intervals))
    return (
        hashed.filter(F.col(stratum_col).isin(*sampling_intervals))
        .groupBy(stratum_col, "_bucket")
        .count()
        .withColumns(
            {
                "_quota": sample_size - cumulative_count + F.col("count"),
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_quota") > 0)
    )
