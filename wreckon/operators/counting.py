"""Counting rows and distinct entities."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.functions.predicates import all_present

HOT_KEY_THRESHOLD = 20_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows_by(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per key as `output_col`. Null keys are included."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def has_hot_key(
    df: DataFrame, keys: Sequence[str], rows: int = HOT_KEY_THRESHOLD
) -> bool:
    """Check whether any key has more than `rows` rows. Runs one job over the key columns."""
    return not count_rows_by(df, keys, "_rows").filter(F.col("_rows") > rows).isEmpty()


def estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Estimate from a sample which keys exceed `rows` rows. Use only to choose a query plan."""
    fraction = min(1.0, 100 / rows)
    counts = count_rows_by(df.select(*keys).sample(fraction, seed=0), keys, "_rows")
    return counts.filter(F.col("_rows") > rows * fraction).select(*keys)


def count_distinct_by(
    df: DataFrame,
    keys: Sequence[str],
    entity_cols: Sequence[str],
    output_col: str,
    count_null: bool = False,
) -> DataFrame:
    """Return the exact number of distinct entities per key as `output_col`.

    Entities containing a null are counted only with `count_null`; their keys appear either way.
    Rows are partitioned by both key and entity, so a hot key is still spread across all tasks.
    """
    count_expr = F.count("*") if count_null else F.count_if(all_present(entity_cols))
    return (
        df.select(*keys, *entity_cols)
        .distinct()
        .groupBy(*keys)
        .agg(count_expr.alias(output_col))
    )


def count_distinct_ids(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null integer IDs as `output_col`.

    IDs are packed into 64-bit bitmaps, so neighbouring IDs are stored and shuffled as one row.
    """
    ids = F.col(id_col).cast("long")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), ids.bitwiseAND(63).cast("int")
    )
    bitmaps = df.groupBy(F.shiftright(ids, 6)).agg(F.bit_or(bit_mask).alias("_bits"))
    return bitmaps.agg(
        F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias(output_col)
    )


def count_distinct_where(
    df: DataFrame,
    keys: Sequence[str],
    entity_cols: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """For each key and named condition, count distinct entities with at least one matching row.

    All counts share one shuffle of the entities, whereas separate `count_distinct` calls would
    each shuffle their own copy.
    """
    flags = [F.bool_or(condition).alias(name) for name, condition in conditions.items()]
    entities = df.groupBy(*keys, *entity_cols).agg(*flags)
    return entities.groupBy(*keys).agg(
        *[F.count_if(name).alias(name) for name in conditions]
    )


def count_rows_per_frame(
    dfs: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Return a row count column for each named DataFrame, per key or as one row without keys.

    The inputs are unioned rather than joined to avoid join fan-out.
    """
    unioned = union_by_name(
        df.select(*keys, F.lit(name).alias("_frame")) for name, df in dfs.items()
    )
    counts = [F.count_if(F.col("_frame") == name).alias(name) for name in dfs]
    return unioned.groupBy(*keys).agg(*counts)
