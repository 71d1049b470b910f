"""Salted many-to-many joins that spread each hot key across many tasks.

Adaptive query execution splits skewed joins by input size in bytes. However, a key with m rows on
one side and n on the other costs m * n, and can stall a task well below the skew threshold. These
joins salt a hot key's rows into buckets (strips) on each side and join every combination of strips
(a tile) independently.

Each join first runs one job to check for hot keys in `screen`: any DataFrame that is cheap to count
and in which a key is hot whenever it is hot in the join inputs. If there are none, a regular join
is used. The counts only affect how work is distributed, never which rows are returned.

The salt is a hash of all columns, so pass in rows before dropping the columns that distinguish
them. Columns that the result doesn't use are still pruned before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.predicates import all_present
from wreckon.operators.counting import count_rows_per_frame, has_hot_key, union_by_name
from wreckon.operators.joins import anti_join
from wreckon.sources.scratch import materialize

STRIP_ROWS = 2_000

# Each strip replicates the other sides, so beyond this limit strips grow in size instead.
_MAX_STRIPS = 1_024


def tiled_join(
    sides: Sequence[DataFrame],
    keys: Sequence[str],
    screen: DataFrame,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Inner join all `sides` on `keys`, salting any hot keys."""
    if has_hot_key(screen.filter(all_present(keys)), keys, strip_rows):
        return _join_in_tiles(sides, keys, strip_rows)
    return _join_all(sides, keys)


def tiled_full_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    screen: DataFrame,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Full outer join on `keys`, adding `has_left` and `has_right` to flag the sides present.

    Spark cannot split skewed keys in a full outer join. Null keys are therefore salted, and if any
    other key is hot, the result is built from an inner join and two anti joins instead.
    """
    left = left.withColumn("has_left", F.lit(True))
    right = right.withColumn("has_right", F.lit(True))

    def salt_null_keys(side: DataFrame) -> DataFrame:
        salt = F.when(all_present(keys), 0).otherwise(F.hash(*side.columns))
        return side.withColumn("_scatter", salt)

    if has_hot_key(screen.filter(all_present(keys)), keys, strip_rows):
        matched = _join_in_tiles([left, right], keys, strip_rows)
        joined = union_by_name(
            [matched, anti_join(left, right, keys), anti_join(right, left, keys)]
        )
    else:
        joined = salt_null_keys(left).join(
            salt_null_keys(right), [*keys, "_scatter"], "full"
        )
    return joined.drop("_scatter").fillna({"has_left": False, "has_right": False})


def _join_all(sides: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    return reduce(lambda left, right: left.join(right, list(keys)), sides)


def _join_in_tiles(
    sides: Sequence[DataFrame], keys: Sequence[str], strip_rows: int
) -> DataFrame:
    """Salt each row into one strip, replicate it across the other sides' strips, and join."""
    sides_by_name = {
        f"_strip_{index}": side.filter(all_present(keys))
        for index, side in enumerate(sides)
    }
    strip_counts = materialize(_strips_per_side(sides_by_name, keys, strip_rows))
    # An explicit partition count stops Spark from coalescing tiles that are small in bytes.
    num_partitions = int(
        strip_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def assign_tiles(side_name: str) -> DataFrame:
        df = sides_by_name[side_name].withColumn(
            "_lot", F.xxhash64(*sides_by_name[side_name].columns)
        )
        df = df.join(strip_counts, list(keys), "left").fillna(
            dict.fromkeys(sides_by_name, 1)
        )
        df = df.withColumn("_tile", F.lit(0))
        for name in sides_by_name:
            first_tile = F.col("_tile") * F.col(name)
            num_strips = F.col(name)
            all_tiles = F.explode(F.sequence(first_tile, first_tile + num_strips - 1))
            df = df.withColumn(
                "_tile",
                (
                    first_tile + F.pmod("_lot", num_strips)
                    if name == side_name
                    else all_tiles
                ),
            )
        # Assign a key's tiles to partitions round-robin; hashing would distribute them unevenly.
        partition_id = F.pmod(
            F.hash(*keys) + F.col("_tile"), F.lit(num_partitions)
        ).cast("int")
        return (
            df.drop("_lot", *sides_by_name)
            .withColumn("_task", partition_id)
            .repartitionById(num_partitions, "_task")
        )

    return _join_all(
        [assign_tiles(side_name) for side_name in sides_by_name],
        ["_task", *keys, "_tile"],
    ).drop("_task", "_tile")


def _strips_per_side(
    sides: Mapping[str, DataFrame], keys: Sequence[str], strip_rows: int
) -> DataFrame:
    """Return the keys that need multiple tiles, with a strip count column named after each side."""
    row_counts = {
        name: F.greatest(F.col(name).cast("double"), F.lit(1)) for name in sides
    }
    strip_counts = {
        name: F.least(F.ceil(row_counts[name] / strip_rows), F.lit(_MAX_STRIPS))
        for name in sides
    }
    return (
        count_rows_per_frame(sides, keys)
        .withColumns(strip_counts)
        .filter(prod(map(F.col, sides)) > 1)
    )
