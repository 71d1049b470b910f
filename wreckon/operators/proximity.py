"""Range joins for rows that are close in time or space."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.predicates import all_of
from wreckon.operators.tiling import STRIP_ROWS, tiled_join


def nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    offset_ranges: Mapping[str, tuple[int, int]],
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Return in-range row pairs with equal `keys`, as structs `this` (left) and `other` (right).

    `offset_ranges` maps integer columns to the inclusive minimum and maximum of `other - this`.
    `right` is read more than once.

    Each range column is binned into cells twice as wide as its range, so a left row probes only
    the one or two cells its range overlaps. The cells are part of the join key, so distant rows
    are never compared. Cells with many `right` rows are split across tasks.
    """
    left = left.select(*keys, F.struct("*").alias("this"))
    right = right.select(*keys, F.struct("*").alias("other"))
    join_keys, range_conditions = list(keys), []
    for name, (min_offset, max_offset) in offset_ranges.items():
        cell_col = f"_{name}_cell"
        cell_size = max(2 * (max_offset - min_offset), 1)
        left_value = F.col(f"this.{name}").cast("long")
        right_value = F.col(f"other.{name}").cast("long")
        overlapping_cells = F.sequence(
            F.floor((left_value + min_offset) / cell_size),
            F.floor((left_value + max_offset) / cell_size),
        )
        left = left.withColumn(cell_col, F.explode(overlapping_cells))
        right = right.withColumn(cell_col, F.floor(right_value / cell_size))
        join_keys.append(cell_col)
        range_conditions.append(
            (right_value - left_value).between(min_offset, max_offset)
        )
    pairs = tiled_join([left, right], join_keys, screen=right, strip_rows=strip_rows)
    return pairs.filter(all_of(range_conditions)).select("this", "other")
