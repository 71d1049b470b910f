"""Count each point's earlier neighbours within a radius and time window, and find the nearest.

Points have integer `time`, `x` and `y` columns, a `weight` and an `id`. Sparse data uses a range
join. That is quadratic on dense data, so dense points are first grouped into small bounding boxes
(Gray and Moore, 2000). A box entirely within range contributes its total weight. Individual points
are compared only at the range boundary and in the few boxes that may contain the nearest
neighbour. Both strategies return the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.proximity import nearby_pairs
from wreckon.operators.sequences import with_position_and_previous
from wreckon.operators.tiling import STRIP_ROWS
from wreckon.sources.scratch import materialize

_AXES = ("time", "x", "y")
_Z_ORDER_BITS = 10
_BOXES_PER_STRIP = 256

Extent = dict[str, tuple[Column, Column]]


@dataclass(frozen=True)
class SearchRange:
    """Matches points at most `radius` away and strictly earlier by at most `duration`."""

    radius: int
    duration: int

    def touches(self, this: Extent, other: Extent) -> Column:
        """Check whether any point of `other` may be within range of any point of `this`."""
        min_offset, max_offset = _offset_bounds(this, other, "time")
        return (
            (max_offset > 0)
            & (min_offset <= self.duration)
            & (_min_squared_distance(this, other) <= self.radius**2)
        )

    def covers(self, this: Extent, other: Extent) -> Column:
        """Check whether every point of `other` is within range of every point of `this`."""
        min_offset, max_offset = _offset_bounds(this, other, "time")
        return (
            (min_offset > 0)
            & (max_offset <= self.duration)
            & (_max_squared_distance(this, other) <= self.radius**2)
        )

    def cell_sizes(self) -> dict[str, int]:
        """Return the grid cell size per axis, used to measure density and build bounding boxes."""
        return {
            axis: max(self.duration if axis == "time" else self.radius, 1)
            for axis in _AXES
        }


def find_earlier_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    search_range: SearchRange,
    density_threshold: int = STRIP_ROWS,
) -> DataFrame:
    """Return the total neighbour `weight` and `nearest` neighbour of each `id` that has any.

    Neighbours have equal `keys` and lie within `search_range`. `nearest` is a struct of the
    `squared` distance, the neighbour's `id` and its `lead` time; ties go to the smaller id.
    Bounding boxes are used if any cell has more than `density_threshold` points. `points` is read
    more than once.
    """
    cell_cols = {
        f"{axis}_cell": F.floor(F.col(axis) / size)
        for axis, size in search_range.cell_sizes().items()
    }
    binned_points = points.withColumns(cell_cols)
    (max_cell_count,) = (
        binned_points.groupBy(*keys, *cell_cols).count().agg(F.max("count")).first()
    )
    if (max_cell_count or 0) > density_threshold:
        # This box size balances the number of box pairs against point pairs at the range boundary.
        boxes = _build_bounding_boxes(
            binned_points,
            [*keys, *cell_cols],
            search_range,
            size=round(2 * max_cell_count ** (1 / 5)),
        )
        return _find_neighbours_by_box(boxes, keys, search_range)
    spatial_range = (-search_range.radius, search_range.radius)
    pairs = nearby_pairs(
        points,
        points,
        keys,
        {"time": (-search_range.duration, -1), "x": spatial_range, "y": spatial_range},
    )
    return _aggregate_neighbours(
        pairs.withColumn("weight", F.col("other.weight")), search_range
    )


def _point_extent(struct_col: str) -> Extent:
    return {axis: (F.col(struct_col)[axis].cast("long"),) * 2 for axis in _AXES}


def _box_extent(struct_col: str) -> Extent:
    return {
        axis: (F.col(struct_col)[axis], F.col(struct_col)[f"{axis}_to"])
        for axis in _AXES
    }


def _offset_bounds(this: Extent, other: Extent, axis: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of `this - other` along `axis`."""
    return this[axis][0] - other[axis][1], this[axis][1] - other[axis][0]


def _min_squared_distance(this: Extent, other: Extent) -> Column:
    offsets = [_offset_bounds(this, other, axis) for axis in "xy"]
    return sum(
        delta * delta
        for delta in (F.greatest(lower, -upper, F.lit(0)) for lower, upper in offsets)
    )


def _max_squared_distance(this: Extent, other: Extent) -> Column:
    offsets = [_offset_bounds(this, other, axis) for axis in "xy"]
    return sum(
        delta * delta
        for delta in (F.greatest(-lower, upper) for lower, upper in offsets)
    )


def _build_bounding_boxes(
    binned_points: DataFrame,
    cell_keys: Sequence[str],
    search_range: SearchRange,
    size: int,
) -> DataFrame:
    """Group each cell's points in Z-order into boxes of `size` points, with extent and weight."""
    quantized_coords = [
        F.floor(F.pmod(axis, F.lit(cell_size)) * (2**_Z_ORDER_BITS / cell_size))
        for axis, cell_size in search_range.cell_sizes().items()
    ]
    # Interleave the bits: parsing binary digits as octal spaces them three bits apart.
    z_order = sum(
        F.conv(F.bin(coord), 8, 10).cast("long") * 2**i
        for i, coord in enumerate(quantized_coords)
    )
    numbered = with_position_and_previous(
        binned_points.withColumn("order", z_order), cell_keys, ["order", "id"], ["id"]
    )
    return materialize(
        numbered.groupBy(*cell_keys, F.ceil(F.col("position") / size).alias("run")).agg(
            *[F.min(axis).cast("long").alias(axis) for axis in _AXES],
            *[F.max(axis).cast("long").alias(f"{axis}_to") for axis in _AXES],
            F.min("id").alias("box"),
            F.sum("weight").alias("weight"),
            F.collect_list(F.struct(*_AXES, "id", "weight")).alias("spots"),
        )
    )


def _find_neighbours_by_box(
    boxes: DataFrame, keys: Sequence[str], search_range: SearchRange
) -> DataFrame:
    def join_nearby_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
        # Boxes are joined on their minimum corner and can extend up to one cell beyond it.
        offset_ranges = {
            axis: (-2 * cell_size, 2 * cell_size)
            for axis, cell_size in search_range.cell_sizes().items()
        }
        return nearby_pairs(left, right, keys, offset_ranges, _BOXES_PER_STRIP)

    this = _box_extent("this")
    other = _box_extent("other")
    box_summaries = boxes.drop("spots")
    is_covered = search_range.covers(this, other)
    covered_stats = (
        join_nearby_boxes(box_summaries, box_summaries)
        .filter(is_covered)
        .groupBy("this.box")
        .agg(
            F.sum("other.weight").alias("covered"),
            F.min(_max_squared_distance(this, other)).alias("bound"),
        )
    )
    query_boxes = materialize(
        boxes.join(covered_stats, "box", "left").fillna({"covered": 0})
    )

    def needs_point_comparison(extent: Extent) -> Column:
        may_contain_nearest = _min_squared_distance(extent, other) <= F.col("bound")
        return F.when(F.col("counted"), may_contain_nearest).otherwise(
            search_range.touches(extent, other)
        )

    candidate_pairs = (
        join_nearby_boxes(query_boxes, boxes)
        .withColumns({"counted": is_covered, "bound": F.col("this.bound")})
        .filter(needs_point_comparison(this))
        .withColumn("this", F.explode("this.spots"))
        .filter(needs_point_comparison(_point_extent("this")))
        .withColumn("other", F.explode("other.spots"))
        .withColumn(
            "weight", F.when(F.col("counted"), 0).otherwise(F.col("other.weight"))
        )
    )
    covered_weights = query_boxes.select(F.explode("spots.id").alias("id"), "covered")
    total_weight = (F.col("weight") + F.col("covered")).alias("weight")
    return (
        _aggregate_neighbours(candidate_pairs, search_range)
        .join(covered_weights, "id")
        .select("id", total_weight, "nearest")
    )


def _aggregate_neighbours(
    candidate_pairs: DataFrame, search_range: SearchRange
) -> DataFrame:
    """For each point `this`, sum the `weight` of in-range pairs and find the `nearest` `other`.

    Taking the minimum of a struct would make Spark sort all pairs, whereas numeric values allow
    hash aggregation. The distance and the id's low bits are therefore packed into one number. Ids
    with different high bits stay in separate groups until the second aggregation, which only
    processes each group's minimum.
    """
    this = _point_extent("this")
    other = _point_extent("other")
    low_bits = 62 - (search_range.radius**2).bit_length()
    sort_key = F.shiftleft("squared", low_bits) + F.pmod("id", F.lit(2**low_bits))
    nearest_cols = ["squared", "id", "lead"]
    total_weight = F.sum("weight").alias("weight")
    return (
        candidate_pairs.filter(search_range.covers(this, other))
        .select(
            "this.id",
            "weight",
            _max_squared_distance(this, other),
            "other.id",
            _offset_bounds(this, other, "time")[0],
        )
        .toDF("this", "weight", *nearest_cols)
        .groupBy("this", F.shiftright("id", low_bits))
        .agg(
            total_weight,
            *[F.min_by(name, sort_key).alias(name) for name in nearest_cols],
        )
        .groupBy("this")
        .agg(total_weight, F.min(F.struct(*nearest_cols)).alias("nearest"))
        .withColumnRenamed("this", "id")
    )
