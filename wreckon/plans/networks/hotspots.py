"""Grid-based crash hotspot detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.operators.counting import count_distinct_by
from wreckon.operators.graph import connected_components, with_component
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize

# (east, north) offsets to half of a cell's neighbours. Edges are undirected, which covers the rest.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _cell_id(east_offset: int = 0, north_offset: int = 0) -> Column:
    return (
        (F.col("cell_east") + east_offset) * 2**32 + F.col("cell_north") + north_offset
    )


def find_hotspots(
    crashes: DataFrame, cell_size_m: int = 100, min_crashes: int = 3
) -> DataFrame:
    """Cluster adjacent cells with at least `min_crashes` each, keyed by the westernmost cell."""
    cell_indexes = {
        f"cell_{axis}": F.floor(F.col(f"{axis}_m") / cell_size_m)
        for axis in ("east", "north")
    }
    located = crashes.filter(crash.has_coordinates()).withColumns(cell_indexes)
    cells = count_distinct_by(located, list(cell_indexes), CRASH_KEY, "crashes")
    dense_cells = materialize(
        cells.filter(F.col("crashes") >= min_crashes).withColumn("node", _cell_id())
    )

    neighbours = F.explode(
        F.array(*[_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), neighbours.alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    return (
        with_component(dense_cells, connected_components(edges))
        .groupBy("component")
        .agg(
            F.min(F.struct(*cell_indexes)).alias("first"),
            F.count("*").alias("cells"),
            F.sum("crashes").alias("crashes"),
            F.max("crashes").alias("peak_crashes"),
        )
        .withColumns({name: F.col("first")[name].cast("int") for name in cell_indexes})
        .select(*cell_indexes, "cells", "crashes", "peak_crashes")
    )


def crash_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of adjacent 100-metre grid cells with at least three crashes per cell."""
    return find_hotspots(read_table(spark, data_dir, "crashes"))
