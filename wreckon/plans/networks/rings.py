"""Networks of vehicles linked by shared crashes, as leads for fraud investigators.

Only full-length, non-placeholder VINs identify vehicles. The placeholder VIN would merge most
vehicles into a single connected component.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions.vin import identifies_vehicle
from wreckon.operators.counting import count_rows_per_frame
from wreckon.operators.graph import item_components, bipartite_core
from wreckon.operators.joins import build_lookup
from wreckon.operators.overlap import overlapping_items
from wreckon.operators.search import shortest_hops_from
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize


def _build_vehicle_crash_edges(units: DataFrame) -> DataFrame:
    """Return distinct edges from vehicle (`item`) to crash (`group`), materialized for reuse."""
    vehicles = units.filter(identifies_vehicle()).select("vin", "crash_id").dropna()
    return materialize(vehicles.toDF("item", "group").distinct())


def find_vehicle_networks(units: DataFrame) -> DataFrame:
    """Assign each vehicle to a network: its connected component in the shared-crash graph.

    A network is identified by its smallest VIN.
    """
    vehicles = materialize(item_components(_build_vehicle_crash_edges(units)))
    networks = build_lookup(
        vehicles,
        ["component"],
        F.min("item").alias("network_vin"),
        F.count("*").alias("network_vehicles"),
    )
    return vehicles.join(networks, "component").select(
        F.col("item").alias("vin"),
        "network_vin",
        "network_vehicles",
        F.col("groups").alias("network_crashes"),
    )


def vehicle_crash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network that each vehicle belongs to through shared crashes."""
    return find_vehicle_networks(read_table(spark, data_dir, "units"))


def distances_to_suspects(units: DataFrame, min_crashes: int = 3) -> DataFrame:
    """Return the shortest hop count to a suspect for each vehicle reachable via shared crashes.

    A suspect shares at least `min_crashes` crashes with a single other vehicle.
    """
    edges = _build_vehicle_crash_edges(units)
    suspects = overlapping_items(edges, min_crashes)
    return shortest_hops_from(edges, suspects).toDF("vin", "hops", "nearest_suspect")


def vehicle_hops_from_repeat_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watch list of repeatedly colliding pairs and all vehicles reachable from them."""
    return distances_to_suspects(read_table(spark, data_dir, "units"))


def find_ring_members(units: DataFrame, min_crashes: int = 3) -> DataFrame:
    """Find the largest vehicle set in which each has at least `min_crashes` with other members."""
    edges = _build_vehicle_crash_edges(units)
    edge_sets = {
        "core_crashes": bipartite_core(edges, min_crashes),
        "all_crashes": edges,
    }
    counts = count_rows_per_frame(edge_sets, ["item"]).withColumnRenamed("item", "vin")
    return counts.filter(F.col("core_crashes") > 0)


def collision_ring_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged-crash ring candidates: vehicles that repeatedly crash with other such vehicles."""
    return find_ring_members(read_table(spark, data_dir, "units"))
