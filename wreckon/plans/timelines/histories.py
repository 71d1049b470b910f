"""Find preceding crashes, either of the same vehicle or nearby on the same road."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.operators.counting import (
    HOT_KEY_THRESHOLD,
    estimate_hot_keys,
    union_by_name,
)
from wreckon.operators.neighbours import SearchRange, find_earlier_neighbours
from wreckon.operators.sequences import with_position_and_previous
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table, read_tables
from wreckon.sources.scratch import materialize

_POINT_COLUMNS = ["road_id", "time", "x", "y"]


def crash_times(crashes: DataFrame) -> DataFrame:
    """Return the distinct non-null (`crash_id`, `crash_ts`) pairs."""
    return crashes.select("crash_id", "crash_ts").dropna().distinct()


def timed_vin_crashes(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Return distinct (`vin`, `crash_id`) pairs with `crash_ts`, dropping crashes without one."""
    return (
        units.select("vin", "crash_id")
        .dropna()
        .distinct()
        .join(crash_times(crashes), CRASH_KEY)
    )


def vin_histories(
    units: DataFrame, crashes: DataFrame, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Number each VIN's crashes chronologically and link each crash to the previous one.

    The placeholder VIN is treated like any other. VINs with more than about `crowd` rows are hot
    keys and are spread across tasks. Only their rows are split and materialized to handle the skew.
    """
    order = ["crash_ts", "crash_id"]
    hot_vins = materialize(
        estimate_hot_keys(units.dropna(subset="vin"), ["vin"], crowd)
    )
    subsets = {False: units.join(hot_vins, "vin", "left_anti")}
    if not hot_vins.isEmpty():
        subsets[True] = units.join(hot_vins, "vin", "left_semi")
    numbered = union_by_name(
        with_position_and_previous(
            timed_vin_crashes(subset, crashes), ["vin"], order, order, is_hot
        )
        for is_hot, subset in subsets.items()
    )
    days = F.datediff(clock.day_of("crash_ts"), clock.day_of("previous.crash_ts"))
    return numbered.select(
        "vin",
        "crash_id",
        "crash_ts",
        F.col("position").alias("crash_seq"),
        F.col("previous.crash_id").alias("previous_crash_id"),
        days.alias("days_since_previous"),
    )


def vin_crash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each VIN's crash history, with the days between consecutive crashes."""
    return vin_histories(*read_tables(spark, data_dir, "units", "crashes"))


def find_secondary_crashes(
    crashes: DataFrame, max_gap_micros: int = clock.HOUR, radius_m: int = 1_000
) -> DataFrame:
    """Return crashes preceded by others on the same road, with their count and the nearest one.

    A preceding crash must be within `radius_m` and at most `max_gap_micros` earlier. Crashes with
    the same road, time and location are aggregated into one point, so they add no comparisons.
    """
    located = (
        crashes.filter(crash.has_coordinates())
        .dropna(subset=["road_id", "crash_ts"])
        .select(
            "crash_id",
            "road_id",
            clock.to_epoch_micros("crash_ts"),
            "east_m",
            "north_m",
        )
        .toDF("crash_id", *_POINT_COLUMNS)
        .distinct()
    )
    agg_exprs = [F.count("*").alias("weight"), F.min("crash_id").alias("id")]
    points = materialize(located.groupBy(*_POINT_COLUMNS).agg(*agg_exprs))
    neighbours = find_earlier_neighbours(
        points, ["road_id"], SearchRange(radius_m, max_gap_micros)
    )
    return located.join(
        points.drop("weight").join(neighbours, "id"), _POINT_COLUMNS
    ).select(
        "crash_id",
        F.col("nearest.id").alias("primary_crash_id"),
        F.col("weight").alias("forerunners"),
        clock.floor_div(F.col("nearest.lead"), clock.SECOND).alias("seconds_after"),
        F.sqrt("nearest.squared").alias("distance_m"),
    )


def secondary_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible secondary crashes: those within 1 km of a crash in the preceding hour."""
    return find_secondary_crashes(read_table(spark, data_dir, "crashes"))
