"""Counts and rankings of vehicles, makes and plate states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.functions.aggregates import any_row
from wreckon.operators.counting import count_distinct_by
from wreckon.operators.joins import flag_matches
from wreckon.operators.ranking import top_per_group, with_dense_rank
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_table, read_tables


def count_by_make_and_style(units: DataFrame) -> DataFrame:
    """Count distinct rows, VINs and crashes per make and body style."""
    crash_count = F.count_distinct("crash_id")
    has_null_crash = any_row(F.col("crash_id").isNull())
    return (
        units.distinct()
        .groupBy("veh_make_id", "veh_body_styl_id")
        .agg(
            F.count("*").alias("unit_rows"),
            F.count("vin").alias("rows_with_vin"),
            F.count_distinct("vin").alias("vins"),
            crash_count.alias("crashes"),
            (crash_count + has_null_crash.cast("long")).alias("crashes_with_null"),
        )
    )


def make_style_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare five counting methods per make and body style, to show how much they differ."""
    return count_by_make_and_style(read_table(spark, data_dir, "units"))


def rank_vins(units: DataFrame) -> DataFrame:
    """Count distinct crashes per raw VIN and assign a dense rank by that count."""
    counts = count_distinct_by(
        units.dropna(subset="vin"), ["vin"], CRASH_KEY, "crash_count"
    )
    return with_dense_rank(counts, "crash_count", "crash_rank")


def vin_crash_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all VINs by crash count."""
    return rank_vins(read_table(spark, data_dir, "units"))


def top_makes_by_zip(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Return the makes with the most crashes per driver zip code, including ties."""
    zips = persons.select(*UNIT_KEY, "drvr_zip").dropna().distinct()
    makes = units.filter(crash.has_make()).select(*UNIT_KEY, "veh_make_id").distinct()
    zip_makes = zips.join(makes, UNIT_KEY)
    counts = count_distinct_by(
        zip_makes, ["drvr_zip", "veh_make_id"], CRASH_KEY, "crash_count"
    )
    return top_per_group(counts, ["drvr_zip"], "crash_count")


def top_make_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top make by crash count for each driver zip code."""
    return top_makes_by_zip(*read_tables(spark, data_dir, "primary_person", "units"))


def uninsured_units_by_state(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Count total units, uninsured units and charged uninsured units per plate state.

    A unit is uninsured if none of its rows has proof of insurance. Rows with a null insurance type
    are ignored.
    """
    insurance_status = (
        units.dropna(subset=[*UNIT_KEY, "fin_resp_type_id"])
        .groupBy("veh_lic_state_id", *UNIT_KEY)
        .agg(F.bool_and(~crash.is_insured()).alias("uninsured"))
    )
    return (
        flag_matches(insurance_status, charges, UNIT_KEY, "charged")
        .groupBy("veh_lic_state_id")
        .agg(
            F.count("*").alias("unit_count"),
            F.count_if("uninsured").alias("uninsured"),
            F.count_if(F.col("uninsured") & F.col("charged")).alias(
                "uninsured_charged"
            ),
        )
        .withColumn("uninsured_share", F.col("uninsured") / F.col("unit_count"))
    )


def uninsured_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of uninsured vehicles per plate state, and how many were charged."""
    return uninsured_units_by_state(*read_tables(spark, data_dir, "units", "charges"))
