"""Data quality audits for VINs and vehicle makes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.functions.aggregates import max_by_weight
from wreckon.functions.text import tidy_code
from wreckon.functions.vin import vin_status
from wreckon.operators.counting import count_distinct_by, count_rows_by
from wreckon.operators.spelling import find_corrections
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize


def check_vins(units: DataFrame) -> DataFrame:
    """Return each raw VIN with its validation `status` and row count, including duplicates."""
    counts = count_rows_by(units.dropna(subset="vin"), ["vin"], "unit_rows")
    return counts.select("vin", vin_status().alias("status"), "unit_rows")


def vin_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length, characters and check digit of each VIN."""
    return check_vins(read_table(spark, data_dir, "units"))


def find_vin_make_conflicts(units: DataFrame) -> DataFrame:
    """Find VINs reported with multiple makes. Each make gets one vote per distinct crash."""
    reports = units.filter(crash.is_known("veh_make_id")).dropna(
        subset=["vin", "crash_id"]
    )
    return (
        count_distinct_by(reports, ["vin", "veh_make_id"], CRASH_KEY, "make_votes")
        .groupBy("vin")
        .agg(
            F.count("*").alias("makes"),
            F.sum("make_votes").alias("votes"),
            max_by_weight("veh_make_id", "make_votes").alias("likely_make"),
            F.max("make_votes").alias("likely_votes"),
        )
        .filter(F.col("makes") > 1)
    )


def vin_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return VINs with conflicting makes, along with the most frequently reported make."""
    return find_vin_make_conflicts(read_table(spark, data_dir, "units"))


def canonicalize_makes(units: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Map each spelling of a make to its canonical form, `usual_make`.

    This is the normalized spelling, unless a make at edit distance 1 is `min_ratio` times as common.
    """
    known_makes = units.filter(crash.is_known("veh_make_id"))
    counts = count_rows_by(known_makes, ["veh_make_id"], "unit_rows")
    spellings = materialize(counts.withColumn("word", tidy_code("veh_make_id")))
    word_counts = spellings.groupBy("word").agg(F.sum("unit_rows").alias("weight"))
    return spellings.join(
        find_corrections(word_counts, min_ratio), "word", "left"
    ).select(
        "veh_make_id", F.coalesce("correction", "word").alias("usual_make"), "unit_rows"
    )


def make_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw makes to their canonical spelling, so that typos don't split counts in a ranking."""
    return canonicalize_makes(read_table(spark, data_dir, "units"))
