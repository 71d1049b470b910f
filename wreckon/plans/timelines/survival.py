"""Kaplan-Meier survival analysis of the time from a vehicle's first crash to its next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.functions.vin import identifies_vehicle
from wreckon.operators.joins import build_lookup
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_tables

# In priority order: a vehicle gets the first cohort that matches any crash on its first crash day.
COHORTS = ("alcohol", "speeding", "other")


def first_spells(
    persons: DataFrame, units: DataFrame, charges: DataFrame, crashes: DataFrame
) -> DataFrame:
    """Return each vehicle's `cohort` and the `duration_days` between its first two crash days.

    With no second crash day, `repeated` is false and the spell is right-censored at the last crash
    date in the data. Only one row per vehicle and day is sorted, regardless of the crash count.
    """
    day = clock.day_of("crash_ts")
    crash_days = build_lookup(
        crashes.dropna(subset="crash_ts"), CRASH_KEY, F.min(day).alias("day")
    )
    alcohol = persons.filter(crash.tested_positive()).select(
        *UNIT_KEY, F.lit(0).alias("kind")
    )
    speeding = charges.filter(crash.is_speeding_charge()).select(*UNIT_KEY, F.lit(1))
    offences = build_lookup(
        alcohol.union(speeding), UNIT_KEY, F.min("kind").alias("kind")
    )
    vin_window = Window.partitionBy("vin").orderBy("day")
    end_day = F.coalesce("next_day", crashes.select(F.max(day)).scalar())
    return (
        units.filter(identifies_vehicle())
        .join(offences, UNIT_KEY, "left")
        .join(crash_days, CRASH_KEY)
        .groupBy("vin", "day")
        .agg(F.coalesce(F.min("kind"), F.lit(2)).alias("kind"))
        .withColumns(
            {
                "place": F.row_number().over(vin_window),
                "next_day": F.lead("day").over(vin_window),
            }
        )
        .filter("place = 1")
        .select(
            "vin",
            F.get(F.lit(list(COHORTS)), "kind").alias("cohort"),
            F.datediff(end_day, "day").alias("duration_days"),
            F.col("next_day").isNotNull().alias("repeated"),
        )
    )


def survival_curves(spells: DataFrame) -> DataFrame:
    """Compute at-risk, repeat and censored counts and `crash_free_share` by cohort and duration."""
    window = Window.partitionBy("cohort")
    at_risk = F.sum(F.col("repeats") + F.col("censored")).over(
        window.orderBy(F.desc("duration_days"))
    )
    survival = F.product(1 - F.col("repeats") / F.col("at_risk")).over(
        window.orderBy("duration_days")
    )
    return (
        spells.groupBy("cohort", "duration_days")
        .agg(
            F.count_if("repeated").alias("repeats"),
            F.count_if(~F.col("repeated")).alias("censored"),
        )
        .select(
            "cohort", "duration_days", at_risk.alias("at_risk"), "repeats", "censored"
        )
        .withColumn("crash_free_share", survival)
    )


def repeat_crash_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of vehicles with no second crash, by cohort and days since the first."""
    tables = read_tables(
        spark, data_dir, "primary_person", "units", "charges", "crashes"
    )
    return survival_curves(first_spells(*tables))
