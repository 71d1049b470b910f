"""Approximate queries that use bounded-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
)
from wreckon.plans.timelines.histories import crash_times
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table, read_tables, write_parquet
from wreckon.sources.scratch import resolve_output_folder

_DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def estimate_crashes_by_make(units: DataFrame) -> DataFrame:
    """Estimate the number of distinct crashes per make and plate state."""
    return (
        units.dropna(subset="crash_id")
        .groupBy("veh_make_id", "veh_lic_state_id")
        .agg(distinct_estimate(distinct_sketch("crash_id")).alias("crashes_estimate"))
    )


def approx_crashes_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate crash counts per make and plate state."""
    return estimate_crashes_by_make(read_table(spark, data_dir, "units"))


def monthly_vin_sketches(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Build one `sketch` of the VINs involved in crashes per `crash_month`."""
    timestamped_units = units.dropna(subset="vin").join(crash_times(crashes), CRASH_KEY)
    month = clock.month_of("crash_ts").alias("crash_month")
    return timestamped_units.groupBy(month).agg(distinct_sketch("vin").alias("sketch"))


def estimate_vins_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct VINs per month, per year and overall ('ALL') from monthly sketches alone."""
    month, year = (
        F.date_format("crash_month", pattern) for pattern in ("yyyy-MM", "yyyy")
    )
    return (
        sketches.withColumn(
            "period_name", F.explode(F.array(month, year, F.lit("ALL")))
        )
        .groupBy("period_name")
        .agg(distinct_estimate(F.hll_union_agg("sketch")).alias("vins_estimate"))
    )


def approx_vins_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly VIN sketches and return approximate distinct vehicle counts per period."""
    sketches = monthly_vin_sketches(*read_tables(spark, data_dir, "units", "crashes"))
    stored_sketches = write_parquet(
        sketches, resolve_output_folder(spark, output_dir, "monthly_vin_sketches")
    )
    return estimate_vins_by_period(stored_sketches)


def estimate_report_delays(crashes: DataFrame) -> DataFrame:
    """Estimate quantiles of the crash-to-report delay per county, in whole seconds."""
    delay = clock.floor_div(
        clock.elapsed_micros("crash_ts", "reported_ts"), clock.SECOND
    )
    delays = crashes.dropna(subset="crash_ts").select(
        "crash_id", "county", delay.alias("delay")
    )
    quantiles = F.percentile_approx(
        "delay", list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        quantiles[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)
    ]
    return (
        delays.distinct()
        .groupBy("county")
        .agg(F.count("*").alias("crashes"), *quantile_cols)
    )


def approx_report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 crash reporting delays per county."""
    return estimate_report_delays(read_table(spark, data_dir, "crashes"))


def common_charges(charges: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the uppercased charge texts that make up at least `min_share` of non-null charges."""
    charge_texts = charges.select(F.upper("charge").alias("charge_text"))
    return frequent_values(charge_texts, "charge_text", min_share, "rows_estimate")


def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of the long-tailed, free-text charge column."""
    return common_charges(read_table(spark, data_dir, "charges"))
