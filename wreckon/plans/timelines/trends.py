"""Monthly and daily time series of crash counts per county.

Window functions run over monthly or daily aggregates, so partition size depends on the date range
rather than the number of crashes.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.operators.counting import count_distinct_by
from wreckon.operators.joins import flag_matches
from wreckon.schemas import CRASH_KEY
from wreckon.sources.parquet import read_table, read_tables
from wreckon.sources.scratch import materialize

_LOOK_BACK_DAYS = 28


def crashes_per_month(crashes: DataFrame) -> DataFrame:
    """Count distinct crashes per `crash_month` and county, excluding null timestamps."""
    dated = crashes.dropna(subset="crash_ts").withColumn(
        "crash_month", clock.month_of("crash_ts")
    )
    return count_distinct_by(dated, ["crash_month", "county"], CRASH_KEY, "crashes")


def monthly_trend(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Compute monthly total, fatal and year-to-date crashes and year-over-year change by county."""
    dated = crashes.dropna(subset="crash_ts").withColumn(
        "crash_month", clock.month_of("crash_ts")
    )
    distinct_crashes = dated.select("crash_id", "county", "crash_month").distinct()
    monthly_counts = (
        flag_matches(
            distinct_crashes, persons.filter(crash.is_killed()), CRASH_KEY, "fatal"
        )
        .groupBy("county", "crash_month")
        .agg(F.count("*").alias("crashes"), F.count_if("fatal").alias("fatal_crashes"))
    )

    year = F.year("crash_month")
    ytd_window = Window.partitionBy("county", year).orderBy("crash_month")
    month_window = Window.partitionBy("county").orderBy(
        year * 12 + F.month("crash_month")
    )
    prior_year_count = F.sum("crashes").over(month_window.rangeBetween(-12, -12))
    return monthly_counts.select(
        "*",
        F.sum("crashes").over(ytd_window).alias("year_to_date"),
        ((F.col("crashes") - prior_year_count) / prior_year_count).alias(
            "change_on_year"
        ),
    )


def monthly_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly total and fatal crash counts per county, with the year-over-year change."""
    return monthly_trend(*read_tables(spark, data_dir, "crashes", "primary_person"))


def detect_daily_spikes(
    crashes: DataFrame, min_crashes: int = 3, factor: int = 3
) -> DataFrame:
    """Return zero-filled daily crash counts per county, with the total of the preceding 28 days.

    A day is a `spike` if it has at least `min_crashes` and exceeds `factor` times that 28-day mean.
    """
    dated = crashes.dropna(subset=["county", "crash_ts"])
    dated = dated.withColumn("crash_date", clock.day_of("crash_ts"))
    counts = materialize(
        count_distinct_by(dated, ["county", "crash_date"], CRASH_KEY, "crashes")
    )

    date_range = counts.select(
        F.sequence(F.min("crash_date"), F.max("crash_date"))
    ).scalar()
    date_spine = counts.select("county").distinct().withColumn("period", date_range)
    date_spine = date_spine.select(
        "county", F.posexplode("period").alias("day_nbr", "crash_date")
    )
    window = (
        Window.partitionBy("county")
        .orderBy("day_nbr")
        .rowsBetween(-_LOOK_BACK_DAYS, -1)
    )
    count = F.col("crashes")
    trailing_sum = F.when(
        F.col("day_nbr") >= _LOOK_BACK_DAYS, F.sum(count).over(window)
    )
    is_spike = (count >= min_crashes) & (
        count * _LOOK_BACK_DAYS > F.col("previous_28") * factor
    )
    return (
        date_spine.join(counts, ["county", "crash_date"], "left")
        .fillna({"crashes": 0})
        .select("county", "crash_date", "crashes", trailing_sum.alias("previous_28"))
        .withColumn("spike", F.coalesce(is_spike, F.lit(False)))
    )


def county_rolling_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily crash counts per county, flagging spikes against the preceding four weeks."""
    return detect_daily_spikes(read_table(spark, data_dir, "crashes"))
