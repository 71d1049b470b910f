"""Streaming counts of distinct crashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.operators.counting import count_rows_by
from wreckon.plans.report.analyses import alcohol_positive_with_zip
from wreckon.schemas import UNIT_KEY
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import resolve_output_folder
from wreckon.streaming.runtime import (
    TriggerConfig,
    UpsertSink,
    deduplicate_stream,
    read_stream,
    run_streams,
    deduplicate_locally,
)

LATENESS_THRESHOLD = 30 * clock.DAY


def _count_crashes_by(stream_df: DataFrame, group_col: str) -> DataFrame:
    return count_rows_by(
        deduplicate_stream(stream_df.select(group_col, "crash_id")),
        [group_col],
        "crash_count",
    )


def stream_female_crashes_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally count distinct crashes involving women per licence state (analysis 3)."""
    females_df = read_stream(spark, data_dir, "primary_person", pace).filter(
        crash.is_female()
    )
    folder = resolve_output_folder(spark, output_dir, "female_crashes_by_state")
    sink = UpsertSink(
        _count_crashes_by(females_df, "drvr_lic_state_id"),
        folder,
        ["drvr_lic_state_id"],
    )
    run_streams(spark, pace, sink)
    return sink.read()


def stream_alcohol_zip_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally count distinct alcohol-related car crashes per driver ZIP code (analysis 6).

    The units table is read once at startup, and only the join keys of cars are cached for reuse
    across micro-batches.
    """
    cars_df = read_table(spark, data_dir, "units").filter(crash.is_car())
    car_keys_df = cars_df.select(*UNIT_KEY).distinct().sortWithinPartitions(*UNIT_KEY)
    alcohol_positive_df = alcohol_positive_with_zip(
        read_stream(spark, data_dir, "primary_person", pace)
    )
    car_occupants_df = deduplicate_locally(alcohol_positive_df).join(
        car_keys_df, UNIT_KEY, "left_semi"
    )
    folder = resolve_output_folder(spark, output_dir, "alcohol_crashes_by_zip")
    sink = UpsertSink(
        _count_crashes_by(car_occupants_df, "drvr_zip"), folder, ["drvr_zip"]
    )
    run_streams(spark, pace, sink, standing=[car_keys_df])
    return sink.read()


def stream_daily_county_crashes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally count crashes per county and day, split into on-time and late reports.

    A report is late if it was made more than 30 days after the crash.
    """
    group_cols = ["county", "crash_date"]
    reports_df = (
        read_stream(spark, data_dir, "crashes", pace)
        .dropna(subset="crash_ts")
        .withColumn("crash_date", clock.day_of("crash_ts"))
        .withColumn(
            "late", clock.elapsed_micros("crash_ts", "reported_ts") > LATENESS_THRESHOLD
        )
    )
    daily_counts_df = (
        deduplicate_stream(reports_df.select("crash_id", *group_cols, "late"))
        .groupBy(*group_cols)
        .agg(
            F.count_if(~F.col("late")).alias("on_time_crashes"),
            F.count_if("late").alias("late_crashes"),
        )
    )
    sink = UpsertSink(
        daily_counts_df,
        resolve_output_folder(spark, output_dir, "daily_county_crashes"),
        group_cols,
    )
    run_streams(spark, pace, sink)
    return sink.read()
