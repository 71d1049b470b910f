"""Sessionize crashes into bursts: sequences on the same road with gaps of at most two hours.

Spark's session windows need a watermark to emit results incrementally, and process an entire road
in one task. This stream instead keeps one small row per road and two-hour slot. All crashes in a
slot belong to the same burst, so bursts are derived by merging adjacent slots, and a late report
updates a single row regardless of how many bursts it merges.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.sources.scratch import resolve_output_folder
from wreckon.streaming.runtime import (
    TriggerConfig,
    UpsertSink,
    deduplicate_stream,
    read_stream,
    run_streams,
)

MAX_BURST_GAP = 2 * clock.HOUR

_SLOT_KEY = ["road_id", "slot"]


def aggregate_road_slots(crashes: DataFrame) -> DataFrame:
    """Aggregate deduplicated crashes to a count and first and last timestamp per road and slot."""
    return (
        crashes.withColumn(
            "slot", clock.floor_div(clock.to_epoch_micros("crash_ts"), MAX_BURST_GAP)
        )
        .groupBy(*_SLOT_KEY)
        .agg(
            F.min("crash_ts").alias("first_ts"),
            F.max("crash_ts").alias("last_ts"),
            F.count("*").alias("crashes"),
        )
    )


def merge_slots_into_bursts(slots: DataFrame, min_crashes: int = 2) -> DataFrame:
    """Merge adjacent slots into bursts. Each road has at most twelve slots per day to sort."""
    road_window = Window.partitionBy("road_id").orderBy("slot")
    starts_burst = clock.elapsed_micros("last_before", "first_ts") > MAX_BURST_GAP
    return (
        slots.withColumn("last_before", F.lag("last_ts").over(road_window))
        .withColumn("burst", F.count_if(starts_burst).over(road_window))
        .groupBy("road_id", "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("crashes").alias("crashes"),
        )
        .filter(F.col("crashes") >= min_crashes)
        .drop("burst")
    )


def stream_road_crash_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Detect crash bursts per road from a stream of reports that may arrive out of order."""
    reports = read_stream(spark, data_dir, "crashes", pace)
    crashes = deduplicate_stream(
        reports.select("crash_id", "road_id", "crash_ts").dropna()
    )
    folder = resolve_output_folder(spark, output_dir, "road_crash_slots")
    slot_sink = UpsertSink(aggregate_road_slots(crashes), folder, _SLOT_KEY)
    run_streams(spark, pace, slot_sink)
    return merge_slots_into_bursts(slot_sink.read())
