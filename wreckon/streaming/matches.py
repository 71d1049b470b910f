"""Stream-stream joins. No watermark is set, so both sides are buffered in state indefinitely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.scratch import resolve_output_folder
from wreckon.streaming.runtime import (
    AppendSink,
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run_streams,
)

FILING_WINDOW = 30 * clock.DAY

_REPORT_COLUMNS = ["crash_id", "crash_ts", "county"]
_NUM_SALT_BUCKETS = 4_096


def join_reports(stream_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Deduplicate a stream and join it many-to-one to a stream with one report per crash.

    A stream-stream join sends all rows for a key to one task, and Spark never splits skewed
    partitions, so the join key is salted. The first join replicates each report to only the salt
    values used by its crash (typically one or two). The second joins on crash key and salt.
    """
    salted_key = [*CRASH_KEY, "_salt"]
    salted_df = stream_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*stream_df.columns), F.lit(_NUM_SALT_BUCKETS))
    )
    salted_reports_df = deduplicate_stream(salted_df.select(*salted_key)).join(
        reports_df, CRASH_KEY
    )
    return (
        deduplicate_stream(salted_df).join(salted_reports_df, salted_key).drop("_salt")
    )


def stream_male_fatality_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append one alert per crash with a male fatality once its person and crash records arrive."""
    persons_df = read_stream(spark, data_dir, "primary_person", pace)
    fatal_crashes_df = deduplicate_stream(
        persons_df.filter(crash.is_male_fatality()).select("crash_id").dropna()
    )
    reports_df = deduplicate_stream(
        read_stream(spark, data_dir, "crashes", pace).select(*_REPORT_COLUMNS)
    )
    folder = resolve_output_folder(spark, output_dir, "male_fatality_alerts")
    sink = AppendSink(fatal_crashes_df.join(reports_df, CRASH_KEY), folder)
    run_streams(spark, pace, sink)
    return sink.read()


def stream_speeding_charge_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append distinct speeding charges filed within 30 days of the crash, with the filing delay."""
    charges_df = read_stream(spark, data_dir, "charges", pace).dropna(
        subset=["crash_id", "filed_ts"]
    )
    speeding_charges_df = charges_df.filter(crash.is_speeding_charge()).select(
        *UNIT_KEY, "filed_ts"
    )
    crashes_df = read_stream(spark, data_dir, "crashes", pace).dropna(subset="crash_ts")
    filing_delay = clock.elapsed_micros("crash_ts", "filed_ts")
    matched_df = (
        join_reports(
            speeding_charges_df, deduplicate_stream(crashes_df.select(*_REPORT_COLUMNS))
        )
        .filter(filing_delay.between(0, FILING_WINDOW))
        .withColumn(
            "hours_to_file", clock.floor_div(filing_delay, clock.HOUR).cast("int")
        )
        .drop("crash_ts")
    )
    sink = AppendSink(
        matched_df, resolve_output_folder(spark, output_dir, "speeding_charge_matches")
    )
    run_streams(spark, pace, sink)
    return sink.read()
