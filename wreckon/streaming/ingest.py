"""Streaming ingestion of person records and unit amendments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.schemas import AMENDMENT_ORDER, UNIT_KEY
from wreckon.sources.deliveries import bad_lines, check_lines, good_records
from wreckon.sources.scratch import resolve_output_folder
from wreckon.streaming.runtime import (
    AppendSink,
    TriggerConfig,
    UpsertSink,
    deduplicate_stream,
    read_stream,
    run_streams,
)

_AMENDMENT_COLUMNS = ["amendment_id", "change_type", "amended_ts", "vin", "veh_make_id"]


def stream_person_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append deduplicated person records to a typed table and quarantine invalid lines."""
    feed = "primary_person"
    lines_df = read_stream(spark, data_dir, "delivery_lines", pace)
    checked_df = check_lines(lines_df.filter(F.col("feed") == feed))
    valid_df = deduplicate_stream(good_records(checked_df, feed))
    persons_sink = AppendSink(
        valid_df, resolve_output_folder(spark, output_dir, "delivered_persons")
    )
    quarantine_sink = AppendSink(
        bad_lines(checked_df),
        resolve_output_folder(spark, output_dir, "person_quarantine"),
    )
    run_streams(spark, pace, persons_sink, quarantine_sink)
    return persons_sink.read()


def stream_latest_amendments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally upsert the latest amendment and the amendment count for each unit."""
    amendments_df = read_stream(spark, data_dir, "unit_amendments", pace)
    latest_amendment = F.max_by(
        F.struct(*_AMENDMENT_COLUMNS), F.struct(*AMENDMENT_ORDER)
    )
    latest_df = (
        deduplicate_stream(amendments_df.select(*UNIT_KEY, *_AMENDMENT_COLUMNS))
        .groupBy(*UNIT_KEY)
        .agg(latest_amendment.alias("in_force"), F.count("*").alias("amendments"))
        .select(*UNIT_KEY, "in_force.*", "amendments")
    )
    sink = UpsertSink(
        latest_df,
        resolve_output_folder(spark, output_dir, "latest_amendments"),
        UNIT_KEY,
    )
    run_streams(spark, pace, sink)
    return sink.read()
