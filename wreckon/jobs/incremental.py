"""Incrementally load deliveries into four typed tables, ingesting each file and record once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock
from wreckon.operators.counting import count_rows_per_frame, union_by_name
from wreckon.operators.joins import null_safe_anti_join
from wreckon.operators.sketches import median_time
from wreckon.schemas import FEED_SCHEMAS, LOADED_FILES_SCHEMA, QUARANTINE_SCHEMA
from wreckon.session import run_concurrently
from wreckon.sources.deliveries import bad_lines, check_lines, good_records
from wreckon.sources.parquet import read_table
from wreckon.sources.paths import join_path
from wreckon.sources.scratch import materialize, resolve_output_folder
from wreckon.sources.stored import BatchTable

_FILE_KEY = ["feed", "file_name"]


class DeliveryStore:
    """Typed tables, quarantined lines and a manifest of loaded files, all under one directory.

    Each run appends one batch to every table. The manifest is written last and commits the run:
    batches missing from it are ignored on read and overwritten by the next run.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schemas = {
            feed: FEED_SCHEMAS[feed][:].add("file_name", "string")
            for feed in FEED_SCHEMAS
        }
        schemas["quarantine"] = QUARANTINE_SCHEMA
        self._spark = spark
        self._files = BatchTable(
            spark, join_path(base_dir, "loaded_files"), LOADED_FILES_SCHEMA
        )
        self._tables = {
            name: BatchTable(spark, join_path(base_dir, name), schema)
            for name, schema in schemas.items()
        }

    def loaded_files(self) -> DataFrame:
        """Return the manifest of loaded files with their `good_lines` and `new_rows` counts."""
        return self._files.read(self._files.batches()).drop("batch")

    def table(self, name: str) -> DataFrame:
        """Read a feed's records, each with its first source file, or the 'quarantine' table."""
        return self._tables[name].read(self._files.batches()).drop("batch")

    def load(self, lines: DataFrame, until: datetime | None = None) -> None:
        """Load unprocessed files whose first line arrived at or before `until`.

        Files from unknown feeds are skipped.
        """
        lines = lines.filter(F.col("feed").isin(*FEED_SCHEMAS))
        files_df = lines.groupBy(*_FILE_KEY).agg(
            F.min("received_ts").alias("arrived_ts")
        )
        if until is not None:
            files_df = files_df.filter(
                F.col("arrived_ts") <= clock.timestamp_literal(until)
            )
        files_df = materialize(
            files_df.join(self.loaded_files(), _FILE_KEY, "left_anti")
        )
        earliest_ts = files_df.agg(F.min("arrived_ts")).first()[0]
        if earliest_ts is None:
            return

        batch_id = max(self._files.batches(), default=0) + 1
        # A literal lower bound allows predicate pushdown, so the scan skips older deliveries.
        recent_df = lines.filter(
            F.col("received_ts") >= clock.timestamp_literal(earliest_ts)
        )
        checked_df = materialize(
            check_lines(recent_df.join(files_df, _FILE_KEY)), ["feed"]
        )
        batch_dfs = {feed: self._new_records(checked_df, feed) for feed in FEED_SCHEMAS}
        batch_dfs["quarantine"] = bad_lines(checked_df)
        run_concurrently(
            self._spark,
            lambda name: self._tables[name].write(batch_dfs[name], batch_id),
            batch_dfs,
        )

        valid_df = checked_df.filter(F.col("reason").isNull())
        inserted_dfs = [
            self._tables[feed].read([batch_id]).withColumn("feed", F.lit(feed))
            for feed in FEED_SCHEMAS
        ]
        counts_df = count_rows_per_frame(
            {"good_lines": valid_df, "new_rows": union_by_name(inserted_dfs)}, _FILE_KEY
        )
        self._files.write(
            files_df.join(counts_df, _FILE_KEY, "left").fillna(0), batch_id
        )

    def _new_records(self, checked_df: DataFrame, feed: str) -> DataFrame:
        """Return distinct records not yet in the table, each with its earliest source file.

        Existing records outside the incoming crash ID range are pruned to reduce the shuffle.
        """
        columns = FEED_SCHEMAS[feed].names
        earliest_file = F.min(F.struct("arrived_ts", "file_name"))["file_name"].alias(
            "file_name"
        )
        incoming_df = good_records(checked_df, feed, "arrived_ts", "file_name")
        min_id, max_id = incoming_df.agg(F.min("crash_id"), F.max("crash_id")).first()
        crash_id = F.col("crash_id")
        existing_df = self.table(feed).filter(
            crash_id.isNull() | crash_id.between(min_id, max_id)
        )
        return null_safe_anti_join(
            incoming_df.groupBy(*columns).agg(earliest_file), existing_df, columns
        )


def incremental_delivery_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load unprocessed files in two batches, oldest first, and return per-file load counts."""
    lines = read_table(spark, data_dir, "delivery_lines")
    store = DeliveryStore(
        spark, resolve_output_folder(spark, output_dir, "delivery_store")
    )
    store.load(lines, until=median_time(lines, "received_ts"))
    store.load(lines)
    return store.loaded_files()
