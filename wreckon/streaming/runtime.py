"""Streaming sources, sinks and query lifecycle management."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wreckon.schemas import TABLE_SCHEMAS
from wreckon.sources.paths import join_path, qualify_path
from wreckon.sources.stored import KeyedTable

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a query temporarily modifies the session config, so only one may start at a time.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    If `every` is set (e.g. '1 minute'), the query keeps running and polls for new files at that
    interval. Otherwise, it processes the available files and terminates. If `peek` is true, the
    query is not started, which lets one process read the output that another is updating.
    """

    every: str | None = None
    files_per_batch: int = 1_000
    peek: bool = False


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a table's Parquet files as a streaming DataFrame."""
    # The streaming file source rejects single-file paths, so use braces to make the path a glob.
    path_glob = join_path(data_dir, f"{{{table_name}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", trigger_config.files_per_batch).parquet(
        path_glob
    )


def deduplicate_locally(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch. This operation is stateless.

    Spark shuffles all duplicates of a row to the same task for a join or stateful operation, so a
    heavily duplicated row would otherwise stall that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows across all micro-batches, regardless of how late they arrive."""
    return deduplicate_locally(stream_df).dropDuplicates()


class AppendSink:
    """Appends a stream's rows to the Parquet table `<folder>/table` with exactly-once semantics."""

    def __init__(self, rows: DataFrame, folder: str):
        self.folder = folder
        self._rows = rows
        self._path = join_path(folder, "table")

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that appends to the target table."""
        return self._rows.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        """Return the rows from all committed micro-batches."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )


class UpsertSink:
    """Upserts a stream's aggregates into the keyed table `<folder>/table`.

    Each micro-batch writes the new totals for the keys it changed, so replays are idempotent.
    """

    def __init__(self, rows: DataFrame, folder: str, keys: Sequence[str]):
        self.folder = folder
        self._rows = rows
        self._table = KeyedTable(
            rows.sparkSession, join_path(folder, "table"), rows.schema, keys
        )

    def writer(self) -> DataStreamWriter:
        """Return a stream writer that upserts into the target table."""
        return self._rows.writeStream.outputMode("update").foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == self._table.last_batch():
            # This batch is already committed, but Spark must recompute it to restore its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self._table.upsert(batch_df, batch_id)


def run_streams(
    spark: SparkSession,
    trigger_config: TriggerConfig,
    *sinks: AppendSink | UpsertSink,
    standing: Sequence[DataFrame] = (),
) -> None:
    """Run the sinks' queries concurrently until all terminate. If one fails, all are stopped.

    `standing` holds the static sides of stream-static joins. They are cached while the queries run
    to avoid a shuffle in every micro-batch. Caching preserves lineage, so partitions on a lost
    executor are recomputed.
    """
    if trigger_config.peek:
        return
    with ExitStack() as stack:
        for static_df in standing:
            stack.callback(static_df.persist().unpersist)
            static_df.count()
        active_queries = []
        for sink in sinks:
            active_queries.append(_start_query(spark, trigger_config, sink))
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _start_query(
    spark: SparkSession, trigger_config: TriggerConfig, sink: AppendSink | UpsertSink
) -> StreamingQuery:
    checkpoint_path = qualify_path(spark, join_path(sink.folder, "checkpoint"))
    trigger_kwargs = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    with _QUERY_START_LOCK, _with_default_settings(spark, _STATE_STORE_SETTINGS):
        return (
            sink.writer()
            .trigger(**trigger_kwargs)
            .start(checkpointLocation=checkpoint_path)
        )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
