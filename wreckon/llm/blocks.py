"""Disk-backed broadcast of tables that every task needs in full but that may not fit in memory.

Spark writes them to the shared folder in blocks of bounded size and copies those to each
executor's disk. The blocks are then memory-mapped, so workers share one copy and the operating
system can evict pages under memory pressure.
"""

import os
from functools import cache
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from wreckon.sources.paths import join_path, glob_paths
from wreckon.sources.scratch import new_scratch_path


def share_blocks(df: DataFrame, rows_per_block: int) -> DataFrame:
    """Distribute `df` to executors as blocks, available to `read_block` until the application ends.

    Preserves row order within partitions. Returns the rows with their `block` and row index `at`.
    """
    spark = df.sparkSession
    folder = new_scratch_path(spark, "blocks")
    df.write.option("maxRecordsPerFile", rows_per_block).parquet(folder)
    for path in glob_paths(spark, join_path(folder, "part-*")):
        spark.sparkContext.addFile(path)
    stored = spark.read.schema(df.schema).parquet(folder)
    return stored.selectExpr(
        "*", "_metadata.file_name AS block", "_metadata.row_index AS at"
    )


@cache
def read_block(name: str) -> pa.RecordBatch:
    """Memory-map a shared block. An executor's first reader converts it to Arrow IPC for reuse."""
    parquet_path = SparkFiles.get(name)
    arrow_path = f"{parquet_path}.arrow"
    if not os.path.exists(arrow_path):
        table = pq.ParquetFile(parquet_path).read(use_threads=False).combine_chunks()
        temp_path = f"{arrow_path}.{uuid4().hex}"
        with pa.OSFile(temp_path, "wb") as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        os.replace(temp_path, arrow_path)
    with pa.memory_map(arrow_path) as file:
        return pa.ipc.open_file(file).get_batch(0)
