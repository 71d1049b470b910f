"""Parquet I/O for the crash tables. `<data_dir>/<table>.parquet` can be a file or a folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wreckon.schemas import TABLE_SCHEMAS
from wreckon.sources.paths import join_path, require_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No Spark job runs until an action is called."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Overwrite `path` with `df` and return a DataFrame that reads the written table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    partition_cols = list(partition_by) or None
    writer.parquet(
        require_path(path), partitionBy=partition_cols, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
