"""Helpers for reading and checkpointing text tables and joining results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.sources.parquet import table_path
from wreckon.sources.scratch import materialize

ROW_KEY = ["row_id", "row_hash"]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `conversations` Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder and have Spark delete its upstream shuffle files.

    They would otherwise stay on disk until a later garbage collection, and each shuffle may be as
    large as the corpus. Recovery needs only the checkpoint.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns, which distinguish documents even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id, F.col("text").cast("string")).alias("row_hash"),
    ]


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct alongside its `ROW_KEY` to avoid name collisions."""
    return docs.select(F.struct("*").alias("document"), *row_key())


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the documents to `results`, which must have at most one row per `ROW_KEY`.

    A shuffle hash join builds on the narrow results, so the texts are streamed without sorting.
    """
    result_columns = [name for name in results.columns if name not in ROW_KEY]
    joined = wrap_with_row_key(docs.drop(*result_columns)).join(
        results.hint("shuffle_hash"), ROW_KEY, "left"
    )
    return joined.select("document.*", *result_columns)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
