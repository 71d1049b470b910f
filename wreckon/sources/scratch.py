"""Materialize intermediate tables in shared storage, where they survive executor loss.

Each application creates its own folder under `spark.checkpoint.dir`. Only that folder is deleted
when the application exits.
"""

import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wreckon.session import is_local
from wreckon.sources.parquet import write_parquet
from wreckon.sources.paths import (
    OwnedFolders,
    join_path,
    create_temp_folder,
    require_path,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    folder = join_path(shared, f"wreckon-{uuid4().hex}")
    create_temp_folder(spark, folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up on application exit."""
    return join_path(
        _get_application_folder(spark, get_shared_folder(spark)),
        f"{prefix}-{uuid4().hex}",
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the path of output `name` under `output_dir`, or a scratch path if that is None."""
    if output_dir is None:
        return new_scratch_path(spark, name)
    return join_path(require_path(output_dir, "output_dir"), name)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage and read it back, so it is computed only once.

    This truncates the lineage like `checkpoint()`. It also enables column pruning downstream and
    lets Spark choose between broadcast and shuffle joins based on the table's actual size.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "step"), partition_by)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize `df` with zstd compression, for intermediate tables as large as an input."""
    return write_parquet(
        df, new_scratch_path(df.sparkSession, "step"), compression="zstd"
    )


class IterativeCheckpoint:
    """A checkpoint for iterative algorithms that keeps only the latest version on disk."""

    def __init__(self, spark: SparkSession):
        self._own = OwnedFolders(spark)
        self._latest = ""

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint.

        `df` may depend on the previously returned DataFrame, which is unreadable after this call.
        """
        previous_path, self._latest = self._latest, new_scratch_path(
            df.sparkSession, "step"
        )
        self._own.claim(self._latest)
        materialized = write_parquet(df, self._latest)
        self._own.retire(previous_path)
        return materialized
