"""Helpers that estimate how many times a job shuffles its rows, using large text payloads."""

import random
from base64 import b64encode
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import sort_rows

ROWS, TEXT_BYTES = 500, 2_000
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_wide_rows(column: str, **fixed_values: object) -> list[dict]:
    """Return `ROWS` records plus a duplicate of the first, with incompressible text in `column`."""
    rng = random.Random(0)
    payloads = [
        b64encode(rng.randbytes(TEXT_BYTES * 3 // 4)).decode() for _ in range(ROWS)
    ]
    records = [
        {"crash_id": crash_id, column: payload, **fixed_values}
        for crash_id, payload in enumerate(payloads)
    ]
    return records + records[:1]


def measure_shuffle_ratio(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], float]:
    """Return the sorted rows of `job` and its ratio of shuffle bytes to `make_wide_rows` payload bytes."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    def run_job() -> tuple[list[tuple], DataFrame]:
        """Return the rows and DataFrame, keeping it alive so GC cannot delete unmeasured shuffle files."""
        result_df = job().select("*")
        return sort_rows(result_df.collect()), result_df

    # Poll while the job runs, as Spark may delete a step's shuffle files as soon as it completes.
    initial_sizes, observed_sizes = get_shuffle_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job)
        while wait([future], timeout=0.25).not_done:
            observed_sizes |= get_shuffle_file_sizes()
    shuffle_bytes = sum(
        size
        for path, size in (observed_sizes | get_shuffle_file_sizes()).items()
        if path not in initial_sizes
    )
    return future.result()[0], shuffle_bytes / (ROWS * TEXT_BYTES)
