"""Utilities for processing text with NumPy in Spark tasks: chunking, bytes and word splitting."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from wreckon.llm.arrays import sizes_to_offsets
from wreckon.session import is_local

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]
MetricsFn = Callable[[list[bytes]], Mapping[str, Sequence]]

WHITESPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 19

# Per-row overhead, which also bounds the number of rows in a chunk of very short texts.
_ROW_BYTES = 64


def iter_chunks(
    items: Iterable[Item],
    max_bytes: int = CHUNK_BYTES,
    size: Callable[[Item], int] = len,
) -> Iterator[list[Item]]:
    """Yield lists of consecutive items, ending each as soon as it reaches `max_bytes`."""
    chunk, current_bytes = [], 0
    for item in items:
        chunk.append(item)
        current_bytes += size(item) + _ROW_BYTES
        if current_bytes >= max_bytes:
            yield chunk
            chunk, current_bytes = [], 0
    if chunk:
        yield chunk


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_rows(batches: Batches, slice_size: int = 256) -> Iterator[dict]:
    """Yield each row as a dictionary, converting `slice_size` rows at a time to limit memory."""
    for batch in batches:
        for offset in range(0, len(batch), slice_size):
            yield from batch.slice(offset, slice_size).to_pylist()


def ship_library_to_workers(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH in local mode. Clusters use `--py-files`."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame, batch_fn: Callable[..., Batches], columns: str, **kwargs
) -> DataFrame:
    """Apply `batch_fn(batches, **kwargs)` to the Arrow batches of each partition."""
    ship_library_to_workers(df.sparkSession)
    return df.mapInArrow(partial(batch_fn, **kwargs), columns)


def with_text_metrics(
    docs: DataFrame, metrics_fn: MetricsFn, columns: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the `columns` ('name type, ...') that `metrics_fn` computes from chunks of whole texts.

    Only `text` is serialized to Python and only the metrics are returned. No shuffle is needed.
    """
    ship_library_to_workers(docs.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_chunks(iter_bytes(batch), chunk_bytes):
                metrics = metrics_fn(texts)
                arrays = [pa.array(metrics[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    return docs.drop(*schema.names).select(
        "*", _expand_struct_once(compute_metrics(F.col("text").cast("string")))
    )


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns using a generator, so later filters don't re-evaluate it."""
    return F.inline(F.array(struct_col))


@dataclass(frozen=True)
class Words:
    """Words and byte offsets for texts concatenated in `data`, each followed by a newline."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    values: pa.LargeBinaryArray

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_bounds)


def split_words(texts: Sequence[bytes], separators: bytes = WHITESPACE) -> Words:
    """Split texts into non-empty words on the bytes in `separators`, which must include newline."""
    data = b"\n".join([*texts, b""])
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    values = slice_buffer(
        data.translate(None, separators), sizes_to_offsets(ends - starts)
    )
    return Words(
        data, sizes_to_offsets([len(text) + 1 for text in texts]), starts, ends, values
    )


def slice_buffer(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow array of `data` split at the 64-bit `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_content_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, deterministic across tasks."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))
