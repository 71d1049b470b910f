"""Fault-tolerant Parquet tables that are appended to or updated in batches.

Each batch is a `batch=N` folder, and is committed once Spark writes its `_SUCCESS` marker. Batches
are therefore atomic for readers, and rewriting the same batch number is idempotent.
A table supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wreckon.operators.counting import union_by_name
from wreckon.operators.joins import null_safe_anti_join
from wreckon.operators.ranking import last_per_key
from wreckon.sources.paths import OwnedFolders, join_path, glob_paths, get_folder_size

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _overwrite_parquet(df: DataFrame, schema: StructType, path: str) -> None:
    df.select(*schema.names).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
        path, mode="overwrite"
    )


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID."""

    spark: SparkSession
    folder: str
    schema: StructType

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, join_path(self.folder, "batch=*", "_SUCCESS"))
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as batch `batch_id`, overwriting any previous attempt."""
        _overwrite_parquet(df, self.schema, self._path(batch_id))

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        reader = self.spark.read.schema(read_schema)
        if batch_ids:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids))

    def _path(self, batch_id: int) -> str:
        return join_path(self.folder, f"batch={batch_id}")


class _Layer(NamedTuple):
    """The merged result of batches `first` through `last`. For a snapshot, `first` is -1."""

    first: int
    last: int

    @classmethod
    def at(cls, layer_type: str, folder_name: str) -> "_Layer":
        batch_ids = [
            int(batch_id) for batch_id in folder_name.partition("=")[2].split("-")
        ]
        return cls(-1 if layer_type == "snapshots" else batch_ids[0], batch_ids[-1])

    @property
    def path(self) -> str:
        if self.first < 0:
            return f"snapshots/batch={self.last}"
        return f"changes/batch={'-'.join(map(str, sorted(set(self))))}"


class KeyedTable:
    """A merge-on-read table with upserts by key, stored as a snapshot plus change layers.

    An upsert writes only the changed rows. When the layer count exceeds `most_layers`, the newest
    layers are compacted, including an older layer only if it isn't much larger than they are. A
    large snapshot is thus rewritten only when the changes have grown to about its size.

    Superseded layers are deleted at the next compaction, giving readers time to finish. Only layers
    written by this instance are deleted; the few left by an earlier run are ignored from then on.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        most_layers: int = 12,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._most_layers = most_layers
        self._own = OwnedFolders(spark)
        self._superseded: list[_Layer] = []

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been committed."""
        return max((layer.last for layer in self._live_layers()), default=None)

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as batch 0. Unlike upserts, it may contain duplicate keys."""
        if self._live_layers():
            raise FileExistsError(f"{self._folder} already belongs to a table")
        self._store(df, _Layer(-1, 0))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. `df` must contain one row per key.

        Replaying the latest batch is a no-op. An older batch raises `ValueError`.
        """
        layers = self._live_layers()
        if layers and batch_id == layers[-1].last:
            return
        if layers and batch_id < layers[-1].last:
            raise ValueError(
                f"{self._folder} is at batch {layers[-1].last}, past {batch_id}"
            )
        layers.append(_Layer(batch_id, batch_id))
        self._store(df, layers[-1])
        if len(layers) > self._most_layers:
            sizes = [
                get_folder_size(self._spark, self._path(layer)) for layer in layers
            ]
            start = max(len(layers) - 2, 0)
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            self._merge(
                layers[start:], _Layer(layers[start].first if start else -1, batch_id)
            )

    def compact(self) -> None:
        """Compact all changes into a new snapshot. Readers use the old layers until it commits."""
        layers = self._live_layers()
        if layers and layers[-1].first >= 0:
            self._merge(layers, _Layer(-1, layers[-1].last))

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return self._combined(self._live_layers())

    def _live_layers(self) -> list[_Layer]:
        """Return the committed layers not superseded by a compacted layer, oldest first."""
        markers = glob_paths(
            self._spark, join_path(self._folder, "{snapshots,changes}", "*", "_SUCCESS")
        )
        committed = [_Layer.at(*marker.split("/")[-3:-1]) for marker in markers]
        live = []
        for layer in sorted(committed, key=lambda layer: (layer.first, -layer.last)):
            if not live or layer.last > live[-1].last:
                live.append(layer)
        return live

    def _combined(self, layers: Sequence[_Layer]) -> DataFrame:
        def scan(*selected_layers: _Layer) -> DataFrame:
            return self._spark.read.schema(self._schema).parquet(
                *map(self._path, selected_layers)
            )

        snapshot = scan(*[layer for layer in layers if layer.first < 0])
        change_layers = [layer for layer in layers if layer.first >= 0]
        if not change_layers:
            return snapshot
        changes = union_by_name(
            scan(layer).withColumn("_batch", F.lit(layer.last))
            for layer in change_layers
        )
        latest = (
            last_per_key(changes, self._keys, ["_batch"])
            if change_layers[1:]
            else changes
        )
        return null_safe_anti_join(snapshot, changes, self._keys).unionByName(
            latest.drop("_batch")
        )

    def _merge(self, layers: Sequence[_Layer], merged: _Layer) -> None:
        self._store(self._combined(layers), merged)
        for layer in self._superseded:
            self._own.retire(self._path(layer))
        self._superseded = list(layers)

    def _store(self, df: DataFrame, layer: _Layer) -> None:
        self._own.claim(self._path(layer))
        _overwrite_parquet(df, self._schema, self._path(layer))

    def _path(self, layer: _Layer) -> str:
        return join_path(self._folder, layer.path)
