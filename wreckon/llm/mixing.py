"""Interleave sources so that every prefix of the stream matches the target mixture.

Each source's documents are shuffled and split into blocks, which are assigned to slots by Pfair
scheduling (Baruah et al., 1996). Each document's position is computed from a slot table, avoiding
a global sort. Large slot tables are built in parallel segments.
"""

import heapq
import math
from collections.abc import Collection, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from wreckon.llm.texts import Batches, iter_rows, map_batches

Source = str | None
Weight = int | float | Fraction

MAX_SOURCES = 10_000
# The period multiplied by the number of slots per segment must fit in 63 bits.
MAX_PERIOD = 1 << 44

_ADDED_COLUMNS = ("epoch", "slot", "position")
_PARTS_PER_BLOCK = 1000
_STRETCH = 1 << 18


def schedule_pfair_period(quotas: Sequence[int]) -> list[int]:
    """Return the source index for each slot of one period, giving each source its quota.

    For weight w, zero-based block j is released at floor(j / w) with deadline ceil((j + 1) / w).
    Each slot takes the released block with the earliest deadline, breaking ties by source index.
    No deadline is missed, so after t slots each source differs from w * t by less than one block.
    """
    return list(_iter_schedule(quotas, [0] * len(quotas), sum(quotas)))


def compute_temperature_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    max_boost: float = 4,
    resolution: int | None = None,
    block_docs: int = 4,
) -> dict[Source, int]:
    """Compute sampling weights proportional to each source's document count raised to `exponent`.

    An exponent below 1 downsamples dominant sources. Small sources are upsampled to at most about
    `max_boost` times their original share. Weights are scaled by `resolution` and rounded to
    integers; by default, one unit is a thousandth of a block. Every source gets enough weight for
    at least one block in the default `mix_sources` stream with the same `block_docs`.
    """
    sizes = _count_docs_by_source(docs)
    n_blocks = _count_stream_blocks(sizes, block_docs)
    resolution = resolution or min(n_blocks * _PARTS_PER_BLOCK, MAX_PERIOD // 2)
    total = sum(sizes.values())
    scaled_total = sum(size**exponent for size in sizes.values())
    weights = {
        source: round(
            resolution * min(size**exponent / scaled_total, max_boost * size / total)
        )
        for source, size in sizes.items()
    }
    min_weight = _min_block_weight(weights.values(), n_blocks)
    return {source: max(weight, min_weight) for source, weight in weights.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, Weight],
    block_docs: int = 4,
    n_blocks: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a stream of `n_blocks` blocks, each with `block_docs` documents from one `source`.

    Returns one row per stream position: the document's columns, its zero-based `position`, its
    block's `slot`, and its `epoch` (the number of times it was used before). By default the stream
    is as long as the input, with at least as many blocks as sources. Overrepresented sources are
    randomly downsampled; underrepresented sources repeat only after all their documents have been
    used. Sort by `position` to read the stream in order.

    Weights are treated as exact ratios, using the decimal representation of floats. Null is a
    valid source. Sources with no weight or no documents are excluded; if none remain, the result
    is empty. Duplicate rows and rows with a null id each get their own position.
    """
    if block_docs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError("block_docs must be positive and no weight may be negative")
    sizes = {
        source: size
        for source, size in _count_docs_by_source(docs).items()
        if weights.get(source)
    }
    quotas = _weights_to_quotas([weights[source] for source in sizes])
    if n_blocks is None:
        n_blocks = _count_stream_blocks(sizes, block_docs)
    targets = _build_source_targets(
        docs.sparkSession, sizes, quotas, n_blocks, block_docs
    )
    slots = _build_slot_table(docs.sparkSession, quotas, min(sum(quotas), n_blocks))

    rows = docs.drop(*_ADDED_COLUMNS).select(
        F.struct("*").alias("document"),
        F.col("source").cast("string").alias("name"),
        _random_sort_key(docs, seed).alias("draw"),
    )
    ranked = _rank_within_source(
        rows.join(F.broadcast(targets), F.col("name").eqNullSafe(F.col("source")))
    )
    sample_indices = F.sequence("rank", F.col("wanted") - 1, "size")
    block = F.expr(f"use div {block_docs:d}")
    scheduled = (
        ranked.filter("rank < wanted")
        .withColumn("use", F.explode(sample_indices))
        .withColumns({"block": block, "turn": block % F.col("quota")})
        .join(slots, ["number", "turn"])
    )
    slot = F.expr("block div quota") * sum(quotas) + F.col("offset")
    return scheduled.filter(slot < n_blocks).select(
        "document.*",
        F.expr("use div size").alias("epoch"),
        slot.alias("slot"),
        (slot * block_docs + F.col("use") % block_docs).alias("position"),
    )


def _count_docs_by_source(docs: DataFrame) -> dict[Source, int]:
    """Return the document count for each source, ordered by source name."""
    counts = docs.groupBy(F.col("source").cast("string").alias("source")).count()
    count_rows = counts.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(count_rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(count_rows)


def _count_stream_blocks(sizes: Mapping[Source, int], block_docs: int) -> int:
    """Return the number of blocks needed for all documents, or the source count if greater."""
    return max(-(-sum(sizes.values()) // block_docs), len(sizes))


def _min_block_weight(weights: Collection[int], n_blocks: int) -> int:
    """Return the smallest weight floor that gives every source at least one of `n_blocks`."""
    remaining_weight = sum(weights)
    for n_clamped, weight in enumerate(sorted(weights)):
        min_weight = -(-remaining_weight // (n_blocks - n_clamped))
        if 0 < min_weight <= weight:
            return min_weight
        remaining_weight -= weight
    return 1


def _weights_to_quotas(weights: Sequence[Weight]) -> list[int]:
    """Convert weights to the smallest integers with the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    period = math.lcm(*((weight / total).denominator for weight in exact_weights))
    if period > MAX_PERIOD:
        raise ValueError(f"these weights repeat only after {period} blocks; round them")
    return [int(weight / total * period) for weight in exact_weights]


def _count_released_blocks(quotas: Sequence[int], end: int) -> list[int]:
    """Count the blocks released for each source before slot `end`."""
    period = sum(quotas)
    return [-(-quota * end // period) for quota in quotas]


def _iter_schedule(
    quotas: Sequence[int], served: Sequence[int], end: int
) -> Iterator[int]:
    """Yield the source of each slot before `end`, resuming from the block counts in `served`."""
    period, ready = sum(quotas), []
    unreleased = sorted(
        (block * period // quotas[source], source, block)
        for source, block in enumerate(served)
    )
    for slot in range(sum(served), end):
        while unreleased and unreleased[0][0] <= slot:
            _, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                ready, (-(-(block + 1) * period // quotas[source]), source, block)
            )
        _, source, block = heapq.heappop(ready)
        heapq.heappush(
            unreleased, ((block + 1) * period // quotas[source], source, block + 1)
        )
        yield source


def _fast_forward_schedule(
    quotas: Sequence[int], served: Sequence[int], end: int
) -> list[int]:
    """Compute the `served` counts at slot `end` without simulating the intermediate slots.

    The backlog after each slot depends only on release times. Blocks with a deadline after `end`
    (at most one per source) have the lowest priority, so they are scheduled only when the backlog
    is too small to include them.
    """
    period = sum(quotas)
    start = sum(served)
    released = _count_released_blocks(quotas, end)
    offsets = sizes_to_offsets(np.subtract(released, served))
    source_ids = offsets_to_parent_indices(offsets)
    first_releases, remainders = np.array(
        [divmod(n * period, quota) for n, quota in zip(served, quotas)]
    ).T
    numerators = (
        remainders[source_ids]
        + (np.arange(len(source_ids)) - offsets[source_ids]) * period
    )
    releases = np.maximum(
        first_releases[source_ids] + numerators // np.take(quotas, source_ids) - start,
        0,
    )
    backlog = np.cumsum(np.bincount(releases, minlength=end - start) - 1)

    deferrable = sorted(
        (
            releases[offsets[source + 1] - 1],
            -(-released[source] * period // quota),
            source,
        )
        for source, quota in enumerate(quotas)
        if released[source] > served[source] and quota * end % period
    )
    capacities = np.minimum.reduceat(backlog, [release for release, _, _ in deferrable])
    pending = []
    for (_, deadline, source), capacity in zip(deferrable, capacities):
        heapq.heappush(pending, (deadline, source))
        while len(pending) > capacity:
            heapq.heappop(pending)
    for _, source in pending:
        released[source] -= 1
    return released


def _build_source_targets(
    spark: SparkSession,
    sizes: Mapping[Source, int],
    quotas: list[int],
    n_blocks: int,
    block_docs: int,
) -> DataFrame:
    """Build a table with the target document count (`wanted`) for each source.

    A source's last block may be scheduled past the end of the stream.
    """
    target_counts = [
        block_docs * blocks for blocks in _count_released_blocks(quotas, n_blocks)
    ]
    table = pa.table(
        [range(len(quotas)), list(sizes), list(sizes.values()), quotas, target_counts],
        schema=pa.schema(
            {"number": "int64", "source": "string", "size": "int64", "quota": "int64"}
            | {"wanted": "int64"}
        ),
    )
    return spark.createDataFrame(table)


def _build_slot_table(
    spark: SparkSession, quotas: list[int], n_slots: int
) -> DataFrame:
    """Map each source and `turn` to its slot `offset` within the first `n_slots` of a period."""
    if n_slots <= _STRETCH:
        single_segment = pa.Table.from_batches(
            [_schedule_segment(quotas, [0] * len(quotas), n_slots)]
        )
        segments = spark.createDataFrame(single_segment)
        join_hint = "broadcast"
    else:
        params = {"quotas": quotas, "n_slots": n_slots, "length": _STRETCH}
        starts = map_batches(
            spark.range(1, numPartitions=1),
            _iter_segment_starts,
            "served array<long>",
            **params,
        )
        starts = starts.repartition(-(-n_slots // _STRETCH))
        schema = "number long, served long, offsets array<long>"
        segments = map_batches(starts, _schedule_segments, schema, **params)
        join_hint = "shuffle_hash"
    slots = segments.select(
        "number", "served", F.posexplode("offsets").alias("at", "offset")
    )
    return slots.select("number", F.expr("served + at").alias("turn"), "offset").hint(
        join_hint
    )


def _iter_segment_starts(
    _: Batches, quotas: list[int], n_slots: int, length: int
) -> Batches:
    served = [0] * len(quotas)
    for start in range(0, n_slots, length):
        served = _fast_forward_schedule(quotas, served, start) if start else served
        yield pa.record_batch({"served": [served]})


def _schedule_segments(
    starts: Batches, quotas: list[int], n_slots: int, length: int
) -> Batches:
    for row in iter_rows(starts):
        yield _schedule_segment(
            quotas, row["served"], min(sum(row["served"]) + length, n_slots)
        )


def _schedule_segment(quotas: list[int], served: list[int], end: int) -> pa.RecordBatch:
    """Return each source's initial `served` count and its slot `offsets` for one segment."""
    offsets = [[] for _ in quotas]
    for slot, source in enumerate(_iter_schedule(quotas, served, end), sum(served)):
        offsets[source].append(slot)
    schema = pa.schema(
        {"number": "int64", "served": "int64", "offsets": pa.list_(pa.int64())}
    )
    return pa.record_batch([range(len(quotas)), served, offsets], schema=schema)


def _random_sort_key(docs: DataFrame, seed: int) -> Column:
    """Return a seeded hash for random ordering. `text`, if present, distinguishes duplicate ids."""
    return F.xxhash64(
        F.lit(seed), *(name for name in ("doc_id", "text") if name in docs.columns)
    )


def _rank_within_source(rows: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each source, using sqrt(n) window partitions for n rows."""
    bucketed = rows.withColumn("slice", F.pmod("draw", F.ceil(F.sqrt("size"))))
    running_count = F.sum("count").over(Window.partitionBy("number").orderBy("slice"))
    offsets = bucketed.groupBy("number", "slice").count()
    offsets = offsets.select(
        "number", "slice", (running_count - F.col("count")).alias("before")
    )
    local_rank = F.row_number().over(
        Window.partitionBy("number", "slice").orderBy("draw")
    )
    joined = bucketed.join(offsets.hint("shuffle_hash"), ["number", "slice"])
    return joined.withColumn("rank", F.col("before") + local_rank - 1)
