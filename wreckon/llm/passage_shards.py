"""Per-task steps of passage deduplication: select anchors, search shards and merge the results.

A *window* is a substring of `length` bytes within one text. See `passages` for the full algorithm.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from wreckon.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    factorize,
    find_parent_indices,
    concat_ranges,
)
from wreckon.llm.documents import ROW_KEY
from wreckon.llm.suffixes import build_lcp_array, build_suffix_array
from wreckon.llm.texts import Batches, iter_bytes, iter_rows, iter_chunks, slice_buffer

# Texts are read in sections of this many windows, which also caps piece and segment sizes.
SECTION_SIZE = 1 << 16

PIECE_SCHEMA = (
    "row_id long, row_hash long, start long, windows long, anchor long, recurs boolean"
)
REPEAT_SCHEMA = "row_id long, row_hash long, start long, end long"
FINDING_SCHEMA = (
    f"{REPEAT_SCHEMA}, anchor long, slice long, run binary, settled boolean"
)

_REPEAT_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*ROW_KEY, "start", "end")]
)
_RUN_ARROW_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "slice": pa.int64(),
        "run": pa.binary(),
        "settled": pa.bool_(),
    }
)

# A run is an array of these entries sorted by fingerprint. The entry for a known duplicate window
# is *resolved*: it has no location and is kept only so that other entries can match it.
_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("row_id", "<i8"), ("row_hash", "<i8"), ("start", "<i8")]
)
_RESOLVED = -1
_WINDOWS_PER_SLICE = 1 << 17


def hash_windows(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each `length`-byte window by repeatedly doubling the hashed span."""
    hashes = data.astype(np.uint64) + np.uint64(256 * seed + 1)
    span = 1
    while span < length:
        step = min(span, length - span)
        mixed = hashes[:-step] * GOLDEN_GAMMA
        mixed ^= mixed >> 29
        mixed *= GOLDEN_GAMMA
        mixed += hashes[step:]
        hashes, span = mixed, span + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def cut_pieces(batches: Batches, length: int) -> Batches:
    """Split each text into pieces (`PIECE_SCHEMA`): consecutive windows with the same anchor.

    `recurs` is true if the anchor occurs again nearby, as in periodic text. Only then can a piece
    contain two identical windows.
    """
    for batch in batches:
        sections = (
            (row_index, offset, text[offset : offset + SECTION_SIZE + length - 1])
            for row_index, text in enumerate(iter_bytes(batch["text"]))
            for offset in range(0, len(text) - length + 1, SECTION_SIZE)
        )
        for chunk in iter_chunks(sections, size=lambda section: len(section[2])):
            pieces = [_split_section(*section, length) for section in chunk]
            row_indices, *columns = map(np.concatenate, zip(*pieces))
            yield pa.record_batch(
                [*batch.select(ROW_KEY).take(row_indices).columns, *columns],
                names=[*ROW_KEY, "start", "windows", "anchor", "recurs"],
            )


def _split_section(
    row_index: int, offset: int, data: bytes, length: int
) -> tuple[np.ndarray, ...]:
    ngram_size = (length + 2) // 3
    ngram_hashes = hash_windows(np.frombuffer(data, np.uint8), ngram_size).view(
        np.int64
    )
    min_hashes = _sliding_minimum(ngram_hashes, length - ngram_size + 1)
    starts = np.flatnonzero(mark_run_starts(min_hashes))
    anchors = min_hashes[starts]
    sorted_hashes = np.sort(ngram_hashes[ngram_hashes <= anchors.max()])
    recurs = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    window_counts = np.concatenate((starts[1:], [len(min_hashes)])) - starts
    return (
        np.full(len(starts), row_index),
        offset + starts,
        window_counts,
        anchors,
        recurs,
    )


def search_shards(batches: Batches, length: int, shard_bytes: int) -> Batches:
    """Pack segments into shards and search each shard for duplicate windows.

    Each output row (`FINDING_SCHEMA`) is either a duplicate span or a sorted fingerprint run.
    """
    schema = pa.unify_schemas([_REPEAT_ARROW_SCHEMA, _RUN_ARROW_SCHEMA])
    for segments in iter_chunks(
        iter_rows(batches), shard_bytes, lambda segment: len(segment["data"])
    ):
        shard = _Shard(segments, length)
        for result in (shard.repeats(), shard.runs()):
            columns_by_name = dict(zip(result.schema.names, result.columns))
            columns = [
                columns_by_name.get(f.name, pa.nulls(len(result), f.type))
                for f in schema
            ]
            yield pa.record_batch(columns, schema)


class _Shard:
    """Concatenated segments, each ending in a unique sentinel so matches cannot span segments."""

    def __init__(self, segments: list[dict], length: int):
        self.stretches, self.length = segments, length
        self.bounds = sizes_to_offsets(
            [len(segment["data"]) + 1 for segment in segments]
        )
        self.data = np.frombuffer(
            b"".join(s["data"] + b"\0" for s in segments), np.uint8
        )
        self.shifts = self._column("start") - self.bounds[:-1]

        symbols = self.data.astype(np.int32)
        symbols[self.bounds[1:] - 1] = 256 + np.arange(len(segments))
        suffix_array = build_suffix_array(symbols)
        matches_previous = build_lcp_array(symbols, suffix_array, length) == length
        self.first_of_its_kind = np.empty(len(suffix_array), dtype=bool)
        self.first_of_its_kind[suffix_array] = ~matches_previous
        self.repeated = np.empty(len(suffix_array), dtype=bool)
        self.repeated[suffix_array] = matches_previous | np.roll(matches_previous, -1)

    def _column(self, name: str) -> np.ndarray:
        return np.array([segment[name] for segment in self.stretches], dtype=np.int64)

    def _places(self, positions: np.ndarray) -> list[np.ndarray]:
        """Map each shard position to its row key and its offset in the original text."""
        segment_ids = find_parent_indices(self.bounds, positions)
        return [
            *(self._column(name)[segment_ids] for name in ROW_KEY),
            positions + self.shifts[segment_ids],
        ]

    def repeats(self) -> pa.RecordBatch:
        """Return the spans covered by windows that occur more than once in this shard."""
        run_starts, run_ends = (
            np.flatnonzero(np.diff(self.repeated, prepend=False)).reshape(-1, 2).T
        )
        *key, starts = self._places(run_starts)
        return pa.record_batch(
            [*key, starts, starts + run_ends - run_starts + self.length - 1],
            _REPEAT_ARROW_SCHEMA,
        )

    def _shared_windows(self) -> list[np.ndarray]:
        """Find the distinct windows that may also occur in other shards.

        A window qualifies if its anchor has more windows in the corpus than in this shard. Returns
        the positions, the anchors and each anchor's corpus-wide window count.
        """
        starts, window_counts, anchors, totals = np.array(
            [
                (
                    piece["start"] - shift,
                    piece["windows"],
                    piece["anchor"],
                    piece["total"],
                )
                for segment, shift in zip(self.stretches, self.shifts.tolist())
                for piece in segment["pieces"]
            ]
        ).T
        anchor_ids, _ = factorize(anchors)
        shared = np.flatnonzero(
            np.bincount(anchor_ids, window_counts)[anchor_ids] < totals
        )
        positions = concat_ranges(starts[shared], window_counts[shared])
        distinct_mask = self.first_of_its_kind[positions]
        piece_ids = np.repeat(shared, window_counts[shared])[distinct_mask]
        return [positions[distinct_mask], anchors[piece_ids], totals[piece_ids]]

    def runs(self) -> pa.RecordBatch:
        """Build sorted runs, by anchor and slice, of windows that may occur in other shards."""
        positions, anchors, totals = self._shared_windows()
        if not len(positions):
            return pa.RecordBatch.from_pylist([], _RUN_ARROW_SCHEMA)
        is_resolved = self.repeated[positions]
        entries = np.zeros(len(positions), _ENTRY_DTYPE)
        entries["fingerprint"] = hash_windows(self.data, self.length, seed=1)[positions]
        entries["start"] = _RESOLVED
        for name, values in zip(
            [*ROW_KEY, "start"], self._places(positions[~is_resolved])
        ):
            entries[name][~is_resolved] = values
        slice_hashes = mix64(
            hash_windows(self.data, self.length, seed=2)[positions]
        ).view(np.int64)
        slice_ids = slice_hashes % (totals // _WINDOWS_PER_SLICE + 1)

        order = np.lexsort((entries["fingerprint"], is_resolved, slice_ids, anchors))
        run_starts = np.flatnonzero(
            mark_run_starts(anchors[order], slice_ids[order], is_resolved[order])
        )
        runs = slice_buffer(
            entries[order].tobytes(),
            np.append(run_starts, len(order)) * _ENTRY_DTYPE.itemsize,
        )
        first_indices = order[run_starts]
        columns = [
            anchors[first_indices],
            slice_ids[first_indices],
            runs.cast(pa.binary()),
            is_resolved[first_indices],
        ]
        return pa.record_batch(columns, _RUN_ARROW_SCHEMA)


def merge_runs(batches: Batches, length: int) -> Batches:
    """Merge runs from different shards and yield the duplicate spans (`REPEAT_SCHEMA`).

    Input rows must be grouped by anchor and slice.
    """
    matches = (
        matched
        for _, rows in groupby(iter_rows(batches), itemgetter("anchor", "slice"))
        for matched in _find_duplicate_entries(
            np.frombuffer(row["run"], _ENTRY_DTYPE) for row in rows
        )
    )
    for chunk in iter_chunks(matches, 1 << 22, lambda entries: entries.nbytes):
        entries = np.concatenate(chunk)
        entries = entries[np.lexsort([entries[name] for name in ("start", *ROW_KEY)])]
        starts = entries["start"]
        is_span_start = mark_run_starts(*(entries[name] for name in ROW_KEY))
        is_span_start[1:] |= np.diff(starts) > length
        key = [entries[name][is_span_start] for name in ROW_KEY]
        yield pa.record_batch(
            [*key, starts[is_span_start], starts[np.roll(is_span_start, -1)] + length],
            _REPEAT_ARROW_SCHEMA,
        )


def _find_duplicate_entries(runs: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield unresolved entries that match across runs, merging similarly sized runs first."""
    stack = []

    def merge_last_two() -> np.ndarray:
        merged, matched = _merge(stack.pop(-2), stack.pop())
        stack.append(merged)
        return matched

    for run in runs:
        while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
            yield merge_last_two()
        stack.append(run)
    while len(stack) > 1:
        yield merge_last_two()


def _merge(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two runs using binary search and return their union and the newly resolved entries."""
    indices = left["fingerprint"].searchsorted(right["fingerprint"])
    is_match = (
        left["fingerprint"][np.minimum(indices, len(left) - 1)] == right["fingerprint"]
    )
    matched = np.concatenate((left[indices[is_match]], right[is_match]))
    left = left.copy()
    left["start"][indices[is_match]] = _RESOLVED
    return (
        np.insert(left, indices[~is_match], right[~is_match]),
        matched[matched["start"] != _RESOLVED],
    )
