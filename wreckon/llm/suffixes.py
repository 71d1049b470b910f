"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

import numpy as np

from wreckon.llm.arrays import mark_run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = (1 << _BITS) - 1

_LANE_LENGTH = 128


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of the sorted suffixes. The last symbol must be a unique sentinel.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share their first `depth`
    symbols form a group, whose rank is its first index in the array. Sorting a group by the ranks
    `depth` symbols ahead doubles the depth. Singleton groups are fully sorted and skipped in later
    iterations; all others are refined together in a single sort.
    """
    if max(len(symbols), symbols.max(initial=0)) > MAX_SYMBOLS:
        raise ValueError(
            f"a shard holds at most {MAX_SYMBOLS} symbols, none larger than that"
        )
    suffix_array = np.empty(len(symbols), dtype=np.int64)
    ranks = np.empty(len(symbols), dtype=np.int32)
    positions = np.arange(len(symbols))
    suffixes = positions
    keys = symbols.astype(np.int64)
    depth = 1
    while len(positions):
        keys = (keys << _BITS) | suffixes
        keys.sort()
        suffixes = keys & MAX_SYMBOLS
        is_group_start = mark_run_starts(keys >> _BITS)
        new_ranks = np.maximum.accumulate(positions * is_group_start)
        suffix_array[positions], ranks[suffixes] = suffixes, new_ranks

        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = (new_ranks[unsorted] << _BITS) | ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `suffix_array`, capped at `limit`.

    Following Kasai et al. (2001), suffixes are visited in text order. The LCP drops by at most one
    per step, so comparison can resume from there. To vectorize this, the text is split into lanes
    that are processed in lockstep.
    """
    size = len(symbols)
    padded = np.concatenate((symbols, np.full(limit + 1, -1))).astype(np.int32)
    predecessors = np.empty(size, dtype=np.int64)
    predecessors[suffix_array] = np.concatenate(([size], suffix_array))[:-1]
    lengths = np.empty(size, dtype=np.int32)
    lcp = np.zeros(size // _LANE_LENGTH + 1, dtype=np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH]
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        is_match = padded[starts + lcp] == padded[prev_starts + lcp]
        lcp += is_match
        lanes = np.flatnonzero(is_match & (lcp < limit))
        width = 8
        while len(lanes):
            offsets = np.minimum(lcp[lanes, None] + np.arange(width), limit)
            mismatches = (
                padded[starts[lanes, None] + offsets]
                != padded[prev_starts[lanes, None] + offsets]
            )
            mismatches |= offsets == limit
            is_done = mismatches.any(axis=1)
            lcp[lanes] += np.where(is_done, mismatches.argmax(axis=1), width)
            lanes = lanes[~is_done]
            width = min(width * 8, limit)
        lengths[step::_LANE_LENGTH] = lcp
    return lengths[suffix_array]
