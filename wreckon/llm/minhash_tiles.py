"""Per-task processing of `near_duplicates` tiles: prune candidate pairs and verify edges."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from wreckon.llm.arrays import (
    sizes_to_offsets,
    group_by_parent,
    offsets_to_parent_indices,
    concat_ranges,
    sorted_distinct,
)
from wreckon.llm.minhash import (
    SimilarityConfig,
    meets_jaccard_threshold,
    compute_shingle_sets,
    filter_candidate_pairs,
)
from wreckon.llm.texts import Batches, iter_rows, iter_chunks

# One row per node that remains in a candidate pair within its tile. `partners` lists the probes it
# is paired with and is empty for probe rows.
CANDIDATE_SCHEMA = "tile long, node long, component long, partners array<long>"
EDGE_SCHEMA = "a long, b long"

_PAIRS_PER_BATCH = 1 << 16


def prune(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Prune the pairs between each tile's `probes` and `others`, yielding `CANDIDATE_SCHEMA`."""
    for batch in batches:
        pair_counts = np.multiply(*_get_side_lengths(batch)).tolist()
        for indices in iter_chunks(
            range(len(batch)), _PAIRS_PER_BATCH, pair_counts.__getitem__
        ):
            yield _find_tile_candidates(batch.slice(indices[0], len(indices)), likeness)


def _get_side_lengths(tiles: pa.RecordBatch) -> list[np.ndarray]:
    return [tiles[side].value_lengths().to_numpy() for side in ("probes", "others")]


def _find_tile_candidates(
    tiles: pa.RecordBatch, likeness: SimilarityConfig
) -> pa.RecordBatch:
    entries = pa.concat_arrays([tiles["probes"].flatten(), tiles["others"].flatten()])
    node, component, is_outside, signature_bytes = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "component", "outside", "signature")
    )
    n_probes, n_others = _get_side_lengths(tiles)
    tile_idx = offsets_to_parent_indices(
        sizes_to_offsets([*n_probes, *n_others])
    ) % len(tiles)
    probe_tiles = tile_idx[: n_probes.sum()]
    probe_idx = np.repeat(np.arange(len(probe_tiles)), n_others[probe_tiles])
    other_idx = concat_ranges(
        len(probe_tiles) + sizes_to_offsets(n_others)[probe_tiles],
        n_others[probe_tiles],
    )

    # Pairs of `outside` nodes appear in both directions, so keep only one direction.
    keep_mask = (component[probe_idx] != component[other_idx]) & (
        ~is_outside[other_idx] | (node[probe_idx] < node[other_idx])
    )
    pairs = np.stack([probe_idx[keep_mask], other_idx[keep_mask]])
    signatures = np.frombuffer(b"".join(signature_bytes), np.uint8).reshape(
        -1, likeness.n_hashes
    )
    pairs = pairs[:, filter_candidate_pairs(signatures, *pairs, likeness)]
    if not tiles["bucket"].null_count:
        # A pair appears in every LSH bucket it shares. Deduplicate by keeping only the first.
        buckets = (
            entries.field("buckets").flatten().to_numpy().reshape(-1, likeness.bands)
        )
        first_bucket = buckets[
            pairs[0], (buckets[pairs[0]] == buckets[pairs[1]]).argmax(axis=1)
        ]
        pairs = pairs[:, first_bucket == tiles["bucket"].to_numpy()[tile_idx[pairs[0]]]]

    candidates = sorted_distinct(pairs.ravel())
    probe_idx, other_idx = pairs[:, pairs[1].argsort()]
    partners = group_by_parent(
        pa.array(node[probe_idx]), candidates.searchsorted(other_idx), len(candidates)
    )
    columns = [
        tiles["tile"].take(tile_idx[candidates]),
        node[candidates],
        component[candidates],
        partners,
    ]
    return pa.record_batch(columns, names=["tile", "node", "component", "partners"])


def confirm(batches: Batches, likeness: SimilarityConfig) -> Batches:
    """Verify candidates by exact Jaccard similarity and yield edges in `EDGE_SCHEMA`.

    Input rows must include `text` and be grouped by tile, with probes first.
    """

    def iter_shingled_rows() -> Iterator[dict]:
        for rows in iter_chunks(iter_rows(batches), size=lambda row: len(row["text"])):
            sets = compute_shingle_sets(
                [row.pop("text") for row in rows], likeness.shingle_words
            )
            yield from (row | {"set": shingles} for row, shingles in zip(rows, sets))

    edges = (
        edge
        for _, rows in groupby(iter_shingled_rows(), itemgetter("tile"))
        for edge in _find_tile_edges(rows, likeness.percent)
    )
    for chunk in iter_chunks(edges):
        yield pa.record_batch(list(np.array(chunk).T), names=["a", "b"])


def _find_tile_edges(
    rows: Iterable[dict], threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield edges between components, using union-find to skip already connected pairs."""
    probes, parents = {}, {}

    def find_root(row: dict) -> int:
        while row["component"] in parents:
            row["component"] = parents[row["component"]]
        return row["component"]

    for row in rows:
        if not row["partners"]:
            probes[row["node"]] = row
        for probe in map(probes.get, row["partners"]):
            if find_root(probe) != find_root(row) and meets_jaccard_threshold(
                probe["set"], row["set"], threshold_pct
            ):
                yield find_root(probe), find_root(row)
                parents[find_root(row)] = find_root(probe)
