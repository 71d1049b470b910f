"""Cluster near-duplicates using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one *node*, and nodes with a matching band share
a *bucket*. Pairs are compared in *tiles* of bounded size. Each tile compares its *probe* nodes with
its other nodes and emits only edges. There are two passes:

1. The first node of each bucket (its *head*) is compared with the rest. This takes linear time and
   connects most of each cluster, regardless of its size.
2. In buckets that still contain multiple components, nodes outside the largest component are
   compared with the whole bucket, so no edge is missed.

The second pass would be quadratic in a *hot* bucket, one with many such minority nodes, as caused
by shared boilerplate. Hot buckets are first split into partitions (the `circle` column) for which
`rare_shingles` rules out any cross-partition edge.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wreckon.llm import minhash_tiles
from wreckon.llm.documents import (
    ROW_KEY,
    wrap_with_row_key,
    row_key,
    checkpoint_and_clean_shuffles,
    text_bytes,
)
from wreckon.llm.minhash import SimilarityConfig, compute_shingle_sets, compute_sketches
from wreckon.llm.rare_shingles import rare_shingle_buckets
from wreckon.llm.texts import map_batches, with_text_metrics
from wreckon.operators.graph import connected_components, with_component
from wreckon.operators.joins import build_lookup, semi_join

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"
_CELL_KEY = ["bucket", "circle"]
# Up to this many tile rows, comparing a bucket's nodes is cheaper than ranking their shingles.
_HOT_BUCKET_ROWS = 4


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig | None = None, tile: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id
    in the connected component, and the document with that id is marked `kept`. Null texts and
    texts with no words have no shingles and form singleton groups. A row with a null id is kept
    only if every id in its group is null. Duplicate rows get identical results. Each tile compares
    about `tile` by `tile` nodes.
    """
    clustered = _cluster_documents(docs, likeness or SimilarityConfig(), tile)
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig | None = None, tile: int = 256
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving the input columns.

    The retained row has the group's smallest id. Rows with the same id and text count as one.
    """
    clustered = _cluster_documents(docs, likeness or SimilarityConfig(), tile)
    is_canonical = F.struct(*ROW_KEY) == F.col("first").dropFields("nameless", "doc_id")
    canonical_counts = clustered.groupBy(*ROW_KEY).agg(
        F.count_if(is_canonical).alias("leading_rows")
    )
    duplicate_keys = checkpoint_and_clean_shuffles(
        canonical_counts.filter("leading_rows != 1")
    )
    deduplicated = wrap_with_row_key(docs).join(
        duplicate_keys.hint("shuffle_hash"), ROW_KEY, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leading_rows > 1")
    if not tied_keys.isEmpty():
        tied_rows = wrap_with_row_key(docs).join(
            tied_keys.hint("shuffle_hash"), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(tied_rows.dropDuplicates(ROW_KEY))
    return deduplicated.select("document.*")


def _cluster_documents(
    docs: DataFrame, likeness: SimilarityConfig, tile: int
) -> DataFrame:
    """Return each row's id, key and `n_shingles`, plus its canonical row's id and key (`first`)."""
    texts = docs.select("doc_id", *row_key(), text_bytes().alias("text"))
    sketches = with_text_metrics(
        texts, partial(_sketch_texts, likeness=likeness), _SKETCH_SCHEMA
    ).drop("text")
    rows = checkpoint_and_clean_shuffles(
        sketches.withColumn("node", F.monotonically_increasing_id())
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *ROW_KEY)
    distinct_sets = checkpoint_and_clean_shuffles(
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("node"), F.min(sort_key).alias("first"))
    )
    nodes = rows.join(distinct_sets.select("node").hint("shuffle_hash"), "node")
    for labels in _run_merge_passes(nodes, texts, likeness, tile):
        distinct_sets = (
            with_component(distinct_sets, labels)
            .withColumn("node", F.col("component"))
            .drop("component")
        )
    canonical_rows = build_lookup(
        distinct_sets, ["node"], F.min("first").alias("first")
    )
    groups = distinct_sets.select("digest", "node").join(canonical_rows, "node")
    return rows.join(groups, "digest", "left").select(
        "doc_id", *ROW_KEY, "n_shingles", F.coalesce("first", sort_key).alias("first")
    )


def _sketch_texts(texts: list[bytes], likeness: SimilarityConfig) -> dict:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    signatures, bands = compute_sketches(shingle_sets, likeness)
    band_offsets = np.arange(len(texts) + 1) * likeness.bands
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": [signature.tobytes() for signature in signatures],
        "buckets": pa.ListArray.from_arrays(band_offsets, bands.ravel()),
    }


def _run_merge_passes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig, tile: int
) -> list[DataFrame]:
    """Return the labels from both passes: node to component, then component to merged component."""
    bucketed = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = build_lookup(
        bucketed, ["bucket"], F.min("node").alias("head"), F.count("*").alias("size")
    )
    members = checkpoint_and_clean_shuffles(
        bucketed.join(bucket_stats.filter("size > 1").hint("shuffle_hash"), "bucket")
    )
    candidates = nodes.join(
        members.select("node").distinct().hint("shuffle_hash"), "node"
    )
    candidates = candidates.select(*ROW_KEY, "node", "signature", "buckets").hint(
        "shuffle_hash"
    )
    node_data = checkpoint_and_clean_shuffles(
        texts.join(candidates, ROW_KEY).dropDuplicates(["node"]).drop(*ROW_KEY)
    )

    labels = connected_components(
        _find_verified_edges(_assign_head_tiles(members, tile), node_data, likeness)
    )
    unresolved = _filter_multi_component_cells(
        members.withColumn("circle", F.lit(0).cast("long")), labels
    )
    is_hot = F.col("outsiders") > _HOT_BUCKET_ROWS * tile
    if not (hot_members := unresolved.filter(is_hot)).isEmpty():
        rare_buckets = rare_shingle_buckets(
            semi_join(node_data, hot_members, ["node"]), likeness
        )
        edges = _find_verified_edges(
            _assign_head_tiles(rare_buckets, tile), node_data, likeness
        )
        labels = connected_components(edges.union(labels.select("node", "component")))
        partitioned = hot_members.drop("circle").join(
            _cluster_by_rare_shingles(rare_buckets, labels), "node"
        )
        unresolved = _filter_multi_component_cells(
            unresolved.filter(~is_hot).unionByName(partitioned), labels
        )
    return [
        labels,
        connected_components(
            _find_verified_edges(
                _assign_minority_tiles(unresolved, tile), node_data, likeness
            )
        ),
    ]


def _filter_multi_component_cells(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the members of cells (bucket partitions) that contain multiple components.

    `size` is the cell's node count. `outside` flags nodes that are not in the cell's largest
    component, and `outsiders` counts them.
    """
    members = with_component(members.select(*_CELL_KEY, "node"), labels)
    component_sizes = members.groupBy(*_CELL_KEY, "component").count()
    largest = F.max(F.struct("count", "component")).alias("largest")
    cells = build_lookup(
        component_sizes, _CELL_KEY, F.sum("count").alias("size"), largest
    )
    unresolved = members.join(cells.filter("largest.count < size"), _CELL_KEY)
    n_minority = F.col("size") - F.col("largest.count")
    is_minority = F.col("component") != F.col("largest.component")
    return checkpoint_and_clean_shuffles(
        unresolved.withColumns({"outsiders": n_minority, "outside": is_minority}).drop(
            "largest"
        )
    )


def _cluster_by_rare_shingles(rare_buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign a partition (`circle`) to each `node` in a multi-component rare-shingle bucket."""
    is_multi_component = (F.min("component") < F.max("component")).alias("several")
    unresolved = build_lookup(
        with_component(rare_buckets, labels), ["bucket"], is_multi_component
    ).filter("several")
    edges = (
        rare_buckets.join(unresolved, "bucket").select("node", "head").toDF("a", "b")
    )
    return connected_components(edges).withColumnRenamed("component", "circle")


def _tile_assignment(
    row: Column, column: Column, is_probe: bool, node_col: str = "node"
) -> Column:
    """Build a struct that assigns a node to the tile at `row` and `column`."""
    fields = {
        "row": row,
        "column": column,
        "probes": F.lit(is_probe),
        "node": F.col(node_col),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _assign_head_tiles(members: DataFrame, tile: int) -> DataFrame:
    """Assign tiles so that each head is compared once with every other node in its buckets."""
    pairs = members.filter("node != head").select("head", "node").distinct()
    tile_counts = build_lookup(
        pairs, ["head"], F.ceil(F.count("*") / tile).alias("n_columns")
    )
    row = F.col("head")
    column = F.pmod(F.xxhash64("node"), "n_columns")
    pair_assignments = F.array(
        _tile_assignment(row, column, True, "head"),
        _tile_assignment(row, column, False),
    )
    assignments = (
        pairs.join(tile_counts, "head").select(F.inline(pair_assignments)).distinct()
    )
    singleton_cols = {"component": F.col("node"), "outside": F.lit(False)}
    return assignments.withColumns(
        dict.fromkeys(_CELL_KEY, F.lit(None).cast("long")) | singleton_cols
    )


def _assign_minority_tiles(unresolved: DataFrame, tile: int) -> DataFrame:
    """Assign tiles that compare nodes outside a cell's largest component with the whole cell."""
    n_rows, n_columns = (F.ceil(F.col(name) / tile) for name in ("outsiders", "size"))
    row, column = (F.pmod(F.xxhash64("node"), n) for n in (n_rows, n_columns))
    target_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda r: _tile_assignment(r, column, False)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_columns - 1), lambda c: _tile_assignment(row, c, True)
    )
    assignments = F.inline(
        F.when(F.col("outside"), F.concat(target_tiles, probe_tiles)).otherwise(
            target_tiles
        )
    )
    return unresolved.select(*_CELL_KEY, "component", "outside", assignments)


def _find_verified_edges(
    assignments: DataFrame, node_data: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune each tile's pairs by signature, then verify the remaining candidates on their texts."""
    entry = F.struct("node", "component", "outside", "signature", "buckets")
    tiles = (
        assignments.join(node_data, "node")
        .groupBy("bucket", F.xxhash64(*_CELL_KEY, "row", "column").alias("tile"))
        .agg(
            F.collect_list(F.when(F.col("probes"), entry)).alias("probes"),
            F.collect_list(F.when(~F.col("probes"), entry)).alias("others"),
        )
    )
    candidates = map_batches(
        tiles, minhash_tiles.prune, minhash_tiles.CANDIDATE_SCHEMA, likeness=likeness
    )
    with_texts = candidates.join(node_data.select("node", "text"), "node")
    sorted_candidates = with_texts.repartition("tile").sortWithinPartitions(
        "tile", F.size("partners")
    )
    return map_batches(
        sorted_candidates,
        minhash_tiles.confirm,
        minhash_tiles.EDGE_SCHEMA,
        likeness=likeness,
    )
