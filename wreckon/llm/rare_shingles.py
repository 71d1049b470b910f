"""Near-duplicate candidate generation from each text's rarest shingles, with no false negatives.

Pages that share a long footer collide in many MinHash bands without being near duplicates. The
prefix and positional filters of Xiao et al. (2008) prune them without pairwise comparisons.

Shingles are ordered globally by descending document frequency. Two sets of n and m shingles with
Jaccard similarity of at least t share at least t * (n + m) / (1 + t) shingles, so their rarest
shared shingle has at least that rank in both. A shingle's rank therefore gives an upper bound on
the size of a matching set, stored in the `room` column.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.llm.arrays import sizes_to_offsets
from wreckon.llm.documents import checkpoint_and_clean_shuffles
from wreckon.llm.minhash import SimilarityConfig, compute_shingle_sets
from wreckon.llm.texts import with_text_metrics
from wreckon.operators.joins import build_lookup


def rare_shingle_buckets(crowd: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return `bucket` and `node` rows such that any two near duplicates in `crowd` share a bucket.

    `crowd` has one `text` per `node`. A bucket's `head` is its node with the fewest shingles, which
    the others are most likely to match. Nodes with no possible match are omitted.
    """
    ranked = checkpoint_and_clean_shuffles(_rank_shingles(crowd, likeness))
    bucket_stats = build_lookup(
        ranked,
        ["bucket"],
        F.min(F.struct("n_shingles", "node")).alias("smallest"),
        F.max("room").alias("most_room"),
        F.count("*").alias("size"),
    )
    return checkpoint_and_clean_shuffles(
        ranked.join(
            bucket_stats.filter("size > 1 AND smallest.n_shingles <= most_room"),
            "bucket",
        )
        .filter("smallest.n_shingles <= room AND n_shingles <= most_room")
        .select("bucket", "node", F.col("smallest.node").alias("head"))
    )


def _rank_shingles(crowd: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each node's shared shingles (as `bucket`) whose size bound (`room`) allows a match."""
    shingle_fn = partial(_compute_shingles, size=likeness.shingle_words)
    shingle_sets = with_text_metrics(
        crowd, shingle_fn, "n_shingles long, shingles array<long>"
    )
    node_shingles = shingle_sets.select(
        "node", "n_shingles", F.explode("shingles").alias("bucket")
    )
    # Shingles unique to one node rank last, so dropping them doesn't change the other ranks.
    shared_shingles = build_lookup(
        node_shingles, ["bucket"], F.count("*").alias("holders")
    ).filter("holders > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    threshold_pct = likeness.percent
    max_match_size = F.expr(
        f"rank * {100 + threshold_pct:d} div {threshold_pct:d} - n_shingles"
    )
    return (
        node_shingles.join(shared_shingles, "bucket")
        .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
        .select("bucket", "node", "n_shingles", max_match_size.alias("room"))
        .filter(100 * F.col("room") >= threshold_pct * F.col("n_shingles"))
    )


def _compute_shingles(texts: list[bytes], size: int) -> dict:
    shingle_sets = compute_shingle_sets(texts, size)
    sizes = [len(shingles) for shingles in shingle_sets]
    values = np.concatenate(shingle_sets).view(np.int64)
    return {
        "n_shingles": sizes,
        "shingles": pa.ListArray.from_arrays(sizes_to_offsets(sizes), values),
    }
