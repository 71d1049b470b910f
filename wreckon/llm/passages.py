"""Remove duplicate passages from a corpus using suffix arrays (Lee et al., 2022).

The corpus is too large for a single suffix array, and comparing all pairs of shards is quadratic.
Anchors identify which shards may share duplicates:

1. A window's *anchor* is the minimum hash of its substrings of one third its length (winnowing;
   Schleimer et al., 2003), so identical windows have the same anchor. Consecutive windows with the
   same anchor form a *piece*. A piece whose anchor occurs nowhere else cannot contain a duplicate.
2. The remaining adjacent pieces are merged into *segments*, which are partitioned into fixed-size
   shards. Duplicates are usually co-located; very frequent passages are spread across as many
   shards and tasks as needed.
3. Each shard's suffix array and LCP array identify the duplicate windows within that shard.
4. For anchors that also occur in other shards, each shard writes its distinct windows as sorted
   fingerprint runs. Runs from all shards are merged using binary search, in slices of bounded size.

Within a shard, windows are compared byte for byte. Across shards, they are considered equal if
their anchor, slice and 64-bit fingerprint match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.llm import passage_shards as shards
from wreckon.llm import spans
from wreckon.llm.documents import (
    ROW_KEY,
    join_results,
    row_key,
    checkpoint_and_clean_shuffles,
    text_bytes,
)
from wreckon.llm.suffixes import MAX_SYMBOLS
from wreckon.llm.texts import map_batches
from wreckon.operators.joins import build_lookup

# Content-defined chunking: about one in this many anchors starts a new segment, so near-duplicates
# are split at the same boundaries.
_PIECES_PER_SEGMENT = 23


def remove_repeated_passages(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, whether they are in different texts, in the same text or overlap.
    Matches are computed on the original input and never span documents. Adds `removed_spans`, the
    maximal removed ranges as byte offsets into the UTF-8 text, and `kept_bytes`, which is binary
    because a span boundary may fall inside a multi-byte character.

    Null and short texts are unchanged. Duplicate rows match each other, so their entire text is
    removed if it is long enough. Texts of any length are split over shards of about `shard_bytes`.
    """
    if length < 1 or not 0 < shard_bytes <= MAX_SYMBOLS - shards.SECTION_SIZE - length:
        raise ValueError(
            "length and shard_bytes must be positive and fit into one suffix array"
        )
    texts = docs.select(*row_key(), text_bytes().alias("text"))
    pieces = checkpoint_and_clean_shuffles(
        map_batches(texts, shards.cut_pieces, shards.PIECE_SCHEMA, length=length)
    )
    segments = _partition_segments(
        _merge_adjacent_pieces(_find_candidate_pieces(pieces)),
        texts,
        length,
        shard_bytes,
    )
    params = {"length": length, "shard_bytes": shard_bytes}
    findings = checkpoint_and_clean_shuffles(
        map_batches(segments, shards.search_shards, shards.FINDING_SCHEMA, **params)
    )

    local_duplicates = findings.filter(F.col("start").isNotNull()).select(
        *ROW_KEY, "start", "end"
    )
    duplicates = local_duplicates.unionByName(
        _find_cross_shard_duplicates(findings, length)
    )
    removed_spans = spans.merge_spans(F.collect_set(F.struct("start", "end"))).alias(
        "removed_spans"
    )
    annotated = join_results(docs, duplicates.groupBy(*ROW_KEY).agg(removed_spans))
    annotated = annotated.withColumn(
        "removed_spans", spans.coalesce_spans(F.col("removed_spans"))
    )
    return annotated.withColumn(
        "kept_bytes", spans.remove_spans(text_bytes(), F.col("removed_spans"))
    )


def _find_candidate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep pieces whose anchor repeats, with its piece (`copies`) and window (`total`) counts."""
    anchor_stats = build_lookup(
        pieces,
        ["anchor"],
        F.count("*").alias("copies"),
        F.sum("windows").alias("total"),
        F.max("recurs").alias("loops"),
    )
    return pieces.drop("recurs").join(
        anchor_stats.filter("copies > 1 OR loops").drop("loops"), "anchor"
    )


def _merge_adjacent_pieces(candidates: DataFrame) -> DataFrame:
    """Merge adjacent pieces into segments, using the rarest anchor as the shard key (`home`)."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    start = F.col("start")
    end = F.col("start") + F.col("windows")
    is_segment_start = (
        ~start.eqNullSafe(F.lag(end).over(doc_window))
        | (start % shards.SECTION_SIZE == 0)
        | (F.col("anchor") % _PIECES_PER_SEGMENT == 0)
    )
    return (
        candidates.distinct()
        .withColumn("opens", is_segment_start)
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.sum("windows").alias("windows"),
            F.min(F.struct("copies", "anchor")).alias("home"),
            F.collect_list(F.struct("start", "windows", "anchor", "total")).alias(
                "pieces"
            ),
        )
    )


def _partition_segments(
    segments: DataFrame, texts: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Attach each segment's bytes and co-locate segments by shard key, salting hot keys."""
    end = (F.col("start") + F.col("windows") + length - 1).alias("end")
    segment_list = F.collect_list(F.struct("start", end, "home", "pieces")).alias(
        "stretch"
    )
    segments_by_doc = segments.groupBy(*ROW_KEY).agg(segment_list).hint("shuffle_hash")
    data = spans.contents(F.col("text"), F.col("stretch")).alias("data")
    with_data = texts.join(segments_by_doc, ROW_KEY).select(
        *ROW_KEY, F.inline(F.arrays_zip("stretch", data))
    )

    shard_key = F.col("stretch.home")
    n_salts = F.ceil(shard_key["copies"] * F.length("data") / shard_bytes)
    salted_key = shard_key["anchor"].bitwiseXOR(
        F.pmod(F.xxhash64(*ROW_KEY, "stretch.start"), n_salts)
    )
    keyed = with_data.select(
        *ROW_KEY, "stretch.start", "stretch.pieces", "data", salted_key.alias("to")
    )
    return keyed.repartition("to").sortWithinPartitions("to").drop("to")


def _find_cross_shard_duplicates(findings: DataFrame, length: int) -> DataFrame:
    """Merge fingerprint runs to find duplicate spans across shards.

    A very frequent passage produces identical runs in many shards, so these are deduplicated first.
    """
    runs = findings.select("anchor", "slice", "run", "settled")
    runs = (
        runs.filter("settled")
        .distinct()
        .union(runs.filter("NOT settled"))
        .drop("settled")
    )
    grouped = runs.repartition("anchor", "slice").sortWithinPartitions(
        "anchor", "slice"
    )
    return map_batches(grouped, shards.merge_runs, shards.REPEAT_SCHEMA, length=length)
