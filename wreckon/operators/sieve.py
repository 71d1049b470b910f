"""Reduce shuffle size by pre-filtering rows with a Bloom filter of their key fingerprints.

The filter has a fixed maximum size, so it is always broadcast. It only selects which rows need to
be compared: a saturated filter causes a larger shuffle but never changes the result. Inputs are
read more than once, so they should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.operators.counting import count_rows_by, estimate_hot_keys
from wreckon.sources.scratch import materialize

FILTER_WORDS = 2**20
FINGERPRINTS_PER_TASK = 500_000


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into definite non-matches and possible matches in `other_df`. Null-safe."""
    if df.select(*keys).dtypes != other_df.select(*keys).dtypes:
        # Equal values of different types have different fingerprints.
        return df.limit(0), df
    return _probe_bloom_filter(
        df, keys, _build_bloom_filter(other_df.select(_fingerprint(keys)))
    )


def filter_possible_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose key occurs in `other_df`, possibly with false positives."""
    return split_by_bloom_filter(df, other_df, keys)[1]


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into definitely unique keys and possible duplicates. Shuffles only fingerprints."""
    return _probe_bloom_filter(
        df,
        keys,
        materialize(
            _build_bloom_filter(
                _find_duplicate_fingerprints(df.select(_fingerprint(keys)))
            )
        ),
    )


def count_copies(df: DataFrame, name: str) -> DataFrame:
    """Return each distinct row with its occurrence count in column `name`."""
    columns = ["`" + column.replace("`", "``") + "`" for column in df.columns]
    unique_rows, possible_duplicates = split_possible_duplicates(df, columns)
    unique_counts = unique_rows.withColumn(name, F.lit(1).cast("long"))
    return unique_counts.union(count_rows_by(possible_duplicates, columns, name))


def deduplicate(df: DataFrame) -> DataFrame:
    """Return the same rows as `df.distinct()`, shuffling and buffering only possible duplicates."""
    return count_copies(df, "_copies").drop("_copies")


def _fingerprint(keys: Sequence[str]) -> Column:
    """Hash `keys` to 40 bits, since the filter would not benefit from more."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 24).alias("_print")


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return duplicate fingerprints, counting at most roughly `FINGERPRINTS_PER_TASK` per task.

    Most fingerprints are unique, so map-side aggregation would fill task memory without reducing
    the shuffle. Hot fingerprints would skew the shuffle, but they can bypass it because sampling
    already proves they are duplicates.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        return (
            count_rows_by(df, ["_print"], "_rows").filter("_rows > 1").select("_print")
        )

    num_partitions = fingerprints.count() // FINGERPRINTS_PER_TASK + 1
    if num_partitions == 1:
        return find_duplicates(fingerprints)
    num_partitions = max(
        num_partitions, fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    hot_fingerprints = materialize(estimate_hot_keys(fingerprints, ["_print"]))
    remaining = fingerprints.join(F.broadcast(hot_fingerprints), "_print", "left_anti")
    return find_duplicates(remaining.repartition(num_partitions, "_print")).union(
        hot_fingerprints
    )


def _word_and_bits(fingerprint: Column) -> tuple[Column, Column]:
    """Return a fingerprint's word index in the filter and the mask of the two bits it sets."""
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), (hash_part % 64).cast("int")
        )
        for hash_part in (fingerprint, F.shiftright(fingerprint, 6))
    )
    return F.shiftright(fingerprint, 12) % FILTER_WORDS, first_bit.bitwiseOR(second_bit)


def _build_bloom_filter(fingerprints: DataFrame) -> DataFrame:
    word_index, bit_mask = _word_and_bits(F.col("_print"))
    return fingerprints.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )


def _probe_bloom_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_index, bit_mask = _word_and_bits(F.col("_print"))
    probes = df.select("*", _fingerprint(keys)).withColumn("_word", word_index)
    joined = probes.join(F.broadcast(bloom_filter), "_word", "left")
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    temp_cols = ("_print", "_word", "_bits")
    return joined.filter(~might_contain).drop(*temp_cols), joined.filter(
        might_contain
    ).drop(*temp_cols)
