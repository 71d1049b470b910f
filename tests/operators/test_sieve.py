import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, values
from wreckon.operators import sieve
from wreckon.operators.counting import count_rows_by


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_duplicate_counts_are_exact_at_any_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    hash_collisions = [("x", None), (None, "x")]
    records = (
        [(str(n % 700), "a") for n in range(1_000)]
        + hash_collisions
        + [(None, None)] * 3
    )
    df = create_df(spark, records, "a string, b string")
    counts_df = sieve.count_copies(df.toDF("a", "b. c"), "copies")
    assert counts_df.columns == ["a", "b. c", "copies"]
    assert collect_rows(counts_df) == collect_rows(df.groupBy("a", "b").count())


def test_bloom_filter_split_preserves_rows_with_few_false_positives(spark):
    unmatched, candidates = sieve.split_by_bloom_filter(
        spark.range(5_000), spark.range(0, 5_000, 10), ["id"]
    )
    unmatched = values(unmatched, "id")
    candidates = values(candidates, "id")
    assert sorted(unmatched + candidates) == list(range(5_000))
    assert set(range(0, 5_000, 10)) <= set(candidates) and len(candidates) < 520


def test_mismatched_key_types_cause_no_false_negatives(spark):
    int_keys_df = create_df(spark, [(3,)], "id int")
    assert 3 in values(
        sieve.filter_possible_matches(spark.range(5), int_keys_df, ["id"]), "id"
    )


def test_count_copies_limits_rows_per_task_for_large_splits_and_hot_keys(
    spark, monkeypatch
):
    max_partition_sizes = []

    def count_rows_by_spy(df, keys, name):
        if keys == ["_print"]:
            task_counts_df = (
                df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
            )
            max_partition_sizes.append(max(values(task_counts_df, "count")))
        return count_rows_by(df, keys, name)

    monkeypatch.setattr(sieve, "count_rows_by", count_rows_by_spy)
    value = F.when(F.col("id") < 1_200_000, F.col("id") % 1_199_000)
    df = spark.range(2_000_000, numPartitions=1).select(value.alias("value"))
    counts_df = sieve.count_copies(df, "copies")
    assert collect_rows(counts_df.groupBy("copies").count()) == [
        (1, 1_198_000),
        (2, 1_000),
        (800_000, 1),
    ]
    assert max(max_partition_sizes) < 550_000
