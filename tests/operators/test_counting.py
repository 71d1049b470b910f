import pytest
from pyspark.sql import functions as F

from tests.shuffles import ROWS, TEXT_BYTES, measure_shuffle_ratio
from tests.support import create_df, collect_rows
from wreckon.operators import counting


@pytest.fixture
def visits(spark):
    records = [("a", 1, 5), ("a", 1, 9), ("a", 2, None), ("a", None, 5), ("b", None, 5)]
    return create_df(
        spark, [*records, (None, 1, 9)], "key string, entity int, score int"
    )


def test_count_rows_by_includes_null_keys(visits):
    assert collect_rows(counting.count_rows_by(visits, ["key"], "n")) == [
        (None, 1),
        ("a", 4),
        ("b", 1),
    ]


def test_hot_key_is_detected_only_above_threshold(visits):
    assert counting.has_hot_key(visits, ["key"], rows=3)
    assert not counting.has_hot_key(visits, ["key"], rows=4)


def test_count_distinct_by_counts_null_only_when_enabled(visits):
    without_null_df = counting.count_distinct_by(visits, ["key"], ["entity"], "n")
    with_null_df = counting.count_distinct_by(
        visits, ["key"], ["entity"], "n", count_null=True
    )
    assert collect_rows(without_null_df) == [(None, 1), ("a", 2), ("b", 0)]
    assert collect_rows(with_null_df) == [(None, 1), ("a", 3), ("b", 1)]


def test_count_distinct_where_counts_entity_once_per_matching_condition(visits):
    conditions = {"low": F.col("score") == 5, "high": F.col("score") == 9}
    counts_df = counting.count_distinct_where(visits, ["key"], ["entity"], conditions)
    assert collect_rows(counts_df) == [(None, 0, 1), ("a", 2, 1), ("b", 1, 0)]


def test_count_rows_per_frame_avoids_fan_out(visits):
    frames = {
        "all": visits,
        "high": visits.filter("score = 9"),
        "none": visits.limit(0),
    }
    assert collect_rows(counting.count_rows_per_frame(frames)) == [(6, 2, 0)]
    assert ("a", 4, 1, 0) in collect_rows(
        counting.count_rows_per_frame(frames, ["key"])
    )


def test_consecutive_ids_are_counted_with_minimal_shuffle(spark):
    df = spark.range(400_000, numPartitions=4)
    actual, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: counting.count_distinct_ids(df, "id", "ids")
    )
    assert actual == [(400_000,)]
    assert shuffle_ratio * ROWS * TEXT_BYTES < 400_000


def test_count_distinct_ids_is_exact_for_negative_and_sparse_ids(spark):
    ids = [
        *range(-130, 130),
        *(number << 32 for number in range(1, 9)),
        -(2**63),
        2**63 - 1,
    ]
    df = create_df(spark, zip([*ids, *ids, None]), "id long")
    for input_df, expected in (
        (df, len(ids)),
        (df.filter("id IS NULL"), 0),
        (df.limit(0), 0),
    ):
        assert collect_rows(counting.count_distinct_ids(input_df, "id", "ids")) == [
            (expected,)
        ]
