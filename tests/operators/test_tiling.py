from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_rows, values
from wreckon.operators.counting import union_by_name
from wreckon.operators.proximity import nearby_pairs
from wreckon.operators.tiling import STRIP_ROWS, tiled_full_join, tiled_join

WITH_AND_WITHOUT_TILES = pytest.mark.parametrize("strip_rows", [3, STRIP_ROWS])


def generate_join_rows(seed: int) -> list[tuple]:
    random = Random(seed)
    keys = [
        *[0] * 12,
        *[None] * 10,
        *[100 + seed] * 10,
        *random.choices(range(1, 12), k=15),
    ]
    return [(key, random.choice([None, *range(8)])) for key in keys]


@WITH_AND_WITHOUT_TILES
def test_three_way_join_emits_each_match_exactly_once(spark, strip_rows):
    dfs = [
        create_df(spark, generate_join_rows(seed), f"key int, value_{seed} int")
        for seed in range(3)
    ]
    expected = [
        (key, first, second, third)
        for key, first in generate_join_rows(0)
        for second_key, second in generate_join_rows(1)
        for third_key, third in generate_join_rows(2)
        if key is not None and key == second_key == third_key
    ]
    assert collect_rows(
        tiled_join(dfs, ["key"], union_by_name(dfs), strip_rows)
    ) == sort_rows(expected)


@WITH_AND_WITHOUT_TILES
def test_full_join_keeps_unmatched_rows_and_null_keys(spark, strip_rows):
    left = generate_join_rows(0)
    right = generate_join_rows(1)
    matched_keys = {key for key, _ in left} & {key for key, _ in right} - {None}
    expected = [
        *[
            (k, a, True, b, True)
            for key, a in left
            if key in matched_keys
            for k, b in right
            if k == key
        ],
        *[(key, a, True, None, False) for key, a in left if key not in matched_keys],
        *[(key, None, False, b, True) for key, b in right if key not in matched_keys],
    ]
    dfs = create_df(spark, left, "key int, a int"), create_df(
        spark, right, "key int, b int"
    )
    assert collect_rows(
        tiled_full_join(*dfs, ["key"], union_by_name(dfs), strip_rows)
    ) == sort_rows(expected)


def test_tiled_join_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    dfs = [spark.range(300).toDF(name).withColumn("key", F.lit(0)) for name in "ab"]
    pairs_df = tiled_join(dfs, ["key"], union_by_name(dfs), strip_rows=20)
    partition_sizes = values(pairs_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 300**2
    assert max(partition_sizes) < sum(partition_sizes) / 4


@WITH_AND_WITHOUT_TILES
def test_nearby_pairs_match_brute_force(spark, strip_rows):
    random = Random(0)
    points = [
        (point_id, random.choice("aab"), random.randint(-12, 12), random.randint(-6, 6))
        for point_id in range(120)
    ]
    points_with_nulls = [(-1, None, 0, 0), (-2, "a", None, 0)]
    df = create_df(
        spark, points + points_with_nulls, "id int, key string, x int, y int"
    )
    pairs_df = nearby_pairs(df, df, ["key"], {"x": (-5, -1), "y": (-2, 2)}, strip_rows)
    assert collect_rows(pairs_df, "this.id", "other.id") == [
        (point_id, other_id)
        for point_id, key, x, y in points
        for other_id, other_key, other_x, other_y in points
        if key == other_key and -5 <= other_x - x <= -1 and abs(other_y - y) <= 2
    ]
