import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows, values
from wreckon.operators import joins

JOIN_KEYS = ["a", "b"]


@pytest.fixture
def sides(spark):
    left = [(1, 1, "twice"), (1, 1, "twice"), (1, 2, "alone"), (1, None, "null")]
    right = [(1, 1), (1, 1), (2, 2), (1, None)]
    return create_df(spark, left, "a int, b int, name string"), create_df(
        spark, right, "a int, b int"
    )


def test_semi_and_anti_joins_are_complementary(sides):
    assert values(joins.semi_join(*sides, JOIN_KEYS), "name") == ["twice", "twice"]
    assert values(joins.anti_join(*sides, JOIN_KEYS), "name") == ["alone", "null"]


def test_flag_matches_preserves_left_rows(sides):
    flagged = collect_rows(
        joins.flag_matches(*sides, JOIN_KEYS, "found"), "name", "found"
    )
    assert flagged == [
        ("alone", False),
        ("null", False),
        ("twice", True),
        ("twice", True),
    ]


def test_null_safe_anti_join_treats_nulls_as_equal(sides):
    assert values(joins.null_safe_anti_join(*sides, JOIN_KEYS), "name") == ["alone"]


@pytest.mark.parametrize(
    ("join", "kept"), [(joins.semi_join, 60_000), (joins.anti_join, 30_000)]
)
def test_aqe_splits_skewed_join_partition(spark, configure, capsys, join, kept):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, 0, id)"))
    even_keys_df = spark.range(0, 90_000, 2).toDF("key")
    count_df = join(skewed_df, even_keys_df, ["key"]).agg(F.count_if(F.col("id") >= 0))
    assert count_df.collect()[0][0] == kept
    count_df.explain()
    assert "skew=true" in capsys.readouterr().out
