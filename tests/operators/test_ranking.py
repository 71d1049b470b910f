import pytest

from tests.support import create_df, collect_rows, values
from wreckon.operators import ranking


@pytest.fixture
def counts(spark):
    records = [("z", 9), ("b", 5), ("B", 5), (None, 5), ("c", 2), ("d", 2), ("e", 0)]
    return create_df(spark, records, "name string, n long")


def test_top_k_breaks_ties_by_code_point_with_nulls_first(counts):
    top_df = ranking.top_k(counts, "n", 3, tie_break="name")
    assert collect_rows(top_df, "place", "name") == [(1, "z"), (2, None), (3, "B")]


def test_null_key_ranks_in_top_k_but_never_matches(counts):
    top_df = ranking.top_k(counts, "n", 3, tie_break="name")
    flagged_df = ranking.flag_in_top_k(counts, top_df, "name", "listed")
    assert values(ranking.filter_in_top_k(counts, top_df, "name"), "name") == ["B", "z"]
    assert values(flagged_df.filter("NOT listed"), "name") == [None, "b", "c", "d", "e"]


def test_dense_rank_has_no_gaps(counts):
    assert values(ranking.with_dense_rank(counts, "n", "rank"), "rank") == [
        1,
        2,
        2,
        2,
        3,
        3,
        4,
    ]


def test_rank_range_includes_ties_and_may_be_empty(counts):
    assert values(ranking.filter_rank_range(counts, "n", 2, 3), "name") == [
        None,
        "B",
        "b",
        "c",
        "d",
    ]
    assert ranking.filter_rank_range(counts, "n", 5, 15).isEmpty()


def test_top_per_group_keeps_ties_and_last_per_key_keeps_one_row(spark):
    records = [
        (None, 1, "a"),
        (None, 2, "b"),
        ("g", 7, "c"),
        ("g", 7, "d"),
        ("g", 6, "e"),
    ]
    df = create_df(spark, records, "key string, n int, name string")
    assert values(ranking.top_per_group(df, ["key"], "n"), "name") == ["b", "c", "d"]
    assert values(ranking.last_per_key(df, ["key"], ["n", "name"]), "name") == [
        "b",
        "d",
    ]
