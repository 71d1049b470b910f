import pytest

from tests.support import create_df, values
from wreckon.functions import predicates

ROWS = [
    (1, "x", "y"),
    (2, "NA", "x"),
    (3, None, "x"),
    (4, "X", None),
    (5, "10% a_b", "y"),
]


@pytest.mark.parametrize(
    ("predicate", "arguments", "kept"),
    [
        (predicates.all_equal, [{"a": "x", "b": "y"}], [1]),
        (predicates.all_present, [["a", "b"]], [1, 2, 5]),
        (predicates.any_in, [["a", "b"], ["x"]], [1, 2, 3]),
        (predicates.any_in, [["a", "b"], []], []),
        (predicates.other_than, ["a", "NA"], [1, 4, 5]),
        (predicates.other_than, ["a", "NA", "x"], [4, 5]),
        (predicates.contains_keyword, ["a", "x"], [1, 4]),
        (predicates.contains_keyword, ["a", "%"], [5]),
        (predicates.contains_keyword, ["a", "."], []),
    ],
)
def test_predicates_match_literally_and_exclude_nulls(
    spark, predicate, arguments, kept
):
    df = create_df(spark, ROWS, "id int, a string, b string")
    assert values(df.filter(predicate(*arguments)), "id") == kept
