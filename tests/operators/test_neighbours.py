from random import Random

import pytest

from tests.support import create_df, collect_rows
from wreckon.operators.neighbours import SearchRange, find_earlier_neighbours


@pytest.mark.parametrize("crowd", [1, 10_000], ids=["in boxes", "in pairs"])
def test_counts_and_nearest_neighbour_match_brute_force(spark, crowd):
    random = Random(0)
    points = [
        (
            index * 2**50,
            random.choice("aaab"),
            *(random.randint(-bound, bound) for _ in range(3)),
            1 + index % 3,
        )
        for index, bound in enumerate([3] * 400 + [15] * 900 + [90] * 100, start=-700)
    ]
    expected = []
    for point_id, key, time, x, y, _ in points:
        neighbours = [
            (squared_distance, other_id, time - other_time, weight)
            for other_id, other_key, other_time, other_x, other_y, weight in points
            if key == other_key and 0 < time - other_time <= 20
            if (squared_distance := (x - other_x) ** 2 + (y - other_y) ** 2) <= 13**2
        ]
        expected += (
            [(point_id, sum(row[3] for row in neighbours), *min(neighbours)[:3])]
            if neighbours
            else []
        )
    df = create_df(
        spark, points, "id long, key string, time long, x int, y int, weight long"
    )
    neighbours_df = find_earlier_neighbours(
        df, ["key"], SearchRange(radius=13, duration=20), crowd
    )
    assert collect_rows(neighbours_df, "id", "weight", "nearest.*") == expected
