from itertools import product
from random import Random

from tests.support import create_df, collect_rows
from wreckon.operators.spelling import find_corrections

ALPHABET = "aé🚗"


def single_edits(word: str) -> set[str]:
    return {
        word[:position] + replacement + word[position + delete_count :]
        for position in range(len(word) + 1)
        for delete_count in (0, 1)
        for replacement in ("", *ALPHABET)
    }


def test_corrections_use_highest_weight_word_at_edit_distance_one(spark):
    random = Random(0)
    words = [
        "".join(chars)
        for length in range(5)
        for chars in product(ALPHABET, repeat=length)
    ]
    weights = {word: random.choice([1, 1, 1, 2, 9, 10, 20]) for word in words}
    expected = {}
    for word, weight in weights.items():
        candidates = [
            other
            for other in single_edits(word)
            if weights.get(other, 0) >= 10 * weight
        ]
        if candidates:
            expected[word] = min(candidates, key=lambda other: (-weights[other], other))

    corrections_df = find_corrections(
        create_df(spark, weights.items(), "word string, weight long"), dominance=10
    )
    assert dict(collect_rows(corrections_df)) == expected
