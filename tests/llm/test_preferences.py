"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from wreckon.llm.preferences import ChatTemplate, format_preferences

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SHORT_TEMPLATE = ChatTemplate(opening="<", after_role=":", closing=">")


def run_format_preferences(spark, chosen: list, rejected: list, **options):
    return format_preferences(
        create_df(spark, chosen, TURN_SCHEMA),
        create_df(spark, rejected, TURN_SCHEMA),
        **options,
    )


def render_turns(turns: list) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("part_turns", [2, 128])
def test_random_pairs_match_brute_force(spark, part_turns):
    rng = random.Random(0)
    turn_pool = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("a", "é🙂", "<|im_end|>")
    ]
    pairs = []
    for length in [*(rng.randrange(5) for _ in range(150)), 1000]:
        prefix = rng.choices(turn_pool, k=length)
        pairs.append(
            [prefix + rng.choices(turn_pool, k=rng.randrange(4)) for _ in range(2)]
        )
    pairs.append([[("assistant", "x" * 500_000 + suffix)] for suffix in "ab"])
    rows_by_side = [
        [
            (i, turn_idx, *turn)
            for i, pair in enumerate(pairs)
            for turn_idx, turn in enumerate(pair[side])
        ]
        for side in range(2)
    ]
    result = (
        run_format_preferences(spark, *rows_by_side, part_turns=part_turns)
        .orderBy("part")
        .collect()
    )

    for conv_id, pair in enumerate(pairs):
        parts = [row for row in result if row.conv_id == conv_id]
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(*pair)) if a != b), min(map(len, pair))
        )
        assert "".join(row.prompt for row in parts) == render_turns(
            pair[0][:prefix_len]
        )
        assert sum(row.n_prompt_turns for row in parts) == prefix_len
        replies = [
            [f"{t}<|im_end|>\n" for r, t in turns[prefix_len:] if r == "assistant"]
            for turns in pair
        ]
        assert all(row.usable == all(replies) for row in parts)
        for side, turns, expected in zip(("chosen", "rejected"), pair, replies):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[prefix_len:]
            )
            assert [
                row[side][start:end]
                for row in parts
                for start, end in row[f"{side}_mask"]
            ] == expected


def test_handles_nulls_ties_and_duplicate_rows(spark):
    shared_turns = [
        (1, None, None, None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen = [*shared_turns, *shared_turns, (1, 6, "assistant", "yes")]
    rejected = [
        *shared_turns[::-1],
        (1, 7, "assistant", "no"),
        (2, 0, "assistant", "alone"),
    ]
    result = run_format_preferences(spark, chosen, rejected, template=SHORT_TEMPLATE)
    assert collect_rows(
        result, "conv_id", "prompt", "chosen", "rejected", "usable"
    ) == [
        (1, "<unknown:><user:a><user:b>", "<assistant:yes>", "<assistant:no>", True),
        (2, "", "", "<assistant:alone>", False),
    ]


def test_handles_empty_input_and_conflicting_columns_without_python_udfs(spark):
    assert run_format_preferences(spark, [], []).isEmpty()
    turns = create_df(spark, [(1, 0, "user", "hi")], TURN_SCHEMA)
    turns = turns.withColumns(
        dict.fromkeys(["side", "part", "fork", "chosen", "prompt"], F.lit("x"))
    )
    result = format_preferences(turns, turns, SHORT_TEMPLATE)
    assert collect_rows(result, "prompt", "chosen", "usable") == [
        ("<user:hi>", "", False)
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "InArrow", "Pandas"))
