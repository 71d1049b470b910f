"""Format chosen/rejected conversation pairs for preference training.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.llm.spans import SPANS_TYPE
from wreckon.operators.joins import build_lookup

_SIDES = ("chosen", "rejected")
_MIN_TURN = -(1 << 63)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering conversation turns. Defaults to ChatML.

    A turn is rendered as `opening` + role + `after_role` + text + `closing`. The loss is computed
    on the text and `closing` of `trained_role` turns.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate | None = None,
    part_turns: int = 1024,
) -> DataFrame:
    """Render each conversation pair as a shared prompt and two completions.

    Both inputs have `conv_id`, `turn`, `role` and `text`. The divergence point is the first turn
    number that differs between them or exists on only one side. Output columns per `conv_id`:

    - `prompt` and `n_prompt_turns`: the turns before the divergence point;
    - `chosen` and `rejected`: the completions, starting at the divergence point;
    - `chosen_mask` and `rejected_mask`: each completion's loss mask, as code point spans;
    - `usable`: whether both completions have a `trained_role` turn. False if the conversations
      are identical or one is missing.

    To bound row size, each range of `part_turns` turn numbers gets its own row, indexed by `part`.
    Most conversations only have part 0; otherwise, concatenate each text column in `part` order.

    Rows are deduplicated, and distinct rows with the same turn number are ordered by role and text.
    A null turn sorts first, a null role becomes `unknown_role` and a null text becomes empty. Rows
    with a null `conv_id` are dropped. Other columns are ignored.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    template = template or ChatTemplate()
    turns = _normalize_turns(chosen, "chosen", template).union(
        _normalize_turns(rejected, "rejected", template)
    )
    turns = turns.withColumn("part", F.expr(f"greatest(turn, 0) div {part_turns:d}"))

    def collect_sorted_turns(side: str) -> Column:
        side_turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        return F.sort_array(F.collect_set(side_turn)).alias(side)

    def is_prompt_turn(turn: Column) -> Column:
        return F.col("fork").isNull() | (turn["turn"] < F.col("fork"))

    key_cols = ["conv_id", "part"]
    parts = (
        turns.repartition(*key_cols)
        .groupBy(*key_cols)
        .agg(*map(collect_sorted_turns, _SIDES))
    )
    divergence_points = _find_divergence_points(turns, template).hint("shuffle_hash")
    prompt = F.filter("chosen", is_prompt_turn)
    completions = {
        side: F.filter(side, lambda turn: ~is_prompt_turn(turn)) for side in _SIDES
    }
    return parts.join(divergence_points, key_cols).select(
        "conv_id",
        "part",
        F.size(prompt).cast("long").alias("n_prompt_turns"),
        _render_turns(prompt, template).alias("prompt"),
        *(
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "usable",
    )


def _normalize_turns(
    conversations: DataFrame, side: str, template: ChatTemplate
) -> DataFrame:
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MIN_TURN)).alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(template.unknown_role)).alias(
            "role"
        ),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.lit(side).alias("side"),
    )


def _find_divergence_points(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return the conversation's divergence point (`fork`) and `usable` flag for each part.

    Only text hashes are shuffled, not the texts themselves.
    """
    side_flags = [F.max(F.col("side") == side).alias(side) for side in _SIDES]
    turn_presence = turns.groupBy(
        "conv_id", "part", "turn", "role", F.sha2("text", 256)
    ).agg(*side_flags)
    divergence_turn = F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("turn")))
    is_trained_role = F.col("role") == template.trained_role
    has_trained_completion = [
        F.max(F.when(is_trained_role & F.col(side), F.col("turn"))) >= divergence_turn
        for side in _SIDES
    ]
    usable = F.coalesce(
        has_trained_completion[0] & has_trained_completion[1], F.lit(False)
    )
    conv_lookup = build_lookup(
        turn_presence,
        ["conv_id"],
        divergence_turn.alias("fork"),
        usable.alias("usable"),
    )
    return turns.select("conv_id", "part").distinct().join(conv_lookup, "conv_id")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(F.lit(template.opening), turn["role"], F.lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _render_header(turn, template), turn["text"], F.lit(template.closing)
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.closing)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("long").alias("length"), F.array().cast(SPANS_TYPE).alias("spans")
    )
    return F.aggregate(turns, initial, accumulate_turn)["spans"]
