"""Repetition quality filters based on the fraction of a text in duplicate n-grams and lines.

The metrics follow Rae et al. (2021), except that all occurrences count, including the first.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    factorize,
    offsets_to_parent_indices,
)
from wreckon.llm.texts import Words, split_words, with_text_metrics

_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for rejecting repetitive text.

    The base rules require at least `min_words` words, with at most `max_repeat_percent` of them in
    repeated windows of `repeat_window` words. The coverage limits are fractions of word characters:
    one per n-gram length (n >= 2) and one for lines. The defaults tolerate a short page that
    repeats its header as a footer.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.6, 4: 0.5, 5: 0.45, 7: 0.4, 10: 0.35}
    )
    max_line_coverage: float = 0.4

    def __post_init__(self) -> None:
        if min([self.repeat_window, *self.max_ngram_coverage]) < 2:
            raise ValueError("an n-gram has at least two words")


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Compute repetition metrics for each full text and flag whether to keep it, without a shuffle.

    Words are split on ASCII whitespace. Adds these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (any of `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in a window of `repeat_window` words that occurs more than once;
    - `dup_<n>gram_coverage` and `dup_line_coverage`: fractions of `word_chars`, or 0 if no words;
    - `base_failed`, `broken_limits` (names of the coverage metrics over their limit) and `kept`.

    Limits are inclusive. Null and empty texts have no words and fail. Rows are evaluated
    independently, so duplicate rows get identical results. Memory use scales with the longest text.
    """
    rules = rules or RepetitionRules()
    limits = {
        _coverage_name(n): limit
        for n, limit in sorted(rules.max_ngram_coverage.items())
    }
    limits["dup_line_coverage"] = rules.max_line_coverage
    schema_fields = [f"{name} long" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in limits
    ]
    metrics = with_text_metrics(
        docs,
        partial(_compute_repetition_metrics, rules=rules),
        ", ".join(schema_fields),
    )
    return metrics.withColumns(_evaluate_rules(rules, limits))


def _evaluate_rules(
    rules: RepetitionRules, limits: Mapping[str, float]
) -> dict[str, Column]:
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    violations = F.array_compact(
        F.array(*(F.when(F.col(name) > limit, name) for name, limit in limits.items()))
    )
    return {
        "base_failed": base_failed,
        "broken_limits": violations,
        "kept": ~base_failed & (F.size(violations) == 0),
    }


def _coverage_name(n: int) -> str:
    return f"dup_{n}gram_coverage"


def _compute_repetition_metrics(
    texts: list[bytes], rules: RepetitionRules
) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    )
    word_chars = np.diff(char_offsets[words.bounds])
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts, words, char_offsets)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": word_chars,
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
        ),
        "n_dup_lines": n_dup_lines,
        "dup_line_coverage": dup_line_chars / np.maximum(word_chars, 1),
    }
    max_n = max([rules.repeat_window, *rules.max_ngram_coverage])
    for n, starts in _find_duplicate_ngrams(words, max_n):
        # Clip each n-gram's start to the previous n-gram's end to avoid double-counting words.
        ends = starts + n
        clipped_starts = np.maximum(starts, np.concatenate(([0], ends))[:-1])
        if n == rules.repeat_window:
            metrics["n_repeat_words"] = np.bincount(
                text_indices[starts], ends - clipped_starts, len(texts)
            )
        if n in rules.max_ngram_coverage:
            ngram_chars = char_offsets[ends] - char_offsets[clipped_starts]
            covered_chars = np.bincount(text_indices[starts], ngram_chars, len(texts))
            metrics[_coverage_name(n)] = covered_chars / np.maximum(word_chars, 1)
    return metrics


def _assign_word_ids(words: Words) -> np.ndarray:
    """Assign each word an integer ID shared only by identical words in the same text."""
    return (offsets_to_parent_indices(words.bounds) << 32) | factorize(words.values)[0]


def _find_duplicate_ngrams(
    words: Words, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n from 2 to `max_n` with the start indices of n-grams repeated within their text.

    Each step extends the rolling hashes by one word. Only a duplicate n-gram can be the prefix of
    a longer duplicate, so most hashes are pruned in the first few steps.
    """
    word_hashes = mix64(_assign_word_ids(words))
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    for n in range(2, max_n + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN_GAMMA + word_hashes[starts + n - 1]
        ngram_ids, _ = factorize(hashes)
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        yield n, starts


def _count_duplicate_lines(
    texts: list[bytes], words: Words, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's duplicate lines and the word characters they contain.

    The line count excludes first occurrences; the character count includes them.
    """
    lines = split_words(texts, b"\n")
    text_indices = offsets_to_parent_indices(lines.bounds)
    start_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    line_ids, _ = factorize(_assign_word_ids(lines))
    is_duplicate = ~mark_run_starts(np.maximum.accumulate(line_ids)) & (
        end_word > start_word
    )
    dup_chars = (char_offsets[end_word] - char_offsets[start_word]) * (
        np.bincount(line_ids)[line_ids] > 1
    )
    return np.bincount(text_indices, is_duplicate, len(texts)), np.bincount(
        text_indices, dup_chars, len(texts)
    )
