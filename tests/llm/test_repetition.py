import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from wreckon.llm.queries import repetition_report
from wreckon.llm.repetition import RepetitionRules, judge_repetition

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(n)
    }


def brute_force(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    word_chars = sum(map(len, words))
    line_counts = Counter(
        line for line in (text or "").split("\n") if WORD_PATTERN.search(line)
    )
    dup_line_chars = sum(
        n * len("".join(WORD_PATTERN.findall(line)))
        for line, n in line_counts.items()
        if n > 1
    )
    n_repeat_words = len(repeated_positions(words, 8))
    expected = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line_counts.values()) - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        "dup_line_coverage": dup_line_chars / max(word_chars, 1),
    }
    for n in RepetitionRules().max_ngram_coverage:
        dup_ngram_chars = sum(len(words[i]) for i in repeated_positions(words, n))
        expected[f"dup_{n}gram_coverage"] = dup_ngram_chars / max(word_chars, 1)
    return expected


def assert_matches_brute_force(rows: list, texts: list) -> None:
    for row, text in zip(rows, texts, strict=True):
        expected = brute_force(text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def test_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50),
        generate_text(1, 50),
        generate_text(2, 90_000) + "\n" + generate_text(2, 500),
    ]
    assert_matches_brute_force(
        collect_by_id(judge_repetition(make_documents(spark, texts))), texts
    )


def test_report_matches_brute_force_and_keeps_high_quality_documents(spark, sample_dir):
    report = repetition_report(spark, sample_dir)
    bigint_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flag_dtypes = [("base_failed", "boolean"), ("kept", "boolean")]
    assert report.dtypes[:8] == [(name, "bigint") for name in bigint_cols] + flag_dtypes
    rows = collect_by_id(report)
    assert_matches_brute_force(
        rows, [doc["text"] for doc in read_sample_rows(sample_dir)]
    )
    high_quality_ids = {
        label["doc_id"]
        for label in read_sample_rows(sample_dir, "labels")
        if label["quality"] == 1
    }
    kept_flags = [
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.99 * len(kept_flags)


def test_repeated_short_phrases_and_lines_fail_only_coverage_rules(spark):
    repeated_phrases = " ".join(
        f"buy cheap things now {generate_text(i, 1)}" for i in range(20)
    )
    repeated_lines = "\n".join(
        f"{generate_text(i, 1)}\nsubscribe-to-the-newsletter" for i in range(20)
    )
    rows = collect_by_id(
        judge_repetition(
            make_documents(
                spark, [repeated_phrases, repeated_lines, generate_text(3, 5000)]
            )
        )
    )
    assert [(row.base_failed, row.kept) for row in rows] == [(False, False)] * 2 + [
        (False, True)
    ]
    assert "dup_4gram_coverage" in rows[0].broken_limits
    assert rows[1].broken_limits == ["dup_line_coverage"]


def test_coverage_at_threshold_passes(spark):
    rules = RepetitionRules(
        min_words=1, max_ngram_coverage={2: 0.5}, max_line_coverage=1
    )
    rows = collect_by_id(
        judge_repetition(
            make_documents(spark, ["a b c d a b e f", "a b c a b e f"]), rules
        )
    )
    assert [row.kept for row in rows] == [True, False]


def test_rejects_unigram_coverage_rule():
    with pytest.raises(ValueError):
        RepetitionRules(max_ngram_coverage={1: 0.5})
