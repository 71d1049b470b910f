"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from wreckon.llm.pii import detect_pii, fit_tagger
from wreckon.llm.pii_examples import (
    LABELLED_SPANS_TYPE,
    generate_fake_value,
    generate_synthetic_examples,
)
from wreckon.llm.pii_rules import PII_KINDS, rule_spans
from wreckon.llm.queries import pii_report
from wreckon.llm.tagger import Tagger, viterbi_decode, merge_window_paths
from wreckon.llm.tagger_training import loss_and_gradient

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return fit_tagger(
        generate_synthetic_examples(
            make_documents(spark, [generate_text(i, 40) for i in range(200)])
        )
    )


def test_rules_match_reference_regexes():
    rng = random.Random(0)
    parts = [
        *"@@...  -+(é",
        "a",
        "x.y",
        "1",
        "0",
        "025",
        "256",
        "1.2.3",
        "4111",
        "1111",
        "0000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(20_000)]
    expected = [find_reference_matches(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(PII_KINDS)
    assert [rule_spans(text) for text in texts] == expected


def test_rules_handle_very_long_words_and_numbers():
    assert (
        rule_spans("a" * 300_000 + " " + "7" * 300_000 + ".1.1.1 +1" + "." * 300_000)
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = Tagger(
        *(array.astype(np.float64) for array in Tagger.untrained(2, 3, 4, rng))
    )
    symbols = rng.integers(5, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 3], [4, 0, 0, 3, 4, 1]]).T
    _, gradients = loss_and_gradient(weights, symbols, tags)
    for name, gradient in gradients._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed = [
            weights._replace(**{name: getattr(weights, name) + sign * delta})
            for sign in (1, -1)
        ]
        loss_plus, loss_minus = (
            loss_and_gradient(tagger, symbols, tags)[0] for tagger in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(5, 3, 20))
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(np.ndindex(*[3] * 5)))
    path_scores = emissions[np.arange(5), paths].sum(axis=1).T + transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    assert (
        viterbi_decode(emissions, transitions).T == paths[path_scores.argmax(axis=1)]
    ).all()


def test_merges_overlapping_windows_where_tags_match():
    paths = np.array(
        [[0, 0, 0, 0, 0, 1, 2, 0], [0, 0, 0, 3, 4, 4, 0, 0], [1, 2, 0, 0, 0, 0, 0, 0]]
    )
    merged = merge_window_paths(paths, np.array([False, True, False]), overlap=4)
    assert merged.tolist() == [0, 0, 0, 0, 0, 0, 0, 3, 4, 4, 0, 0, *paths[2]]


def test_detects_held_out_values_throughout_long_text(spark, tagger):
    rng, text, expected = random.Random(7), "", set()
    for i in range(1500):
        text += generate_text(1000 + i, rng.randrange(3, 60)) + " "
        value = generate_fake_value(kind := rng.choice(PII_KINDS), rng)
        expected.add((kind, len(text), len(text) + len(value)))
        text += f"{value} {generate_text(-i, 2)} {generate_fake_value(None, rng)} "
    [row] = detect_pii(make_documents(spark, [text]), tagger).collect()
    detected = set(map(tuple, row.pii_spans))
    rule_matches = set(map(tuple, row.rule_spans))
    assert rule_matches <= detected and len(rule_matches) < 0.6 * len(expected)
    assert len(detected & expected) >= 0.93 * len(expected)
    assert len(detected & expected) >= 0.98 * len(detected)


def test_masking_replaces_only_pii_spans(spark, tagger):
    pii_text = (
        "é kalo@example.org mi 10.0.0.1 tu +4111 1111 1117 nevo (202) 555-0143 ka"
    )
    result = collect_by_id(
        detect_pii(make_documents(spark, [pii_text, *EDGE_CASE_TEXTS]), tagger)
    )
    assert result[0].masked_text == "é [EMAIL] mi [IP] tu [PHONE] nevo [PHONE] ka"
    assert [span.kind for span in result[0].rule_spans] == [
        "email",
        "ip",
        "phone",
        "card",
    ]
    assert [(row.masked_text, row.pii_spans) for row in result[1:]] == [
        (t, []) for t in EDGE_CASE_TEXTS
    ]


def test_rejects_out_of_bounds_label_spans(spark):
    labelled_df = spark.createDataFrame(
        [("abc", [("ip", 1, 9)])], f"text string, spans {LABELLED_SPANS_TYPE}"
    )
    with pytest.raises(ValueError, match="within their text"):
        fit_tagger(labelled_df)


def test_report_matches_reference_regexes_without_false_positives(spark, sample_dir):
    for row, doc in zip(
        collect_by_id(pii_report(spark, sample_dir)),
        read_sample_rows(sample_dir),
        strict=True,
    ):
        spans = find_reference_matches(doc["text"] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert tuple(row) == (
            doc["doc_id"],
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )
