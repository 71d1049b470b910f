import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df
from wreckon.llm.kneser_ney import (
    ORDER,
    extract_char_ngrams,
    count_ngrams,
    fit_language_models,
)
from wreckon.llm.language import fit_language_identifier, identify_languages
from wreckon.llm.queries import language_report

LABELLED_SCHEMA = "lang string, text string"
# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha",
    "bb": "ka lo vé brü on ti",
    "cc": "да не ко ли 𐐨 東",
}


def normalize_and_pad(text: str) -> str:
    return " " * (ORDER - 1) + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "


def reference_cross_entropy(
    train_texts: list[str], text: str, discount: float
) -> float:
    def get_ngrams(text: str) -> list[str]:
        return [
            normalize_and_pad(text)[i : i + ORDER]
            for i in range(len(normalize_and_pad(text)) - ORDER + 1)
        ]

    counts = {
        ORDER: Counter(ngram for text in train_texts for ngram in get_ngrams(text))
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / 65536
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in get_ngrams(text)) / len(
        get_ngrams(text)
    )


def test_cross_entropies_match_reference_and_probabilities_sum_to_one(spark):
    train_texts = [generate_text(1, 80), "Ünïcode, 2 東京 and 힣힣힣힣!"]
    counts = count_ngrams(
        create_df(spark, [("x", text) for text in train_texts], LABELLED_SCHEMA),
        ["lang"],
    )
    texts = [generate_text(2, 15), "  ünïcode?? 힣힣힣힣 qq", "a"]
    entropies, _ = fit_language_models(counts, 0.6, 10_000).cross_entropies(
        [text.encode() for text in texts]
    )
    assert entropies[0] == pytest.approx(
        [reference_cross_entropy(train_texts, text, 0.6) for text in texts]
    )

    sharded_models = fit_language_models(counts, 0.6, 50)
    assert max(size for _, _, size in sharded_models.shares[0].pieces) == 50
    assert (
        sharded_models.cross_entropies([text.encode() for text in texts])[0]
        == entropies
    ).all()
    context = extract_char_ngrams([b"kalo"])[0][3] & ~0xFFFF
    assert sharded_models.probabilities(
        context + np.arange(1 << 16)
    ).sum() == pytest.approx(1)


def test_small_language_is_not_pruned_when_another_exceeds_a_million_ngrams(spark):
    # Synthetic large language: every 4-gram over a 32-letter alphabet, each with a count of 100.
    ngram_expr = " + ".join(
        f"shiftleft(1072 + (id >> {5 * i}) % 32, {16 * i})" for i in range(ORDER)
    )
    large_counts = spark.range(32**ORDER).selectExpr(
        "'large' AS lang", f"{ngram_expr} AS gram", "100 count"
    )
    train_text = generate_text(1, 60)
    text = generate_text(2, 15)
    small_counts = count_ngrams(
        create_df(spark, [("small", train_text)], LABELLED_SCHEMA), ["lang"]
    )
    models = fit_language_models(large_counts.union(small_counts), 0.75, 1_000_000)
    assert models.languages == ["large", "small"]
    entropies, _ = models.cross_entropies([text.encode()])
    assert entropies[1, 0] == pytest.approx(
        reference_cross_entropy([train_text], text, 0.75)
    )


def test_identifies_known_languages_and_rejects_unknown(spark):
    records = [
        (lang, generate_text(i, 5 + i % 90, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(600)
    ]
    records += [(None, "no label"), ("aa", None), ("dd", "1234"), records[0]]
    identifier = fit_language_identifier(
        create_df(spark, records, LABELLED_SCHEMA), false_rejections=0.02
    )

    known_samples = [
        (lang, generate_text(-i, 20 + i, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(1000, 1060)
    ]
    known_samples.append(
        (
            "bb",
            generate_text(1, 50, SYLLABLES["aa"])
            + " "
            + generate_text(2, 200_000, SYLLABLES["bb"]),
        )
    )
    unknown_texts = [generate_text(i, 30, "the ing qua zo wy ter") for i in range(20)]
    texts = [
        None,
        "",
        "12 + 3 = 15 🙂 ́",
        *unknown_texts,
        *(text for _, text in known_samples),
    ]
    result = collect_by_id(identify_languages(make_documents(spark, texts), identifier))
    assert [(row.lang_pred, row.score, row.rejected) for row in result[:3]] == [
        ("und", 0, True)
    ] * 3
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in result[3:23])
    assert [row.lang_pred for row in result[23:]] == [lang for lang, _ in known_samples]
    assert sum(row.rejected for row in result[23:]) <= 0.05 * len(known_samples)


@pytest.mark.parametrize(
    ("records", "expected"),
    [([], ("und", 0)), ([("b", "same"), ("a", "same")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, records, expected):
    identifier = fit_language_identifier(create_df(spark, records, LABELLED_SCHEMA))
    [row] = identify_languages(make_documents(spark, ["some"]), identifier).collect()
    assert (row.lang_pred, row.score) == expected


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    pairs = list(
        zip(
            collect_by_id(language_report(spark, sample_dir)),
            read_sample_rows(sample_dir),
            strict=True,
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row, _ in pairs
    )
    assert all(0 <= row.score <= 1 for row, _ in pairs)
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(row.rejected for row, _ in pairs) <= 0.05 * len(pairs)
