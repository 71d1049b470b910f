import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, collect_rows
from wreckon.llm.passages import remove_repeated_passages
from wreckon.llm.queries import repeated_passage_report


def brute_force(texts: list, length: int) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(d[i : i + length]) for i in range(len(d) - length + 1)] for d in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removal_mask)], kept_bytes)
        )
    return results


def assert_matches_brute_force(spark, texts: list, length: int, **options) -> None:
    result = collect_by_id(
        remove_repeated_passages(make_documents(spark, texts), length, **options)
    )
    actual = [
        ([tuple(span) for span in row.removed_spans], row.kept_bytes) for row in result
    ]
    assert actual == brute_force(texts, length)


@pytest.mark.parametrize("shard_bytes", [1, 3000, 1 << 18])
def test_result_is_independent_of_shard_size(spark, shard_bytes):
    passage = generate_text(0, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        generate_text(1, 80) * 2,
        "é" * 199 + "è",
        "x" + "é" * 199 + "ê",
    ]
    texts += [
        generate_text(i, 30) + passage[7 * i : 7 * i + 380 + i] + generate_text(-i, 9)
        for i in range(2, 60)
    ]
    texts += [
        "1" + generate_text(99, 99)[:399] + "2",
        "3" + generate_text(99, 99)[:399] + "4",
    ]
    assert_matches_brute_force(spark, texts, 400, shard_bytes=shard_bytes)


@pytest.mark.parametrize("length", [1, 14])
def test_handles_two_letter_alphabet_with_frequent_anchors(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(150)] + [
        "abc"
    ]
    assert_matches_brute_force(spark, texts, length, shard_bytes=500)


def test_handles_long_texts_and_high_frequency_passage(spark):
    long_text = generate_text(5, 40_000)
    texts = [long_text + long_text[60_000:140_000], "z" * 300_000]
    texts += [
        f"{generate_text(i, 20)} {long_text[:900]} {generate_text(-i, 20)}"
        for i in range(10, 1500)
    ]
    assert_matches_brute_force(spark, texts, 400, shard_bytes=50_000)


def test_matches_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["abcde", "fghij", "abcdefghij"], 10)


def test_detects_duplicates_by_text_regardless_of_id(spark):
    records = [
        (1, "same text"),
        (1, "same text"),
        (1, "another one"),
        (None, "some more"),
    ]
    result = remove_repeated_passages(
        create_df(spark, records, "doc_id long, text string"), 6
    )
    expected = [(None, b"some more"), (1, b""), (1, b""), (1, b"another one")]
    assert collect_rows(result, "doc_id", "kept_bytes") == expected


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force([doc["text"] for doc in docs], 400)
    ):
        n_bytes = len((doc["text"] or "").encode())
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], n_bytes, n_bytes - len(kept_bytes), len(spans), digest)
        )
    report = repeated_passage_report(spark, sample_dir)
    assert report.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert collect_rows(report) == expected
