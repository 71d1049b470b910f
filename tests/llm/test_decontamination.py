import re
from collections import defaultdict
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
from wreckon.llm.decontamination import decontaminate
from wreckon.llm.queries import contamination_report

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text: str | None) -> tuple[str, ...]:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(texts: list, items: list) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        results.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return results


@pytest.mark.parametrize("options", [{}, {"shard_words": 97}, {"block_bytes": 400}])
def test_results_are_independent_of_shard_and_block_size(spark, options):
    long_item = generate_text(1, 40)
    short_item = generate_text(2, 10)
    items = [
        (9, long_item),
        (10, long_item),
        (10, long_item),
        (2, short_item),
        (3, "ONE, two"),
        (4, "東京 🙂"),
    ]
    items += [(5, None), (6, "?!"), (None, "ab ab ab"), (7, generate_text(3, 30))]
    words = long_item.split()
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.upper(),
        " ".join(words[:9]),
        " ".join(words[9:15]),
        "-".join(words[5:15]),
    ]
    texts += [
        f"{generate_text(i, 85 + i)} {short_item} {long_item} {generate_text(-i, 2000)}"
        for i in range(4, 12)
    ]
    result = decontaminate(
        make_documents(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    )
    rows = collect_by_id(result)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == brute_force(
        texts, items
    )
    for row in rows:
        assert len(words_of(row.clean_text)) == row.n_words - row.n_hit
        assert row.n_hit or row.clean_text == row.text


def test_corpus_is_scanned_once_regardless_of_block_count(spark):
    texts = [generate_text(i, 30) for i in range(6)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, texts).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    rows = collect_by_id(
        decontaminate(
            docs, create_df(spark, enumerate(texts), BENCHMARK_SCHEMA), block_bytes=400
        )
    )
    assert [(row.n_hit, row.item_ids) for row in rows] == [
        (30, [str(i)]) for i in range(6)
    ]
    assert rows_read.value == len(texts)


def test_overlapping_matches_merge_into_one_span(spark):
    benchmark = create_df(spark, [(1, "b c d"), (2, "c d e")], BENCHMARK_SCHEMA)
    [row] = decontaminate(
        make_documents(spark, ["é: B, c d E! f"]), benchmark
    ).collect()
    assert [tuple(span) for span in row.word_spans] == [(1, 5)]
    assert [tuple(span) for span in row.removed_spans] == [(4, 12)]
    assert row.clean_text == "é: ! f"


def test_detects_match_at_end_of_long_text(spark):
    docs = make_documents(spark, [generate_text(1, 300_000) + " the final question"])
    [row] = decontaminate(
        docs, create_df(spark, [(1, "The final question")], BENCHMARK_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit) == (300_003, 3)


def test_empty_benchmark_produces_no_matches(spark):
    result = decontaminate(
        make_documents(spark, ["some words", None]),
        create_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert collect_rows(result, "n_words", "n_hit", "clean_text") == [
        (0, 0, None),
        (2, 0, "some words"),
    ]


def test_report_matches_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    items = [
        (item["item_id"], item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc["doc_id"],
            n_words,
            n_hit,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc, (n_words, n_hit, ids) in zip(
            docs, brute_force([doc["text"] for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_rows(contamination_report(spark, sample_dir)) == expected
