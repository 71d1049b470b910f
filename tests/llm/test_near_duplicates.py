import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, collect_rows
from wreckon.llm.minhash import (
    SimilarityConfig,
    compute_sketches,
    filter_candidate_pairs,
)
from wreckon.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wreckon.llm.queries import near_duplicate_report
from wreckon.llm.rare_shingles import rare_shingle_buckets


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(texts: list) -> list[tuple]:
    sets = [shingles(text) for text in texts]
    groups, postings = list(range(len(sets))), defaultdict(list)
    for b, doc_shingles in enumerate(sets):
        for a, n_shared in Counter(
            a for shingle in doc_shingles for a in postings[shingle]
        ).items():
            if groups[a] != groups[b] and 100 * n_shared >= 75 * (
                len(doc_shingles) + len(sets[a]) - n_shared
            ):
                low, high = sorted((groups[a], groups[b]))
                groups = [low if group == high else group for group in groups]
        for shingle in doc_shingles:
            postings[shingle].append(b)
    return [(i, len(sets[i]), group, i == group) for i, group in enumerate(groups)]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE two three",
        "one two three four",
        "É",
        "é",
    ]
    chain = generate_text(1, 700).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 10)]
    for seed in range(2, 60):
        words = generate_text(seed, 45).split()
        texts += [" ".join(words[:34]), " ".join(words[: 44 + seed % 2])]
    texts += [
        generate_text(99, 120_000),
        generate_text(99, 100_000),
        generate_text(99, 60_000),
    ]
    assert collect_rows(
        near_duplicate_groups(make_documents(spark, texts))
    ) == brute_force(texts)


def test_skewed_buckets_match_brute_force(spark):
    base_text = generate_text(0, 90)
    texts = [
        apply_random_edits(base_text, 2 + seed % 3, seed) for seed in range(300)
    ] + [generate_text(1, 30)] * 300
    expected = brute_force(texts)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 290
    assert (
        collect_rows(near_duplicate_groups(make_documents(spark, texts), tile=16))
        == expected
    )


def test_documents_with_shared_footer_match_brute_force(spark):
    footer = generate_text(0, 150)
    texts = [
        f"{generate_text(seed, 10 + seed % 90)} {footer}" for seed in range(1, 400)
    ]
    for seed in range(400, 420):
        body = generate_text(seed, 160).split()
        texts += [
            " ".join([*body[start : start + 100], footer]) for start in (0, 20, 40, 60)
        ]
    expected = brute_force(texts)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 350
    patch_target = "wreckon.llm.near_duplicates.rare_shingle_buckets"
    with patch(patch_target, wraps=rare_shingle_buckets) as spy:
        for tile_size, expect_rebucketing in [(256, False), (4, True)]:
            assert (
                collect_rows(
                    near_duplicate_groups(make_documents(spark, texts), tile=tile_size)
                )
                == expected
            )
            assert spy.called == expect_rebucketing


def collect_rare_buckets(spark, texts: list) -> dict[int, set]:
    nodes_df = make_documents(spark, texts).withColumnRenamed("doc_id", "node")
    buckets = defaultdict(set)
    for row in rare_shingle_buckets(nodes_df, SimilarityConfig()).collect():
        buckets[row.node].add(row.bucket)
    return buckets


def test_texts_sharing_only_a_footer_are_not_candidates(spark):
    texts = [
        f"{generate_text(seed, 30 + seed % 90)} {generate_text(0, 150)}"
        for seed in range(1, 500)
    ]
    assert set(
        collect_rare_buckets(spark, [*texts, texts[70] + " more", None, ""])
    ) == {70, len(texts)}


def test_every_near_duplicate_pair_shares_a_rare_shingle_bucket(spark):
    rng = random.Random(0)
    words = generate_text(0, 80).split()
    texts = [
        " ".join(words[rng.randrange(40) :][: rng.randint(3, 44)]) for _ in range(300)
    ]
    for seed in range(1, 20):
        texts += [" ".join(generate_text(seed, 44).split()[:size]) for size in (34, 44)]
    sets = [shingles(text) for text in texts]
    buckets = collect_rare_buckets(spark, texts)
    pairs = combinations(range(len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )


def test_pruning_keeps_threshold_pairs_and_drops_dissimilar_pairs():
    config = SimilarityConfig(miss_probability=0.01)
    n_pairs = 3000
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(n_pairs, 120), dtype=np.uint64
    )

    def compute_candidate_rates(n_shared: int) -> tuple[float, float]:
        signatures, bands = compute_sketches([*hashes, *hashes[:, :n_shared]], config)
        candidates = np.flatnonzero((bands[:n_pairs] == bands[n_pairs:]).any(axis=1))
        n_retained = len(
            filter_candidate_pairs(signatures, candidates, candidates + n_pairs, config)
        )
        return len(candidates) / n_pairs, n_retained / n_pairs

    assert compute_candidate_rates(90)[1] >= 0.99
    candidate_rate, retained_rate = compute_candidate_rates(54)
    assert candidate_rate > 0.2 and retained_rate < 0.005


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(seed, 60) for seed in range(3))
    records = [(None, first), (5, first), (5, first), (7, first + " more"), (5, second)]
    records += [(None, third), (None, third.upper()), (8, None), (8, None), (9, None)]
    docs = create_df(spark, records, "doc_id long, text string")
    assert collect_rows(
        near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        (None, 5, False),
        *[(5, 5, True)] * 3,
        (7, 5, False),
        *[(8, 8, True)] * 2,
        (9, 9, True),
    ]
    deduplicated = [
        (doc_id, text and text.lower())
        for doc_id, text in collect_rows(drop_near_duplicates(docs))
    ]
    assert deduplicated == [
        (None, third),
        *sorted([(5, first), (5, second)]),
        (8, None),
        (9, None),
    ]


def test_report_matches_brute_force(spark, sample_dir):
    report = near_duplicate_report(spark, sample_dir)
    assert report.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert collect_rows(report) == brute_force(
        [doc["text"] for doc in read_sample_rows(sample_dir)]
    )


def test_rejects_zero_miss_probability():
    with pytest.raises(ValueError):
        SimilarityConfig(miss_probability=0)
