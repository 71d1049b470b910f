from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import create_df, collect_rows
from wreckon.llm import mixing
from wreckon.llm.mixing import (
    mix_sources,
    schedule_pfair_period,
    compute_temperature_weights,
)
from wreckon.llm.queries import mixing_schedule

SIZES = {"web": 900, "books": 70, None: 25, "code": 3}


def corpus(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size)]
    return create_df(spark, enumerate(sources), "doc_id long, source string")


def max_deviation(schedule: list, weights: dict) -> Fraction:
    allocated, max_lag = Counter(), 0
    for n_slots, source in enumerate(schedule, 1):
        allocated[source] += 1
        ideal = {
            name: Fraction(n_slots * w, sum(weights.values()))
            for name, w in weights.items()
        }
        max_lag = max(
            max_lag, *(abs(allocated[name] - ideal[name]) for name in weights)
        )
    return max_lag


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_pfair_deviation_is_less_than_one_block(quotas):
    assert max_deviation(schedule_pfair_period(quotas) * 2, dict(enumerate(quotas))) < 1


def test_stream_is_contiguous_fair_and_repeats_only_exhausted_sources(spark):
    weights = {"web": 0.45, "books": 0.3, None: 0.2, "code": 0.05, "absent": 5}
    mixed_df = mix_sources(corpus(spark), weights, block_docs=3)
    stream = mixed_df.orderBy("position").collect()
    assert [(row.position, row.slot) for row in stream] == [
        (i, i // 3) for i in range(999)
    ]
    blocks = [row.source for row in stream[::3]]
    assert all(row.source == blocks[row.slot] for row in stream)
    assert max_deviation(blocks, {"web": 9, "books": 6, None: 4, "code": 1}) < 1
    assert len({(row.doc_id, row.epoch) for row in stream}) == len(stream)
    for source, size in SIZES.items():
        epochs = [row.epoch for row in stream if row.source == source]
        assert epochs == [i // size for i in range(len(epochs))]
    assert collect_rows(
        mix_sources(corpus(spark).repartition(7), weights, block_docs=3)
    ) == collect_rows(mixed_df)


def test_duplicate_rows_and_null_ids_get_distinct_positions(spark):
    docs = create_df(
        spark, [(1, "a"), (1, "a"), (None, "a"), (2, "b")], "doc_id long, source string"
    )
    mixed_df = mix_sources(docs, {"a": 1, "b": 0}, block_docs=1)
    assert collect_rows(mixed_df, "doc_id", "epoch") == [(None, 0), (1, 0), (1, 0)]
    assert collect_rows(mixed_df, "position") == [(0,), (1,), (2,)]


def test_temperature_weights_downsample_large_and_upsample_small_sources_within_bounds(
    spark,
):
    weights = compute_temperature_weights(corpus(spark), resolution=1000)
    assert weights == {"web": 665, "books": 186, None: 100, "code": 12}


def test_rare_source_is_retained_in_large_corpus(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "IF(id < 2, 'rare', 'web') AS source"
    )
    stream = mix_sources(docs, compute_temperature_weights(docs)).toArrow()
    assert sorted(stream["position"].to_pylist()) == list(range(200_000))
    doc_counts = Counter(stream["doc_id"].to_pylist())
    assert 4 <= doc_counts[0] == doc_counts[1] <= 6


@pytest.mark.parametrize(("n_web", "length"), [(1, 44), (38, 48)])
def test_every_source_gets_a_block_in_small_corpus(spark, n_web, length):
    sources = [*"abcdefghij", *["web"] * n_web]
    docs = create_df(spark, enumerate(sources), "doc_id long, source string")
    stream = mix_sources(docs, compute_temperature_weights(docs)).collect()
    assert {row.source for row in stream} == set(sources)
    assert sorted(row.position for row in stream) == list(range(length))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 90), min_size=1, max_size=9),
    st.integers(1, 50),
)
def test_fast_forward_matches_sequential_schedule(quotas, chunk_size):
    schedule = schedule_pfair_period(quotas)
    allocated = [0] * len(quotas)
    for end in range(chunk_size, len(schedule) + 1, chunk_size):
        allocated = mixing._fast_forward_schedule(quotas, allocated, end)
        assert allocated == [
            schedule[:end].count(source) for source in range(len(quotas))
        ]


def test_chunked_scheduling_matches_single_pass(spark, monkeypatch):
    weights = compute_temperature_weights(corpus(spark))
    expected = collect_rows(mix_sources(corpus(spark), weights))
    monkeypatch.setattr(mixing, "_STRETCH", 67)
    assert collect_rows(mix_sources(corpus(spark), weights)) == expected


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": 1, "books": 2**0.5}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(corpus(spark), weights)


def test_schedule_length_matches_sample_size(spark, sample_dir):
    assert collect_rows(mixing_schedule(spark, sample_dir), "position") == [
        (i,) for i in range(1000)
    ]
