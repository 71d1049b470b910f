"""Test approximate aggregations and samples against exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import ceil

import pytest

from tests.support import (
    assert_matches_sql,
    run_duckdb,
    create_df,
    collect_rows,
    values,
)
from wreckon.plain_sql import load_statement
from wreckon.plans.estimates import audit_sample, sketched
from wreckon.sources.parquet import read_table


def test_approx_crashes_per_make_are_within_tolerance(spark, any_dir):
    exact = run_duckdb(any_dir, load_statement("exact_crashes_per_make")).fetchall()
    expected = pytest.approx({row[:2]: row[2] for row in exact}, rel=0.05, abs=2)
    estimates = collect_rows(sketched.approx_crashes_per_make(spark, any_dir))
    assert {row[:2]: row[2] for row in estimates} == expected


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, large_sample_dir):
    units_df = read_table(spark, large_sample_dir, "units")
    estimates_df = sketched.estimate_crashes_by_make(
        units_df.union(units_df).repartition(7)
    )
    assert collect_rows(estimates_df) == collect_rows(
        sketched.estimate_crashes_by_make(units_df)
    )


def test_approx_vins_by_period_are_accurate_and_use_compact_sketches(
    spark, any_dir, tmp_path
):
    sql = load_statement("exact_vins_by_period")
    exact = dict(run_duckdb(any_dir, sql).fetchall())
    estimates = collect_rows(
        sketched.approx_vins_by_period(spark, any_dir, str(tmp_path))
    )
    assert dict(estimates) == pytest.approx(exact, rel=0.05, abs=3)

    sketches_df = spark.read.parquet(str(tmp_path / "monthly_vin_sketches"))
    assert sketches_df.count() == sum("-" in period for period in exact)
    assert sketches_df.filter("length(sketch) > 17000").isEmpty()
    assert collect_rows(sketched.estimate_vins_by_period(sketches_df)) == estimates


def assert_quantiles_within_tolerance(spark, data_dir: str) -> None:
    sql = load_statement("sorted_report_delays")
    delays_by_county = dict(run_duckdb(data_dir, sql).fetchall())
    actual = collect_rows(sketched.approx_report_delay_quantiles(spark, data_dir))
    assert len(actual) == len(delays_by_county)
    for county, crash_count, *quantiles in actual:
        delays = delays_by_county[county]
        assert crash_count == len(delays) and quantiles == sorted(quantiles)
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low_rank = bisect_left(delays, delay)
            high_rank = bisect_right(delays, delay)
            assert low_rank < high_rank
            assert (
                low_rank / crash_count - 0.005
                <= probability
                <= high_rank / crash_count + 0.005
            )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    assert_quantiles_within_tolerance(spark, any_dir)


def test_delay_quantiles_stay_within_tolerance_when_sketch_is_compressed(
    spark, large_sample_dir
):
    assert_quantiles_within_tolerance(spark, large_sample_dir)


def test_frequent_charges_match_exact_counts(spark, any_dir):
    frequent_df = sketched.approx_frequent_charges(spark, any_dir).toDF(
        "charge_text", "row_count"
    )
    assert_matches_sql(frequent_df, any_dir, load_statement("exact_frequent_charges"))


def test_finds_charges_at_frequency_threshold_among_many_rare_values(spark):
    texts = ["early"] * 100 + [str(number) for number in range(19_701)]
    charges_df = create_df(
        spark, zip(texts + ["short"] * 99 + ["Late", "late"] * 50), "charge string"
    )
    assert collect_rows(sketched.common_charges(charges_df)) == [
        ("EARLY", 100),
        ("LATE", 100),
    ]


def test_stratified_sample_has_exact_sizes_and_weights(spark, any_dir):
    sql = load_statement("crash_strata")
    strata = dict(run_duckdb(any_dir, sql).fetchall())
    stratum_sizes = Counter(strata.values())
    expected_sizes = {
        name: ceil(size / audit_sample.SAMPLING_INTERVALS[name])
        for name, size in stratum_sizes.items()
    }

    sample = collect_rows(audit_sample.stratified_crash_sample(spark, any_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(stratum for _, stratum, _ in sample) == expected_sizes
    for crash_id, stratum, weight in sample:
        assert (stratum, weight) == (
            strata[crash_id],
            stratum_sizes[stratum] / expected_sizes[stratum],
        )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    persons_df = spark.range(200_001).selectExpr(
        "id AS crash_id", "'NA' AS prsn_injry_sev_id"
    )

    def sample_crash_ids(df, seed: int) -> list[int]:
        return values(audit_sample.sample_crashes(df, seed=seed), "crash_id")

    sampled_ids = sample_crash_ids(persons_df, seed=1)
    assert len(sampled_ids) == 10_001
    assert bisect_left(sampled_ids, 100_000) / len(sampled_ids) == pytest.approx(
        0.5, abs=0.02
    )
    assert (
        sample_crash_ids(persons_df.union(persons_df).repartition(5), seed=1)
        == sampled_ids
    )
    assert sample_crash_ids(persons_df, seed=2) != sampled_ids
