"""Tests for the statistical methods, using synthetic data with known ground truth."""

from datetime import date, datetime

import pytest

from tests.support import run_duckdb, collect_rows, table
from wreckon.plans.statistics import risks
from wreckon.plans.timelines.backlog import nowcast_crashes, report_backlog_nowcast


def make_severity(injured: bool) -> dict:
    return {"prsn_injry_sev_id": "POSSIBLE INJURY" if injured else "NOT INJURED"}


def make_table_with_crash_ids(spark, table_name: str, records: list[dict]):
    unit_key = {} if table_name == "crashes" else {"unit_nbr": 1}
    return table(
        spark,
        table_name,
        [unit_key | {"crash_id": n} | row for n, row in enumerate(records)],
    )


def test_adjusted_risk_ratio_removes_confounding_by_damage(spark):
    # Injury risk is doubled without a belt in both damage strata, but most unbelted cases are severe.
    groups = [
        ("DAMAGED 1", "BELTED", 100, 10),
        ("DAMAGED 1", "NONE", 10, 2),
        ("DAMAGED 6", "BELTED", 10, 4),
        ("DAMAGED 6", "NONE", 100, 80),
    ]
    cases = [
        (damage, restraint, n < injuries)
        for damage, restraint, size, injuries in groups
        for n in range(size)
    ]
    persons = [
        make_severity(injured) | {"prsn_rest_id": restraint}
        for _, restraint, injured in cases
    ]
    units = [{"veh_dmag_scl_1_id": damage} for damage, _, _ in cases]
    (result,) = risks.seat_belt_risk_ratios(
        make_table_with_crash_ids(spark, "primary_person", persons),
        make_table_with_crash_ids(spark, "units", units),
    ).collect()
    assert (result.adjusted_ratio, result.crude_ratio) == pytest.approx((2, 82 / 14))


def test_fault_is_counted_only_when_other_unit_is_recorded_as_not_at_fault(spark):
    young, old = {"prsn_age": 19}, {"prsn_age": 55}
    collisions = [(young, old, "NA")] * 6 + [(old, young, "NA")] * 2
    collisions += [(old, young, factor) for factor in (None, "UNKNOWN", "DROWSY")]
    persons, units = [], []
    for crash_id, (first_driver, second_driver, factor) in enumerate(collisions):
        for unit_nbr, (person, unit_factor) in enumerate(
            [(first_driver, "TOO FAST"), (second_driver, factor)]
        ):
            key = {"crash_id": crash_id, "unit_nbr": unit_nbr}
            persons.append(key | person | {"prsn_nbr": 1})
            units.append(key | {"contrib_factr_id": unit_factor})
    ratios_df = risks.fault_ratios(
        table(spark, "primary_person", persons), table(spark, "units", units)
    )
    assert collect_rows(ratios_df) == [(None, 10, 6, 2, 3), (None, 50, 2, 6, 1 / 3)]


def test_smoothing_shrinks_small_samples_more_than_large_samples(spark):
    road_counts = {
        1: (2, 2),
        2: (200, 100),
        **{road_id: (200, 50 + road_id) for road_id in range(3, 9)},
    }
    cases = [
        (road_id, n < injuries)
        for road_id, (size, injuries) in road_counts.items()
        for n in range(size)
    ]
    smoothed_df = risks.smooth_road_injury_rates(
        make_table_with_crash_ids(
            spark, "crashes", [{"road_id": road_id} for road_id, _ in cases]
        ),
        make_table_with_crash_ids(
            spark, "primary_person", [make_severity(injured) for _, injured in cases]
        ),
    )
    rates = dict(collect_rows(smoothed_df, "road_id", "smoothed_share"))
    assert rates[3] < rates[1] < rates[2] < 0.5


def test_nowcast_is_exact_for_constant_delay_distribution(spark):
    crashes = [
        {
            "crash_ts": datetime(2024, month, 28),
            "reported_ts": datetime(2024, month + delay, 28),
        }
        for month in range(1, 5)
        for delay in [0, 0, 1, 2] * month
    ]
    nowcast_df = nowcast_crashes(
        make_table_with_crash_ids(spark, "crashes", crashes),
        last_month=date(2024, 4, 1),
    )
    assert [
        row[1:]
        for row in collect_rows(nowcast_df, "crash_month", "completeness", "expected")
    ] == [pytest.approx(row) for row in [(1, 4), (1, 8), (0.75, 12), (0.5, 16)]]


def test_nowcast_uses_historical_share_for_county_with_no_reports_yet(spark):
    crashes = [
        {
            "county": county,
            "crash_ts": datetime(2024, month, 9),
            "reported_ts": datetime(2024, reported_month, 9),
        }
        for month in range(1, 4)
        for county, reported_month in [
            ("Ash", month),
            ("Ash", month + 1),
            ("Birch", month + 1),
        ]
        * 5
        if reported_month < 4
    ]
    nowcast_df = nowcast_crashes(make_table_with_crash_ids(spark, "crashes", crashes))
    (march_row,) = nowcast_df.filter(
        "county = 'Birch' AND crash_month = '2024-03-01'"
    ).collect()
    assert (march_row.reported, march_row.expected) == (0, pytest.approx(10 * 10 / 35))


@pytest.mark.parametrize(
    ("given", "month"), [(date(2024, 6, 1), "2024-06-01"), (None, "2024-12-01")]
)
def test_nowcast_corrects_most_of_the_undercount_and_preserves_crash_total(
    spark, large_sample_dir, given, month
):
    nowcast_df = report_backlog_nowcast(spark, large_sample_dir, given)
    latest_month_df = nowcast_df.filter(f"crash_month = '{month}'")
    reported, expected, eventual = (
        latest_month_df.groupBy().sum("reported", "expected", "eventual").first()
    )
    assert abs(expected - eventual) < (eventual - reported) / 2
    crash_count_row = run_duckdb(
        large_sample_dir, "SELECT count(DISTINCT crash_id) FROM crashes"
    ).fetchone()
    assert collect_rows(nowcast_df.groupBy().sum("eventual")) == [crash_count_row]
