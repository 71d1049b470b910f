import math
from datetime import datetime

import pytest

from tests.support import assert_matches_sql, collect_rows, table, values
from wreckon.models.forecast import county_crash_forecast, forecast_crashes
from wreckon.plain_sql import load_statement
from wreckon.sources.parquet import read_table


def test_actuals_and_baselines_match_sql_and_forecasts_are_finite(spark, any_dir):
    forecast_df = county_crash_forecast(spark, any_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), any_dir, load_statement("forecast_baselines")
    )
    assert all(0 <= forecast < math.inf for forecast in values(forecast_df, "forecast"))


@pytest.mark.parametrize("percent", [0, 15, 33])
@pytest.mark.parametrize("county", ["county", "'Ash'"])
def test_forecast_outperforms_mean_baseline_with_skewed_timestamps(
    spark, large_sample_dir, percent, county
):
    is_misdated = f"pmod(hash(crash_id), 100) < {percent}"
    crashes = read_table(spark, large_sample_dir, "crashes").selectExpr(
        "crash_id",
        f"if({is_misdated}, TIMESTAMP_NTZ '2023-05-05 12:00', crash_ts) AS crash_ts",
        f"if({is_misdated}, {county}, county) AS county",
    )
    sse_exprs = [f"sum(pow({name} - actual, 2))" for name in ("forecast", "baseline")]
    metrics_df = forecast_crashes(crashes, 2024).selectExpr(
        *sse_exprs, "sum(forecast) / sum(actual)"
    )
    forecast_sse, baseline_sse, forecast_to_actual_ratio = metrics_df.first()
    assert forecast_sse <= 0.8 * baseline_sse
    assert forecast_to_actual_ratio == pytest.approx(1, abs=0.05)


def test_extrapolates_trend_and_seasonality_despite_outlier_date_without_leakage(spark):
    def compute_expected_count(month_nbr: int) -> float:
        return 100 * math.exp(
            month_nbr / 60 + 0.3 * math.sin(month_nbr * math.tau / 12)
        )

    history = [
        datetime(2022 + month_nbr // 12, month_nbr % 12 + 1, 15)
        for month_nbr in range(24)
        for _ in range(int(compute_expected_count(month_nbr)))
    ]
    timestamps = [*history, datetime(1902, 1, 1), None, *[datetime(2024, 1, 1)] * 900]
    crashes = [
        {"crash_id": i, "county": "Ash", "crash_ts": ts}
        for i, ts in enumerate(timestamps)
    ]
    forecast_df = forecast_crashes(table(spark, "crashes", crashes), 2024)
    rows = collect_rows(forecast_df, "crash_month", "forecast")
    expected = [compute_expected_count(month_nbr) for month_nbr in range(24, 36)]
    assert [forecast for _, forecast in rows] == pytest.approx(expected, rel=0.02)
