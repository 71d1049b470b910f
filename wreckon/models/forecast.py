"""One-year forecasts of monthly crash counts per county, based on earlier years.

Small counties have too few crashes to estimate their own seasonality. Trend and seasonality are
therefore fitted on pooled counts, and the forecast is allocated by each county's historical share.

All months are included, but a robust loss keeps outliers from distorting the fit or the county
shares, such as a month inflated by misdated reports or an invalid date from a century ago.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.plans.timelines.trends import crashes_per_month
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize

_SEASONAL_HARMONICS = (1, 2)
_IRLS_ITERATIONS = 30
# In log space: the prior scale of yearly trend and seasonal terms, and the residual scale floor.
_PRIOR_EFFECT_SCALE = 0.2
_MIN_RESIDUAL_SCALE = 0.01
# A month whose residual is this many times the residual scale gets a weight of 0.25.
_TOLERANCE = 4


def forecast_crashes(crashes: DataFrame, year: int) -> DataFrame:
    """Return monthly `actual`, `baseline` and `forecast` in `year` for counties with earlier data.

    The baseline is the county's unweighted monthly mean since the first crash in any county. Both
    the baseline and the forecast use only data from before `year`.
    """
    counts = materialize(crashes_per_month(crashes.dropna(subset="county")))
    # Months are numbered so that January of `year` is 0.
    month_nbr = (F.year("crash_month") - year) * 12 + F.month("crash_month") - 1
    history = counts.withColumn("month_nbr", month_nbr).filter(F.col("month_nbr") < 0)
    monthly_rows = (
        history.groupBy("month_nbr").sum("crashes").orderBy("month_nbr").collect()
    )
    months, totals = np.array(monthly_rows or [(-1, 1)]).T
    coefs, weights = _fit_robust_regression(months, np.log(totals))

    # Cap each month's contribution to the county shares at its fitted total.
    weighted_totals = weights * np.minimum(
        np.exp(_build_design_matrix(months) @ coefs), totals
    )
    contribution = F.col("crashes") * _lookup_by_month(
        months, weighted_totals / weighted_totals.sum() / totals
    )
    horizon = np.arange(12)
    return (
        history.groupBy("county")
        .agg(F.sum("crashes").alias("past_crashes"), F.sum(contribution).alias("share"))
        .withColumn("month_nbr", F.explode(F.lit(horizon.tolist())))
        .withColumn("crash_month", F.add_months(F.lit(date(year, 1, 1)), "month_nbr"))
        .join(counts, ["county", "crash_month"], "left")
        .select(
            "county",
            "crash_month",
            F.coalesce("crashes", F.lit(0)).alias("actual"),
            (F.col("past_crashes") / -int(months[0])).alias("baseline"),
            (
                F.col("share")
                * _lookup_by_month(
                    horizon, np.exp(_build_design_matrix(horizon) @ coefs)
                )
            ).alias("forecast"),
        )
    )


def _lookup_by_month(months: np.ndarray, values: np.ndarray) -> Column:
    return F.map_from_arrays(F.lit(months.tolist()), F.lit(values.tolist()))[
        F.col("month_nbr")
    ]


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    """Build one row per month with the intercept, time in years and seasonal Fourier terms."""
    angles = np.outer(months, _SEASONAL_HARMONICS) * math.tau / 12
    return np.column_stack(
        [np.ones(len(months)), months / 12, np.sin(angles), np.cos(angles)]
    )


def _fit_robust_regression(
    months: np.ndarray, log_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit by IRLS with the Geman-McClure loss. Return the coefficients and per-month weights.

    The trend is initialized to the median year-over-year change, which is robust to outliers. A
    weak L2 penalty stabilizes the trend and seasonal terms when there are few months.
    """
    _, current_idx, prior_year_idx = np.intersect1d(
        months, months + 12, return_indices=True
    )
    design = _build_design_matrix(months)
    coefs = np.zeros(design.shape[1])
    coefs[1] = np.median([0, *(log_counts[current_idx] - log_counts[prior_year_idx])])
    coefs[0] = np.median(log_counts - design @ coefs)
    l2_penalty = np.diag(np.arange(len(coefs)) > 0) / _PRIOR_EFFECT_SCALE**2
    for _ in range(_IRLS_ITERATIONS):
        residuals = log_counts - design @ coefs
        scale = max(
            1.48 * np.median(np.abs(residuals)),
            _MIN_RESIDUAL_SCALE,
            1 / len(months) ** 2,
        )
        weights = (1 + (residuals / (_TOLERANCE * scale)) ** 2) ** -2
        weighted_design = design.T * weights / scale**2
        coefs = np.linalg.solve(
            weighted_design @ design + l2_penalty, weighted_design @ log_counts
        )
    return coefs, weights


def county_crash_forecast(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return each county's out-of-sample monthly forecast for `year` with the actual counts."""
    return forecast_crashes(read_table(spark, data_dir, "crashes"), year)
