"""Stability of the report's rankings, by a Poisson bootstrap over crashes (Chamandy et al., 2012).

A crash's weight in a resample is derived from a hash of its id, so it is deterministic across
analyses and retries, and no resampled table is materialized. The weights are partially aggregated
before the shuffle, which carries only the per-candidate totals.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.operators.counting import count_rows_by, union_by_name
from wreckon.operators.joins import distinct_after_join
from wreckon.plans.report import analyses
from wreckon.sources.parquet import read_tables

_CANDIDATE = ["analysis", "body_style", "candidate"]
_OBSERVED_RESAMPLE_ID = -1
# Resamples aggregated together as columns; few enough to stay within Spark's codegen limits.
_RESAMPLES_PER_BATCH = 20
# Poisson(1) CDF scaled to the signed 32-bit hash range: upper bounds for weights 0, 1, 2, etc.
_POISSON_THRESHOLDS = [
    round(cdf * 2**32) - 2**31 - 1
    for cdf in accumulate(math.exp(-1) / math.factorial(weight) for weight in range(12))
]


def compute_crash_contributions(
    persons: DataFrame, units: DataFrame, charges: DataFrame
) -> DataFrame:
    """Compute the `count` each `crash_id` adds to each candidate in analyses 3, 4, 5, 6 and 8."""
    colors = analyses.top_colors(units.distinct())
    states = analyses.leading_plate_states(units)
    speeders = analyses.filter_licensed_speeders(
        persons, units, charges, colors, states
    )
    occupants = analyses.styles_with_ethnicity(persons, units).dropna(subset="crash_id")
    distinct_specs = {
        3: (persons.filter(crash.is_female()), "drvr_lic_state_id"),
        4: (
            analyses.units_with_injury(persons, units.filter(crash.has_make())),
            "veh_make_id",
        ),
        5: (
            occupants,
            "prsn_ethnicity_id",
            F.col("veh_body_styl_id").alias("body_style"),
        ),
        6: (analyses.alcohol_positive_in_cars(persons, units), "drvr_zip"),
    }

    def select_candidates(
        number: int, df: DataFrame, column: str, *group_cols: Column
    ) -> DataFrame:
        candidate = F.col(column).alias("candidate")
        return df.select(
            F.lit(number).alias("analysis"), *group_cols, candidate, "crash_id"
        )

    dfs = [
        distinct_after_join(select_candidates(number, *spec))
        for number, spec in distinct_specs.items()
    ]
    speeding = select_candidates(8, speeders, "veh_make_id")
    dfs.append(count_rows_by(speeding, speeding.columns, "count"))
    return union_by_name(dfs).fillna({"count": 1})


def bootstrap_inclusion_rates(
    contributions: DataFrame, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate how often each candidate from `compute_crash_contributions` appears in the report.

    Returns its `observed` count, whether it is `listed` in the report, and `listed_share`, the
    fraction of resamples in which it would be listed.
    """
    if resamples < 1:
        raise ValueError(f"resamples must be at least 1, got {resamples}")
    window = Window.partitionBy("analysis", "body_style", "resample")
    dense_rank = F.dense_rank().over(window.orderBy(F.desc("total")))
    row_number = F.row_number().over(window.orderBy(F.desc("total"), "candidate"))
    analysis = F.col("analysis")
    is_observed = F.col("resample") == _OBSERVED_RESAMPLE_ID
    is_listed = (
        F.when(analysis == 3, row_number == 1)
        .when(analysis == 4, dense_rank.between(*analyses.INJURY_RANK_RANGE))
        .when(analysis == 5, dense_rank == 1)
        .otherwise(row_number <= analyses.TOP_N)
    )
    return (
        _compute_resample_totals(contributions, resamples, seed)
        .filter("total > 0")
        .withColumn("listed", is_listed)
        .groupBy(*_CANDIDATE)
        .agg(
            F.max(F.when(is_observed, F.col("total"))).alias("observed"),
            F.bool_or(is_observed & F.col("listed")).alias("listed"),
            (F.count_if(~is_observed & F.col("listed")) / resamples).alias(
                "listed_share"
            ),
        )
    )


def _compute_resample_totals(
    contributions: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Compute each candidate's `total` per `resample`; `_OBSERVED_RESAMPLE_ID` is unweighted."""
    batch_start = F.col("first")
    crash_hash = F.xxhash64(F.lit(seed), "crash_id")
    draws = {
        f"draw_{i}": F.shiftright(F.xxhash64("lot", batch_start + i), 32)
        for i in range(_RESAMPLES_PER_BATCH)
    }
    totals = [F.sum(F.col("count") * _poisson_weight(F.col(draw))) for draw in draws]
    num_partitions = int(
        contributions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        contributions.withColumn("lot", crash_hash)
        .repartition(num_partitions, "lot", "candidate")
        .withColumn(
            "first", F.explode(F.lit(list(range(0, resamples, _RESAMPLES_PER_BATCH))))
        )
        .withColumns(draws)
        .groupBy(*_CANDIDATE, "first")
        .agg(F.array(F.when(batch_start == 0, F.sum("count")), *totals).alias("totals"))
        .select(*_CANDIDATE, "first", F.posexplode("totals").alias("index", "total"))
        .withColumn("resample", batch_start + F.col("index") - 1)
        .filter(F.col("resample") < resamples)
    )


def _poisson_weight(draw: Column) -> Column:
    """Map a uniform 32-bit value to a Poisson(1) weight by counting the thresholds it exceeds."""
    return sum((draw > threshold).cast("int") for threshold in _POISSON_THRESHOLDS)


def ranking_confidence(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate the bootstrap probability that each state, make, ethnic group or zip is listed."""
    tables = read_tables(spark, data_dir, "primary_person", "units", "charges")
    return bootstrap_inclusion_rates(
        compute_crash_contributions(*tables), resamples, seed
    )
