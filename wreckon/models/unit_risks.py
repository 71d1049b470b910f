"""Injury and alcohol risk models for each unit. Ethnicity is never used as a feature.

Each table is aggregated to one row per unit before joining. Conflicting codes are resolved by
taking the maximum, so results don't depend on row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon import codes
from wreckon.functions import clock, crash
from wreckon.functions.aggregates import any_row
from wreckon.models.training import with_probability
from wreckon.plans.timelines.histories import crash_times
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_tables

_VEHICLE_FEATURES = [
    "veh_body_styl_id",
    "veh_dmag_scl_1_id",
    "veh_dmag_scl_2_id",
    "contrib_factr_id",
]
_OCCUPANT_FEATURES = ["unbelted", "decade_of_age", "several_occupants"]


def _build_vehicle_features(units: DataFrame) -> DataFrame:
    return units.groupBy(*UNIT_KEY).agg(
        *[F.max(name).alias(name) for name in _VEHICLE_FEATURES]
    )


def _build_occupant_features(persons: DataFrame, **extra_aggs: Column) -> DataFrame:
    return (
        persons.dropna(subset=UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(
            any_row(F.col("prsn_rest_id") == codes.NO_RESTRAINT).alias("unbelted"),
            F.floor(F.max(crash.known_age()) / 10).alias("decade_of_age"),
            any_row(F.col("prsn_nbr") > 1).alias("several_occupants"),
            *[expr.alias(name) for name, expr in extra_aggs.items()],
        )
    )


def _aggregate_label(is_positive: Column, is_negative: Column) -> Column:
    """Return true if any row is positive, otherwise false if any is negative, otherwise null."""
    return F.when(any_row(is_positive), True).when(any_row(is_negative), False)


def predict_injury_risk(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Predict the probability of any occupant injury for each unit with a known outcome."""
    occupants = _build_occupant_features(
        persons,
        injured=_aggregate_label(crash.is_injured(), crash.is_uninjured()),
        alcohol=any_row(crash.tested_positive()),
    )
    examples = occupants.dropna(subset="injured").join(
        _build_vehicle_features(units), UNIT_KEY
    )
    feature_cols = [*_VEHICLE_FEATURES, *_OCCUPANT_FEATURES, "alcohol"]
    scored = with_probability(examples, "injured", feature_cols)
    return scored.select(*UNIT_KEY, "injured", "held_out", "probability")


def injury_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's predicted injury probability with the actual outcome."""
    return predict_injury_risk(*read_tables(spark, data_dir, "primary_person", "units"))


def predict_alcohol_risk(
    persons: DataFrame, units: DataFrame, crashes: DataFrame
) -> DataFrame:
    """Predict the probability of a positive alcohol test for each unit with a person record.

    Only tested units are used for training. If officers mostly test people they suspect, selection
    bias inflates the estimates for untested units.
    """
    tested_negative = F.col("prsn_alc_rslt_id") == codes.ALCOHOL_NEGATIVE
    occupants = _build_occupant_features(
        persons,
        tested_positive=_aggregate_label(crash.tested_positive(), tested_negative),
        hurt=any_row(crash.is_injured()),
        man=any_row(F.col("prsn_gndr_id") == codes.MALE),
    )
    time_features = {
        "two_hours": F.floor(F.hour("crash_ts") / 2),
        "weekday": F.weekday(clock.day_of("crash_ts")),
    }
    examples = (
        occupants.join(_build_vehicle_features(units), UNIT_KEY, "left")
        .join(crash_times(crashes), CRASH_KEY, "left")
        .withColumns({**time_features, "first_unit": F.col("unit_nbr") == 1})
    )
    feature_cols = [
        *_OCCUPANT_FEATURES,
        "hurt",
        "man",
        "contrib_factr_id",
        "first_unit",
        *time_features,
    ]
    examples = examples.select(*UNIT_KEY, "tested_positive", *feature_cols)
    scored = with_probability(examples, "tested_positive", feature_cols)
    return scored.select(*UNIT_KEY, "tested_positive", "held_out", "probability")


def alcohol_result_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a positive alcohol test for tested and untested units."""
    return predict_alcohol_risk(
        *read_tables(spark, data_dir, "primary_person", "units", "crashes")
    )
