"""Adjusted risk estimates. Raw crash counts mostly reflect exposure: who drives most, and where."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon import codes
from wreckon.functions import crash
from wreckon.functions.aggregates import any_row
from wreckon.operators.joins import flag_matches, build_lookup
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_tables
from wreckon.sources.scratch import materialize


def seat_belt_risk_ratios(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Compute the injury risk ratio of unbelted to belted occupants per body style.

    `crude_ratio` is unstratified. `adjusted_ratio` stratifies by vehicle damage rating and pools
    the strata (Mantel and Haenszel, 1959), so it isn't inflated if unbelted occupants also have
    more severe crashes. Persons with an unknown restraint or outcome are excluded.
    """
    restraint = F.col("prsn_rest_id")
    injured = crash.is_injured()
    groups = {
        "unbelted": restraint == codes.NO_RESTRAINT,
        "belted": restraint == codes.BELTED,
    }
    groups |= {
        f"{name}_hurt": is_member & injured for name, is_member in groups.items()
    }
    eligible = persons.filter(
        (injured | crash.is_uninjured()) & (groups["unbelted"] | groups["belted"])
    )
    per_unit = build_lookup(
        eligible.distinct(),
        UNIT_KEY,
        *[F.count_if(groups[name]).alias(name) for name in groups],
    )

    def weighted_risk(group: str, other: str) -> Column:
        return F.col(f"{group}_hurt") * (F.col(other) / (F.col(group) + F.col(other)))

    stratum = ["veh_body_styl_id", "veh_dmag_scl_1_id"]
    totals = [F.sum(name).alias(name) for name in groups]
    unbelted_risk = weighted_risk("unbelted", "belted")
    belted_risk = weighted_risk("belted", "unbelted")
    return (
        units.select(*UNIT_KEY, *stratum)
        .distinct()
        .join(per_unit, UNIT_KEY)
        .groupBy(*stratum)
        .agg(*totals)
        .groupBy("veh_body_styl_id")
        .agg(
            *totals,
            F.try_divide(F.sum(unbelted_risk), F.sum(belted_risk)).alias(
                "adjusted_ratio"
            ),
        )
        .withColumn("crude_ratio", F.try_divide(unbelted_risk, belted_risk))
    )


def belt_risk_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative injury risk of unbelted occupants by body style, adjusted for damage."""
    return seat_belt_risk_ratios(
        *read_tables(spark, data_dir, "primary_person", "units")
    )


def fault_ratios(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Count at-fault (`blamed`) and not-at-fault (`blameless`) drivers by gender and age decade.

    Includes only two-unit collisions in which one unit has a contributing factor and the other is
    recorded as having none ('NA'). Not-at-fault drivers are involved by chance, so they estimate a
    group's share of traffic (quasi-induced exposure). A `fault_ratio` above 1 means the group
    causes more collisions than its exposure predicts.
    """
    at_fault = F.col("blamed")
    unit = F.col("unit_nbr")
    no_factor = any_row(F.col("contrib_factr_id") == codes.NOT_AVAILABLE)
    fault_flag = F.when(any_row(crash.is_known("contrib_factr_id")), True).when(
        no_factor, False
    )
    unit_faults = (
        units.dropna(subset=UNIT_KEY).groupBy(*UNIT_KEY).agg(fault_flag.alias("blamed"))
    )
    has_sole_fault = (F.count_if(at_fault) == 1) & (F.count_if(~at_fault) == 1)
    collisions = build_lookup(
        unit_faults,
        CRASH_KEY,
        ((F.count("*") == 2) & has_sole_fault).alias("clear_cut"),
        F.max(F.when(at_fault, unit)).alias("blamed_unit"),
        F.max(F.when(~at_fault, unit)).alias("blameless_unit"),
    )
    age_from = (F.floor(crash.known_age() / 10) * 10).cast("int").alias("age_from")
    drivers = persons.filter(crash.is_driver()).select(
        *UNIT_KEY, "prsn_gndr_id", age_from
    )
    roles = {role: unit == F.col(f"{role}_unit") for role in ("blamed", "blameless")}
    return (
        drivers.distinct()
        .join(collisions.filter("clear_cut"), CRASH_KEY)
        .filter(roles["blamed"] | roles["blameless"])
        .groupBy("prsn_gndr_id", "age_from")
        .agg(*[F.count_if(has_role).alias(role) for role, has_role in roles.items()])
        .withColumn("fault_ratio", F.try_divide("blamed", "blameless"))
    )


def fault_ratio_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute at-fault collisions relative to traffic exposure, by age group and gender."""
    return fault_ratios(*read_tables(spark, data_dir, "primary_person", "units"))


def smooth_road_injury_rates(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Estimate each road's share of injury crashes, smoothed to reduce small-sample noise.

    `smoothed_share` shrinks the road's observed share towards the overall mean, less so the more
    crashes it has (empirical Bayes; Marshall, 1991). `excess_injury_crashes` is the number that
    would be avoided if the road had the mean share.
    """
    road_crashes = crashes.select("crash_id", "road_id").dropna().distinct()
    roads = materialize(
        flag_matches(
            road_crashes, persons.filter(crash.is_injured()), CRASH_KEY, "hurt"
        )
        .groupBy("road_id")
        .agg(F.count("*").alias("crashes"), F.count_if("hurt").alias("injury_crashes"))
    )

    n = F.col("crashes")
    share = F.col("injury_crashes") / F.col("crashes")
    mean = F.sum("injury_crashes") / F.sum(n)
    within_var = mean * (1 - mean)
    between_var = F.sum(n * share**2) / F.sum(n) - mean**2 - within_var / F.avg(n)
    prior_var = F.greatest(between_var, F.lit(0))
    overall = F.struct(
        mean.alias("mean"), within_var.alias("chance"), prior_var.alias("real")
    )

    mean, within_var, prior_var = (
        F.col("overall")[name] for name in ("mean", "chance", "real")
    )
    weight = F.coalesce(F.try_divide(prior_var, prior_var + within_var / n), F.lit(0))
    return roads.withColumn("overall", roads.select(overall).scalar()).select(
        *roads.columns,
        (mean + weight * (share - mean)).alias("smoothed_share"),
        (n * weight * (share - mean)).alias("excess_injury_crashes"),
    )


def road_injury_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate excess injury crashes per road, to prioritize roads for repair."""
    return smooth_road_injury_rates(
        *read_tables(spark, data_dir, "crashes", "primary_person")
    )
