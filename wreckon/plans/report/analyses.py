"""The eight analyses as lazy DataFrame transformations. Duplicate input rows don't affect results.

Pass `per` to run an analysis per group. Its columns must be present and non-null in every input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wreckon.codes import NOT_AVAILABLE
from wreckon.functions import crash
from wreckon.functions.predicates import other_than
from wreckon.operators.counting import count_distinct_by, count_rows_by, union_by_name
from wreckon.operators.joins import distinct_after_join, build_lookup, semi_join
from wreckon.operators.ranking import (
    flag_in_top_k,
    filter_in_top_k,
    filter_rank_range,
    top_k,
    top_per_group,
)
from wreckon.schemas import CRASH_KEY, UNIT_KEY

GroupKeys = Sequence[str]

INJURY_RANK_RANGE = (5, 15)
TOP_N = 5


def crashes_with_man_killed(persons: DataFrame, per: GroupKeys = ()) -> DataFrame:
    """Analysis 1: find crashes with a male fatality. Null crash ids collapse into one row."""
    return persons.filter(crash.is_male_fatality()).select(*per, "crash_id").distinct()


def crashed_two_wheelers(units: DataFrame, per: GroupKeys = ()) -> DataFrame:
    """Analysis 2: list distinct two-wheeler VINs, without normalizing or validating them."""
    return units.filter(crash.is_two_wheeler()).select(*per, "vin").dropna().distinct()


def states_by_female_crashes(
    persons: DataFrame, k: int = 1, per: GroupKeys = ()
) -> DataFrame:
    """Analysis 3: rank licence states (a location proxy) by women's crashes, including null and 'NA'."""
    women = persons.filter(crash.is_female())
    state_col = "drvr_lic_state_id"
    counts = count_distinct_by(
        women, [*per, state_col], CRASH_KEY, "count", count_null=True
    )
    return top_k(counts, "count", k, tie_break=state_col, per=per)


def units_with_injury(
    persons: DataFrame, units: DataFrame, per: GroupKeys = ()
) -> DataFrame:
    """Return the unit rows with an injured or killed occupant."""
    return semi_join(units, persons.filter(crash.is_injured()), [*per, *UNIT_KEY])


def makes_by_injury_crashes(
    persons: DataFrame,
    units: DataFrame,
    first: int = INJURY_RANK_RANGE[0],
    last: int = INJURY_RANK_RANGE[1],
    per: GroupKeys = (),
) -> DataFrame:
    """Analysis 4: rank makes by injury crashes. Ties share a rank, so the row count can vary."""
    injury_units = units_with_injury(persons, units.filter(crash.has_make()), per)
    counts = count_distinct_by(
        injury_units, [*per, "veh_make_id"], CRASH_KEY, "crash_count"
    )
    return filter_rank_range(counts, "crash_count", first, last, per)


def styles_with_ethnicity(
    persons: DataFrame, units: DataFrame, per: GroupKeys = ()
) -> DataFrame:
    """Left join unit rows with a known body style to their occupants' distinct ethnicities."""
    key = [*per, *UNIT_KEY]
    occupants = persons.select(*key, "prsn_ethnicity_id").distinct()
    return units.filter(crash.is_known("veh_body_styl_id")).join(occupants, key, "left")


def _styles_with_ethnicity_by_crash(
    persons: DataFrame, units: DataFrame, per: GroupKeys
) -> DataFrame:
    """Return the keys, styles and ethnicities of `styles_with_ethnicity`, partitioned by crash."""
    key = [*per, *UNIT_KEY]
    style_col = "veh_body_styl_id"
    ethnicity_col = "prsn_ethnicity_id"
    vehicles = units.filter(crash.is_known(style_col)).select(*key, style_col)
    combined = union_by_name(
        [vehicles, persons.select(*key, ethnicity_col).dropna(subset=key)]
    )
    is_person = F.col(style_col).isNull()
    occupants = F.collect_set(F.when(is_person, F.struct(ethnicity_col))).over(
        Window.partitionBy(*key)
    )
    return (
        combined.repartition(*per, *CRASH_KEY)
        .withColumn("occupants", occupants)
        .filter(~is_person)
        .select(
            *key,
            style_col,
            F.explode_outer(F.col("occupants")[ethnicity_col]).alias(ethnicity_col)
        )
    )


def top_ethnicities(
    persons: DataFrame,
    units: DataFrame,
    per: GroupKeys = (),
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Analysis 5: find the ethnicities with the most crashes per body style, keeping ties.

    Units without a person count as a null ethnicity, which can rank first.

    `crowded` is a small materialized list of skewed crash ids with too many rows for one task. If
    given, all other crashes are matched and counted after one shuffle. It never changes the result.
    """
    style_keys = [*per, "veh_body_styl_id"]
    group_keys = [*style_keys, "prsn_ethnicity_id"]

    def filter_by_skew(df: DataFrame, skewed: bool) -> DataFrame:
        flagged = flag_in_top_k(df, crowded, "crash_id", "_crowded")
        return flagged.filter(
            (F.col("_crowded") | F.col("crash_id").isNull()) == skewed
        )

    if crowded is None:
        parts = [styles_with_ethnicity(persons, units, per)]
    else:
        parts = [
            styles_with_ethnicity(
                filter_by_skew(persons, True), filter_by_skew(units, True), per
            ),
            _styles_with_ethnicity_by_crash(
                filter_by_skew(persons, False), filter_by_skew(units, False), per
            ),
        ]
    counts = union_by_name(
        count_distinct_by(part, group_keys, CRASH_KEY, "crash_count") for part in parts
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("crash_count").alias("crash_count"))
    return top_per_group(totals, style_keys, "crash_count")


def alcohol_positive_with_zip(persons: DataFrame, per: GroupKeys = ()) -> DataFrame:
    """Return the unit key and home zip of persons who tested positive for alcohol."""
    return (
        persons.filter(crash.tested_positive())
        .select(*per, *UNIT_KEY, "drvr_zip")
        .dropna()
    )


def alcohol_positive_in_cars(
    persons: DataFrame, units: DataFrame, per: GroupKeys = ()
) -> DataFrame:
    """Filter `alcohol_positive_with_zip` to persons whose unit is a car."""
    cars = units.filter(crash.is_car())
    return semi_join(alcohol_positive_with_zip(persons, per), cars, [*per, *UNIT_KEY])


def zips_by_alcohol_crashes(
    persons: DataFrame, units: DataFrame, k: int = TOP_N, per: GroupKeys = ()
) -> DataFrame:
    """Analysis 6: rank raw home zips by alcohol-related crashes, counting only persons in cars."""
    in_cars = alcohol_positive_in_cars(persons, units, per)
    counts = count_distinct_by(in_cars, [*per, "drvr_zip"], CRASH_KEY, "crash_count")
    return top_k(counts, "crash_count", k, tie_break="drvr_zip", per=per)


def crashes_with_insured_wreck(units: DataFrame, per: GroupKeys = ()) -> DataFrame:
    """Return the crashes involving a car that is both heavily damaged and insured."""
    damaged_cars = units.filter(
        crash.is_car() & crash.is_heavily_damaged() & crash.is_insured()
    )
    return damaged_cars.select(*per, "crash_id").dropna().distinct()


def insured_wrecks_noted_harmless(
    units: DataFrame, damages: DataFrame, per: GroupKeys = ()
) -> DataFrame:
    """Analysis 7: find insured-wreck crashes with any no-damage record, even if others disagree."""
    no_damage_crashes = (
        damages.filter(crash.indicates_no_damage()).select(*per, "crash_id").distinct()
    )
    return crashes_with_insured_wreck(units, per).join(
        no_damage_crashes, [*per, *CRASH_KEY], "left_semi"
    )


def top_colors(
    distinct_units: DataFrame, k: int = 10, per: GroupKeys = ()
) -> DataFrame:
    """Return the top `k` colours by unit row count. The input must already be deduplicated."""
    units_with_color = distinct_units.filter(other_than("veh_color_id", NOT_AVAILABLE))
    counts = count_rows_by(units_with_color, [*per, "veh_color_id"], "unit_rows")
    return top_k(counts, "unit_rows", k, tie_break="veh_color_id", per=per)


def leading_plate_states(
    units: DataFrame, k: int = 25, per: GroupKeys = ()
) -> DataFrame:
    """Return the top `k` plate states by car crash count. Null and 'NA' are ranked too."""
    cars = units.filter(crash.is_car())
    state_col = "veh_lic_state_id"
    counts = count_distinct_by(
        cars, [*per, state_col], CRASH_KEY, "crash_count", count_null=True
    )
    return top_k(counts, "crash_count", k, tie_break=state_col, per=per)


def speeding_units(
    persons: DataFrame, charges: DataFrame, per: GroupKeys = ()
) -> DataFrame:
    """Return one row per unit charged with speeding, flagging whether any occupant was `licensed`."""
    key = [*per, *UNIT_KEY]
    speeding = charges.filter(crash.is_speeding_charge()).select(*key, F.lit(True))
    licensed = persons.filter(crash.is_licensed()).select(*key, F.lit(False))
    unit_flags = build_lookup(
        speeding.union(licensed).toDF(*key, "is_charge"),
        key,
        F.bool_or("is_charge").alias("speeding"),
        F.bool_or(~F.col("is_charge")).alias("licensed"),
    )
    return unit_flags.filter("speeding").drop("speeding")


def filter_licensed_speeders(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    colors: DataFrame,
    states: DataFrame,
    per: GroupKeys = (),
) -> DataFrame:
    """Return distinct units and makes of licensed speeders, limited to `colors` and `states`."""
    key = [*per, *UNIT_KEY]
    eligible_units = filter_in_top_k(units, colors, "veh_color_id", per)
    eligible_units = filter_in_top_k(eligible_units, states, "veh_lic_state_id", per)
    charged = eligible_units.join(
        speeding_units(persons, charges, per).filter("licensed"), key, "left_semi"
    )
    return distinct_after_join(charged.select(*key, "veh_make_id"))


def makes_by_speeding_units(
    persons: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    colors: DataFrame,
    states: DataFrame,
    k: int = TOP_N,
    per: GroupKeys = (),
) -> DataFrame:
    """Analysis 8: rank makes by licensed speeders within `top_colors` and `leading_plate_states`.

    All body styles are included, and null and 'NA' are ranked as makes.
    """
    speeders = filter_licensed_speeders(persons, units, charges, colors, states, per)
    counts = count_rows_by(speeders, [*per, "veh_make_id"], "unit_count")
    return top_k(counts, "unit_count", k, tie_break="veh_make_id", per=per)
