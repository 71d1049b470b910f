"""Business rules shared by the analyses, e.g. what counts as a car, injury or speeding charge."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon import codes
from wreckon.functions.predicates import (
    all_equal,
    all_present,
    any_in,
    contains_keyword,
    other_than,
)


def is_injured() -> Column:
    """True if the person was injured or killed."""
    return F.col("prsn_injry_sev_id").isin(*codes.INJURIES)


def is_uninjured() -> Column:
    """True if the person is explicitly recorded as not injured."""
    return F.col("prsn_injry_sev_id") == codes.NOT_INJURED


def is_killed() -> Column:
    """True if the person was killed."""
    return F.col("prsn_injry_sev_id") == codes.KILLED


def is_male_fatality() -> Column:
    """True if the person is male and was killed."""
    return all_equal({"prsn_injry_sev_id": codes.KILLED, "prsn_gndr_id": codes.MALE})


def is_female() -> Column:
    """True if the person is female."""
    return F.col("prsn_gndr_id") == codes.FEMALE


def is_driver() -> Column:
    """True if the person is the driver, i.e. the first person listed for the unit."""
    return F.col("prsn_nbr") == 1


def tested_positive() -> Column:
    """True if the person tested positive for alcohol."""
    return F.col("prsn_alc_rslt_id") == codes.ALCOHOL_POSITIVE


def is_licensed() -> Column:
    """True if the person holds a valid type of driver license."""
    return F.col("drvr_lic_type_id").isin(*codes.VALID_LICENSES)


def is_car() -> Column:
    """True if the unit is a car, van or sport utility vehicle."""
    return F.col("veh_body_styl_id").isin(*codes.CAR_STYLES)


def is_two_wheeler() -> Column:
    """True if the unit is a motorcycle."""
    return F.col("veh_body_styl_id").isin(*codes.TWO_WHEELER_STYLES)


def has_make() -> Column:
    """True if the unit's make is neither null nor 'NA'. 'UNKNOWN' counts as a make."""
    return other_than("veh_make_id", codes.NOT_AVAILABLE)


def is_heavily_damaged() -> Column:
    """True if either of the unit's damage ratings is above 4."""
    return any_in(["veh_dmag_scl_1_id", "veh_dmag_scl_2_id"], codes.HEAVY_DAMAGE)


def is_insured() -> Column:
    """True if the unit has any proof of insurance on record."""
    return other_than("fin_resp_type_id", codes.NOT_AVAILABLE)


def is_speeding_charge() -> Column:
    """True if the charge mentions speed."""
    return contains_keyword("charge", codes.SPEEDING_KEYWORD)


def indicates_no_damage() -> Column:
    """True if the property damage description reports no damage."""
    return contains_keyword("damaged_property", codes.NO_DAMAGE_KEYWORD)


def has_coordinates() -> Column:
    """True if the crash has map coordinates. (0, 0) is treated as missing."""
    return all_present(["east_m", "north_m"]) & ~all_equal({"east_m": 0, "north_m": 0})


def is_deletion() -> Column:
    """True if the amendment deletes its unit."""
    return F.col("change_type").eqNullSafe(codes.DELETE)


def is_known(column: str) -> Column:
    """True if the column is not null, 'NA' or 'UNKNOWN'."""
    return other_than(column, codes.NOT_AVAILABLE, codes.UNKNOWN)


def known_age() -> Column:
    """Return the person's age, or null if it is unknown or out of range."""
    age = F.col("prsn_age")
    return F.when(age.between(0, codes.UNKNOWN_AGE - 1), age)


def known_model_year() -> Column:
    """Return the unit's model year, or null if it is unknown or out of range."""
    year = F.col("veh_mod_year")
    return F.when(year.between(1, codes.UNKNOWN_MODEL_YEAR - 1), year)
