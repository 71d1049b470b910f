"""Record linkage for persons across crash reports, which contain no names.

Records that agree on all fields of a match rule are treated as one person. A group is split on any
attribute whose conflicting values indicate several people. Matches are transitive, so a person
stays linked through an address change followed by a misread VIN. Records are grouped by match key,
never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.codes import NOT_AVAILABLE, UNKNOWN
from wreckon.functions import clock, crash
from wreckon.functions.aggregates import any_row
from wreckon.functions.predicates import all_of
from wreckon.functions.text import tidy_code, tidy_zip
from wreckon.functions.vin import identifies_vehicle, vin_status
from wreckon.operators.graph import item_components
from wreckon.operators.joins import flag_matches, build_lookup
from wreckon.operators.overlap import keep_frequent
from wreckon.operators.sieve import filter_possible_matches, split_possible_duplicates
from wreckon.plans.timelines.histories import crash_times
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.parquet import read_tables
from wreckon.sources.scratch import materialize, materialize_compressed

_PERSON_KEY = [*UNIT_KEY, "prsn_nbr"]
_LICENSE_COLUMNS = ("drvr_lic_state_id", "drvr_lic_type_id")
_APPEARANCE_COLUMNS = ("veh_make_id", "veh_body_styl_id", "veh_color_id")

_MATCH_RULES = {
    "same vehicle and home": ("vin", "home_zip"),
    "moved house": ("vin", "prsn_gndr_id", "birth_year", *_LICENSE_COLUMNS),
    "vehicle number unread": (
        "home_zip",
        "prsn_gndr_id",
        "birth_year",
        "veh_mod_year",
        *_APPEARANCE_COLUMNS,
    ),
}


def link_persons(persons: DataFrame, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Assign each person record a `driver_id` shared by all records linked to it.

    The id is the smallest linked key, as 'crash-unit-person'. `driver_crashes` and `alcohol_crashes`
    count that person's crashes. `offence_crashes` counts those in which they drove and either tested
    positive or had a contributing factor. A `repeat_offender` has more than one of these.
    """
    match_fields = materialize_compressed(_build_match_fields(persons, units, crashes))
    flags = ["alcohol", "offence"]
    flag_aggs = [any_row(F.col(flag)).alias(flag) for flag in flags]
    records = match_fields.groupBy("item").agg(*flag_aggs)
    shared_keys = _find_shared_keys(match_fields)
    candidates = (
        filter_possible_matches(match_fields, shared_keys, ["item"])
        .groupBy("item")
        .agg(*flag_aggs)
    )
    linked = materialize(item_components(shared_keys).join(candidates, "item"))
    per_crash = linked.groupBy("component", "item.crash_id").agg(
        F.min("item").alias("first"), *[F.bool_or(flag).alias(flag) for flag in flags]
    )
    drivers = build_lookup(
        per_crash,
        ["component"],
        F.min("first").alias("first"),
        F.count("*").alias("crashes"),
        *[F.count_if(flag).alias(f"with_{flag}") for flag in flags],
    )
    canonical_key = F.coalesce("first", "item")
    counts = {
        flag: F.coalesce(f"with_{flag}", F.col(flag).cast("long")) for flag in flags
    }
    return records.join(
        linked.drop(*flags).join(drivers, "component"), "item", "left"
    ).select(
        "item.*",
        F.concat_ws("-", *[canonical_key[name] for name in _PERSON_KEY]).alias(
            "driver_id"
        ),
        F.coalesce("crashes", F.lit(1)).alias("driver_crashes"),
        *[count.alias(f"{flag}_crashes") for flag, count in counts.items()],
        (counts["offence"] > 1).alias("repeat_offender"),
    )


def _normalize_code(column: str) -> Column:
    code = tidy_code(column)
    return F.when(~code.isin(NOT_AVAILABLE, UNKNOWN, ""), code).alias(column)


def _build_match_fields(
    persons: DataFrame, units: DataFrame, crashes: DataFrame
) -> DataFrame:
    """Return normalized match fields for each person row, with uninformative values set to null.

    Each unit is represented by one of its rows, preferring one with a VIN. The actual year of
    birth is either `birth_year` or the year before.
    """
    person_fields = persons.dropna(subset=UNIT_KEY).select(
        *_PERSON_KEY,
        *map(_normalize_code, ("prsn_gndr_id", *_LICENSE_COLUMNS)),
        tidy_zip("drvr_zip").alias("home_zip"),
        crash.known_age().alias("age"),
        crash.tested_positive().alias("alcohol"),
        crash.is_driver().alias("drove"),
    )
    vehicle = F.struct(
        F.when(identifies_vehicle(), F.col("vin")).alias("vin"),
        crash.known_model_year().alias("veh_mod_year"),
        *map(_normalize_code, _APPEARANCE_COLUMNS),
    )
    has_contributing_factor = crash.is_known("contrib_factr_id").eqNullSafe(True)
    unique_units, possible_duplicates = (
        df.withColumn("vin", tidy_code("vin")).select(
            *UNIT_KEY, vehicle.alias("vehicle"), has_contributing_factor.alias("blamed")
        )
        for df in split_possible_duplicates(units, UNIT_KEY)
    )
    vehicles = unique_units.union(
        build_lookup(possible_duplicates, UNIT_KEY, F.max("vehicle"), F.max("blamed"))
    )
    crash_days = crash_times(crashes).select(
        *CRASH_KEY, clock.day_of("crash_ts").alias("day")
    )
    return (
        person_fields.join(crash_days, CRASH_KEY, "left")
        .join(vehicles.select(*UNIT_KEY, "vehicle.*", "blamed"), UNIT_KEY, "left")
        .withColumn("item", F.struct(*_PERSON_KEY))
        .withColumn("birth_year", F.year("day") - F.col("age"))
        .withColumn("offence", F.col("drove") & (F.col("alcohol") | F.col("blamed")))
        .drop(*_PERSON_KEY, "age", "drove", "blamed")
    )


def _match_keys() -> Column:
    """Build a hashed key for each rule with no null fields, or two if the rule uses birth year."""
    keys = []
    for rule, fields in _MATCH_RULES.items():
        for year_offset in (0, 1) if "birth_year" in fields else (0,):
            birth_year = F.col("birth_year") - year_offset
            values = [
                birth_year if name == "birth_year" else F.col(name) for name in fields
            ]
            is_complete = all_of(value.isNotNull() for value in values)
            keys.append(F.when(is_complete, F.xxhash64(F.lit(rule), *values)))
    return F.array(*keys)


def _find_shared_keys(match_fields: DataFrame) -> DataFrame:
    """Return the records (`item`) for each match key (`group`) linking a person across crashes.

    A person cannot appear twice in a crash, so records sharing a key and a crash lose that key.
    """
    keyed = match_fields.withColumn("group", F.explode(_match_keys())).dropna(
        subset="group"
    )
    keyed = keyed.select(
        "item", "group", "vin", "prsn_gndr_id", "birth_year", "home_zip", "day"
    )
    _, possible_duplicates = split_possible_duplicates(keyed, ["group"])
    candidates = materialize_compressed(keep_frequent(possible_duplicates, "group", 2))
    flagged = candidates.join(
        _flag_attribute_conflicts(candidates, match_fields), "group"
    )
    split_attrs = [
        F.when(F.col(f"{name}_differs"), attr)
        for name, attr in _identity_attributes().items()
    ]
    refined_key = F.xxhash64(
        "group", *[F.coalesce(attr, F.lit(0)) for attr in split_attrs]
    )
    per_crash = flagged.groupBy(refined_key.alias("group"), "item.crash_id").agg(
        F.min("item").alias("item"), F.max("item").alias("last")
    )
    unambiguous = materialize(per_crash.filter("item = last").select("item", "group"))
    return materialize(keep_frequent(unambiguous, "group", 2))


def _identity_attributes() -> dict[str, Column]:
    """Return attributes that distinguish persons, encoded as numbers to avoid a sort aggregate."""
    gender = F.col("prsn_gndr_id")
    return {
        "gender": F.when(gender.isNotNull(), F.xxhash64(gender)),
        "vehicle": F.when(vin_status() == "valid", F.xxhash64("vin")),
        "birth": F.col("birth_year"),
        "home": F.col("home_zip").cast("int"),
    }


def _flag_attribute_conflicts(keyed: DataFrame, match_fields: DataFrame) -> DataFrame:
    """Flag `<attribute>_differs` per key (`group`) where values vary too much for one person.

    A person may move any number of times, so home zips conflict only if two occur on the same day,
    or if the key has several and most of the vehicle's zips belong to others, as with a fleet car.
    """
    attrs = _identity_attributes()
    home_zip = attrs.pop("home")
    zip_count = F.count_distinct(home_zip)
    vin_matches = filter_possible_matches(match_fields, keyed, ["vin"])
    zips_per_vin = build_lookup(
        vin_matches, ["vin"], zip_count.alias("vehicle_homes")
    ).filter("vehicle_homes > 2")
    zips_per_day = (
        keyed.dropna(subset="day").groupBy("group", "day").agg(zip_count.alias("homes"))
    )

    conflicts = {name: F.min(attr) != F.max(attr) for name, attr in attrs.items()}
    conflicts["birth"] = F.max("birth_year") - F.min("birth_year") > 1
    conflicts["home"] = any_row(F.col("clash")) | (
        (zip_count > 1) & (F.max("vehicle_homes") > 2 * zip_count)
    )
    enriched = keyed.join(zips_per_vin, "vin", "left")
    enriched = flag_matches(
        enriched, zips_per_day.filter("homes > 1"), ["group"], "clash"
    )
    return build_lookup(
        enriched,
        ["group"],
        *[conflict.alias(f"{name}_differs") for name, conflict in conflicts.items()],
    )


def driver_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link person records that likely describe the same driver, to identify repeat offenders."""
    return link_persons(
        *read_tables(spark, data_dir, "primary_person", "units", "crashes")
    )
