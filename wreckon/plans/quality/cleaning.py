"""Impact of data entry errors on the crash report, which matches all codes exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.codes import ALCOHOL_NEGATIVE, ALCOHOL_POSITIVE
from wreckon.functions.lookups import mapped
from wreckon.functions.text import tidy_code, tidy_zip
from wreckon.functions.vin import identifies_vehicle
from wreckon.operators.counting import union_by_name
from wreckon.operators.sieve import deduplicate
from wreckon.plans.quality.identities import canonicalize_makes
from wreckon.plans.report.layout import analyze, union_results
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table
from wreckon.sources.scratch import materialize, materialize_compressed


def _normalize_codes(table: DataFrame, *exclude: str) -> DataFrame:
    string_columns = [name for name, data_type in table.dtypes if data_type == "string"]
    return table.withColumns(
        {name: tidy_code(name) for name in string_columns if name not in exclude}
    )


def clean_persons(persons: DataFrame) -> DataFrame:
    """Trim person codes, normalize their case, and normalize zips to five digits or null."""
    state_col = "drvr_lic_state_id"
    alcohol_col = "prsn_alc_rslt_id"
    alcohol_codes = {
        code.upper(): code for code in (ALCOHOL_POSITIVE, ALCOHOL_NEGATIVE)
    }
    return _normalize_codes(persons, state_col).withColumns(
        {
            state_col: F.trim(state_col),
            alcohol_col: F.coalesce(mapped(alcohol_col, alcohol_codes), alcohol_col),
            "drvr_zip": tidy_zip("drvr_zip"),
        }
    )


def clean_units(units: DataFrame) -> DataFrame:
    """Normalize unit codes, canonicalize makes, and null out VINs that don't identify a vehicle."""
    normalized = _normalize_codes(units)
    return (
        normalized.join(
            materialize(canonicalize_makes(normalized)), "veh_make_id", "left"
        )
        .withColumn("veh_make_id", F.coalesce("usual_make", "veh_make_id"))
        .withColumn("vin", F.when(identifies_vehicle(), F.col("vin")))
        .select(*units.columns)
    )


def compute_cleaning_diff(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the report rows affected by cleaning, with `change` set to 'gained' or 'lost'.

    Inputs are cleaned once. Raw and cleaned versions are materialized, then analysed in one pass.
    """
    tables = tables | {"units": materialize_compressed(deduplicate(tables["units"]))}
    cleaned = {
        "primary_person": clean_persons(tables["primary_person"]),
        "units": deduplicate(materialize_compressed(clean_units(tables["units"]))),
    }

    def union_raw_and_cleaned(name: str) -> DataFrame:
        if name not in cleaned:
            return tables[name].withColumn("cleaned", F.explode(F.lit([False, True])))
        versions = {False: tables[name], True: cleaned[name]}
        combined = union_by_name(
            df.withColumn("cleaned", F.lit(is_cleaned))
            for is_cleaned, df in versions.items()
        )
        return materialize_compressed(
            combined.select("cleaned", *FEED_SCHEMAS[name].names)
        )

    inputs = {name: union_raw_and_cleaned(name) for name in FEED_SCHEMAS}
    results = analyze(inputs, has_repeats=False, stored=True, per=["cleaned"])
    net_change = F.sum(F.when(F.col("cleaned"), 1).otherwise(-1))
    return (
        union_results(results, per=["cleaned"])
        .groupBy("analysis", "value_1", "value_2")
        .agg(
            F.when(net_change > 0, "gained")
            .when(net_change < 0, "lost")
            .alias("change")
        )
        .dropna(subset="change")
    )


def report_changes_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash report results affected by typos, padding and placeholder values."""
    return compute_cleaning_diff(
        {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    )
