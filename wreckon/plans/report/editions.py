"""Multiple editions of the crash report in a single pass: one per year or per as-of date.

Every input row has an `edition` column, which is part of every key. All counts, ranks and lists
are thus scoped to an edition, and adding editions doesn't add scans or shuffles.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.functions import clock, crash
from wreckon.operators.counting import union_by_name
from wreckon.operators.joins import anti_join, build_lookup
from wreckon.operators.ranking import last_per_key
from wreckon.operators.sieve import deduplicate, split_by_bloom_filter
from wreckon.plans.report.layout import SHEETS, analyze, union_results
from wreckon.schemas import AMENDMENT_ORDER, CRASH_KEY, FEED_SCHEMAS, UNIT_KEY
from wreckon.session import run_concurrently
from wreckon.sources.csv import write_csv
from wreckon.sources.parquet import read_table
from wreckon.sources.paths import join_path
from wreckon.sources.scratch import (
    materialize,
    materialize_compressed,
    resolve_output_folder,
)

EDITION = "edition"
UNDATED = "undated"


def prefilter_input(name: str, df: DataFrame) -> DataFrame:
    """Deduplicate units and filter charges and damages by keyword; other tables pass through."""
    if name == "units":
        return deduplicate(df)
    filters = {
        "charges": crash.is_speeding_charge(),
        "damages": crash.indicates_no_damage(),
    }
    return df.filter(filters.get(name, F.lit(True)))


def analyze_editions(tables: Mapping[str, DataFrame]) -> dict[int, DataFrame]:
    """Run all analyses per edition and return the materialized results by analysis number.

    Inputs must have an `edition` column and no duplicate unit rows. They are read several times,
    so the required columns are materialized first.
    """
    spark = tables["units"].sparkSession
    pruned = {
        name: tables[name].select(EDITION, *FEED_SCHEMAS[name].names)
        for name in FEED_SCHEMAS
    }
    materialized = run_concurrently(
        spark, lambda name: materialize_compressed(pruned[name]), pruned
    )
    plans = analyze(materialized, has_repeats=False, stored=True, per=[EDITION])
    return run_concurrently(spark, lambda number: materialize(plans[number]), plans)


def write_editions(
    results: Mapping[int, DataFrame],
    editions: Collection[str],
    folder: str,
    keep_others: bool,
) -> None:
    """Write CSV to `<folder>/<sheet>/edition=<edition>`; empty results get a header-only file."""
    spark = results[1].sparkSession

    def write_sheet(number: int) -> None:
        sheet, result = SHEETS[number], results[number]
        path = join_path(folder, sheet.name)
        options = {"files": None, "order_by": sheet.order_by, "columns": sheet.header}
        write_csv(
            result, path, **options, folder_per=EDITION, keep_other_folders=keep_others
        )
        for empty_edition in set(editions) - set(_collect_editions(result)):
            sheet.write(result.limit(0), join_path(path, f"{EDITION}={empty_edition}"))

    run_concurrently(spark, write_sheet, results)


def _collect_editions(df: DataFrame) -> list[str]:
    return df.agg(F.collect_set(EDITION)).first()[0]


def _build_crash_lookup(crashes: DataFrame, value: Column) -> DataFrame:
    """Build a lookup of one `value` per crash. It grows with the input, so is never broadcast."""
    return materialize_compressed(build_lookup(crashes, CRASH_KEY, value)).hint("merge")


def crash_report_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the eight analyses for each crash year, with a separate edition for undated rows."""
    year = F.min(F.year(clock.day_of("crash_ts"))).alias("year")
    crash_years = _build_crash_lookup(read_table(spark, data_dir, "crashes"), year)

    def add_edition(df: DataFrame) -> DataFrame:
        edition = F.coalesce(F.col("year").cast("string"), F.lit(UNDATED))
        return df.join(crash_years, CRASH_KEY, "left").withColumn(EDITION, edition)

    inputs = {name: read_table(spark, data_dir, name) for name in FEED_SCHEMAS}
    results = analyze_editions(
        {name: add_edition(prefilter_input(name, inputs[name])) for name in inputs}
    )
    editions = _collect_editions(
        add_edition(union_by_name(df.select(*CRASH_KEY) for df in inputs.values()))
    )
    write_editions(
        results,
        editions,
        resolve_output_folder(spark, output_dir, "report_by_year"),
        False,
    )
    report = union_results(results, per=[EDITION])
    return report.select(
        F.col(EDITION).try_cast("int").alias("crash_year"), *report.columns[1:]
    )


def snapshot_as_of(
    tables: Mapping[str, DataFrame], days: Collection[date]
) -> dict[str, DataFrame]:
    """Build end-of-day snapshots of the report's inputs, with each day as the `edition`.

    A crash is included once it is reported, a charge once it is also filed, and an amendment once
    it is also received. Each edition's units reflect the latest amendments as of that day.
    """
    reported_date = F.min(clock.day_of("reported_ts")).alias("reported")
    report_dates = _build_crash_lookup(tables["crashes"], reported_date)
    filtered = {name: prefilter_input(name, tables[name]) for name in FEED_SCHEMAS}

    def to_snapshots(
        df: DataFrame, valid_from: Column = F.col("reported")
    ) -> DataFrame:
        return (
            df.join(report_dates, CRASH_KEY)
            .withColumn(EDITION, F.explode(F.array(*map(F.lit, set(days)))))
            .filter(F.greatest("reported", valid_from) <= F.col(EDITION))
            .withColumn(EDITION, F.col(EDITION).cast("string"))
        )

    key = [EDITION, *UNIT_KEY]
    amendments = to_snapshots(tables["unit_amendments"], clock.day_of("received_ts"))
    latest = materialize(last_per_key(amendments, key, AMENDMENT_ORDER))
    unamended, maybe_amended = split_by_bloom_filter(
        filtered["units"], latest, UNIT_KEY
    )
    not_yet_amended = anti_join(to_snapshots(maybe_amended), latest, key)
    return {
        "primary_person": to_snapshots(filtered["primary_person"]),
        "units": union_by_name(
            [
                to_snapshots(unamended),
                not_yet_amended,
                latest.filter(~crash.is_deletion()),
            ]
        ),
        "charges": to_snapshots(filtered["charges"], clock.day_of("filed_ts")),
        "damages": to_snapshots(filtered["damages"]),
    }


def crash_report_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: date | Sequence[date] = (
        date(2022, 12, 31),
        date(2024, 6, 30),
        date(2025, 12, 31),
    ),
) -> DataFrame:
    """Run the eight analyses on the data available at the end of each given day."""
    days = [days] if isinstance(days, date) else days
    if not days:
        raise ValueError("name at least one day")
    names = [*FEED_SCHEMAS, "crashes", "unit_amendments"]
    results = analyze_editions(
        snapshot_as_of({n: read_table(spark, data_dir, n) for n in names}, days)
    )
    folder = resolve_output_folder(spark, output_dir, "report_as_of")
    write_editions(results, [day.isoformat() for day in days], folder, keep_others=True)
    report = union_results(results, per=[EDITION])
    return report.select(
        F.col(EDITION).cast("date").alias("as_of_date"), *report.columns[1:]
    )
