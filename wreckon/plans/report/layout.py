"""Crash report layout: the inputs, output file, columns and sort order of each analysis."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions import crash
from wreckon.operators.counting import (
    count_rows_per_frame,
    estimate_hot_keys,
    union_by_name,
)
from wreckon.operators.sieve import filter_possible_matches
from wreckon.plans.report import analyses
from wreckon.schemas import CRASH_KEY, UNIT_KEY
from wreckon.sources.csv import write_csv
from wreckon.sources.scratch import materialize


@dataclass(frozen=True)
class Sheet:
    """Input tables and CSV layout of one analysis. `header` matches columns case-insensitively."""

    name: str
    inputs: tuple[str, ...]
    header: tuple[str, ...]
    order_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The result columns included in the report."""
        return [name.lower() for name in self.header]

    def write(self, result: DataFrame, path: str, num_files: int | None = None) -> None:
        """Overwrite `path` with `result`. Without `num_files`, its size sets the file count."""
        write_csv(
            result, path, files=num_files, order_by=self.order_by, columns=self.header
        )


SHEETS = {
    1: Sheet("male_fatality_crashes", inputs=("primary_person",), header=("CRASH_ID",)),
    2: Sheet("two_wheeler_vins", inputs=("units",), header=("VIN",)),
    3: Sheet(
        "top_state_female_crashes",
        inputs=("primary_person",),
        header=("DRVR_LIC_STATE_ID", "count"),
    ),
    4: Sheet(
        "injury_makes_rank_5_to_15",
        inputs=("primary_person", "units"),
        header=("VEH_MAKE_ID",),
        order_by=("place", "veh_make_id"),
    ),
    5: Sheet(
        "top_ethnicity_per_body_style",
        inputs=("primary_person", "units"),
        header=("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
        order_by=("veh_body_styl_id", "prsn_ethnicity_id"),
    ),
    6: Sheet(
        "top_alcohol_zips",
        inputs=("primary_person", "units"),
        header=("DRVR_ZIP", "crash_count"),
        order_by=("place",),
    ),
    7: Sheet(
        "insured_heavy_damage_crashes",
        inputs=("units", "damages"),
        header=("CRASH_ID",),
    ),
    8: Sheet(
        "top_speeding_makes",
        inputs=("primary_person", "units", "charges"),
        header=("VEH_MAKE_ID",),
        order_by=("place",),
    ),
}

# Analyses whose answer is the row count of their result.
HEADLINE_ANALYSES = (1, 2, 7)

# Per analysis: (table to prefilter by unit key, table it must match, predicate on that table).
_SELECTIVE_JOINS = {
    4: ("units", "primary_person", crash.is_injured),
    6: ("units", "primary_person", crash.tested_positive),
    8: ("primary_person", "charges", crash.is_speeding_charge),
}


def analyze(
    tables: Mapping[str, DataFrame],
    numbers: Collection[int] = SHEETS,
    *,
    has_repeats: bool = True,
    stored: bool = False,
    per: Sequence[str] = (),
) -> dict[int, DataFrame]:
    """Build lazy results for the analyses in `numbers`, keyed by number, from the named `tables`.

    Only the colour ranking of analysis 8 needs deduplicated rows, which shuffles all unit columns.
    Pass `has_repeats=False` to skip that if inputs are already distinct. See `analyses` for `per`.

    Set `stored` if the inputs are materialized and cheap to rescan, to prefilter rows before joins.
    For analysis 5, this also scans the crash ids eagerly to detect hot keys.
    """

    def rank_ethnicities(
        persons: DataFrame, units: DataFrame, per: Sequence[str]
    ) -> DataFrame:
        hot_keys = None
        if stored:
            crash_ids = union_by_name(df.select(CRASH_KEY) for df in (persons, units))
            hot_keys = materialize(estimate_hot_keys(crash_ids, CRASH_KEY))
        return analyses.top_ethnicities(persons, units, per, hot_keys)

    def rank_speeding_makes(
        persons: DataFrame, units: DataFrame, charges: DataFrame, per: Sequence[str]
    ) -> DataFrame:
        colors = analyses.top_colors(
            units.distinct() if has_repeats else units, per=per
        )
        states = analyses.leading_plate_states(units, per=per)
        if stored:
            units = filter_possible_matches(
                units, charges.filter(crash.is_speeding_charge()), UNIT_KEY
            )
        return analyses.makes_by_speeding_units(
            persons, units, charges, colors, states, per=per
        )

    plans = {
        1: analyses.crashes_with_man_killed,
        2: analyses.crashed_two_wheelers,
        3: analyses.states_by_female_crashes,
        4: analyses.makes_by_injury_crashes,
        5: rank_ethnicities,
        6: analyses.zips_by_alcohol_crashes,
        7: analyses.insured_wrecks_noted_harmless,
        8: rank_speeding_makes,
    }

    def get_inputs(number: int) -> list[DataFrame]:
        inputs = {name: tables[name] for name in SHEETS[number].inputs}
        if stored and number in _SELECTIVE_JOINS:
            name, other, predicate = _SELECTIVE_JOINS[number]
            inputs[name] = filter_possible_matches(
                inputs[name], inputs[other].filter(predicate()), UNIT_KEY
            )
        return list(inputs.values())

    return {
        number: plans[number](*get_inputs(number), per=per)
        for number in validate_analyses(numbers)
    }


def validate_analyses(numbers: Collection[int]) -> list[int]:
    """Return `numbers` sorted and deduplicated, or raise `ValueError` for an unknown analysis."""
    unknown = [number for number in numbers if number not in SHEETS]
    if unknown:
        raise ValueError(f"unknown analyses {unknown}; choose from {list(SHEETS)}")
    return sorted(set(numbers))


def get_input_tables(numbers: Collection[int]) -> list[str]:
    """Return the names of the tables that the given analyses read."""
    return sorted({name for number in numbers for name in SHEETS[number].inputs})


def count_result_rows(results: Mapping[int, DataFrame]) -> DataFrame:
    """Return a single row with each result's row count in a column named after its sheet."""
    return count_rows_per_frame(
        {SHEETS[number].name: result for number, result in results.items()}
    )


def union_results(
    results: Mapping[int, DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Union all results into `per`, `analysis` and the string columns `value_1` and `value_2`."""

    def align_schema(number: int, result: DataFrame) -> DataFrame:
        columns = enumerate(SHEETS[number].columns, start=1)
        values = [
            F.col(name).cast("string").alias(f"value_{index}")
            for index, name in columns
        ]
        return result.select(*per, F.lit(number).alias("analysis"), *values)

    return union_by_name(
        align_schema(number, result) for number, result in results.items()
    )
