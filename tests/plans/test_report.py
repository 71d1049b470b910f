"""Corner cases of the eight analyses, and the files and plans that they lead to."""

import re

import pytest

from tests.support import list_data_files, collect_rows, table, values, write_tables
from wreckon.plans.report import analyses, answers
from wreckon.plans.report.layout import SHEETS, analyze
from wreckon.schemas import FEED_SCHEMAS
from wreckon.sources.parquet import read_table

SPEEDER = {
    "units": {
        "veh_body_styl_id": "VAN",
        "veh_lic_state_id": "AA",
        "veh_color_id": "RED",
    },
    "primary_person": {
        "prsn_injry_sev_id": "KILLED",
        "drvr_lic_type_id": "DRIVER LICENSE",
    },
    "charges": {"charge": "Speeding"},
}


def make_speeding_tables(*vehicles: dict) -> dict[str, list[dict]]:
    """One crash per vehicle, in which a licensed speeder was killed."""
    tables = {
        name: [
            record | {"crash_id": number, "unit_nbr": 1}
            for number in range(len(vehicles))
        ]
        for name, record in SPEEDER.items()
    }
    return tables | {
        "units": [unit | own for unit, own in zip(tables["units"], vehicles)]
    }


def run_analysis(spark, number: int, tables: dict[str, list[dict]]):
    frames = {name: table(spark, name, tables.get(name, [])) for name in FEED_SCHEMAS}
    return analyze(frames, [number])[number]


def test_makes_are_written_in_rank_order_with_all_ties(spark, tmp_path):
    crashes = {f"M{count:02}": count for count in range(1, 19)} | {"TIED": 4, "NA": 30}
    vehicles = [
        {"veh_make_id": make} for make, count in crashes.items() for _ in range(count)
    ]
    data_dir = write_tables(tmp_path / "in", make_speeding_tables(*vehicles))

    def lines(query) -> list[str]:
        query(spark, data_dir, str(tmp_path))
        (file,) = list_data_files(tmp_path / query.__name__)
        return file.read_text().split()

    band = [f"M{count:02}" for count in range(14, 3, -1)]
    assert lines(answers.injury_makes_rank_5_to_15) == ["VEH_MAKE_ID", *band, "TIED"]
    assert lines(answers.top_speeding_makes) == [
        "VEH_MAKE_ID",
        "NA",
        "M18",
        "M17",
        "M16",
        "M15",
    ]


def test_only_cars_put_a_state_on_the_list_but_any_vehicle_then_counts(spark):
    tables = make_speeding_tables(
        {"veh_make_id": "CAR"},
        {"veh_make_id": "BUS", "veh_body_styl_id": "BUS"},
        {"veh_make_id": "FAR BUS", "veh_body_styl_id": "BUS", "veh_lic_state_id": "BB"},
        {"veh_make_id": "NO PLATE", "veh_lic_state_id": None},
        {"veh_make_id": "NO COLOUR", "veh_color_id": "NA"},
    )
    assert values(run_analysis(spark, 8, tables), "veh_make_id") == ["BUS", "CAR"]


def test_copies_of_a_row_do_not_make_its_colour_common(spark):
    common = [
        {"veh_make_id": "COMMON", "veh_color_id": f"C{number}"} for number in range(10)
    ]
    tables = make_speeding_tables(
        {"veh_make_id": "RARE", "veh_color_id": "A"}, *common * 2
    )
    tables["units"] += tables["units"][:1] * 5
    assert values(run_analysis(spark, 8, tables), "veh_make_id") == ["COMMON"]


def test_unknown_crashes_count_as_one_for_a_state(spark):
    women = [
        {"prsn_gndr_id": "FEMALE", "drvr_lic_state_id": state, "crash_id": crash_id}
        for state, crash_id in [("B", 1), ("B", None), ("B", None), ("A", 1), (None, 2)]
    ]
    states = analyses.states_by_female_crashes(
        table(spark, "primary_person", women), k=2
    )
    assert collect_rows(states, "place", "drvr_lic_state_id", "count") == [
        (1, "B", 2),
        (2, None, 1),
    ]


def test_an_unknown_analysis_is_rejected(spark):
    with pytest.raises(ValueError, match=r"unknown analyses \[9\]"):
        run_analysis(spark, 9, {})


@pytest.fixture
def stored_inputs(spark, sample_dir):
    return {name: read_table(spark, sample_dir, name) for name in FEED_SCHEMAS}


def test_planning_the_report_runs_no_job(spark, stored_inputs):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    analyze(stored_inputs)
    assert set(tracker.getJobIdsForGroup()) <= before


@pytest.mark.parametrize("number", SHEETS)
def test_scans_are_filtered_and_narrow_and_nothing_runs_in_python(
    stored_inputs, capsys, number
):
    analyze(stored_inputs, [number], has_repeats=False)[number].explain("formatted")
    plan = capsys.readouterr().out
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert scans and all(len(scan.split(",")) <= 5 for scan in scans)
    assert plan.count("PushedFilters") == len(scans)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)
