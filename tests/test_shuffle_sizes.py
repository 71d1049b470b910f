"""Tests that queries shuffle full rows only when a join or aggregation requires them."""

from datetime import datetime

from tests.shuffles import NO_BROADCASTS, ROWS, measure_shuffle_ratio, make_wide_rows
from tests.support import write_tables
from wreckon.catalog import QUERIES

NOON = datetime(2022, 5, 1, 12)
CRASHES = [{"crash_id": n, "crash_ts": NOON, "reported_ts": NOON} for n in range(ROWS)]
MOTORCYCLE = {"unit_nbr": 1, "vin": "OLD", "veh_body_styl_id": "MOTORCYCLE"}


def run(spark, folder, query_name: str, **tables) -> tuple[list[tuple], float]:
    data_dir = write_tables(folder, tables)
    return measure_shuffle_ratio(spark, lambda: QUERIES[query_name](spark, data_dir))


def test_as_of_report_shuffles_units_once_for_all_dates(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    metadata = {
        "amendment_id": 1,
        "amended_ts": NOON,
        "received_ts": datetime(2025, 1, 1),
    }
    amendment = (
        MOTORCYCLE | metadata | {"crash_id": 7, "change_type": "UPSERT", "vin": "NEW"}
    )
    units = make_wide_rows("fin_resp_type_id", **MOTORCYCLE)
    tables = {"units": units, "crashes": CRASHES, "unit_amendments": [amendment]}
    rows, shuffle_ratio = run(spark, tmp_path, "crash_report_as_of", **tables)
    vins = [
        (as_of_date.year, vin) for as_of_date, analysis, vin, _ in rows if analysis == 2
    ]
    assert vins == [(2022, "OLD"), (2024, "OLD"), (2025, "NEW"), (2025, "OLD")]
    assert shuffle_ratio < 1.7


def test_document_export_aggregates_in_one_shuffle(spark, tmp_path):
    charges = make_wide_rows("charge", unit_nbr=1)
    rows, shuffle_ratio = run(spark, tmp_path, "crash_document_export", charges=charges)
    assert [row[:6] for row in rows] == [(n, 1, 1, 0, 0, 1) for n in range(ROWS)]
    assert shuffle_ratio < 1.5


def test_compressed_document_export_matches_uncompressed(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"charges": make_wide_rows("charge", unit_nbr=1)}
    )
    export = QUERIES["crash_document_export"]
    uncompressed_rows = sorted(export(spark, data_dir, str(tmp_path)).collect())
    assert (
        sorted(export(spark, data_dir, str(tmp_path), compression="gzip").collect())
        == uncompressed_rows
    )
    assert {path.suffix for path in tmp_path.glob("crash_documents/part-*")} == {".gz"}


def test_key_audit_shuffles_only_duplicate_candidates(spark, tmp_path):
    units = make_wide_rows("vin", unit_nbr=1)
    rows, shuffle_ratio = run(
        spark, tmp_path, "orphan_key_audit", units=units, crashes=CRASHES[3:] * 2
    )
    assert ("units", "crashes", ROWS, 0, 3, 3) in rows
    assert shuffle_ratio < 0.3


def test_summary_shuffles_only_duplicate_candidates(spark, tmp_path):
    persons = make_wide_rows("drvr_zip", prsn_injry_sev_id="KILLED")
    rows, shuffle_ratio = run(
        spark, tmp_path, "crash_summary_table", primary_person=persons
    )
    assert rows == [
        (n, None, None, 0, 1, 1, 1, 0, 0, False, False) for n in range(ROWS)
    ]
    assert shuffle_ratio < 0.3


def test_linkage_shuffles_each_vehicle_once(spark, tmp_path, configure):
    configure(NO_BROADCASTS)
    units = make_wide_rows("veh_color_id", unit_nbr=1, vin="A" * 17)
    persons = [
        {"crash_id": n, "unit_nbr": 1, "prsn_nbr": 1, "drvr_zip": "11111"}
        for n in (0, 1)
    ]
    tables = {"units": units, "primary_person": persons, "crashes": CRASHES}
    rows, shuffle_ratio = run(spark, tmp_path, "driver_record_linkage", **tables)
    assert [row[:5] for row in rows] == [(n, 1, 1, "0-1-1", 2) for n in (0, 1)]
    assert shuffle_ratio < 1.5


def test_cube_preaggregates_equivalent_crashes_before_grouping_sets(spark, tmp_path):
    genders = ("MALE", "FEMALE")
    persons = [
        {"crash_id": n, "prsn_gndr_id": gender}
        for n in range(10_000)
        for gender in genders
    ]
    rows, shuffle_ratio = run(
        spark, tmp_path, "casualty_cube", primary_person=[*persons, {}]
    )
    assert (0, None, None, None, 1, 0) in rows
    assert (5, None, "MALE", None, 10_000, 10_000) in rows
    assert (7, None, None, None, 20_001, 10_000) in rows
    assert shuffle_ratio < 0.6


def test_yearly_report_shuffles_units_once_to_join_crash_year(
    spark, tmp_path, configure
):
    configure(NO_BROADCASTS)
    units = make_wide_rows("fin_resp_type_id", **MOTORCYCLE)
    rows, shuffle_ratio = run(
        spark, tmp_path, "crash_report_by_year", units=units, crashes=CRASHES[1:]
    )
    assert [row for row in rows if row[1] == 2] == [
        (None, 2, "OLD", None),
        (2022, 2, "OLD", None),
    ]
    assert shuffle_ratio < 1.5


def test_cleaning_shuffles_only_duplicate_candidates(spark, tmp_path):
    units = make_wide_rows("contrib_factr_id", **MOTORCYCLE)
    rows, shuffle_ratio = run(
        spark, tmp_path, "report_changes_after_cleaning", units=units
    )
    assert rows == [(2, "OLD", None, "lost")]
    assert shuffle_ratio < 0.3


def test_multiline_record_does_not_shuffle_other_records(spark, tmp_path):
    charges = [*make_wide_rows("charge"), {"crash_id": -1, "charge": "A\n" * 200 + "B"}]
    rows, shuffle_ratio = run(spark, tmp_path, "charges_csv_export", charges=charges)
    expected = {(row["crash_id"], None, row["charge"], None, None) for row in charges}
    assert rows == sorted(expected)
    assert shuffle_ratio < 0.3
