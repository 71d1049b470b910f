"""Tests for the nested document export and the public release, using synthetic rows."""

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests.support import list_data_files, collect_rows, table, write_tables
from wreckon.jobs.case_files import crash_document_export
from wreckon.jobs.public_release import anonymize


def test_export_preserves_values_and_quarantines_rows_without_crash_id(spark, tmp_path):
    charge = {"charge": ' A\n"B" ', "filed_ts": datetime(2023, 3, 12, 2, 30, 0, 1)}
    charges = [charge | {"crash_id": 1, "unit_nbr": nbr} for nbr in (2, 2, None)] + [
        charge
    ]
    crash_document_export(
        spark, write_tables(tmp_path / "in", {"charges": charges}), str(tmp_path)
    )
    (line,) = "".join(
        path.read_text() for path in list_data_files(tmp_path / "crash_documents")
    ).splitlines()
    expected_charge = charge | {
        "filed_ts": "2023-03-12T02:30:00.000001",
        "offense_class": None,
    }
    entry = {"units": [], "primary_person": [], "charges": [expected_charge]}
    entries = [{"unit_nbr": nbr} | entry for nbr in (None, 2)]
    assert json.loads(line) == {
        "crash_id": 1,
        "crash": None,
        "damages": [],
        "entries": entries,
    }
    assert (
        spark.read.parquet(f"{tmp_path}/rows_without_crash/charges.parquet").count()
        == 1
    )


def test_oversized_crash_is_split_into_parts_and_round_trips(spark, tmp_path):
    charges = [
        {"crash_id": 1, "unit_nbr": n % 7 or None, "charge": f"C{n}"}
        for n in range(300)
    ]
    charges += charges[:50] + [{"crash_id": 2, "unit_nbr": 1, "charge": "SAME"}] * 200
    damages = [
        {"crash_id": 1 + n % 2 * 2, "damaged_property": f"D{n}"} for n in range(200)
    ]
    data_dir = write_tables(tmp_path / "in", {"charges": charges, "damages": damages})
    unsplit_df = crash_document_export(spark, data_dir)
    split_df = crash_document_export(spark, data_dir, str(tmp_path), part_rows=40)
    assert (split_df.dtypes, collect_rows(split_df)) == (
        unsplit_df.dtypes,
        collect_rows(unsplit_df),
    )
    files = list_data_files(tmp_path / "crash_documents")
    records = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    assert Counter(record["crash_id"] for record in records) == {1: 10, 2: 1, 3: 3}
    for record in records:
        assert (
            len(record["damages"])
            + sum(len(entry["charges"]) for entry in record["entries"])
            < 60
        )


def test_anonymize_applies_minimal_generalization(spark):
    cohorts = [
        ("11111", 25_000, 30),
        ("11122", 3, 30),
        ("11133-1", 2, 39),
        ("22222", 4, 30),
    ]
    cohorts += [("3", 1, 30), ("11111", 4, 90)]
    records = [
        {"drvr_zip": zip_code, "prsn_nbr": size, "prsn_age": age}
        for zip_code, size, age in cohorts
    ]
    person_numbers = F.explode(F.sequence(F.lit(1), "prsn_nbr"))
    release = anonymize(
        table(spark, "primary_person", records).withColumn("prsn_nbr", person_numbers)
    )
    assert collect_rows(
        release.groupBy("release_level", "zip_area", "age_from").count()
    ) == [
        (0, "11111", 30, 25_000),
        (1, "111", 30, 5),
        (2, None, 30, 5),
        (3, None, None, 4),
    ]
