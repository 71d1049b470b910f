"""Tests for record linkage on synthetic drivers with known ground-truth identities."""

from collections import defaultdict
from datetime import datetime
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_rows, table
from wreckon.codes import PLACEHOLDER_VIN, UNKNOWN_AGE
from wreckon.plain_sql import load_statement
from wreckon.plans.networks.linkage import driver_record_linkage, link_persons
from wreckon.schemas import TABLE_SCHEMAS


def make_driver(seed: int) -> dict:
    random = Random(seed)
    return {
        "unit_nbr": 1,
        "prsn_nbr": 1,
        "crash_ts": datetime(2022, 6, 1),
        "prsn_age": random.randint(18, 80),
        "prsn_gndr_id": random.choice(["MALE", "FEMALE"]),
        "drvr_zip": f"0{random.randint(1_000, 1_050)}",
        "drvr_lic_state_id": "North",
        "drvr_lic_type_id": "DRIVER LICENSE",
        "vin": f"1FTRW08L{seed:09}",
        "veh_make_id": random.choice("ABCDE"),
        "veh_body_styl_id": "VAN",
        "veh_color_id": random.choice("RGB"),
        "veh_mod_year": random.randint(2005, 2020),
    }


def run_linkage(spark, reports: list[dict]):
    """Run record linkage, defaulting each report's crash_id to its list index."""
    records = [{"crash_id": index} | report for index, report in enumerate(reports)]

    def build_table(name: str):
        columns = TABLE_SCHEMAS[name].names
        return table(
            spark, name, [{key: row.get(key) for key in columns} for row in records]
        )

    return link_persons(
        build_table("primary_person"), build_table("units"), build_table("crashes")
    )


def intra_cluster_pairs(assignments) -> set[tuple]:
    clusters = defaultdict(list)
    for crash_id, label in assignments:
        clusters[label].append(crash_id)
    return {pair for cluster in clusters.values() for pair in combinations(cluster, 2)}


def test_noisy_reports_are_linked_with_high_precision_and_recall(spark):
    random = Random(0)
    identities = random.choices(range(400), k=1_000)
    reports = []
    for identity in identities:
        report = make_driver(identity)
        year_offset = random.randrange(3)
        report["crash_ts"] = datetime(2022 + year_offset, 6, 1)
        report["prsn_age"] += year_offset - random.randrange(2)
        entry_errors = [
            {"vin": PLACEHOLDER_VIN},
            {"vin": report["vin"].lower() + " "},
            {"drvr_zip": report["drvr_zip"].lstrip("0") + "-1234"},
            {"drvr_zip": "99999"},
            {"prsn_age": UNKNOWN_AGE},
            {"prsn_gndr_id": None},
        ]
        reports.append(report | random.choice(entry_errors + [{}] * 12))

    true_pairs = intra_cluster_pairs(enumerate(identities))
    predicted_pairs = intra_cluster_pairs(
        collect_rows(run_linkage(spark, reports), "crash_id", "driver_id")
    )
    assert len(predicted_pairs & true_pairs) / len(predicted_pairs) >= 0.99
    assert len(predicted_pairs & true_pairs) / len(true_pairs) >= 0.95


def test_does_not_link_different_people_sharing_a_vehicle_or_zip(spark):
    parent, fleet_driver, twin, neighbour = (
        make_driver(seed) | {"prsn_age": 50} for seed in range(4)
    )
    alcohol_positive = {"prsn_alc_rslt_id": "Positive"}
    reports = [
        parent | alcohol_positive,
        parent,
        parent | {"prsn_age": 20} | alcohol_positive,
        *[fleet_driver | {"drvr_zip": f"2000{zip_digit}"} for zip_digit in range(5)],
        neighbour | {"vin": "1HGCM82633A004352"},
        neighbour | {"vin": "1M8GDM9AXKP042788"},
        twin,
        *[twin | {"crash_id": 99, "prsn_nbr": person_nbr} for person_nbr in (1, 2)],
    ]
    linked_df = run_linkage(spark, reports)
    repeat_drivers_df = linked_df.filter("driver_crashes > 1")
    assert collect_rows(
        repeat_drivers_df, "crash_id", "driver_id", "driver_crashes", "alcohol_crashes"
    ) == [
        (0, "0-1-1", 2, 1),
        (1, "0-1-1", 2, 1),
    ]
    assert linked_df.select("driver_id").distinct().count() == len(reports) - 1


def test_tolerates_address_changes_and_one_outlier_without_linking_fleet_drivers(spark):
    def make_monthly_report(report: dict, month: int, **overrides) -> dict:
        return (
            report
            | {
                "crash_ts": datetime(2022, month, 1),
                "drvr_zip": f"300{month:02}",
            }
            | overrides
        )

    relocated, mistyped, renter = (
        make_driver(seed) | {"prsn_age": 40} for seed in range(3)
    )
    reports = [make_monthly_report(relocated, month) for month in range(1, 7)]
    reports += [mistyped] * 3 + [mistyped | {"prsn_age": 4}]
    reports += [make_monthly_report(renter, month) for month in (1, 2)]
    reports += [
        make_monthly_report(renter, month, prsn_age=month * 9) for month in range(5, 10)
    ]
    predicted_pairs = intra_cluster_pairs(
        collect_rows(run_linkage(spark, reports), "crash_id", "driver_id")
    )
    assert predicted_pairs == {
        *combinations(range(6), 2),
        *combinations(range(6, 9), 2),
    }


def test_repeat_offender_requires_multiple_offences_as_driver(spark):
    alcohol_positive = {"prsn_alc_rslt_id": "Positive"}
    at_fault = {"contrib_factr_id": "TOO FAST"}
    histories = [
        (alcohol_positive, at_fault),
        (at_fault, {"contrib_factr_id": "NA"}),
        [alcohol_positive | {"prsn_nbr": 2}] * 2,
    ]
    reports = [
        make_driver(n) | crash
        for n, history in enumerate(histories)
        for crash in history
    ]
    actual = collect_rows(
        run_linkage(spark, reports),
        "crash_id",
        "driver_crashes",
        "offence_crashes",
        "repeat_offender",
    )
    assert [row[1:] for row in actual[::2]] == [
        (2, 2, True),
        (2, 1, False),
        (2, 0, False),
    ]


def test_every_person_record_appears_once(spark, any_dir):
    linked_df = driver_record_linkage(spark, any_dir).select(
        "crash_id", "unit_nbr", "prsn_nbr"
    )
    assert_matches_sql(linked_df, any_dir, load_statement("person_records"))


def test_person_to_unit_join_avoids_fan_out(spark):
    def build_skewed_table(name: str, varying_col: str):
        base_df = table(spark, name, [{"crash_id": 1, "unit_nbr": 1}])
        return base_df.withColumn(
            varying_col, F.explode(F.sequence(F.lit(1), F.lit(50_000)))
        )

    units_df = build_skewed_table("units", "vin").withColumn(
        "vin", F.lpad(F.col("vin").cast("string"), 17, "A")
    )
    linked_df = link_persons(
        build_skewed_table("primary_person", "prsn_nbr"),
        units_df,
        table(spark, "crashes", []),
    )
    assert linked_df.count() == 50_000
