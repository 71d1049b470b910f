from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, collect_rows, table, write_tables
from wreckon.jobs.amendments import UnitStore, unit_version_history
from wreckon.operators.counting import HOT_KEY_THRESHOLD
from wreckon.plain_sql import load_statement
from wreckon.schemas import VEHICLE_FIELDS
from wreckon.sources.parquet import read_tables

UNIT = {"crash_id": 1, "unit_nbr": 1}


def make_amendment(amendment_id: int, minute: int, vin: str | None) -> dict:
    amended_ts = datetime(2024, 1, 1) + timedelta(minutes=minute)
    change = {"change_type": "UPSERT" if vin else "DELETE", "vin": vin}
    return (
        UNIT
        | change
        | {
            "amendment_id": amendment_id,
            "amended_ts": amended_ts,
            "received_ts": amended_ts,
        }
    )


@pytest.fixture
def store(spark, tmp_path) -> UnitStore:
    return UnitStore(spark, str(tmp_path))


def test_apply_is_idempotent_and_order_independent(spark, odd_dir, store):
    units, amendments = read_tables(spark, odd_dir, "units", "unit_amendments")
    for batch_filter in (
        "amendment_id >= 120",
        "amendment_id < 130",
        "amendment_id < 20",
    ):
        store.start_from(units)
        store.apply(amendments.filter(batch_filter))
    assert_matches_sql(store.units(), odd_dir, load_statement("units_merge_amendments"))


def test_tombstone_survives_compaction_and_only_newer_upsert_overrides_it(spark, store):
    store.start_from(table(spark, "units", [UNIT | {"vin": "A"}, UNIT | {"vin": "B"}]))
    store.apply(
        table(spark, "unit_amendments", [make_amendment(1, minute=5, vin=None)])
    )
    store.compact()
    store.apply(
        table(spark, "unit_amendments", [make_amendment(2, minute=4, vin="OLDER")])
    )
    assert store.units().isEmpty()
    store.apply(
        table(spark, "unit_amendments", [make_amendment(3, minute=5, vin="NEWER")])
    )
    assert collect_rows(store.units(), "vin") == [("NEWER",)]


def test_failed_batch_leaves_table_unchanged(spark, store):
    store.start_from(table(spark, "units", [UNIT | {"vin": "A"}]))
    batch = table(
        spark, "unit_amendments", [make_amendment(1, minute=0, vin="B")]
    ).repartition(2)
    with pytest.raises(Exception, match="stopped"):
        store.apply(batch.withColumn("vin", F.raise_error("stopped").cast("string")))
    assert collect_rows(store.units(), "vin") == [("A",)]
    store.apply(batch)
    assert collect_rows(store.units(), "vin") == [("B",)]


def test_apply_requires_initial_snapshot(spark, store):
    with pytest.raises(ValueError, match="start_from"):
        store.apply(table(spark, "unit_amendments", []))


def test_hot_key_history_is_written_in_full(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    vins = ["A", "A", "A", "B", None, None, "B"]
    amendments = [
        make_amendment(n, n * 2 // 3, vins[n % 7]) for n in range(HOT_KEY_THRESHOLD + 1)
    ]
    data_dir = write_tables(tmp_path / "in", {"unit_amendments": amendments})
    history = unit_version_history(spark, data_dir, str(tmp_path))
    assert_matches_sql(history, data_dir, load_statement("unit_version_history"))
    assert set(VEHICLE_FIELDS) < set(
        spark.read.parquet(str(tmp_path / "unit_versions")).columns
    )
