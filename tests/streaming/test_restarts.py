"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_rows,
    write_tables,
)
from wreckon.catalog import QUERIES
from wreckon.plain_sql import load_statement
from wreckon.streaming import bursts, counts, ingest, matches
from wreckon.streaming.runtime import TriggerConfig

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def make_input_batch(batch_index: int) -> dict[str, list[dict]]:
    return {
        name: records[batch_index::3]
        for name, records in generate_edge_case_tables().items()
    }


def delete_last_commits(output_dir) -> None:
    """Delete each stream's last commit to simulate a failure between batch write and commit."""
    commit_dirs = list(output_dir.glob("*/checkpoint/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = list_data_files(commit_dir)[-1]
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_small_batches_are_compacted_into_snapshot(spark, tmp_path):
    persons = generate_edge_case_tables()["primary_person"]
    for batch_index in range(18):
        data_dir = write_tables(
            tmp_path / "in", {"primary_person": persons[batch_index::18]}
        )
    result_df = counts.stream_female_crashes_by_state(
        spark, data_dir, str(tmp_path), ONE_FILE_PER_BATCH
    )
    assert_matches_sql(
        result_df, data_dir, load_statement("stream_female_crashes_by_state")
    )
    assert list(tmp_path.glob("*/table/snapshots/*/_SUCCESS"))


def test_invalid_person_lines_are_quarantined(spark, odd_dir, tmp_path):
    ingest.stream_person_ingest(spark, odd_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "person_quarantine" / "table"))
    reference_sql = load_statement("bad_person_lines")
    assert not rejected_df.isEmpty()
    assert_matches_sql(
        rejected_df.select("line_id", "reason", "line_text"), odd_dir, reference_sql
    )


def test_late_report_merges_two_bursts(spark, tmp_path):
    def ingest_crashes(*hours: int) -> list[tuple]:
        crashes = [
            {"crash_id": hour, "road_id": 1, "crash_ts": datetime(2024, 1, 1, hour)}
            for hour in hours
        ]
        data_dir = write_tables(tmp_path / "in", {"crashes": crashes})
        rows = collect_rows(
            bursts.stream_road_crash_bursts(spark, data_dir, str(tmp_path))
        )
        return [
            (first_ts.hour, last_ts.hour, count) for _, first_ts, last_ts, count in rows
        ]

    assert ingest_crashes(1, 3, 7, 8, 20) == [(1, 3, 2), (7, 8, 2)]
    assert ingest_crashes(5, 3) == [(1, 8, 5)]


def test_alert_is_emitted_once_both_join_sides_arrive(spark, tmp_path):
    def ingest_batch(
        fatal_crash_ids: list[int], reported_crash_ids: list[int]
    ) -> list[tuple]:
        male_fatality = {"prsn_injry_sev_id": "KILLED", "prsn_gndr_id": "MALE"}
        tables = {
            "primary_person": [
                male_fatality | {"crash_id": crash_id} for crash_id in fatal_crash_ids
            ],
            "crashes": [{"crash_id": crash_id} for crash_id in reported_crash_ids],
        }
        data_dir = write_tables(tmp_path / "in", tables)
        return collect_rows(
            matches.stream_male_fatality_alerts(spark, data_dir, str(tmp_path)),
            "crash_id",
        )

    assert ingest_batch(fatal_crash_ids=[1], reported_crash_ids=[2]) == []
    assert ingest_batch(fatal_crash_ids=[1, 2], reported_crash_ids=[1, 2, 3]) == [
        (1,),
        (2,),
    ]


def test_running_stream_processes_new_files_and_allows_concurrent_reads(
    spark, tmp_path
):
    query = partial(
        counts.stream_female_crashes_by_state, spark, f"{tmp_path}/in", str(tmp_path)
    )
    write_tables(tmp_path / "in", {})
    with ThreadPoolExecutor() as pool:
        future = pool.submit(query, TriggerConfig(every="100 milliseconds"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for crash_count in (1, 2):
                female_person = {"crash_id": crash_count, "prsn_gndr_id": "FEMALE"}
                write_tables(tmp_path / "in", {"primary_person": [female_person]})
                # The first call may return after a batch that listed the folder before the write.
                stream.processAllAvailable()
                stream.processAllAvailable()
                assert collect_rows(query(TriggerConfig(peek=True))) == [
                    (None, crash_count)
                ]
        finally:
            stream.stop()
    assert collect_rows(future.result()) == [(None, 2)]


def test_stream_restores_session_state(spark, odd_dir):
    conf_before = spark.conf.getAll
    counts.stream_female_crashes_by_state(spark, odd_dir)
    assert spark.conf.getAll == conf_before
    assert not spark.streams.active
