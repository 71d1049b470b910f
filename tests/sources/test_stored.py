import pytest
from pyspark.sql.types import StructType

from tests.support import snapshot_files, create_df, collect_rows
from wreckon.sources.stored import KeyedTable

SCHEMA = "key string, value int"


def make_keyed_table(spark, folder, **options) -> KeyedTable:
    return KeyedTable(
        spark, str(folder), StructType.fromDDL(SCHEMA), ["key"], **options
    )


@pytest.mark.parametrize("most_layers", [1, 2, 16])
def test_upsert_keeps_latest_batch_per_key(spark, tmp_path, most_layers):
    keyed_table = make_keyed_table(spark, tmp_path, most_layers=most_layers)
    keyed_table.create(
        create_df(spark, [("a", 0), ("a", 1), ("b", 0), ("b", 1), (None, 0)], SCHEMA)
    )
    for batch_id, changes in enumerate(
        [[("a", 2), (None, 2)], [("a", 3)], [("c", 4)]], start=1
    ):
        keyed_table.upsert(create_df(spark, changes, SCHEMA), batch_id)
    assert collect_rows(keyed_table.read()) == [
        (None, 2),
        ("a", 3),
        ("b", 0),
        ("b", 1),
        ("c", 4),
    ]
    assert keyed_table.last_batch() == 3


def test_compaction_bounds_folder_count_without_rewriting_large_snapshot(
    spark, tmp_path
):
    keyed_table = make_keyed_table(spark, tmp_path)
    keyed_table.create(
        spark.range(50_000).selectExpr("md5(string(id)) AS key", "-1 AS value")
    )
    snapshot_before = snapshot_files(tmp_path / "snapshots")
    folder_counts = []
    for batch_id in range(1, 101):
        keyed_table.upsert(
            create_df(spark, [(str(batch_id % 7), batch_id)], SCHEMA), batch_id
        )
        folder_counts.append(len(list(tmp_path.glob("*/batch=*"))))
    assert max(folder_counts) <= 24
    assert snapshot_files(tmp_path / "snapshots") == snapshot_before
    assert collect_rows(keyed_table.read().filter("value > 0"), "value") == [
        (n,) for n in range(94, 101)
    ]
    assert keyed_table.read().count() == 50_007


def test_layers_from_previous_run_are_compacted_but_not_deleted(spark, tmp_path):
    make_keyed_table(spark, tmp_path).upsert(
        create_df(spark, [("a", 0), ("b", 0)], SCHEMA), 0
    )
    files_before = snapshot_files(tmp_path)
    keyed_table = make_keyed_table(spark, tmp_path, most_layers=1)
    for batch_id in range(1, 4):
        keyed_table.upsert(create_df(spark, [("a", batch_id)], SCHEMA), batch_id)
    assert collect_rows(keyed_table.read()) == [("a", 3), ("b", 0)]
    assert files_before.items() <= snapshot_files(tmp_path).items()


def test_uncommitted_batch_is_ignored_until_rewritten(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    keyed_table.upsert(create_df(spark, [("a", 1)], SCHEMA), 0)
    # Simulate an interrupted commit by writing files without a _SUCCESS marker.
    writer = create_df(spark, [("a", 9), ("b", 9)], SCHEMA).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(str(tmp_path / "changes" / "batch=1"))
    assert collect_rows(keyed_table.read()) == [("a", 1)]

    keyed_table.upsert(create_df(spark, [("a", 2)], SCHEMA), 1)
    assert collect_rows(keyed_table.read()) == [("a", 2)]


def test_upsert_rejects_stale_batch_id(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    keyed_table.upsert(create_df(spark, [("a", 1)], SCHEMA), 5)
    with pytest.raises(ValueError, match="at batch 5"):
        keyed_table.upsert(create_df(spark, [("a", 0)], SCHEMA), 0)


def test_replaying_committed_batch_leaves_files_unchanged(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    keyed_table.upsert(create_df(spark, [("a", 1)], SCHEMA), 0)
    files_before = snapshot_files(tmp_path)
    keyed_table.upsert(create_df(spark, [("a", 1)], SCHEMA), 0)
    assert snapshot_files(tmp_path) == files_before


def test_table_starts_empty_and_cannot_be_created_twice(spark, tmp_path):
    keyed_table = make_keyed_table(spark, tmp_path)
    assert keyed_table.last_batch() is None and keyed_table.read().isEmpty()
    keyed_table.create(create_df(spark, [], SCHEMA))
    with pytest.raises(FileExistsError):
        keyed_table.create(create_df(spark, [], SCHEMA))
