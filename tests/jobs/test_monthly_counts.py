from datetime import date, datetime

from tests.support import snapshot_files, create_df, collect_rows
from wreckon.jobs.monthly_counts import build_counts, read_counts, refresh_counts

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
CUTOFF = datetime(2024, 3, 1)


def test_refresh_overwrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    crashes = create_df(
        spark,
        [
            (1, "Ash", datetime(2024, 1, 9), datetime(2024, 1, 10)),
            (2, "Ash", datetime(2024, 2, 9), datetime(2024, 2, 10)),
            (3, None, datetime(2024, 1, 31), CUTOFF),
            (3, None, datetime(2024, 1, 31), CUTOFF),
            (4, "Ash", datetime(2024, 3, 2), datetime(2024, 3, 3)),
            (5, "Ash", None, datetime(2024, 3, 3)),
        ],
        "crash_id long, county string, crash_ts timestamp_ntz, reported_ts timestamp_ntz",
    )
    path = str(tmp_path)
    unaffected_partition = tmp_path / f"crash_month={FEBRUARY}"
    build_counts(crashes.filter("crash_id <= 2"), path)
    files_before = snapshot_files(unaffected_partition)
    for _ in range(2):
        assert refresh_counts(crashes, path, CUTOFF) == [JANUARY, MARCH]
        assert collect_rows(
            read_counts(spark, path), "crash_month", "county", "crashes"
        ) == [
            (JANUARY, None, 1),
            (JANUARY, "Ash", 1),
            (FEBRUARY, "Ash", 1),
            (MARCH, "Ash", 1),
        ]
    assert files_before and snapshot_files(unaffected_partition) == files_before
    assert refresh_counts(crashes, path, datetime(2025, 1, 1)) == []
