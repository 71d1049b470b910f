from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sort_rows, collect_rows
from wreckon.operators.sequences import with_position_and_previous

KEYS = Random(0).choices([None, *"abcdefg"], weights=[8, 1, 1, 12, 1, 1, 4, 1], k=300)


@pytest.mark.parametrize("split", [True, False])
@pytest.mark.parametrize("backwards", [True, False])
def test_row_number_and_lag_continue_across_partitions(
    spark, configure, split, backwards
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    expected = []
    for key in set(KEYS):
        times = sorted(
            (time for time, row_key in enumerate(KEYS) if row_key == key),
            reverse=backwards,
        )
        expected += zip(
            [key] * len(times), times, range(1, len(times) + 1), [None, *times]
        )

    df = create_df(spark, enumerate(KEYS), "time int, key string")
    order = F.desc("time") if backwards else "time"
    numbered_df = with_position_and_previous(df, ["key"], [order], ["time"], split)
    assert collect_rows(
        numbered_df, "key", "time", "position", "previous.time"
    ) == sort_rows(expected)
