from random import Random

import numpy as np

from tests.support import assert_matches_sql, create_df, collect_rows
from wreckon.models.zip_segments import (
    SHARE_COLUMNS,
    segment_zips,
    zip_profile_clusters,
)
from wreckon.plain_sql import load_statement


def test_profiles_match_sql_and_have_valid_segments(spark, any_dir):
    segmented_df = zip_profile_clusters(spark, any_dir)
    assert_matches_sql(
        segmented_df.drop("segment"), any_dir, load_statement("zip_profiles")
    )
    assert {segment for (segment,) in collect_rows(segmented_df, "segment")} <= set(
        range(5)
    )


def test_segments_converge_and_explain_most_of_the_variance(spark, large_sample_dir):
    profiles_pdf = zip_profile_clusters(spark, large_sample_dir).toPandas()
    points = profiles_pdf[SHARE_COLUMNS].to_numpy()
    segments = profiles_pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= len(points) * points.var(
        axis=0
    ).sum() / 2


def test_recovers_synthetic_clusters(spark):
    random = Random(0)
    centroids = np.eye(5, 4).tolist()
    points = [
        (label, *[share + random.gauss(0, 0.02) for share in centroids[label]])
        for label in random.choices(range(5), weights=[10, 1, 1, 2, 4], k=200)
    ]
    schema = ", ".join(["kind int", *[f"{name} double" for name in SHARE_COLUMNS]])
    matches = set(
        collect_rows(segment_zips(create_df(spark, points, schema)), "kind", "segment")
    )
    assert len(matches) == len({segment for _, segment in matches}) == 5
