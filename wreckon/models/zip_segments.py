"""Clustering of ZIP codes by their residents' crash profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wreckon.codes import UNLICENSED
from wreckon.functions import crash
from wreckon.session import run_concurrently
from wreckon.sources.parquet import read_tables
from wreckon.sources.scratch import materialize

SHARE_COLUMNS = ["injured_share", "alcohol_share", "unlicensed_share", "young_share"]

_YOUNG_AGE_CUTOFF = 25
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100


def zip_profiles(
    persons: DataFrame, zip_areas: DataFrame, min_persons: int = 10
) -> DataFrame:
    """Compute `SHARE_COLUMNS` per known ZIP with at least `min_persons` distinct person rows."""
    conditions = [
        crash.is_injured(),
        crash.tested_positive(),
        F.col("drvr_lic_type_id") == UNLICENSED,
        F.col("prsn_age") < _YOUNG_AGE_CUTOFF,
    ]
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    return (
        persons.distinct()
        .groupBy(F.col("drvr_zip").alias("zip_code"))
        .agg(F.count("*").alias("persons"), *shares)
        .filter(F.col("persons") >= min_persons)
        .join(zip_areas, "zip_code", "left_semi")
    )


def segment_zips(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a `segment` from k-means on the shares, using the lowest-cost fit of several seeds."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(
        inputCols=SHARE_COLUMNS, outputCol="features"
    ).transform(profiles)
    # Spark's block solver fails if there are fewer distinct points than clusters.
    params = {
        "k": num_clusters,
        "maxIter": _MAX_ITERATIONS,
        "solver": "row",
        "predictionCol": "segment",
    }
    estimators = [KMeans(seed=seed, **params) for seed in _SEEDS]
    models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def zip_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five ZIP segments by injury, alcohol, unlicensed and youth rates to target campaigns."""
    return segment_zips(
        zip_profiles(*read_tables(spark, data_dir, "primary_person", "zip_areas"))
    )
