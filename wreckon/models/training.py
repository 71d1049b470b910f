"""Train/test splitting and logistic regression over categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wreckon.functions.aggregates import sum_where
from wreckon.operators.counting import count_rows_by
from wreckon.sources.scratch import materialize

_HOLDOUT_MODULUS = 5
_NUM_FEATURES = 2**14


def is_held_out() -> Column:
    """Check whether a row is in the test set. The split is by crash to prevent data leakage."""
    return F.col("crash_id") % _HOLDOUT_MODULUS == 0


def with_probability(
    df: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Add `held_out` and the predicted `probability` that the boolean `label_col` is true.

    A logistic regression is trained on labelled rows that are not held out. Each feature value,
    including null, is a category, and unseen categories have no effect. Identical examples are
    first aggregated into weighted rows, so the cost of a solver pass doesn't grow with the data.
    """
    df = materialize(df.withColumn("held_out", is_held_out()))
    train_df = df.filter(~F.col("held_out")).dropna(subset=label_col)
    weighted_df = materialize(
        count_rows_by(train_df, [*feature_cols, label_col], "weight")
    )
    num_pos, num_neg = weighted_df.agg(
        sum_where("weight", F.col(label_col)), sum_where("weight", ~F.col(label_col))
    ).first()
    if not (num_pos and num_neg):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return df.withColumn(
            "probability", F.lit((num_pos + 1) / (num_pos + num_neg + 2))
        )

    # This L2 penalty is a standard normal prior on each coefficient, shrinking rare categories.
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (num_pos + num_neg),
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        _hash_features(weighted_df, feature_cols).withColumn(
            "label", F.col(label_col).cast("int")
        )
    )
    scored = model.transform(_hash_features(df, feature_cols))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a `features` vector that encodes the categorical columns with feature hashing."""
    categories = F.array(*[F.xxhash64(F.lit(name), name) for name in feature_cols])
    hasher = HashingTF(
        inputCol="categories", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hasher.transform(df.withColumn("categories", categories))
