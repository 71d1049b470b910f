"""Spelling correction that maps rare words to common words at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wreckon.functions.aggregates import max_by_weight
from wreckon.operators.joins import build_lookup


def find_corrections(words: DataFrame, dominance: int) -> DataFrame:
    """Return each correctable `word` and its `correction`, given distinct (`word`, `weight`) rows.

    The correction is the highest-weight word one insertion, deletion or substitution away, provided
    it has at least `dominance` times the weight. Ties go to the word that sorts first. `dominance`
    must be greater than 1.

    Two words are one edit apart if and only if they match the same single-wildcard pattern. Only
    a pattern's highest-weight word can be a correction, so no pairwise comparison is needed.
    """
    patterns = _gap_patterns(words)
    best_per_pattern = build_lookup(
        patterns,
        ["gap", "rest"],
        max_by_weight("word", "weight").alias("correction"),
        F.max("weight").alias("correction_weight"),
    )
    return (
        patterns.join(best_per_pattern, ["gap", "rest"])
        .filter(F.col("correction_weight") >= F.col("weight") * dominance)
        .groupBy("word")
        .agg(max_by_weight("correction", "correction_weight").alias("correction"))
    )


def _gap_patterns(words: DataFrame) -> DataFrame:
    """Emit each word's wildcard offsets (`gap`) and the `rest` after removing 0 or 1 characters."""
    prefix = F.left("word", "gap")
    suffix = F.substr("word", F.col("gap") + F.col("taken") + 1)
    return (
        words.withColumn("taken", F.explode(F.lit([0, 1])))
        .filter(F.col("taken") <= F.length("word"))
        .withColumn(
            "gap", F.explode(F.sequence(F.lit(0), F.length("word") - F.col("taken")))
        )
        .select("word", "weight", "gap", F.concat(prefix, suffix).alias("rest"))
    )
