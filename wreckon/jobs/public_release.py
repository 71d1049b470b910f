"""Person-level data for public release, k-anonymized on ZIP code, age, gender and ethnicity.

Generalization levels are chosen from a small table of counts per attribute combination. Rows are
then regenerated from those counts, so neither source keys nor row order leak into the release.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wreckon.operators.counting import count_rows_by
from wreckon.sources.parquet import read_table, write_parquet
from wreckon.sources.scratch import resolve_output_folder

_QUASI_IDENTIFIERS = ["zip_area", "age_from", "prsn_gndr_id", "prsn_ethnicity_id"]
_SENSITIVE_COLUMNS = ["prsn_injry_sev_id", "prsn_alc_rslt_id", "prsn_rest_id"]
# ZIP code digits retained at levels 0, 1 and 2. The next level suppresses all quasi-identifiers.
_ZIP_DIGITS = (5, 3, 0)
_MAX_AGE = 119
_ROWS_PER_CHUNK = 10_000


def anonymize(persons: DataFrame, k: int = 5) -> DataFrame:
    """Generalize each distinct person row to the first `release_level` that is k-anonymous.

    Persons released at one level don't count towards `k` at a later one. Nulls compare as equal.
    """
    age = F.col("prsn_age")
    level = F.col("release_level")
    buckets = {
        "zip_area": F.regexp_substr("drvr_zip", F.lit(r"\A[0-9]{5}")),
        "age_from": F.when(age.between(0, _MAX_AGE), age - age % 10),
    }
    cells = count_rows_by(
        persons.distinct().withColumns(buckets),
        _QUASI_IDENTIFIERS + _SENSITIVE_COLUMNS,
        "persons",
    )
    cells = cells.withColumn("release_level", F.lit(0))
    for candidate_level, digits in enumerate(_ZIP_DIGITS):
        zip_prefix = F.nullif(F.left("zip_area", F.lit(digits)), F.lit(""))
        cells = cells.withColumn(
            "zip_area",
            F.when(level == candidate_level, zip_prefix).otherwise(F.col("zip_area")),
        )
        group_size = F.sum("persons").over(
            Window.partitionBy("release_level", *_QUASI_IDENTIFIERS)
        )
        cells = cells.withColumn("release_level", level + (group_size < k).cast("int"))
    masked_columns = {
        name: F.when(level < len(_ZIP_DIGITS), F.col(name))
        for name in _QUASI_IDENTIFIERS
    }
    return _explode_cells(cells.withColumns(masked_columns)).select(
        "release_level", *_QUASI_IDENTIFIERS, *_SENSITIVE_COLUMNS
    )


def _explode_cells(cells: DataFrame) -> DataFrame:
    """Explode each cell into `persons` rows, chunking and repartitioning first to avoid skew."""

    def explode_range(end: Column, step: int) -> Column:
        return F.explode(F.sequence(F.lit(0), end - 1, F.lit(step)))

    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = cells.withColumn("done", explode_range(F.col("persons"), _ROWS_PER_CHUNK))
    size = F.least(F.col("persons") - F.col("done"), F.lit(_ROWS_PER_CHUNK))
    return chunks.repartition(n_partitions, *chunks.columns).withColumn(
        "copy", explode_range(size, 1)
    )


def person_public_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Write a k-anonymized person table without keys (k = 5 by default)."""
    release = anonymize(read_table(spark, data_dir, "primary_person"), k)
    return write_parquet(
        release, resolve_output_folder(spark, output_dir, "person_release")
    )
