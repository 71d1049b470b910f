"""CSV source and sink using the RFC 4180 dialect, so that arbitrary text round-trips."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wreckon.functions.csv_lines import split_fields
from wreckon.sources.csv_records import read_records
from wreckon.sources.paths import require_path

REJECT = "_reject"
UNREADABLE = "_unreadable"

COMPRESSED_FILE_ROWS = 50_000

# A quote is escaped by doubling it, so a backslash is an ordinary character.
_QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_INFERRED_TYPES = (
    IntegerType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    TimestampNTZType(),
)


def parse_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    lenient: Collection[str] = (),
) -> DataFrame:
    """Parse a CSV file, folder or glob into one typed row per record. Empty fields become null.

    With a header, `schema` columns are matched by name, ignoring case and order, and extra columns
    are kept as strings. Without `schema`, types are inferred, which requires an extra scan.

    A malformed record has null data columns and a `REJECT` struct with its `file`, raw `record` and
    `reason`: 'quoting', 'field_count' or the first column whose `value` fails to cast. In `lenient`
    columns, a value that fails to cast becomes null instead and is recorded in `UNREADABLE`.
    """
    names, records = read_records(spark, require_path(path), header)
    fields = F.transform(split_fields("record"), lambda text: F.when(text != "", text))
    # Use a generator (explode) so each record is split once rather than once per column.
    records = records.withColumn("fields", F.explode(F.array(fields)))
    if not header or not names:
        names = [""] * len(names) if schema is None else schema.names
    file_schema = _align_schema_to_header(schema or StructType(), names)
    file_schema = _infer_schema(records, file_schema) if schema is None else file_schema

    raw = {field.name: _get_field(index) for index, field in enumerate(file_schema)}
    values = {
        field.name: _try_cast_strict(raw[field.name], field.dataType)
        for field in file_schema
    }
    typed_cols = [
        f.name
        for f in schema or file_schema
        if f.name in raw and f.dataType != StringType()
    ]
    cast_failed = {
        name: raw[name].isNotNull() & values[name].isNull() for name in typed_cols
    }
    errors = [
        F.when(cast_failed[n], F.concat(F.lit(f"{n}="), raw[n]))
        for n in typed_cols
        if n in lenient
    ]
    values[UNREADABLE] = F.nullif(F.concat_ws("; ", *errors), F.lit(""))
    validated = _validate_records(
        records,
        file_schema,
        {n: cast_failed[n] for n in typed_cols if n not in lenient},
    )
    return validated.select(
        *[value.alias(name) for name, value in values.items()], REJECT
    )


def _validate_records(
    records: DataFrame, schema: StructType, cast_failed: Mapping[str, Column]
) -> DataFrame:
    """Return `fields` for valid records and a `REJECT` struct for malformed ones.

    Validating in a separate step keeps Spark's generated methods small enough to be compiled.
    """
    reason = F.when(F.col("fields").isNull(), "quoting")
    reason = reason.when(F.size("fields") != len(schema), "field_count")
    for name, failed in cast_failed.items():
        reason = reason.when(failed, name)
    is_valid = F.col("reason").isNull()
    position = F.array_position(
        F.lit(schema.names).cast("array<string>"), F.col("reason")
    )
    invalid_value = F.get("fields", position.cast("int") - 1).alias("value")
    return records.withColumn("reason", reason).select(
        F.when(is_valid, F.col("fields")).alias("fields"),
        F.when(~is_valid, F.struct("file", "reason", invalid_value, "record")).alias(
            REJECT
        ),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    header: bool = True,
    drop_repeats: bool = False,
) -> DataFrame:
    """Read CSV with `parse_csv`, failing on any malformed record. `drop_repeats` deduplicates."""
    parsed = parse_csv(spark, path, schema, header=header)
    validated = parsed.filter(
        F.when(F.col(REJECT).isNull(), True).otherwise(F.raise_error(reject_message()))
    )
    df = validated.drop(REJECT, UNREADABLE)
    return df.distinct() if drop_repeats else df


def reject_message() -> Column:
    """Build the error message for a rejected record, including its source file."""
    file, reason, record = (
        F.col(REJECT)[name] for name in ("file", "reason", "record")
    )
    return F.format_string("%s: bad %s in the record '%.200s'", file, reason, record)


def _get_field(index: int) -> Column:
    return F.get("fields", index)


def _try_cast_strict(text: Column, dtype: DataType) -> Column:
    """Cast `text` to `dtype`, or return null. Unlike a plain cast, this rejects padded integers."""
    value = text.try_cast(dtype)
    return (
        F.when(text.rlike(_INTEGER_PATTERN), value)
        if isinstance(dtype, IntegralType)
        else value
    )


def _align_schema_to_header(schema: StructType, names: Sequence[str]) -> StructType:
    """Build a schema in header order, replacing empty or duplicate names with `_c<index>`."""
    declared = {field.name.lower(): field for field in schema}
    fields = {}
    for index, name in enumerate(names):
        name = name if name and name.lower() not in fields else f"_c{index}"
        fields[name.lower()] = declared.get(
            name.lower(), StructField(name, StringType())
        )
    return StructType(list(fields.values()))


def _infer_schema(records: DataFrame, schema: StructType) -> StructType:
    """Infer each column's type as the first that all its values cast to, defaulting to string."""

    def can_cast(index: int, dtype: DataType) -> Column:
        return F.count(_try_cast_strict(_get_field(index), dtype)) == F.greatest(
            F.count(_get_field(index)), F.lit(1)
        )

    checks = [
        F.array(*[can_cast(index, dtype) for dtype in _INFERRED_TYPES])
        for index in range(len(schema))
    ]
    (results,) = (
        records.filter(F.size("fields") == len(schema)).agg(F.array(*checks)).first()
    )
    types = [*_INFERRED_TYPES, StringType()]
    inferred_types = [types[[*castable, True].index(True)] for castable in results]
    return StructType(
        [StructField(*column) for column in zip(schema.names, inferred_types)]
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    files: int | None = 1,
    header: bool = True,
    order_by: Sequence[str] = (),
    columns: Sequence[str] = ("*",),
    trim: bool = True,
    folder_per: str | None = None,
    keep_other_folders: bool = False,
    compression: str | None = None,
) -> None:
    """Write `columns` of `df` to a folder of at most `files` files, overwriting existing output.

    With `order_by`, rows are globally sorted across files in file name order. `trim` strips leading
    and trailing whitespace and control characters from each value. With `files=None`, each task
    writes its own file; use this for outputs that grow with the input.

    `folder_per` partitions the output by that column into `<column>=<value>` subfolders. All
    partitions are replaced unless `keep_other_folders` enables dynamic partition overwrite.

    Files with a `compression` codec such as 'gzip' are not splittable, so with `files=None` they
    are limited to `COMPRESSED_FILE_ROWS` rows each.
    """
    require_path(path)
    if df is None:
        raise ValueError(f"there is no table to write to {path}")
    if files is not None and files < 1:
        raise ValueError(f"files must be at least 1, got {files}")
    partition_cols = [folder_per] if folder_per else []
    output_df = _repartition_for_output(
        df, files, order_by and [*partition_cols, *order_by]
    ).select(*partition_cols, *columns)
    size_options = (
        {"maxRecordsPerFile": COMPRESSED_FILE_ROWS}
        if compression and files is None
        else {}
    )
    output_df.write.options(
        **_QUOTE_ESCAPE_OPTIONS,
        **size_options,
        header=header,
        ignoreLeadingWhiteSpace=trim,
        ignoreTrailingWhiteSpace=trim,
        timestampNTZFormat=_MICROSECOND_TIMESTAMP_FORMAT,
        # In single-column output, a null would produce an empty line, which readers skip.
        nullValue='""' if len(output_df.columns) == len(partition_cols) + 1 else "",
        partitionOverwriteMode="dynamic" if keep_other_folders else "static",
    ).partitionBy(partition_cols).csv(path, mode="overwrite", compression=compression)


def _repartition_for_output(
    df: DataFrame, files: int | None, order_by: Sequence[str]
) -> DataFrame:
    """Repartition with a shuffle, since `coalesce` would limit upstream work to `files` tasks."""
    if files is None:
        return df.orderBy(*order_by) if order_by else df
    if order_by:
        return df.repartitionByRange(files, *order_by).sortWithinPartitions(*order_by)
    return df.repartition(files)
