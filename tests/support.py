"""Test helpers for building small tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wreckon.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {"integer": "int", "timestamp": "timestamp_ntz", "varchar": "string"}


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string ('name type, ...')."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow(records, schema), schema)


def table(spark: SparkSession, name: str, records: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of crash table `name`. Missing fields default to null."""
    return spark.createDataFrame(
        _to_arrow(records, TABLE_SCHEMAS[name]), TABLE_SCHEMAS[name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Append one Parquet file to each crash table in `data_dir`, empty if no records are given."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow(tables.get(name, []), schema), table_dir / "_unfinished"
        )
        (table_dir / "_unfinished").rename(table_dir / f"{uuid4()}.parquet")
    return str(data_dir)


def _to_arrow(records: Sequence[Mapping], schema: StructType) -> pa.Table:
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, nulls first. The sort ignores floats, which may have rounding errors."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as sorted tuples, optionally selecting only `columns`."""
    return sort_rows(df.select(*columns or "*").collect())


def values(df: DataFrame, column: str) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in collect_rows(df, column)]


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the schema and rows, including duplicates, match DuckDB's result for `sql`."""
    cursor = run_duckdb(data_dir, sql)
    duckdb_types = [
        (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
    ]
    expected_types = [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_types
    ]
    assert result_df.dtypes == expected_types, set(result_df.dtypes) ^ set(
        expected_types
    )
    actual = collect_rows(result_df)
    expected = sort_rows(cursor.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row)), data_dir
    assert len(actual) == len(expected), data_dir


def _with_tolerance(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def list_data_files(folder: Path) -> list[Path]:
    """List the files in `folder` sorted by name, excluding marker and checksum files."""
    return sorted(Path(folder).glob("[!_.]*"))


def snapshot_files(folder: Path) -> dict[Path, bytes]:
    """Return the contents of every file under `folder`, to check that a job left them unchanged."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
