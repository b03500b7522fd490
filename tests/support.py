"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealscope.operators.frames import literal_frame
from dealscope.sources.tables import TABLE_SCHEMAS


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def list_scratch_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet part files under the session's checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*.parquet"))


def write_rows(path: Path, schema: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write each table's row dictionaries to a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def frame(spark: SparkSession, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted columns with null."""
    columns = StructType.fromDDL(schema).names
    return literal_frame(
        spark, [[row.get(column) for column in columns] for row in rows], schema
    )


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each table in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order. Doubles are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        ), f"{left} is not {right}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_duckdb_sql(sql, data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    doubles = [value for value in row if isinstance(value, float)]
    return exact, [
        (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in doubles
    ]
