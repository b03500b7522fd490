"""Import raw CSV files with schema inference, for initial exploration of new data."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.functions.csv_text import split_record
from dealscope.functions.text import quote_identifier
from dealscope.functions.values import DECIMAL_PATTERN, parse_sql, full_match_sql
from dealscope.operators.frames import literal_frame, union_all
from dealscope.runtime import map_concurrently
from dealscope.schemas import FILE_NAMES
from dealscope.sources.csv_files import CsvFiles
from dealscope.sources.exports import write_dataset

log = logging.getLogger(__name__)

_PROFILE_SCHEMA = "table_name string, column_name string, position int, row_count long, null_count long, is_numeric boolean"

# Type inference picks the first type that supports every value kind in the column, falling back to string.
_VALUE_KINDS_BY_TYPE = {
    "bigint": {"integer"},
    "double": {"integer", "fraction"},
    "date": {"date"},
    "timestamp_ntz": {"date", "timestamp"},
}
_VALUE_KIND_SQL = f"""CASE
    WHEN {full_match_sql("text", DECIMAL_PATTERN)} THEN IF({parse_sql("text", "bigint")} IS NULL, 'fraction', 'integer')
    WHEN {parse_sql("text", "date")} IS NOT NULL THEN IF(contains(text, ':'), 'timestamp', 'date')
    ELSE 'other'
END"""


def import_csv_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_names: Iterable[str] | None = None,
) -> DataFrame:
    """Import the given files from a directory (by default the eleven venture files), skipping missing ones."""
    file_names = list(file_names or FILE_NAMES)
    files = CsvFiles.from_folder(spark, input_dir, file_names)
    for missing_file in sorted(set(file_names) - set(files.headers)):
        log.warning("skipping %s: no such file in %s", missing_file, input_dir)
    return import_files(files, output_dir)


def import_files(files: CsvFiles, output_dir: str) -> DataFrame:
    """Overwrite one table per file that has records, and return column profiles for the written tables.

    Records with malformed quoting or the wrong field count are dropped, and empty fields become null.
    """
    spark = files.records.sparkSession
    value_kinds = _infer_value_kinds(files)

    def import_file(file_name: str) -> DataFrame:
        column_names = _make_unique_column_names(files.headers[file_name])
        cast_exprs = [
            f"{_build_cast_sql(position, value_kinds.get((file_name, position), set()))} AS {quote_identifier(name)}"
            for position, name in enumerate(column_names)
        ]
        # Wrap the split in a generator (explode) so Spark does not re-evaluate it in the filter.
        fields_df = files.of(file_name).select(
            F.explode(F.array(split_record("csv_text"))).alias("fields")
        )
        table_name = file_name.removesuffix(".csv")
        typed_df = fields_df.filter(F.size("fields") == len(column_names)).selectExpr(
            *cast_exprs
        )
        return _profile_columns(
            table_name, write_dataset(typed_df, output_dir, table_name)
        )

    profiles = map_concurrently(
        spark, import_file, sorted({file_name for file_name, _ in value_kinds})
    )
    return union_all([literal_frame(spark, [], _PROFILE_SCHEMA), *profiles])


def _infer_value_kinds(files: CsvFiles) -> dict[tuple[str, int | None], set[str]]:
    """Infer the value kinds per file and column position in one scan. Malformed records have position ``None``."""
    field_counts = [
        (name, len(header)) for name, header in files.headers.items() if header
    ]
    headers_df = F.broadcast(
        literal_frame(
            files.records.sparkSession, field_counts, "file_name string, width int"
        )
    )
    cells_df = (
        files.records.join(headers_df, "file_name")
        .withColumn("fields", split_record("csv_text"))
        .selectExpr(
            "file_name",
            "posexplode_outer(IF(size(fields) = width, fields, NULL)) AS (position, text)",
        )
    )
    kinds_df = cells_df.selectExpr(
        "file_name", "position", f"IF(text <> '', {_VALUE_KIND_SQL}, NULL) AS kind"
    ).distinct()
    column_kinds_df = kinds_df.groupBy("file_name", "position").agg(
        F.collect_set("kind")
    )
    return {
        (file_name, position): set(kinds)
        for file_name, position, kinds in column_kinds_df.collect()
    }


def _build_cast_sql(position: int, kinds: set[str]) -> str:
    field_sql = f"nullif(get(fields, {position}), '')"
    column_type = next(
        (
            name
            for name, allowed in _VALUE_KINDS_BY_TYPE.items()
            if kinds and kinds <= allowed
        ),
        "string",
    )
    # Unlike a load, an import keeps values that overflow a double, as infinity.
    return (
        f"try_cast({field_sql} AS double)"
        if column_type == "double"
        else parse_sql(field_sql, column_type)
    )


def _make_unique_column_names(header: Sequence[str | None]) -> list[str]:
    """Return the header's column names, suffixing blank or duplicate names with their position."""
    lowercase_names = [(name or "").lower() for name in header]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name or 'column'}_{position}"
        )
        for position, name in enumerate(header, start=1)
    ]


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    columns = [
        (name, position, dtype in ("bigint", "double"))
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    counts_sql = ", ".join(f"count({quote_identifier(name)})" for name in df.columns)
    return (
        literal_frame(
            df.sparkSession,
            columns,
            "column_name string, position int, is_numeric boolean",
        )
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "counts": df.selectExpr(f"array(count(*), {counts_sql})").scalar(),
            }
        )
        .selectExpr(
            "*", "counts[0] AS row_count", "counts[0] - counts[position] AS null_count"
        )
        .drop("counts")
    )
