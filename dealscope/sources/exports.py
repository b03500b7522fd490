"""Export results for downstream consumers as sorted CSV or named Parquet datasets.

Each export is a named subfolder of the output folder. It replaces the previous export only once fully written.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealscope.functions.csv_text import format_record
from dealscope.operators.frames import literal_frame, union_all
from dealscope.operators.ordering import (
    SortOrder,
    assign_positions,
    sort_into_partitions,
)
from dealscope.runtime import checkpoint
from dealscope.sources.files import Folder

RECORD_END = "\r\n"


def write_csv(
    rows: DataFrame,
    columns: Sequence[str],
    sort_order: SortOrder,
    folder: str,
    name: str,
) -> DataFrame:
    """Export ``columns`` in ``sort_order``, and return the written records as ``line_no`` (0-based) and ``line``.

    Each task writes its own part file. Concatenated in name order, the files form one CSV with a single header.
    """
    spark = rows.sparkSession
    header = literal_frame(spark, [(0,)], "_section int").withColumn(
        "line", format_record(map(F.lit, columns))
    )
    body = rows.withColumns(
        {"_section": F.lit(1), "line": format_record(map(F.col, columns))}
    )
    lines = sort_into_partitions(union_all([header, body]), ["_section", *sort_order])

    with Folder(spark, folder).publishing(name, replace=True) as staging_path:
        lines.select("line").write.text(staging_path, lineSep=RECORD_END)
        staging_folder = Folder(spark, staging_path)
        for file_name in staging_folder.names():
            if file_name.startswith("part-"):
                staging_folder.rename(
                    file_name, file_name.removesuffix(".txt") + ".csv"
                )
    return assign_positions(lines, [], "line_no").select("line_no", "line")


def read_csv(
    spark: SparkSession, schema: StructType, folder: str, name: str
) -> DataFrame:
    """Read a :func:`write_csv` export, adding a 1-based ``position``. Empty strings are read as null."""
    raw_df = spark.read.csv(
        f"{folder}/{name}",
        ", ".join(f"{column} string" for column in schema.names),
        escape='"',
        multiLine=True,
        lineSep=RECORD_END,
    ).selectExpr(
        "*", "_metadata.file_name AS _slice", "monotonically_increasing_id() AS _row"
    )
    rows = assign_positions(checkpoint(raw_df), [], "position").filter("position > 0")
    return rows.select(
        "position", *[F.col(field.name).try_cast(field.dataType) for field in schema]
    )


def write_dataset(
    rows: DataFrame, folder: str, name: str, **options: bool | int | str
) -> DataFrame:
    """Write a Parquet dataset and read it back, so that downstream steps do not recompute it."""
    output_folder = Folder(rows.sparkSession, folder)
    with output_folder.publishing(name, replace=True) as staging_path:
        rows.write.options(**options).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_folder / name)


def write_manifest(datasets: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write a ``manifest`` dataset listing each exported dataset and its row count."""
    counts = union_all(
        df.select(F.lit(name).alias("dataset"), F.count("*").alias("row_count"))
        for name, df in datasets.items()
    )
    return write_dataset(counts, folder, "manifest")
