"""Clustered file layouts that speed up lookups through data skipping, in place of database indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.operators.frames import literal_frame, union_all
from dealscope.runtime import map_concurrently
from dealscope.sources.exports import write_dataset
from dealscope.sources.tables import VentureTables

# The columns that queries filter or join on.
LOOKUP_COLUMNS = {
    schemas.OBJECTS: ("entity_type", "country_code"),
    schemas.FUNDING_ROUNDS: ("object_id", "funded_at"),
    schemas.INVESTMENTS: ("investor_object_id", "funded_object_id"),
    schemas.ACQUISITIONS: ("acquiring_object_id", "acquired_object_id"),
    schemas.IPOS: ("public_at",),
}
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_clustered(
    df: DataFrame, columns: Sequence[str], folder: str, name: str
) -> DataFrame:
    """Write ``df`` clustered so that filters on the first or last of ``columns`` skip most of the data.

    Files are range-partitioned on the first column and sorted by the last, so min/max statistics prune
    files for the former, and row groups and pages for the latter. Bloom filters serve point lookups.
    Hive-style partitioning is avoided: it would turn '' into null and give a hot key one huge partition.
    """
    # Use the input partition ID as the last range key, so that even identical rows are spread across files.
    ranged_df = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *columns, "_origin"
    )
    options = {f"parquet.bloom.filter.enabled#{column}": True for column in columns}
    options |= {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.block.size": ROW_GROUP_BYTES,
    }
    return write_dataset(
        ranged_df.drop("_origin").sortWithinPartitions(*reversed(columns)),
        folder,
        name,
        **options,
    )


def cluster_tables(tables: VentureTables, folder: str) -> DataFrame:
    """Write a clustered copy of each report table to a data folder, and profile its lookup columns."""

    def cluster_table(layout: schemas.TableLayout) -> None:
        write_clustered(
            tables.read(layout),
            LOOKUP_COLUMNS[layout],
            folder,
            f"{layout.dataset_name}.parquet",
        )

    map_concurrently(tables.spark, cluster_table, LOOKUP_COLUMNS)
    return profile_lookup_columns(VentureTables.from_folder(tables.spark, folder))


def profile_lookup_columns(tables: VentureTables) -> DataFrame:
    """Return the row count, null count and exact distinct count of each lookup column."""
    keys = ["table_name", "column_name"]
    unpivoted = union_all(
        tables.read(layout)
        .selectExpr(
            f"'{layout.dataset_name}' AS table_name",
            *[f"string({column}) AS {column}" for column in columns],
        )
        .unpivot("table_name", list(columns), "column_name", "value")
        for layout, columns in LOOKUP_COLUMNS.items()
    )
    counts = (
        unpivoted.groupBy(*keys, "value")
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    names = [
        (layout.dataset_name, column)
        for layout, columns in LOOKUP_COLUMNS.items()
        for column in columns
    ]
    all_columns = literal_frame(
        unpivoted.sparkSession, names, "table_name string, column_name string"
    )
    return all_columns.join(counts, keys, "left").fillna(0)
