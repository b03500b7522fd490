"""Read input tables from a directory of ``<name>.parquet`` datasets or from a catalog schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealscope import schemas
from dealscope.operators.geometry.meshes import Meshes
from dealscope.schemas import TableLayout

TABLE_SCHEMAS = {
    **{layout.dataset_name: layout.stored_schema for layout in schemas.LAYOUTS},
    "investor_alias": schemas.INVESTOR_ALIAS_SCHEMA,
    "csv_records": schemas.CSV_RECORDS_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLES_SCHEMA,
    "mesh_vertices": schemas.MESH_VERTICES_SCHEMA,
    "mesh_triangles": schemas.MESH_TRIANGLES_SCHEMA,
    "cloud_points": schemas.CLOUD_POINTS_SCHEMA,
    "ply_files": schemas.PLY_FILES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_meshes(spark: SparkSession, data_dir: str) -> Meshes:
    return Meshes(
        read_table(spark, data_dir, "mesh_vertices"),
        read_table(spark, data_dir, "mesh_triangles"),
    )


class VentureTables:
    """The venture tables used by reports, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, read: Callable[[TableLayout], DataFrame]):
        self.spark = spark
        self.read = read

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> VentureTables:
        return cls(
            spark, lambda layout: read_table(spark, data_dir, layout.dataset_name)
        )

    @classmethod
    def from_schema(cls, spark: SparkSession, schema: str) -> VentureTables:
        """Read from a schema in any catalog, such as one populated by a load or a database behind a JDBC catalog."""
        return cls(spark, lambda layout: spark.table(f"{schema}.{layout.name}"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> VentureTables:
        return cls(spark, lambda layout: frames[layout.name])

    @cached_property
    def objects(self) -> DataFrame:
        return self.read(schemas.OBJECTS)

    @cached_property
    def funding_rounds(self) -> DataFrame:
        return self.read(schemas.FUNDING_ROUNDS)

    @cached_property
    def investments(self) -> DataFrame:
        return self.read(schemas.INVESTMENTS)

    @cached_property
    def acquisitions(self) -> DataFrame:
        return self.read(schemas.ACQUISITIONS)

    @cached_property
    def ipos(self) -> DataFrame:
        return self.read(schemas.IPOS)
