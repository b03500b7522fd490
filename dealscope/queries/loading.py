"""Dry-run loads of the delivery in ``csv_records``.

Each query runs the real load against a copy of the stored tables to show what the delivery would change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope import schemas
from dealscope.plans import loading, quick_import
from dealscope.runtime import new_scratch_path
from dealscope.schemas import TableLayout
from dealscope.sources.csv_files import CsvFiles
from dealscope.sources.tables import VentureTables, read_table
from dealscope.sources.warehouse import Warehouse


def _read_csv_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return CsvFiles.from_records(read_table(spark, data_dir, "csv_records"))


def _create_trial_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return loading.create_dry_run_warehouse(VentureTables.from_folder(spark, data_dir))


def _run_trial_load(
    spark: SparkSession, data_dir: str, layout: TableLayout
) -> DataFrame:
    return loading.dry_run_load(
        VentureTables.from_folder(spark, data_dir),
        _read_csv_files(spark, data_dir),
        layout,
    )


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all eleven files and return a reconciliation of all input records."""
    return loading.load_delivery(
        _read_csv_files(spark, data_dir),
        _create_trial_warehouse(spark, data_dir),
        loading.DRY_RUN_BATCH,
    )


def load_delivery_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files, stopping at the first one with a malformed record, and return each table's status."""
    return loading.load_delivery_strict(
        _read_csv_files(spark, data_dir),
        _create_trial_warehouse(spark, data_dir),
        loading.DRY_RUN_BATCH,
    )


def validate_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record that would fail a strict load, with the failure reason."""
    return loading.validate_delivery(
        _read_csv_files(spark, data_dir), new_scratch_path(spark, "validation")
    )


def import_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each file with schema inference and no validation, and return column profiles."""
    return quick_import.import_files(
        _read_csv_files(spark, data_dir), new_scratch_path(spark, "import")
    )


def load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest incoming record for each entity that is not already stored."""
    return _run_trial_load(spark, data_dir, schemas.OBJECTS)


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first incoming record for each person that references an existing object."""
    return _run_trial_load(spark, data_dir, schemas.PEOPLE)


def load_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming offices that reference existing objects."""
    return _run_trial_load(spark, data_dir, schemas.OFFICES)


def load_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming degrees that reference existing objects."""
    return _run_trial_load(spark, data_dir, schemas.DEGREES)


def load_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming milestones that reference existing objects."""
    return _run_trial_load(spark, data_dir, schemas.MILESTONES)


def load_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming funds that reference existing objects, deduplicated by fund id."""
    return _run_trial_load(spark, data_dir, schemas.FUNDS)


def load_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming funding rounds that reference existing objects and are not already stored."""
    return _run_trial_load(spark, data_dir, schemas.FUNDING_ROUNDS)


def load_investments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming investments whose round, funded object and investor all exist."""
    return _run_trial_load(spark, data_dir, schemas.INVESTMENTS)


def load_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming acquisitions that are not already stored and whose acquirer and target both exist."""
    return _run_trial_load(spark, data_dir, schemas.ACQUISITIONS)


def load_ipos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming IPOs that reference existing objects and are not already stored."""
    return _run_trial_load(spark, data_dir, schemas.IPOS)


def load_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming relationships, deduplicated by relationship id. Foreign keys are not validated."""
    return _run_trial_load(spark, data_dir, schemas.RELATIONSHIPS)
