"""Load a delivery of CSV files into typed, deduplicated tables with referential integrity checks.

Each delivery appends one batch, named after the delivery, to each table. Rejected records are stored
with the batch. Loads are idempotent: rerunning a delivery skips tables that already contain its batch,
so an interrupted load can be resumed.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators import records
from dealscope.operators.frames import literal_frame, union_all
from dealscope.operators.matching import Match
from dealscope.operators.records import ParentKeyLookups
from dealscope.runtime import (
    map_concurrently,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from dealscope.schemas import (
    FILE_NAMES,
    LAYOUTS,
    LOAD_TIERS,
    REPORTED_LAYOUTS,
    TableLayout,
)
from dealscope.sources.csv_files import CsvFiles
from dealscope.sources.exports import write_dataset
from dealscope.sources.tables import VentureTables
from dealscope.sources.warehouse import BatchTable, Warehouse

log = logging.getLogger(__name__)

INITIAL_BATCH = "_initial"
DRY_RUN_BATCH = "trial"


def load_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    delivery: str,
    strict: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Load the eleven CSV files in a folder into a catalog schema, creating the schema if it does not exist."""
    load_fn = load_delivery_strict if strict else load_delivery
    with scratch_scope(spark):
        return load_fn(
            CsvFiles.from_folder(spark, folder),
            Warehouse.for_schema(spark, schema, location),
            delivery,
        )


def load_delivery(
    files: CsvFiles, warehouse: Warehouse, delivery: str, match: Match = Match.EITHER
) -> DataFrame:
    """Load all tables, quarantining malformed records, and return :func:`delivery_report`."""
    load_tables(files, warehouse, delivery, LAYOUTS, match)
    return delivery_report(warehouse, delivery)


def load_delivery_strict(
    files: CsvFiles, warehouse: Warehouse, delivery: str, match: Match = Match.EITHER
) -> DataFrame:
    """Load tables in order, stop before the first file with a malformed record, and return each table's status."""
    raw_records = files.records.filter(F.col("file_name").isin(*FILE_NAMES))
    first_malformed_by_file = dict(
        records.malformed_records(raw_records)
        .groupBy("file_name")
        .min("record_no")
        .collect()
    )
    valid_layouts = list(
        takewhile(
            lambda layout: layout.file_name not in first_malformed_by_file, LAYOUTS
        )
    )
    load_tables(files, warehouse, delivery, valid_layouts, match)

    statuses = [(layout.name, "loaded", None) for layout in valid_layouts]
    if first_malformed_by_file:
        failed_layout, *skipped_layouts = LAYOUTS[len(valid_layouts) :]
        statuses.append(
            (
                failed_layout.name,
                "failed",
                first_malformed_by_file[failed_layout.file_name],
            )
        )
        statuses += [(layout.name, "not_run", None) for layout in skipped_layouts]
    report = literal_frame(
        warehouse.spark,
        statuses,
        "table_name string, status string, first_bad_record bigint",
    )
    return report.join(count_table_rows(warehouse), "table_name")


def load_tables(
    files: CsvFiles,
    warehouse: Warehouse,
    delivery: str,
    layouts: Collection[TableLayout],
    match: Match = Match.EITHER,
) -> None:
    """Load the given tables in dependency order. Independent tables are loaded concurrently.

    Args:
        match: the object keys that trimmed references are matched against: ``EITHER``, ``ID`` or ``ENTITY``.

    Raises:
        FileNotFoundError: on the first missing file, after all preceding tables have been committed.
    """
    requested = [layout for layout in LAYOUTS if layout in layouts]
    available = list(
        takewhile(lambda layout: layout.file_name in files.headers, requested)
    )
    pending = [
        layout for layout in available if not warehouse.table(layout).holds(delivery)
    ]
    if len(pending) < len(available):
        log.warning(
            "delivery %s: skipping %d tables that hold it already",
            delivery,
            len(available) - len(pending),
        )
    for tier in LOAD_TIERS:
        _load_tier(
            files,
            warehouse,
            delivery,
            [layout for layout in tier if layout in pending],
            match,
        )
    if len(available) < len(requested):
        raise FileNotFoundError(
            f"delivery {delivery} has no {requested[len(available)].file_name}; load it again to resume"
        )


def _load_tier(
    files: CsvFiles,
    warehouse: Warehouse,
    delivery: str,
    layouts: list[TableLayout],
    match: Match,
) -> None:
    def load_table(layout: TableLayout) -> None:
        table = warehouse.table(layout)
        with scratch_scope(warehouse.spark):
            parsed = materialize(
                records.parse_records(files.of(layout.file_name), layout)
            )
            merge_records(parsed, layout, table, delivery, table.read(), parent_keys)
        warehouse.refresh(layout)
        log.info("delivery %s: committed %s", delivery, layout.name)

    with scratch_scope(warehouse.spark):
        parent_keys = {
            parent: records.build_key_lookup(
                records.distinct_parent_keys(
                    warehouse.table(parent).read(), parent, match
                )
            )
            for parent in {parent for layout in layouts for parent in layout.parents}
        }
        map_concurrently(warehouse.spark, load_table, layouts)


def merge_records(
    parsed: DataFrame,
    layout: TableLayout,
    table: BatchTable,
    batch_id: str,
    existing: DataFrame,
    parent_keys: ParentKeyLookups,
) -> None:
    """Commit one batch that inserts the valid records and quarantines the rest with their rejection reasons.

    Args:
        existing: the table's current rows, or at least those whose keys appear in the incoming records.
    """
    with table.new_batch(batch_id) as staged_batch:
        rejected = staged_batch.set_aside(
            records.rejected_records(parsed, layout, existing, parent_keys)
        )
        accepted = parsed.join(rejected.select("record_no"), "record_no", "left_anti")
        staged_batch.write(
            accepted.selectExpr(
                *[
                    f"CAST({name} AS {dtype})"
                    for name, dtype in layout.stored_types.items()
                ]
            )
        )


def bootstrap_warehouse(
    db: VentureTables, warehouse: Warehouse, layouts: Collection[TableLayout]
) -> None:
    """Initialize a warehouse by copying existing tables without validation."""
    map_concurrently(
        warehouse.spark,
        lambda layout: warehouse.table(layout).append(db.read(layout), INITIAL_BATCH),
        layouts,
    )


def create_dry_run_warehouse(
    db: VentureTables, layouts: Collection[TableLayout] = LAYOUTS
) -> Warehouse:
    """Create a scratch warehouse for a dry run, seeded with the given tables that are in ``REPORTED_LAYOUTS``."""
    warehouse = Warehouse(db.spark, new_scratch_path(db.spark, "warehouse"))
    bootstrap_warehouse(
        db, warehouse, [layout for layout in layouts if layout in REPORTED_LAYOUTS]
    )
    return warehouse


def dry_run_load(db: VentureTables, files: CsvFiles, layout: TableLayout) -> DataFrame:
    """Load one file into a scratch copy of its table and return the inserted rows.

    New parent rows in the delivery satisfy foreign key checks. Only their keys are computed; the rows are not loaded.
    """
    warehouse = create_dry_run_warehouse(db, [layout])
    parent_keys = {}
    table = warehouse.table(layout)
    with scratch_scope(db.spark):
        for parent in layout.parents:
            parsed = records.parse_records(files.of(parent.file_name), parent)
            parsed, existing = materialize(
                parsed.select(*records.constraint_columns(parent))
            ), db.read(parent)
            parent_rows = union_all(
                [
                    existing,
                    records.accepted_records(parsed, parent, existing, parent_keys),
                ]
            )
            parent_keys[parent] = records.build_key_lookup(
                materialize(records.distinct_parent_keys(parent_rows, parent))
            )
        parsed = materialize(records.parse_records(files.of(layout.file_name), layout))
        merge_records(parsed, layout, table, DRY_RUN_BATCH, table.read(), parent_keys)
    return read_inserted_rows(warehouse, DRY_RUN_BATCH, layout)


def read_inserted_rows(
    warehouse: Warehouse, delivery: str, layout: TableLayout
) -> DataFrame:
    """Read the rows that a delivery inserted into a table, cast to the source file's column types."""
    inserted = warehouse.table(layout).read_batches(delivery)
    return inserted.withColumns(
        {name: F.col(name).cast(layout.types[name]) for name in layout.stored_as_text}
    )


def read_rejected_rows(
    warehouse: Warehouse, delivery: str, layout: TableLayout
) -> DataFrame:
    """Read a table's rejected records for a delivery, with their raw text and rejection reason."""
    return warehouse.table(layout).read_set_aside(records.REJECTION_SCHEMA, delivery)


def delivery_report(warehouse: Warehouse, delivery: str) -> DataFrame:
    """Reconcile a delivery's record counts per table, using the persisted data."""
    rejections = [
        read_rejected_rows(warehouse, delivery, layout).selectExpr(
            f"'{layout.name}' AS table_name", "reason"
        )
        for layout in LAYOUTS
        if warehouse.table(layout).holds(delivery)
    ]
    reason = F.col("reason")
    inserted_count = F.count_if(F.col("batch") == delivery)
    return (
        union_all([_read_row_batch_ids(warehouse), *rejections])
        .groupBy("table_name")
        .agg(
            (F.count(reason) + inserted_count).alias("records_read"),
            F.count_if(reason.isin(*records.MALFORMED_REASONS)).alias("malformed"),
            F.count_if(reason == records.ORPHANED).alias("orphaned"),
            F.count_if(reason == records.DUPLICATE).alias("duplicate"),
            inserted_count.alias("added"),
            F.count("batch").alias("rows_after"),
        )
    )


def validate_delivery(files: CsvFiles, output_path: str) -> DataFrame:
    """Write all malformed records to the ``quarantine`` dataset and return them. No tables are modified."""
    return write_dataset(
        records.malformed_records(files.records), output_path, "quarantine"
    ).drop("csv_text")


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each table."""
    return (
        _read_row_batch_ids(warehouse)
        .groupBy("table_name")
        .agg(F.count("batch").alias("rows_after"))
    )


def _read_row_batch_ids(warehouse: Warehouse) -> DataFrame:
    """Read each row's ``batch``, adding a null-batch placeholder per table so that empty tables are included."""
    placeholders = [(layout.name, None) for layout in LAYOUTS]
    table_dfs = [
        warehouse.table(layout)
        .read()
        .selectExpr(f"'{layout.name}' AS table_name", "batch")
        for layout in LAYOUTS
    ]
    return union_all(
        [
            literal_frame(
                warehouse.spark, placeholders, "table_name string, reason string"
            ),
            *table_dfs,
        ]
    )
