"""Parquet tables with atomic appends of named batches.

A batch is staged in a hidden folder and then renamed to ``batch=<name>``. Readers never see a partial
batch, and the folder itself is the durable commit marker. Each table supports one writer at a time
and requires a file system with atomic folder renames.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from math import ceil, log

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators.frames import literal_frame
from dealscope.operators.ordering import SortOrder
from dealscope.schemas import LAYOUTS, TableLayout
from dealscope.sources.files import Folder, ManagedFolder

# A size tier is compacted once it has this many batches. Batches under SMALL_BATCH_BYTES share one tier;
# those that reach FULL_BATCH_BYTES are never compacted.
BATCHES_PER_MERGE = 8
SMALL_BATCH_BYTES = 1 << 20
FULL_BATCH_BYTES = 1 << 30
MERGED_FILE_BYTES = 128 << 20
MERGED_PREFIX = "merged."

_BATCH_PREFIX = "batch="
_HOUR_PREFIX = "hour="
# Readers skip names that start with an underscore.
_QUARANTINE_PATH = "_set_aside/rows"
_PENDING_MERGE = "_merge"
_ABSORBED = "_absorbed"


class PendingBatch:
    """A staged batch that has not been committed yet."""

    def __init__(self, path: str):
        self._path = path

    def write(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._path)

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Quarantine rejected rows in the batch folder, hidden from table scans, and read them back."""
        path = f"{self._path}/{_QUARANTINE_PATH}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class BatchTable:
    """A folder of batches that share a schema, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self.folder = Folder(spark, path)

    def batches(self) -> list[str]:
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in self.folder.names()
            if name.startswith(_BATCH_PREFIX)
        ]

    def holds(self, batch_name: str) -> bool:
        return self.folder.contains(_BATCH_PREFIX + batch_name)

    def batch_folder(self, batch_name: str) -> Folder:
        return Folder(self._spark, self.folder / f"{_BATCH_PREFIX}{batch_name}")

    @contextmanager
    def new_batch(self, batch_name: str) -> Iterator[PendingBatch]:
        """Yield a pending batch to write to, and commit it if the block exits without an error."""
        if not re.fullmatch(r"[\w.-]+", batch_name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_', '.' and '-', not {batch_name!r}"
            )
        with self.folder.publishing(_BATCH_PREFIX + batch_name) as staging_path:
            yield PendingBatch(staging_path)

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows`` as a batch, unless that batch is already committed."""
        if not self.holds(batch_name):
            with self.new_batch(batch_name) as pending_batch:
                pending_batch.write(rows)

    def read(self) -> DataFrame:
        """Read all rows, with the batch name in the ``batch`` column."""
        paths = [self.folder.path] if self.folder.contains("") else []
        return self._scan(paths, f"{self._schema}, batch string")

    def read_batches(self, *batch_names: str) -> DataFrame:
        return self._scan(
            [self.folder / f"{_BATCH_PREFIX}{name}" for name in batch_names],
            self._schema,
        )

    def read_set_aside(self, schema: str, *batch_names: str) -> DataFrame:
        return self._scan(
            [
                self.folder / f"{_BATCH_PREFIX}{name}/{_QUARANTINE_PATH}"
                for name in batch_names
            ],
            schema,
        )

    def compact(
        self,
        batch_names: Collection[str],
        sort_order: SortOrder = (),
        set_aside_schema: str | None = None,
    ) -> None:
        """Compact the small batches in ``batch_names`` by size tier, so their count grows logarithmically with table size.

        A compacted batch gets a new name starting with ``MERGED_PREFIX``, so never pass a batch that may be replayed.

        Args:
            sort_order: columns to cluster compacted rows by, enabling data skipping for filters on them.
            set_aside_schema: schema of the batches' quarantined rows, if any. When given, those rows are preserved.
        """
        tiers = defaultdict(dict)
        for batch_name in batch_names if len(batch_names) >= BATCHES_PER_MERGE else []:
            if (
                size := self.folder.size(_BATCH_PREFIX + batch_name)
            ) < FULL_BATCH_BYTES:
                tiers[ceil(log(max(size / SMALL_BATCH_BYTES, 1), BATCHES_PER_MERGE))][
                    batch_name
                ] = size
        for batch_sizes in tiers.values():
            if len(batch_sizes) < BATCHES_PER_MERGE:
                continue
            rows = self.read_batches(*batch_sizes)
            num_files = ceil(sum(batch_sizes.values()) / MERGED_FILE_BYTES)
            if sort_order:
                rows = rows.repartitionByRange(
                    num_files, *sort_order
                ).sortWithinPartitions(*sort_order)
            else:
                rows = rows.coalesce(num_files)
            with self.folder.publishing(_PENDING_MERGE) as staging_path:
                PendingBatch(staging_path).write(rows)
                if set_aside_schema:
                    PendingBatch(staging_path).set_aside(
                        self.read_set_aside(set_aside_schema, *batch_sizes).coalesce(
                            num_files
                        )
                    )
                for batch_name in batch_sizes:
                    Folder(self._spark, staging_path).create(
                        f"{_ABSORBED}/{batch_name}"
                    )
            self.finish_merge()

    def finish_merge(self) -> None:
        """Swap in a fully written compacted batch. Writers that compact must call this before reading the table.

        The swap takes several renames, during which readers miss rows. This also completes a swap interrupted by a crash.
        """
        if source_batches := self.folder.names(f"{_PENDING_MERGE}/{_ABSORBED}"):
            self.retire(source_batches)
            self.folder.rename(
                _PENDING_MERGE, f"{_BATCH_PREFIX}{MERGED_PREFIX}{uuid.uuid4().hex}"
            )

    def retire(self, batch_names: Iterable[str]) -> None:
        """Remove the given batches using :meth:`Folder.retire`, skipping any that no longer exist."""
        self.folder.retire(
            [_BATCH_PREFIX + name for name in batch_names if self.holds(name)],
            "batches",
        )

    def _scan(self, paths: list[str], schema: str) -> DataFrame:
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_frame(self._spark, [], schema)
        )


class HourlyTable:
    """A table partitioned by epoch ``hour``, where each partition is an auto-compacted :class:`BatchTable`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_order: SortOrder
    ):
        self._spark = spark
        self._schema = schema
        self._order = sort_order
        self.folder = Folder(spark, path)

    def hours(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_HOUR_PREFIX))
            for name in self.folder.names()
            if name.startswith(_HOUR_PREFIX)
        )

    def hour(self, hour: int) -> BatchTable:
        return BatchTable(
            self._spark, self.folder / f"{_HOUR_PREFIX}{hour}", self._schema
        )

    def read(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Read all partitions, or only the given ``hours`` without listing the others. ``hour`` is a partition column."""
        partition_dirs = (
            [""] if hours is None else [f"{_HOUR_PREFIX}{hour}" for hour in hours]
        )
        if not (
            paths := [
                self.folder / name
                for name in partition_dirs
                if self.folder.contains(name)
            ]
        ):
            return literal_frame(self._spark, [], f"{self._schema}, hour bigint")
        reader = self._spark.read.schema(f"{self._schema}, hour bigint, batch string")
        return reader.option("basePath", self.folder.path).parquet(*paths).drop("batch")

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append ``rows`` to their hourly partitions, skipping partitions that already contain the batch."""
        staging_dir = ManagedFolder(self._spark, self.folder.path, "_draft")
        try:
            rows.sortWithinPartitions("hour", *self._order).write.partitionBy(
                "hour"
            ).parquet(staging_dir / "rows")
            for hour in HourlyTable(
                self._spark, staging_dir / "rows", self._schema, self._order
            ).hours():
                partition = self.hour(hour)
                partition.folder.create()
                partition.finish_merge()
                if not partition.holds(batch_name):
                    self.folder.publish(
                        f"{staging_dir.name}/rows/{_HOUR_PREFIX}{hour}",
                        f"{_HOUR_PREFIX}{hour}/{_BATCH_PREFIX}{batch_name}",
                    )
                partition.compact(
                    [name for name in partition.batches() if name != batch_name],
                    self._order,
                )
        finally:
            staging_dir.remove()


class Warehouse:
    """The eleven venture tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._schema = schema

    @classmethod
    def for_schema(
        cls, spark: SparkSession, schema: str, location: str | None = None
    ) -> Warehouse:
        """Return the warehouse backing a catalog schema, creating the schema and its tables if needed."""
        location_clause = (
            "" if location is None else f" LOCATION r'{Folder(spark, location).uri}'"
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{location_clause}")
        warehouse = cls(spark, spark.catalog.getDatabase(schema).locationUri, schema)
        for layout in LAYOUTS:
            folder = warehouse.table(layout).folder
            if not all(
                name.startswith((_BATCH_PREFIX, "_", ".")) for name in folder.names()
            ):
                raise ValueError(
                    f"{folder.path} holds data that is not in batches; adopt it into a new schema first"
                )
            folder.create()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {schema}.{layout.name} ({layout.stored_schema}) "
                f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION r'{folder.path}'"
            )
        return warehouse

    def table(self, layout: TableLayout) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.root}/{layout.name}", layout.stored_schema
        )

    def refresh(self, layout: TableLayout) -> None:
        """Refresh the catalog table so that SQL queries in this session see new batches."""
        if self._schema:
            self.spark.catalog.refreshTable(f"{self._schema}.{layout.name}")
