"""Materialize intermediate results on shared storage and run Spark actions concurrently.

Every operation that truncates lineage writes to ``spark.checkpoint.dir``, so results survive executor
loss. Scratch data is stored in randomly named subfolders created by this module. Each is deleted when its
:func:`scratch_scope` exits, or otherwise on JVM shutdown.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from dealscope.sources.files import ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_local_folder: str | None = None


def set_local_shared_folder(path: str) -> None:
    """Choose the shared folder of local sessions that were started without ``spark.checkpoint.dir``."""
    global _local_folder
    _local_folder = path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables.

    Only a local session may leave it unset. It then falls back to the folder passed to
    :func:`set_local_shared_folder`, or to a hidden folder in its SQL warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = (
            _local_folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is cleaned up with the current scope."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's scratch tables on exit, and clean up shuffle files after each action.

    Yields a function that materializes a DataFrame as a scratch table that outlives the block.
    """
    parent_folder = _get_current_folder(spark)
    folder = ManagedFolder(spark, parent_folder, "scope")
    token = _scope_folder.set(folder.path)
    try:
        with _temporarily_enable(spark, _SHUFFLE_CLEANUP_SETTING):
            yield lambda rows: _materialize_to_parquet(
                rows, f"{parent_folder}/table-{uuid.uuid4().hex}"
            )
    finally:
        _scope_folder.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving the partitioning and the order within each partition."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table. Unlike a checkpoint, this supports column pruning."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage whose small input Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, so small jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    if scope_path := _scope_folder.get():
        return scope_path
    app_key = get_shared_folder(spark), spark.sparkContext.applicationId
    if app_key not in _application_folders:
        folder = ManagedFolder(spark, *app_key)
        folder.remove_at_exit()
        _application_folders[app_key] = folder.path
    return _application_folders[app_key]


@contextmanager
def _temporarily_enable(spark: SparkSession, config_key: str) -> Iterator[None]:
    was_disabled = spark.conf.get(config_key) == "false"
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(config_key, "false")
