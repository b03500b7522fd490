"""Helpers for running vectorized code on bounded groups of rows with ``applyInArrow``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from dealscope.runtime import register_pickle_by_value, get_partition_count

register_pickle_by_value(__name__)


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Repartition across all cores and group by ``keys``, so Spark does not coalesce small, costly groups into one task."""
    # toDF assigns new column IDs, which allows cogrouping two DataFrames with shared lineage.
    return (
        df.toDF(*df.columns)
        .repartition(get_partition_count(df.sparkSession), *keys)
        .groupBy(*keys)
    )


def to_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[column].to_numpy() for column in columns])


def with_columns(table: pa.Table, /, **columns) -> pa.Table:
    """Return ``table`` with the given columns added or replaced."""
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def get_group_constants(table: pa.Table, columns: Sequence[str]) -> list:
    """Return the values of ``columns``, which must be constant within the group."""
    return [table[column][0].as_py() for column in columns]


def build_group_table(
    table: pa.Table, constant_columns: Sequence[str], /, **columns
) -> pa.Table:
    """Build a group's output table from ``columns``, repeating its ``constant_columns`` on every row."""
    num_rows = len(next(iter(columns.values())))
    return with_columns(
        table.select(constant_columns).take(np.zeros(num_rows, int)), **columns
    )
