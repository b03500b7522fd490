"""Skew-aware joins and row expansion for data where one key holds a large share of the rows.

Spark's size estimate scales compressed file bytes by nominal column widths and ignores ``explode``, so it can
be too low by any factor. It is only used to decide what to measure; broadcasts always rely on a measured size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from dealscope.runtime import materialize, get_partition_count

ROWS_PER_SALT = 20_000
MAX_SALTS = 65_536
# Caps the broadcast list of hot keys. Any key past the cap holds under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Inputs that exceed the broadcast threshold by more than this factor are treated as large without being measured.
MEASURED_UP_TO = 20
# At a few hundred bytes per row, sorting or grouping this many rows takes tens of megabytes.
ROWS_PER_TASK = 250_000
# Spark streams shuffle output for up to this many partitions. Above that, each task first sorts its rows in memory.
STREAMED_PARTITIONS = 200


class LookupTable(NamedTuple):
    """A table with few rows per key. ``small`` is True if its measured size allows a broadcast."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame) -> LookupTable:
        return cls(table, fits_broadcast(table))

    def renamed(self, *names: str) -> LookupTable:
        return self._replace(table=self.table.toDF(*names))


class HotKeys:
    """Detects hot keys in a DataFrame of join keys. Counts are computed lazily and cached."""

    def __init__(self, keys_df: DataFrame):
        self.keys = keys_df

    @cached_property
    def are_few(self) -> bool:
        """Whether all the keys, hot or not, can be broadcast."""
        return fits_broadcast(self.keys)

    @cached_property
    def salts(self) -> DataFrame | None:
        """The number of salt buckets for each hot key, or None if there are no hot keys."""
        key_cols = self.keys.columns
        hot_counts = (
            self.keys.groupBy(*key_cols)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > ROWS_PER_SALT)
        )
        num_salts = (
            F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS))
            .cast("int")
            .alias("_salts")
        )
        salts_df = materialize(
            hot_counts.orderBy(F.desc("_rows"), *key_cols)
            .limit(MAX_HOT_KEYS)
            .select(*key_cols, num_salts)
        )
        return None if salts_df.isEmpty() else salts_df


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the rows, counted and measured, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_limit(table)
    estimated_bytes = _input_bytes(table)
    if estimated_bytes > MEASURED_UP_TO * threshold:
        return False
    row_sizes = table.selectExpr(
        " + ".join(["8L", *map(_field_bytes, table.schema)]) + " AS bytes"
    )
    # If the input is estimated to be small, sum it in a single task to avoid a shuffle.
    row_sizes = row_sizes.coalesce(1) if estimated_bytes <= threshold else row_sizes
    return row_sizes.selectExpr("coalesce(sum(bytes), 0)").collect()[0][0] <= threshold


def lookup_join(
    rows: DataFrame,
    table: DataFrame | LookupTable,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    A small table is broadcast. A large one is prefiltered with a semi join if the join keys can be broadcast.
    If both sides are large, each hot key is salted in proportion to its row count, and only the lookup rows
    for those keys are replicated. If both are estimated to be small, measuring would cost more than the join,
    so adaptive query execution (AQE) picks the strategy.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        hot: must cover every key in ``rows``. Pass it to reuse it across joins, or if a cheaper DataFrame has the keys.
    """
    keys = list(keys)
    if (
        isinstance(table, DataFrame)
        and _is_estimated_broadcastable(table)
        and _is_estimated_broadcastable(rows if hot is None else hot.keys)
    ):
        return _without_size_estimate(rows).join(
            _without_size_estimate(table), keys, how
        )
    table, is_small = table if isinstance(table, LookupTable) else LookupTable.of(table)
    if is_small:
        return rows.join(F.broadcast(table), keys, how)
    hot = hot or HotKeys(rows.select(*keys))
    if hot.are_few:
        table = table.join(F.broadcast(hot.keys.toDF(*keys)), keys, "left_semi")
    elif hot.salts is not None:
        return _salted_join(rows, table, hot.salts.toDF(*keys, "_salts"), how)
    # Force a sort-merge join so the planner cannot broadcast either side based on its size estimate.
    return rows.join(table.hint("merge"), keys, how)


def materialise_for_sizing(table: DataFrame) -> DataFrame:
    """Materialize ``table`` if its input is large, so that an aggregate of that input is cheap to measure."""
    return table if _is_estimated_broadcastable(table) else materialize(table)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not shuffle a whole group into one task.

    The keys must not be null.
    """
    return lookup_join(
        rows, materialise_for_sizing(rows.groupBy(*keys).agg(*aggregates)), keys
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Return the partition count needed for ``ROWS_PER_TASK`` rows each. Small inputs skip the count and return 1."""
    return (
        1
        if _is_estimated_broadcastable(rows)
        else max(ceil(rows.count() / ROWS_PER_TASK), 1)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int, from_scan: bool = False
) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or let Spark choose if that is at most the core count.

    Spark sizes partitions by compressed bytes and never exceeds ``spark.sql.shuffle.partitions``, so they can
    take gigabytes in memory. File splits can too, so ``from_scan`` caps the partition count to let shuffle
    output be streamed rather than sorted in memory.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if tasks <= num_cores:
        return rows.repartition(*keys)
    return rows.repartition(
        min(tasks, max(STREAMED_PARTITIONS, num_cores)) if from_scan else tasks, *keys
    )


def repeat_rows(
    rows: DataFrame, count_col: str, number: str | None = None
) -> DataFrame:
    """Replicate each row ``count_col`` times, distributing large counts across tasks.

    If ``number`` is given, add a column of that name with the zero-based index of each copy.
    """
    columns = [column for column in rows.columns if column != count_col]
    chunks = rows.filter(F.col(count_col) > 0).withColumn(
        "_done",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(ROWS_PER_SALT))),
    )
    copy_indices = F.sequence(
        "_done", F.least(F.col("_done") + ROWS_PER_SALT, count_col) - 1
    )
    return (
        chunks.repartition(get_partition_count(rows.sparkSession), *columns, "_done")
        .select(*columns, F.explode(copy_indices).alias(number or "_copy"))
        .drop("_copy")
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, hot: DataFrame, how: str
) -> DataFrame:
    keys = hot.columns[:-1]
    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = F.expr(" OR ".join(f"{key} IS NULL" for key in keys))
    # Assign salts round-robin so that even identical rows in one partition are spread out. Sorting by row
    # content first keeps the assignment deterministic across task retries.
    sort_cols = [
        F.to_json(name) if "map<" in dtype else F.col(name)
        for name, dtype in rows.dtypes
    ]
    sorted_df = rows.join(F.broadcast(hot), keys, "left").sortWithinPartitions(
        F.xxhash64(*keys), *sort_cols
    )
    row_index = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
    salted_df = sorted_df.withColumn(
        "_salt",
        (row_index % F.when(has_null_key, MAX_SALTS).otherwise(num_salts)).cast("int"),
    )
    replicated_df = table.join(F.broadcast(hot), keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _broadcast_limit(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _is_estimated_broadcastable(table: DataFrame) -> bool:
    return _input_bytes(table) <= _broadcast_limit(table)


def _input_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for the largest source that ``table`` reads."""
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return max(
        (
            int(str(source.stats().sizeInBytes()))
            for source in sources
            if not _is_empty_relation(source)
        ),
        default=0,
    )


def _is_empty_relation(source) -> bool:
    return source.nodeName() == "LogicalRDD" and source.rdd().getNumPartitions() == 0


def _without_size_estimate(table: DataFrame) -> DataFrame:
    """Hide the size of ``table`` from the planner, so only AQE can broadcast it, based on runtime statistics."""
    spark = table.sparkSession
    return table.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), table.schema)
    )


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8 + zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        # Upper bound: a nested value takes at most 16 bytes per character of its JSON representation.
        return f"8 + 16L * zeroifnull(octet_length(to_json(`{field.name}`)))"
    return "24" if field.dataType.typeName() == "decimal" else "8"
