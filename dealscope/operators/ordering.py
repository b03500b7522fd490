"""Top-k, row numbering and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.skew import fits_broadcast, materialise_for_sizing
from dealscope.runtime import checkpoint

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps only its local top ``k``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, group_by: Sequence[Column | str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each group to
    ``k`` rows per task before the shuffle, so a skewed group costs no more than any other.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= k).drop("_rank")


def with_position(
    df: DataFrame,
    order_by: SortOrder,
    group_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``order_by``."""
    return assign_positions(
        sort_into_partitions(df, [*group_by, *order_by]), group_by, name
    )


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows (``before``) and the whole group (``overall``)."""
    sorted_df = sort_into_partitions(df, [*group_by, *order_by])
    group_window = Window.partitionBy(*group_by)
    offsets = (
        sorted_df.groupBy(*group_by, "_slice")
        .agg(F.sum(value_col).alias("_amount"))
        .withColumn(
            "_offset",
            F.sum("_amount").over(group_window.orderBy("_slice")) - F.col("_amount"),
        )
        .withColumn("overall", F.sum("_amount").over(group_window))
    )
    local_running_total = F.sum(value_col).over(
        Window.partitionBy(*group_by, "_slice").orderBy("_row")
    )
    return (
        _join_partition_offsets(sorted_df, offsets.drop("_amount"), group_by)
        .withColumn("before", F.col("_offset") + local_running_total - F.col(value_col))
        .drop("_slice", "_row", "_offset")
    )


def sort_into_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions, adding the partition id (``_slice``) and a sequential id within it (``_row``).

    Range boundaries come from a random sample, so the result is checkpointed: every consumer and every
    retry must see the same partitions.
    """
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*order_by).withColumns(id_columns))


def assign_positions(
    sorted_df: DataFrame, group_by: Sequence[str], name: str
) -> DataFrame:
    """Compute zero-based positions within each group from ordered partitions with consecutive ``_row`` values.

    The only window function runs over one row per group and partition.
    """
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("_rows")
    offsets = (
        sorted_df.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            *group_by, "_slice", (preceding_count - F.col("_first")).alias("_offset")
        )
    )
    numbered_df = _join_partition_offsets(sorted_df, offsets, group_by).withColumn(
        name, F.col("_offset") + F.col("_row")
    )
    return numbered_df.drop("_slice", "_row", "_offset")


def _join_partition_offsets(
    sorted_df: DataFrame, offsets: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    # Ungrouped offsets have one row per partition and are safe to broadcast. Grouped offsets need a size check.
    offsets = materialise_for_sizing(offsets) if group_by else offsets
    offsets = offsets.hint(
        "broadcast" if not group_by or fits_broadcast(offsets) else "merge"
    )
    key_aliases = {key: f"_of_{key}" for key in (*group_by, "_slice")}
    join_condition = reduce(
        and_,
        [F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()],
    )
    return sorted_df.join(offsets.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )
