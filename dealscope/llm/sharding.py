"""A uniform random shuffle into shards of exact sizes, using a single exchange of the rows.

The number of rows each input partition sends to each target partition is sampled first, from the multivariate
hypergeometric distribution. Each input partition randomly assigns its rows according to those counts, and each
target orders its rows randomly. Every permutation is then equally likely (Gustedt, "Efficient Sampling of Random
Permutations", 2008).

A shard can span several target partitions, so it need not fit in one task. No machine holds the full count
matrix: each task samples its own row by a seeded bisection that is consistent across tasks.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealscope.llm.batches import Batches
from dealscope.llm.text_arrays import counts_to_offsets
from dealscope.runtime import materialize, get_partition_count
from dealscope.sources.files import Folder


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, stored: bool = False
) -> DataFrame:
    """Randomly assign each row a ``shard`` and a ``slot``, its consecutive position within the shard.

    Both are zero-based, and shard sizes differ by at most 1. Assignment ignores column values, so nulls,
    duplicates and hot keys are treated like any other rows. Existing ``shard`` or ``slot`` columns are replaced.
    The result is deterministic for a given seed and input partitions.

    Args:
        stored: whether ``df`` is a plain file scan that reads identically across tasks and retries. If false,
            the input is first materialized to a scratch table.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    column_names = df.columns
    df = df.toDF(*(f"column_{i}" for i in range(len(column_names))))
    df = df if stored else materialize(df)

    row_counts = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets = counts_to_offsets(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )
    num_targets = num_shards * ceil(
        max(len(row_counts), get_partition_count(spark)) / num_shards
    )
    # Target t belongs to shard t % num_shards, so the remainder is spread round-robin across shards.
    base_size, remainder = divmod(int(offsets[-1]), num_targets)
    offsets_bc = spark.sparkContext.broadcast(offsets)

    def assign_targets(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        quotas = allocate_partition_rows(
            offsets_bc.value,
            base_size + (np.arange(num_targets) < remainder),
            partition_id,
            seed,
        )
        rng = np.random.default_rng([seed, 0, partition_id])
        pending_targets = rng.permutation(
            np.repeat(np.arange(num_targets, dtype=np.int32), quotas)
        )
        for batch in batches:
            if len(batch) > len(pending_targets):
                raise RuntimeError(
                    "a partition has more rows than were counted; the input is not stored"
                )
            batch_targets = pending_targets[: len(batch)]
            pending_targets = pending_targets[len(batch) :]
            yield batch.append_column("target", batch_targets).append_column(
                "draw", rng.integers(1 << 63, size=len(batch))
            )
        if len(pending_targets):
            raise RuntimeError(
                "a partition has fewer rows than were counted; the input is not stored"
            )

    assigned = df.mapInArrow(
        assign_targets,
        StructType(list(df.schema)).add("target", "integer").add("draw", "long"),
    )
    shard = F.col("target") % num_shards
    preceding_targets = F.floor(F.col("target") / num_shards)
    first_slot = preceding_targets * base_size + F.least(
        preceding_targets, F.ceil((remainder - shard) / num_shards)
    )
    slot = (
        first_slot
        + F.row_number().over(Window.partitionBy("target").orderBy("draw"))
        - 1
    )
    return (
        assigned.repartitionById(num_targets, "target")
        .select(*df.columns, shard, slot)
        .toDF(*column_names, "shard", "slot")
    )


def write_shards(sharded: DataFrame, output_dir: str, name: str) -> None:
    """Publish shards to ``output_dir/name/shard=<n>``. Reading a shard's files in name order yields slot order."""
    with Folder(sharded.sparkSession, output_dir).publishing(name) as staging_path:
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)


def allocate_partition_rows(
    offsets: np.ndarray, target_sizes: np.ndarray, partition_id: int, seed: int
) -> np.ndarray:
    """Sample how many rows a partition sends to each target. Partition p has ``offsets[p + 1] - offsets[p]`` rows."""
    start = 0
    end = len(offsets) - 1
    quotas = target_sizes
    if partition_id >= end:
        return np.zeros_like(quotas)
    while end - start > 1:
        mid = (start + end) // 2
        rng = np.random.default_rng([seed, 1, start, end])
        left_quotas = sample_without_replacement(
            quotas, int(offsets[mid] - offsets[start]), rng
        )
        start, end, quotas = (
            (start, mid, left_quotas)
            if partition_id < mid
            else (mid, end, quotas - left_quotas)
        )
    return quotas


def sample_without_replacement(
    population_counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's limit of one billion items.

    Bernoulli sampling gives a uniform subset of roughly the requested size. Adding or removing items in the
    same way preserves uniformity, and each iteration shrinks the size error to about its square root.
    """
    sampled_counts = np.zeros_like(population_counts)
    while deficit := sample_size - int(sampled_counts.sum()):
        pool = population_counts - sampled_counts if deficit > 0 else sampled_counts
        sampled_counts = sampled_counts + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled_counts
