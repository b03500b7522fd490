"""Hash-bucketed index for looking up a few keys in a large table without a full scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.sources.files import Folder
from dealscope.sources.warehouse import BatchTable

# Approximate bytes of batch data per index bucket. Batches up to this size are scanned without an index.
BYTES_PER_BUCKET = 64 << 20
MAX_BUCKETS = 1 << 16

_INDEX_DIR = "_keys"


def read_candidate_keys(
    table: BatchTable, key_fn: Callable[[DataFrame], DataFrame], lookup_df: DataFrame
) -> DataFrame:
    """Return distinct candidate keys from ``table``, including all that match ``lookup_df``.

    The table's keys and ``lookup_df`` must each have a single column of the same type.

    A hidden hash-bucketed key index is built for each large batch on its first lookup. Batches are immutable,
    so the index never goes stale. Only the buckets that the lookup keys hash to are read.

    Args:
        key_fn: extracts the keys from a DataFrame. It must be the same for all lookups on a table.
    """
    spark = lookup_df.sparkSession
    sizes = {batch: table.batch_folder(batch).size("") for batch in table.batches()}
    keys = key_fn(
        table.read_batches(
            *[batch for batch, size in sizes.items() if size <= BYTES_PER_BUCKET]
        )
    )
    if not (
        large_batches := [
            batch for batch, size in sizes.items() if size > BYTES_PER_BUCKET
        ]
    ):
        return keys

    bucket_ids = [
        bucket
        for (bucket,) in lookup_df.select(_hash_bucket(lookup_df, MAX_BUCKETS))
        .distinct()
        .collect()
    ]
    paths = []
    for batch in large_batches:
        folder = table.batch_folder(batch)
        if not folder.contains(_INDEX_DIR):
            _write_index(key_fn(table.read_batches(batch)), folder, sizes[batch])
        (num_buckets,) = folder.names(_INDEX_DIR)
        bucket_dirs = {
            f"{_INDEX_DIR}/{num_buckets}/bucket={bucket % int(num_buckets)}"
            for bucket in bucket_ids
        }
        paths += [folder / name for name in bucket_dirs if folder.contains(name)]
    return (
        keys.union(spark.read.schema(keys.schema).parquet(*paths)).distinct()
        if paths
        else keys
    )


def _write_index(keys: DataFrame, folder: Folder, size: int) -> None:
    # Bucket counts are powers of two, so a key's bucket in any batch can be derived from its hash mod ``MAX_BUCKETS``.
    num_buckets = min(1 << (size // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS)
    with folder.publishing(_INDEX_DIR) as staging_path:
        bucketed = keys.withColumn(
            "bucket", _hash_bucket(keys, num_buckets)
        ).repartition("bucket")
        bucketed.write.partitionBy("bucket").parquet(f"{staging_path}/{num_buckets}")


def _hash_bucket(keys: DataFrame, num_buckets: int) -> Column:
    return F.pmod(F.hash(*keys.columns), F.lit(num_buckets))
