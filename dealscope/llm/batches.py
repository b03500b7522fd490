"""Helpers for vectorised processing of DataFrames in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from a batch of text fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 20
VALUES_PER_BLOCK = 1 << 14
MIN_AGGREGATION_TASKS = 256
AGGREGATION_TASKS_PER_CORE = 8


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. Spark allows such bytes in strings, but Python cannot decode them."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = to_objects(texts.cast(pa.binary()))
        return pa.array(
            [
                None if value is None else value.decode(errors="replace")
                for value in raw
            ],
            pa.string(),
        )
    return texts


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that each holds about ``size`` bytes of ``column``. Individual values are never split."""
    for batch in batches:
        for start, end in _split_bounds(batch[column], size):
            yield batch[start:end]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a function on string arrays as an Arrow UDF, sanitising its input with :func:`replace_invalid_utf8`."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        bounds = _split_bounds(texts, MAX_BATCH_BYTES)
        return pa.concat_arrays(
            [func(replace_invalid_utf8(texts[start:end])) for start, end in bounds]
        )

    return F.arrow_udf(apply_in_batches, return_type)


def sum_partition_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
    dtype: type = np.int64,
) -> np.ndarray:
    """Aggregate each partition into an array of fixed ``shape`` and return the element-wise sum.

    Partial arrays are summed block by block in a shuffle, so only the total is collected. Large inputs are
    coalesced to a few tasks per core, so shuffle volume scales with cluster size rather than input size.
    """

    def aggregate_partition(batches: Batches) -> Batches:
        partial = np.zeros(shape, dtype)
        accumulate(partial, batches)
        for start in range(0, partial.size, VALUES_PER_BLOCK):
            if (values := partial.ravel()[start : start + VALUES_PER_BLOCK]).any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        values = sum(
            np.frombuffer(block.as_buffer(), dtype)
            for batch in batches
            for block in batch["values"]
        )
        yield pa.record_batch({"start": [key[0].as_py()], "values": [values.tobytes()]})

    schema = "start long, values binary"
    total = np.zeros(shape, dtype)
    num_tasks = max(
        MIN_AGGREGATION_TASKS,
        AGGREGATION_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = (
        df.coalesce(num_tasks)
        .mapInArrow(aggregate_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_blocks, schema)
    )
    for start, values in blocks.collect():
        total.ravel()[start : start + VALUES_PER_BLOCK] = np.frombuffer(values, dtype)
    return total


def hash_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Take a deterministic uniform sample by hashing ``key``. Only about ``max_rows`` rows pass the prefilter."""
    key_hash = F.xxhash64(F.lit(seed), key)
    return (
        df.filter(_hash_prefilter(key_hash, max_rows, df.count()))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def collect_most_frequent(counts: DataFrame, key: str, max_rows: int) -> pa.Table:
    """Collect the top ``max_rows`` rows of a materialised table by descending ``n``, breaking ties by ``key`` hash.

    A histogram of the counts determines the cutoff, so each task does not have to send its own top rows.
    """
    histogram = (
        counts.groupBy("n").count().orderBy(F.desc("n")).limit(max_rows).toArrow()
    )
    cumulative_rows = np.cumsum(histogram["count"].to_numpy())
    if (cutoff_index := int(np.searchsorted(cumulative_rows, max_rows))) < len(
        histogram
    ):
        cutoff = histogram["n"][cutoff_index].as_py()
        num_tied = histogram["count"][cutoff_index].as_py()
        tie_filter = _hash_prefilter(
            F.xxhash64(key),
            max_rows - int(cumulative_rows[cutoff_index]) + num_tied,
            num_tied,
        )
        counts = counts.filter(
            (F.col("n") > cutoff) | ((F.col("n") == cutoff) & tie_filter)
        )
    return counts.orderBy(F.desc("n"), F.xxhash64(key)).limit(max_rows).toArrow()


def to_objects(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert string or binary values to a NumPy object array, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def _hash_prefilter(hashes: Column, sample_size: int, total: int) -> Column:
    """Build a predicate that keeps about the ``sample_size`` smallest of ``total`` 64-bit hashes, plus a margin."""
    return hashes / 2.0**64 + 0.5 <= (
        sample_size + 5 * sample_size**0.5 + 10
    ) / max(total, 1)


def _split_bounds(values: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    batch_ids = (np.cumsum(sizes) - sizes) // size
    return pairwise(
        [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(values)]
    )
