"""Substring deduplication, with a count-min sketch as a prefilter.

Texts are hash-partitioned into blocks of a few megabytes, and the sketch is sharded by hash, so the number of
blocks and shards scales with the corpus and nothing is broadcast.

1. Each block builds a sparse partial sketch of its windows for each shard.
2. Each shard merges the partial sketches and returns one bit per entry, set if the estimate is at least 2. A
   count-min sketch never underestimates (Cormode and Muthukrishnan, 2005), so there are no false negatives.
3. Only these candidates are grouped, by a 128-bit fingerprint of their words. A block emits each fingerprint
   once, with its smallest document id, and receives a flag for whether another block has an earlier occurrence.

Even a window that makes up a third of the corpus costs only one entry per block. The texts are shuffled once.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import to_objects
from dealscope.llm.text_arrays import (
    combine,
    offsets_to_text_indices,
    run_starts,
    split_words,
    window_hashes,
    window_starts,
)
from dealscope.operators.arrow_groups import repartition_and_group
from dealscope.runtime import get_partition_count

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 2
SKETCH_DEPTH = 3
MAX_DOC_ID = np.iinfo(np.int64).max

_SKETCH_PART_SCHEMA = "block long, shard long, addresses binary, repeated binary"
_ESTIMATE_SCHEMA = "block long, shard long, suspected binary"
_CANDIDATE_SCHEMA = (
    "block long, shard long, suspected binary, fingerprints binary, first_ids binary"
)
_DUPLICATE_MASK_SCHEMA = "block long, shard long, suspected binary, beaten binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, counters_per_window: float = 4.0
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Duplicates are detected
    on the original input, before any removal. Words are split on ASCII whitespace and are not normalized.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words
    joined by single spaces. Null texts are treated as empty and null ids sort last. Rows with the same id are
    not deduplicated against each other, so duplicate rows get the same result.

    Args:
        counters_per_window: controls the sketch width. A narrower sketch passes more false positives to the
            exact grouping step but does not change the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total_bytes = texts.agg(
        F.zeroifnull(F.sum(F.zeroifnull(F.octet_length("text")) + 16))
    ).first()[0]
    num_blocks = max(
        ceil(total_bytes / BLOCK_BYTES), 2 * get_partition_count(docs.sparkSession)
    )
    num_shards = ceil(num_blocks / BLOCKS_PER_SHARD)
    blocked_texts = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )

    def cogroup_with_texts(shard_results: DataFrame):
        return repartition_and_group(blocked_texts, ["block"]).cogroup(
            repartition_and_group(shard_results, ["block"])
        )

    def build_sketch(rows: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window, num_shards).sketch_parts()

    def merge_sketches(sketch_parts: pa.Table) -> pa.Table:
        return merge_sketch_parts(sketch_parts, counters_per_window)

    def fingerprint_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window, num_shards).claims(estimates.sort_by("shard"))

    def remove_duplicates(rows: pa.Table, duplicate_masks: pa.Table) -> pa.Table:
        return _WindowBlock(rows, window, num_shards).without_repeats(
            duplicate_masks.sort_by("shard")
        )

    sketch_parts = repartition_and_group(blocked_texts, ["block"]).applyInArrow(
        build_sketch, _SKETCH_PART_SCHEMA
    )
    estimates = repartition_and_group(sketch_parts, ["shard"]).applyInArrow(
        merge_sketches, _ESTIMATE_SCHEMA
    )
    candidates = cogroup_with_texts(estimates).applyInArrow(
        fingerprint_candidates, _CANDIDATE_SCHEMA
    )
    duplicate_masks = repartition_and_group(candidates, ["shard"]).applyInArrow(
        _mark_cross_block_duplicates, _DUPLICATE_MASK_SCHEMA
    )
    return cogroup_with_texts(duplicate_masks).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


def merge_sketch_parts(parts: pa.Table, counters_per_window: float) -> pa.Table:
    """Merge all blocks' partial sketches for one shard, and flag entries with an estimated count of at least 2.

    An entry is a 32-bit address, which selects one counter in each row of the sketch, and a count of 1 or 2.
    """
    addresses, sizes = _unpack_arrays(parts["addresses"], np.uint32)
    addresses = addresses.astype(np.uint64)
    counts = 1 + _unpack_bitmasks(parts["repeated"], sizes).astype(np.uint32)
    width = ceil(counters_per_window * len(addresses))
    is_candidate = np.ones(len(addresses), bool)
    for row in range(SKETCH_DEPTH):
        buckets = (combine(addresses, row) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        is_candidate &= counters[buckets] >= 2
    return parts.select(["block", "shard"]).append_column(
        "suspected", _pack_arrays(is_candidate, sizes)
    )


class _CandidateWindows(NamedTuple):
    """A block's candidate windows, grouped by fingerprint. Each group is in order of occurrence."""

    windows: np.ndarray
    is_first: np.ndarray
    fingerprints: np.ndarray
    # Group indices in output order, and the number of groups sent to each of the block's shards.
    sent: np.ndarray
    sizes: np.ndarray


class _WindowBlock:
    """The windows of one block. Every stage derives the same entries in the same order, so shards can return bitmasks."""

    def __init__(self, rows: pa.Table, window: int, num_shards: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window = window
        self.words = split_words(self.rows["text"].combine_chunks())
        self.starts, self.window_offsets = window_starts(self.words.offsets, window)
        self.hashes = self._hash_windows(seed=0)
        # The upper 32 bits of an entry hold its shard, and the lower 32 bits its address within that shard.
        self.entry_of_window = (
            (self.hashes >> 32) % num_shards
        ) << 32 | self.hashes & 0xFFFFFFFF

    @cached_property
    def text_of_window(self) -> np.ndarray:
        return offsets_to_text_indices(self.window_offsets)

    @cached_property
    def id_of_window(self) -> np.ndarray:
        return self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[self.text_of_window]

    def sketch_parts(self) -> pa.Table:
        entries, counts = np.unique(self.entry_of_window, return_counts=True)
        shards, sizes = np.unique(entries >> 32, return_counts=True)
        return pa.table(
            {
                "block": pa.repeat(self.rows["block"][0], len(shards)),
                "shard": shards.view(np.int64),
                "addresses": _pack_arrays(entries.astype(np.uint32), sizes),
                "repeated": _pack_arrays(counts > 1, sizes),
            }
        )

    def claims(self, estimates: pa.Table) -> pa.Table:
        candidates = self._suspects(estimates)
        fingerprints = candidates.fingerprints[candidates.is_first][candidates.sent]
        first_ids = self.id_of_window[
            candidates.windows[candidates.is_first][candidates.sent]
        ]
        result = estimates.append_column(
            "fingerprints", _pack_arrays(fingerprints, candidates.sizes)
        )
        return result.append_column(
            "first_ids", _pack_arrays(first_ids, candidates.sizes)
        )

    def without_repeats(self, duplicate_masks: pa.Table) -> pa.Table:
        candidates = self._suspects(duplicate_masks)
        group = np.cumsum(candidates.is_first) - 1
        seen_in_other_block = np.empty(len(candidates.sent), bool)
        seen_in_other_block[candidates.sent] = _unpack_bitmasks(
            duplicate_masks["beaten"], candidates.sizes
        )
        ids = self.id_of_window[candidates.windows]
        seen_in_text = ~run_starts(group, self.text_of_window[candidates.windows])
        duplicate_starts = self.starts[
            candidates.windows[
                seen_in_other_block[group]
                | (ids > ids[candidates.is_first][group])
                | seen_in_text
            ]
        ]

        coverage_delta = np.zeros(len(self.words.codes) + 1, np.int32)
        coverage_delta[duplicate_starts] += 1
        coverage_delta[duplicate_starts + self.window] -= 1
        retained_words = self.words.lists(np.cumsum(coverage_delta[:-1]) == 0)
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.words.counts,
                "n_removed": self.words.counts
                - retained_words.value_lengths().to_numpy(),
                "text": pc.binary_join(retained_words, " "),
            }
        )

    def _hash_windows(self, seed: int) -> np.ndarray:
        return window_hashes(self.words.hashes(seed), self.window)[self.starts]

    def _suspects(self, shard_results: pa.Table) -> _CandidateWindows:
        entries, entry_indices = np.unique(self.entry_of_window, return_inverse=True)
        shard_indices = np.cumsum(run_starts(entries >> 32)) - 1
        windows = np.flatnonzero(
            _unpack_bitmasks(shard_results["suspected"], np.bincount(shard_indices))[
                entry_indices
            ]
        )
        fingerprints = np.column_stack(
            [self.hashes[windows], self._hash_windows(seed=1)[windows]]
        )
        order = np.lexsort(fingerprints.T)
        windows = windows[order]
        fingerprints = fingerprints[order]
        is_first = run_starts(*fingerprints.T)
        group_shards = shard_indices[entry_indices[windows[is_first]]]
        # Ordering by occurrence within each shard produces runs of equal ids, which compress very well.
        output_order = np.argsort(group_shards * len(self.starts) + windows[is_first])
        return _CandidateWindows(
            windows,
            is_first,
            fingerprints,
            output_order,
            np.bincount(group_shards, minlength=len(shard_results)),
        )


def _mark_cross_block_duplicates(candidates: pa.Table) -> pa.Table:
    """Flag each candidate window that also occurs in another block, in a document with a smaller id."""
    first_ids, sizes = _unpack_arrays(candidates["first_ids"], np.int64)
    fingerprints = _unpack_arrays(candidates["fingerprints"], np.uint64)[0].reshape(
        -1, 2
    )
    order = np.lexsort(fingerprints.T)
    is_first = run_starts(*fingerprints[order].T)
    min_ids = np.minimum.reduceat(first_ids[order], np.flatnonzero(is_first))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = first_ids[order] > min_ids[np.cumsum(is_first) - 1]
    return candidates.select(["block", "shard", "suspected"]).append_column(
        "beaten", _pack_arrays(is_duplicate, sizes)
    )


def _pack_arrays(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Serialize consecutive slices of an array as binary values. Booleans are bit-packed."""
    parts = (
        values[start:end] for start, end in pairwise([0, *np.cumsum(sizes).tolist()])
    )
    return pa.array(
        [
            (np.packbits(part) if part.dtype == bool else part).tobytes()
            for part in parts
        ],
        pa.binary(),
    )


def _unpack_arrays(
    parts: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    sizes = pc.binary_length(parts).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(to_objects(parts)), dtype), sizes


def _unpack_bitmasks(parts: pa.ChunkedArray, sizes: np.ndarray) -> np.ndarray:
    masks = [
        np.unpackbits(np.frombuffer(part, np.uint8), count=size)
        for part, size in zip(to_objects(parts), sizes, strict=True)
    ]
    return np.concatenate([np.empty(0, np.uint8), *masks]).view(bool)
