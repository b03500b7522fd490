"""Bloom filter pruning to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter holds at most 2 ** WORD_BITS 64-bit words, regardless of the number of keys.
WORD_BITS = 19


class BloomFilter:
    """A bounded-size Bloom filter of integer keys, broadcast as a table.

    There are no false negatives, and the false positive rate grows as the filter fills. A join on the
    filtered rows is therefore exact for any number of keys; only the pruning becomes less effective.
    """

    def __init__(self, keys: DataFrame):
        word_idx, bitmask = _place(keys[keys.columns[0]])
        self._words = F.broadcast(
            keys.groupBy(word_idx.alias("word")).agg(F.bit_or(bitmask).alias("bits"))
        )

    def possible(self, rows: DataFrame, key: str) -> DataFrame:
        return self._join(rows, key, "left_semi")

    def impossible(self, rows: DataFrame, key: str) -> DataFrame:
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: str, how: str) -> DataFrame:
        word_idx, bitmask = _place(rows[key])
        return rows.join(
            self._words,
            (self._words.word == word_idx)
            & (self._words.bits.bitwiseAND(bitmask) == bitmask),
            how,
        )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded``, using a null-safe anti join.

    Only rows that match the Bloom filter are shuffled. ``docs`` is read twice, so it should be materialized.
    """
    ids = excluded.select(F.col("doc_id").alias("dropped_id")).distinct()
    bloom_filter = BloomFilter(ids)
    false_positives = bloom_filter.possible(docs, "doc_id").join(
        ids.hint("merge"), docs.doc_id.eqNullSafe(ids.dropped_id), "left_anti"
    )
    return bloom_filter.impossible(docs, "doc_id").union(false_positives)


def _place(key: Column) -> tuple[Column, Column]:
    """Hash a key to its word index in the filter and a mask of its two bits within that word."""
    key_hash = F.xxhash64(key.cast("long"))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 64 - WORD_BITS), first_bit.bitwiseOR(
        second_bit
    )
