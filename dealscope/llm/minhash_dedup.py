"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature holds the lowest 8 bits of each minimum hash (Li and König, "b-Bit Minwise Hashing", 2010), and the
Hamming distance between two signatures is the number of positions in which they differ. If it is below
``chunks * (chunk_errors + 1)``, at least one chunk has at most ``chunk_errors`` mismatches (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Every chunk is indexed once per combination of
masked positions, so all such pairs share at least one bucket key.

Candidate pairs are never materialized. Close signatures are merged into clusters, and only texts in the same
cluster are shuffled together to verify its edges against their full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import Batches, split_batches
from dealscope.llm.components import connected_components, with_component
from dealscope.llm.groups import join_groups
from dealscope.llm.sieve import BloomFilter, exclude_doc_ids
from dealscope.llm.text_arrays import (
    counts_to_offsets,
    offsets_to_text_indices,
    run_starts,
    split_words,
    text_bytes,
    window_hashes,
    window_starts,
)
from dealscope.llm.tiles import find_multi_member_groups, find_spanning_edges
from dealscope.runtime import materialize, scratch_scope, get_partition_count

TILE_ROWS = 256
TILE_BYTES = 2 << 20


@dataclass(frozen=True)
class HammingIndex:
    """Parameters for computing and indexing MinHash signatures.

    The defaults allow 39 of 120 positions to differ. The false negative rate is 3 in 10,000 at a similarity
    of exactly 0.8, and below one in a million at 0.85. Lower thresholds need shorter chunks.
    """

    chunks: int = 20
    chunk_length: int = 6
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_length <= 7:
            raise ValueError("a chunk has 1 to 7 places, and more places than errors")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of MinHash signature bytes per shingle set. Empty sets get all zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.length), dtype=np.uint32
        )
        hashes = shingles.astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        signatures = np.zeros((len(non_empty), self.length), np.uint8)
        starts = offsets[:-1][non_empty]
        min_hashes = [
            np.minimum.reduceat(hashes * (a | 1) + b, starts)
            for a, b in zip(multipliers, increments)
        ]
        signatures[non_empty] = np.column_stack(min_hashes).astype(np.uint8)
        return signatures

    def are_close(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        mismatches = signatures.take(left, axis=0) != signatures.take(right, axis=0)
        return mismatches.sum(axis=1, dtype=np.uint16) <= self.radius


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least ``min_percent``
    percent. Texts are split on ASCII whitespace and ASCII-lowercased, and shingles are compared as 64-bit hashes.
    A text shorter than a shingle forms a single shingle. Rows with a null text, no words or a null id match
    nothing. Rows that share an id form one node, with the edges of all their texts.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for every row.
    """
    with scratch_scope(docs.sparkSession) as retain:
        doc_signatures = materialize(_compute_signatures(docs, shingle_words, index))
        duplicates = _cluster_duplicates(
            docs, doc_signatures, shingle_words, min_percent, index
        )
        return retain(
            with_component(
                doc_signatures.select("doc_id", "n_shingles"), "doc_id", duplicates
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    return exclude_doc_ids(
        docs,
        find_near_duplicates(docs, shingle_words, min_percent, index).filter(
            "NOT kept"
        ),
    )


def hamming_join(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return edges (``node``, ``parent``) connecting all ``id`` pairs with ``signature`` within the index radius."""
    full_mask = (1 << 8 * index.chunk_length) - 1
    masks = [
        full_mask - sum(0xFF << 8 * position for position in masked_positions)
        for masked_positions in combinations(
            range(index.chunk_length), index.chunk_errors
        )
    ]
    chunk = F.substring(
        "signature", F.col("number") * index.chunk_length + 1, F.lit(index.chunk_length)
    )
    bucket_key = F.xxhash64("number", "mask", F.col("chunk").bitwiseAND(F.col("mask")))
    index_entries = (
        signatures.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.lit(index.chunks - 1)))
        )
        .select(
            "id", "number", F.conv(F.hex(chunk), 16, 10).cast("long").alias("chunk")
        )
        .withColumn("mask", F.explode(F.lit(np.array(masks, np.int64))))
        .select(bucket_key.alias("group"), "id", F.lit(1 / TILE_ROWS).alias("load"))
    )

    def make_radius_predicate(payloads: pa.Array):
        matrix = text_bytes(payloads)[0].reshape(-1, index.length)
        return lambda left, right: index.are_close(matrix, left, right)

    # Most buckets hold one entry. Reshuffle and fetch signatures only for entries that share a bucket.
    groups = find_multi_member_groups(index_entries)
    payloads = signatures.selectExpr("id", "signature AS payload")
    candidates = join_groups(
        BloomFilter(groups.select("group")).possible(index_entries, "group"),
        groups,
        ["group"],
    )
    return find_spanning_edges(
        candidates.join(payloads.hint("merge"), "id"), make_radius_predicate
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    words = split_words(texts, lower=True)
    words = words.padded(
        np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    )
    starts, offsets = window_starts(words.offsets, shingle_words)
    shingles = window_hashes(words.hashes(), shingle_words)[starts]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_starts(offsets_to_text_indices(offsets), shingles)
    return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]


def _compute_signatures(
    docs: DataFrame, shingle_words: int, index: HammingIndex
) -> DataFrame:
    def minhash_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signature": [
                        signature.tobytes()
                        for signature in index.sign(shingles, offsets)
                    ],
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        minhash_partition, schema
    )


def _cluster_duplicates(
    docs: DataFrame,
    doc_signatures: DataFrame,
    shingle_words: int,
    min_percent: int,
    index: HammingIndex,
) -> DataFrame:
    """Map each non-root document (``node``) to its component's root (``parent``), the smallest id."""
    doc_signatures = doc_signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Deduplicate identical shingle sets so that each is searched only once.
    unique_sets = doc_signatures.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("size")
    )
    unique_sets = materialize(unique_sets)
    duplicated_sets = unique_sets.filter("size > 1").drop("signature")
    exact_edges = join_groups(
        doc_signatures.select("digest", "doc_id"), duplicated_sets, ["digest"], "doc_id"
    ).select("doc_id", "id")

    signatures = unique_sets.select("id", "signature").repartition(
        get_partition_count(docs.sparkSession), "id"
    )
    clusters = connected_components(hamming_join(signatures, index))
    # Include each cluster's root as a member.
    memberships = clusters.selectExpr(
        "explode(array(node, parent)) AS id", "parent AS group"
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").alias("payload")
    )
    texts = BloomFilter(memberships.select("id")).possible(texts.dropna(), "id")
    texts = texts.join(memberships.distinct().hint("merge"), "id")
    load = F.greatest(
        F.lit(1 / TILE_ROWS),
        F.least(F.octet_length("payload") / TILE_BYTES, F.lit(0.5)),
    )
    candidates = materialize(texts.distinct().withColumn("load", load))

    def make_similarity_predicate(payloads: pa.Array):
        shingles, offsets = shingle_sets(payloads, shingle_words)
        signatures = index.sign(shingles, offsets)
        doc_shingles = np.split(shingles, offsets[1:-1])

        def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = index.are_close(signatures, left, right)
            pairs = zip(left[is_match].tolist(), right[is_match].tolist())
            is_match[is_match.copy()] = [
                _is_similar(doc_shingles[i], doc_shingles[j], min_percent)
                for i, j in pairs
            ]
            return is_match

        return are_similar

    verified_edges = find_spanning_edges(
        join_groups(candidates, find_multi_member_groups(candidates), ["group"]),
        make_similarity_predicate,
    )
    return connected_components(verified_edges.union(exact_edges))


def _is_similar(left: np.ndarray, right: np.ndarray, min_percent: int) -> bool:
    merged = np.concatenate([left, right])
    merged.sort()
    intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
    return intersection_size > 0 and 100 * intersection_size >= min_percent * (
        len(merged) - intersection_size
    )
