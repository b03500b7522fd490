"""Near-duplicate detection for embeddings, using a pivot-permutation index.

Similar vectors rank a fixed set of pivots similarly (Chávez et al., "Effective Proximity Retrieval by Ordering
Permutations", 2008). A vector's signature is its ordered list of nearest pivots, and the vector is indexed in the
inverted lists of the first few. Two vectors in a list are candidates if their signatures share enough pivots (Tellez
et al., "Succinct Nearest Neighbor Search", 2013). Candidates are verified by cosine similarity in double precision.

Identical vectors are deduplicated before the search. Vectors within half the threshold angle of a pivot form its
*core*. By the triangle inequality they all match each other, so a large group of near-duplicates is counted without
pairwise comparisons.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import Batches, hash_sample
from dealscope.llm.components import (
    connected_components,
    label_components,
    with_component,
)
from dealscope.llm.groups import join_groups
from dealscope.llm.text_arrays import counts_to_offsets, offsets_to_text_indices
from dealscope.llm.tiles import replicate_to_tile_pairs
from dealscope.operators.arrow_groups import get_group_constants, repartition_and_group
from dealscope.runtime import materialize, scratch_scope, get_partition_count

TILE_ROWS = 512
# Maximum number of cosine similarities a task holds in memory at once.
MAX_MATRIX_CELLS = 1 << 21
NO_CORE = -1

_INVERTED_LIST_KEYS = ("dimensions", "pivot")


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index parameters. The defaults give over 95% recall at a cosine similarity of 0.9.

    Attributes:
        pivots_per_root: the pivot count for n distinct vectors, as a multiple of sqrt(n). This balances the cost
            of ranking the pivots against that of searching their inverted lists.
        max_pivots: the maximum size of the pivot sample, which also bounds the broadcast.
        described_by: the number of nearest pivots in a vector's signature.
        filed_under: the number of signature pivots, nearest first, under which the vector is indexed.
        min_shared: the minimum number of pivots that two signatures must share.
    """

    pivots_per_root: float = 8.0
    max_pivots: int = 32_768
    described_by: int = 20
    filed_under: int = 10
    min_shared: int = 3
    seed: int = 0


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine``, and find the connected components.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest id in its component) and ``kept``. There are no false positives, but a few links may be missed.
    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are never linked.
    Only vectors of the same dimension are linked. Rows with the same id are counted separately and share a component.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        values, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(values, lambda value: value != 0)
    )
    digest = F.when(
        is_valid,
        F.concat_ws(
            ":", F.hex(F.xxhash64(values)), F.hex(F.xxhash64(F.lit(1), values))
        ),
    )
    hashed = vectors.select(
        F.col("vec_id").cast("long"), "embedding", digest.alias("digest")
    )

    with scratch_scope(vectors.sparkSession) as keep:
        deduped = hashed.groupBy("digest").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        deduped = materialize(deduped).filter("digest IS NOT NULL")
        indexed = materialize(
            _assign_pivots(
                deduped, choose_pivots(deduped, min_cosine, index), min_cosine, index
            )
        )
        matches = materialize(
            _search_inverted_lists(indexed, min_cosine, index).unionByName(
                _link_cores(indexed)
            )
        )

        duplicate_counts = deduped.selectExpr(
            "digest", "id", "copies - 1 AS n_links", "copies"
        )
        totals = duplicate_counts.unionByName(
            matches.drop("parent"), allowMissingColumns=True
        ).groupBy("digest", "id")
        totals = materialize(
            totals.agg(F.sum("n_links").alias("n_links"), F.sum("copies").alias("size"))
        )
        degrees = materialize(
            join_groups(
                hashed.drop("embedding"), totals, ["digest"], "vec_id", "left"
            ).drop("digest")
        )
        edges = matches.selectExpr("id AS node", "parent").union(
            degrees.select("vec_id", "id")
        )
        degrees = degrees.select("vec_id", F.zeroifnull("n_links").alias("n_links"))
        return keep(with_component(degrees, "vec_id", connected_components(edges)))


def choose_pivots(
    vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit pivots from distinct vectors (``id``, ``embedding``), no two within twice the threshold angle.

    If several pivots fell inside a group of near-duplicates, its members would rank them arbitrarily and be split up.
    """
    n_samples = min(
        index.max_pivots, ceil(index.pivots_per_root * sqrt(vectors.count()))
    )
    sample = (
        hash_sample(vectors, "id", n_samples, index.seed)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    candidates = _to_normalised_matrix(
        sample, int(sample.value_lengths().to_numpy().max(initial=1))
    ).astype(np.float32)
    max_pivot_cosine = max(2 * min_cosine**2 - 1, 0.5)
    selected = np.zeros(len(candidates), bool)
    chunk_size = max(1, MAX_MATRIX_CELLS // max(len(candidates), 1))
    for start in range(0, len(candidates), chunk_size):
        too_close = (
            candidates[start : start + chunk_size] @ candidates[: start + chunk_size].T
            >= max_pivot_cosine
        )
        for i, neighbours in enumerate(too_close, start):
            selected[i] = not (neighbours & selected[: len(neighbours)]).any()
    return candidates[selected]


def _to_normalised_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``width`` dimensions and return them as L2-normalised rows."""
    offsets = counts_to_offsets(vectors.value_lengths().to_numpy())
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (np.diff(offsets) == width).all():
        matrix = values.reshape(-1, width)
    else:
        row = offsets_to_text_indices(offsets)
        column = np.arange(len(values)) - offsets[row]
        matrix = np.zeros((len(vectors), width))
        matrix[row[column < width], column[column < width]] = values[column < width]
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def _assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Add each vector's ``dimensions``, its ``nearest`` pivots in order, and the ``core`` it belongs to."""
    spark = vectors.sparkSession
    broadcast_pivots, (n_pivots, width) = (
        spark.sparkContext.broadcast(pivots),
        pivots.shape,
    )
    signature_length = min(index.described_by, n_pivots)
    min_core_cosine = sqrt((1 + min_cosine) / 2) + 1e-6

    def add_signatures(batches: Batches) -> Batches:
        for batch in batches:
            chunk_size = max(1, MAX_MATRIX_CELLS // n_pivots)
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            ):
                normalised = _to_normalised_matrix(chunk["embedding"], width)
                dims = chunk["embedding"].value_lengths()
                distances = -normalised.astype(np.float32) @ broadcast_pivots.value.T
                nearest = np.argpartition(distances, signature_length - 1, axis=1)[
                    :, :signature_length
                ]
                nearest = np.take_along_axis(
                    nearest,
                    np.take_along_axis(distances, nearest, 1).argsort(axis=1),
                    1,
                )
                in_core = (
                    np.einsum(
                        "ij,ij->i", normalised, broadcast_pivots.value[nearest[:, 0]]
                    )
                    >= min_core_cosine
                )
                core = np.where(
                    in_core & (dims.to_numpy() == width), nearest[:, 0], NO_CORE
                )
                chunk = chunk.append_column("dimensions", dims).append_column(
                    "core", core.astype(np.int32)
                )
                yield chunk.append_column(
                    "nearest", pa.array(list(nearest.astype(np.int32)))
                )

    schema = f"{vectors.schema.toDDL()}, dimensions int, core int, nearest array<int>"
    return vectors.repartition(get_partition_count(spark), "digest").mapInArrow(
        add_signatures, schema
    )


def _link_cores(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(F.col("core") != NO_CORE)
    # Safe to broadcast: there is at most one core per pivot.
    cores = F.broadcast(
        members.groupBy("core").agg(
            F.min("id").alias("parent"), F.sum("copies").alias("size")
        )
    )
    return members.join(cores, "core").selectExpr(
        "digest", "id", "parent", "size - copies AS n_links"
    )


def _search_inverted_lists(
    indexed: DataFrame, min_cosine: float, index: PivotIndex
) -> DataFrame:
    """Return each matched vector's ``n_links`` and smallest connected id, per tile pair of an inverted list."""
    postings = indexed.withColumn(
        "pivot", F.explode(F.slice("nearest", 1, index.filed_under))
    )
    core_sizes = (
        postings.filter(F.col("core") != NO_CORE).groupBy("pivot", "core").count()
    )
    largest_cores = F.broadcast(
        core_sizes.groupBy("pivot").agg(
            F.max(F.struct("count", "core")).core.alias("main")
        )
    )
    members = postings.join(largest_cores, "pivot", "left").withColumns(
        {
            "settled": F.col("core").eqNullSafe(F.col("main")),
            "load": F.lit(1 / TILE_ROWS),
        }
    )

    def search_tile_pair(table: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(table, index)
        row_indices, inverse = np.unique(np.stack([left, right]), return_inverse=True)
        normalised = _to_normalised_matrix(
            table["embedding"].combine_chunks().take(row_indices),
            table["dimensions"][0].as_py(),
        )
        is_match = (normalised @ normalised.T)[
            tuple(inverse.reshape(2, -1))
        ] >= min_cosine
        left, right = left[is_match], right[is_match]

        ids = table["id"].to_numpy()
        copies = table["copies"].to_numpy()
        n_links = np.zeros(len(table), np.int64)
        np.add.at(
            n_links,
            np.concatenate([left, right]),
            copies[np.concatenate([right, left])],
        )
        labels = label_components(len(table), left, right)
        parents = ids.copy()
        np.minimum.at(parents, labels, ids)
        result = pa.table(
            {
                "digest": table["digest"],
                "id": ids,
                "parent": parents[labels],
                "n_links": n_links,
            }
        )
        return result.filter(n_links > 0)

    tile_pairs = repartition_and_group(
        replicate_to_tile_pairs(members, _INVERTED_LIST_KEYS).drop("main", "settled"),
        [*_INVERTED_LIST_KEYS, "low_tile", "high_tile"],
    )
    return tile_pairs.applyInArrow(
        search_tile_pair, "digest string, id long, parent long, n_links long"
    )


def _find_candidate_pairs(
    table: pa.Table, index: PivotIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in a tile pair that share enough pivots and are not in the same core.

    To avoid duplicates, each pair is emitted only from the first inverted list that contains both vectors.
    """
    pivot, low_tile, high_tile = get_group_constants(
        table, ["pivot", "low_tile", "high_tile"]
    )
    nearest = (
        table["nearest"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    tile = table["tile"].to_numpy()
    core = table["core"].to_numpy()
    low_rows = np.flatnonzero(tile == low_tile)
    high_rows = np.flatnonzero(tile == high_tile)

    def count_shared_pivots(mask: np.ndarray) -> np.ndarray:
        row, rank = np.nonzero(mask)
        pivots, column = np.unique(nearest[row, rank], return_inverse=True)
        indicators = np.zeros((len(table), len(pivots)), np.float32)
        indicators[row, column] = 1
        return indicators[low_rows] @ indicators[high_rows].T

    in_earlier_list = (nearest < pivot) & (
        np.arange(nearest.shape[1]) < index.filed_under
    )
    has_min_overlap = count_shared_pivots(nearest >= 0) >= min(
        index.min_shared, nearest.shape[1]
    )
    left, right = np.nonzero(
        has_min_overlap & (count_shared_pivots(in_earlier_list) == 0)
    )
    left, right = low_rows[left], high_rows[right]
    is_candidate = ((left < right) | (low_tile != high_tile)) & (
        (core[left] != core[right]) | (core[left] == NO_CORE)
    )
    return left[is_candidate], right[is_candidate]
