"""Tiled pairwise comparison within groups of any size.

Each group is split into tiles that fit in one task. A member's ``load`` is the fraction of a tile it occupies.
Pairs are generated only inside tasks, which output just a few rows per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import Batches, split_batches
from dealscope.llm.components import label_components
from dealscope.llm.groups import join_groups
from dealscope.llm.text_arrays import run_starts
from dealscope.runtime import materialize, get_partition_count

# Takes a batch's payloads and returns a function that tests which pairs match, given two arrays of row indices.
PairPredicate = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_CELL_KEYS = ("group", "low_tile", "high_tile")


def replicate_to_tile_pairs(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replicate each member to the cells (``low_tile``, ``high_tile``) needed to compare it within its group.

    ``members`` must have the ``keys``, ``id``, ``load`` and ``settled`` columns. Each pair is compared in one cell:
    within the ``tile`` for a single-tile cell, otherwise across its two tiles. Pairs of settled members need no
    comparison, so the cell count is linear for a large group in which nearly all members are settled.
    """
    group_loads = members.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.sum(F.when(~F.col("settled"), F.col("load")).otherwise(0)).alias(
            "loose_load"
        ),
        F.sum(F.when(F.col("settled"), F.col("load")).otherwise(0)).alias(
            "settled_load"
        ),
    )
    large_groups = group_loads.filter("loose_load + settled_load > 1").select(
        *keys,
        "size",
        F.ceil("loose_load").alias("loose_tiles"),
        F.ceil("settled_load").alias("settled_tiles"),
    )
    with_tile_counts = join_groups(
        members, materialize(large_groups), keys, how="left"
    ).fillna({"loose_tiles": 1, "settled_tiles": 0})
    unsettled_tiles = F.col("loose_tiles")
    settled_tiles = F.col("settled_tiles")
    id_hash = F.xxhash64("id")
    tile = F.when(
        F.col("settled") & (settled_tiles > 0),
        unsettled_tiles + F.pmod(id_hash, settled_tiles),
    ).otherwise(F.pmod(id_hash, unsettled_tiles))
    num_replicas = F.when(
        F.col("tile") < unsettled_tiles, unsettled_tiles + settled_tiles
    ).otherwise(unsettled_tiles)
    return (
        with_tile_counts.filter(unsettled_tiles > 0)
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "partner"),
                "high_tile": F.greatest("tile", "partner"),
            }
        )
        .drop("loose_tiles", "settled_tiles", "partner", "load")
    )


def find_multi_member_groups(members: DataFrame) -> DataFrame:
    """Return each multi-member ``group`` with its ``size``, minimum id (``leader``) and tile count (``tiles``)."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("id").alias("leader"),
        F.ceil(F.sum("load")).alias("tiles"),
    )
    return materialize(groups.filter("size > 1"))


def find_spanning_edges(members: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Return edges (``node``, ``parent``) spanning the components of within-group pairs that match ``predicate``.

    ``members`` must have ``id``, ``load``, a string or binary ``payload``, and the columns from
    :func:`find_multi_member_groups`. The first pass searches each tile together with its group's leader, which
    fully resolves single-tile groups. In larger groups, members connected to the leader are marked ``settled``,
    and only the rest are compared against the other tiles.
    """
    tile_expr = "pmod(xxhash64(id), tiles)"
    cells = members.selectExpr(
        "*",
        f"explode(IF(id = leader, sequence(0L, tiles - 1), array({tile_expr}))) AS tile",
    )
    cells = cells.selectExpr(
        "* EXCEPT (leader, tiles, load)",
        "tile AS low_tile",
        "tile AS high_tile",
        "id = leader AS settled",
        f"IF(tiles > 1 AND tile = {tile_expr}, load, 0) AS open_load",
    )
    first_pass = materialize(_search_cells(cells, predicate))
    edges = first_pass.selectExpr("id AS node", "parent")
    pending = first_pass.filter("open_load > 0")
    if pending.filter("NOT settled").isEmpty():
        return edges
    cells = replicate_to_tile_pairs(
        pending.withColumnRenamed("open_load", "load"), ["group"]
    ).withColumn("open_load", F.lit(0.0))
    return edges.union(_search_cells(cells, predicate).select("id", "parent"))


def _search_cells(cells: DataFrame, predicate: PairPredicate) -> DataFrame:
    """Propagate the minimum id (as ``parent``) and the ``settled`` flag through each cell's connected components.

    Members with a positive ``open_load`` need further comparisons, so their payload is retained.
    """

    def search_partition(batches: Batches) -> Batches:
        for batch in _align_batches_to_cells(split_batches(batches, "payload")):
            ids = batch["id"].to_numpy()
            is_pending = batch["open_load"].to_numpy() > 0
            labels = _label_cell_components(batch, predicate(batch["payload"]))
            parents = ids.copy()
            np.minimum.at(parents, labels, ids)
            columns = {name: batch[name] for name in ("group", "id", "open_load")}
            columns |= {
                "parent": parents[labels],
                "settled": batch["settled"].take(labels),
            }
            columns |= {
                "payload": batch["payload"].take(
                    pa.array(np.arange(len(batch)), mask=~is_pending)
                )
            }
            yield pa.record_batch(columns).filter((parents[labels] != ids) | is_pending)

    schema_prefix = (
        "group long, id long, open_load double, parent long, settled boolean, payload "
    )
    return (
        cells.repartition(get_partition_count(cells.sparkSession), *_CELL_KEYS)
        .sortWithinPartitions(*_CELL_KEYS, F.desc("settled"), "id")
        .mapInArrow(search_partition, schema_prefix + dict(cells.dtypes)["payload"])
    )


def _cell_starts(batch: pa.RecordBatch) -> np.ndarray:
    return run_starts(*(batch[key].to_numpy() for key in _CELL_KEYS))


def _align_batches_to_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Realign the boundaries of sorted batches so that no cell is split across batches."""
    buffer = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_cell_start = int(np.flatnonzero(_cell_starts(combined))[-1])
        buffer = [combined[last_cell_start:]]
        if last_cell_start:
            yield combined[:last_cell_start]
    yield from buffer


def _label_cell_components(
    batch: pa.RecordBatch, is_match: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each row with the first row index of its connected component in the cell. Settled rows must come first.

    Vectorized across cells: iteration d compares row i with row i + d, unless they are already connected.
    A cell is skipped once it is fully connected, which takes one iteration if all its rows match.
    """
    is_start = _cell_starts(batch)
    starts = np.flatnonzero(is_start)
    cell_indices = np.cumsum(is_start) - 1
    ends = np.append(starts[1:], len(batch))[cell_indices]
    active = np.arange(len(batch))
    labels = np.where(
        batch["settled"].to_numpy(zero_copy_only=False), starts[cell_indices], active
    )
    side = np.where(
        batch["low_tile"].to_numpy() == batch["high_tile"].to_numpy(),
        active,
        batch["tile"].to_numpy(),
    )
    for offset in count(1):
        active = active[active + offset < ends[active]]
        if not len(active):
            break
        left = active[
            (labels[active] != labels[active + offset])
            & (side[active] != side[active + offset])
        ]
        left = left[is_match(left, left + offset)]
        if len(left):
            labels = label_components(len(batch), labels[left], labels[left + offset])[
                labels
            ]
            active = active[
                np.logical_or.reduceat(labels != starts[cell_indices], starts)[
                    cell_indices[active]
                ]
            ]
    return labels
