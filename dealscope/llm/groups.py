"""Skew-aware join of group attributes onto member rows, without shuffling a large group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.skew import fits_broadcast

# Groups with more members than this are treated as hot keys.
HOT_GROUP_THRESHOLD = 1_000
# Caps the broadcast of hot groups. Any group beyond this limit holds under 0.01% of all members.
MAX_HOT_GROUPS = 10_000


def join_groups(
    members: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    member_id_col: str = "id",
    how: str = "inner",
) -> DataFrame:
    """Join each group's columns, except ``size``, onto its members.

    ``groups`` is broadcast if its measured size allows. Otherwise only the hot groups are broadcast. Their members
    then need no match in the sort-merge join, so they are salted by id to spread them across partitions. Members
    with a null key have no group and are salted the same way.

    Args:
        groups: a materialized DataFrame with one row per ``keys`` and the member count in ``size``.
        how: 'inner', or 'left' to keep the members that have no group.
    """
    keys = list(keys)
    if fits_broadcast(groups.drop("size")):
        return members.join(F.broadcast(groups.drop("size")), keys, how)
    payload = F.struct(*groups.drop(*keys, "size").columns)
    hot_groups = (
        groups.filter(F.col("size") > HOT_GROUP_THRESHOLD)
        .orderBy(F.desc("size"), *keys)
        .limit(MAX_HOT_GROUPS)
    )
    enriched = members.join(
        F.broadcast(hot_groups.select(*keys, payload.alias("_hot"))), keys, "left"
    )
    needs_match = F.expr(
        " AND ".join(["_hot IS NULL", *(f"`{key}` IS NOT NULL" for key in keys)])
    )
    salted_members = enriched.withColumn(
        "_salt", F.when(needs_match, 0).otherwise(F.col(member_id_col)).cast("long")
    )
    # This salt is always 0, but it is computed because the optimizer would remove a literal from the join keys.
    salted_groups = groups.select(
        *keys,
        F.least("size", F.lit(0)).cast("long").alias("_salt"),
        payload.alias("_other"),
    )
    joined = salted_members.join(salted_groups.hint("merge"), [*keys, "_salt"], "left")
    joined = joined.withColumn("_group", F.coalesce("_hot", "_other"))
    joined = joined if how == "left" else joined.filter(F.isnotnull("_group"))
    return joined.select(*keys, *members.drop(*keys).columns, "_group.*")
