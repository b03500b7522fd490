"""Join key rules for matching a reference column to an object.

An object has two keys: ``id`` with a type prefix (``c:1207``) and ``entity_id``, the unprefixed number.
References use either one and are often dirty, so every report specifies its match rule.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.identifiers import clean_id, norm_id

OBJECT_KEY = "object_key"


class Match(Enum):
    """A match rule, expressed as one join key on each side so that the join is an equi-join."""

    ID = "the reference equals id"
    ENTITY = "the reference equals entity_id"
    ENTITY_TRIMMED = "the trimmed reference equals entity_id"
    EITHER = "the reference equals id or entity_id"
    EITHER_TRIMMED = "the trimmed reference equals id or entity_id"
    CLEAN = "the reference and id are equal after clean_id"
    CLEAN_UNTRIMMED_ID = "as CLEAN, but id keeps its outer spaces"
    NORM = "the reference and id are equal after norm_id"

    def reference_key(self, column: str, name: str = OBJECT_KEY) -> Column:
        """Return the join key for a reference column."""
        if self in (Match.ENTITY_TRIMMED, Match.EITHER_TRIMMED):
            key = F.btrim(column)
        elif self in (Match.CLEAN, Match.CLEAN_UNTRIMMED_ID):
            key = clean_id(column)
        else:
            key = norm_id(column) if self is Match.NORM else F.col(column)
        return key.alias(name)

    def object_keys(self) -> list[Column]:
        """Return the distinct join keys on which an object can be matched."""
        if self in (Match.EITHER, Match.EITHER_TRIMMED):
            return [F.col("id"), F.nullif("entity_id", "id")]
        if self in (Match.ENTITY, Match.ENTITY_TRIMMED):
            return [F.col("entity_id")]
        if self in (Match.CLEAN, Match.CLEAN_UNTRIMMED_ID):
            return [clean_id("id", trim=self is Match.CLEAN)]
        return [norm_id("id") if self is Match.NORM else F.col("id")]

    def keyed(
        self, objects: DataFrame, *columns: Column | str, name: str = OBJECT_KEY
    ) -> DataFrame:
        """Return one row per object and non-null join key, with the given object columns.

        Exploding the keys avoids an OR in the join condition, which would force a nested loop join.
        """
        keys = self.object_keys()
        key = keys[0] if len(keys) == 1 else F.explode(F.array(*keys))
        return objects.select(key.alias(name), *columns).filter(F.col(name).isNotNull())
