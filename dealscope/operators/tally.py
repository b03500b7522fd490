"""Counts and sums over many-to-many joins, without materializing the joined rows.

Most joins here have duplicate business keys on both sides, and the reports count every combination. A key
that is frequent in both tables would make a plain join quadratic. ``Tally`` avoids that fan-out by always
pre-aggregating one side and propagating counts and sums through the joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.skew import lookup_join
from dealscope.schemas import MONEY_TOTAL

_MEASURES = {"pairs": "bigint", "amounts": "bigint", "total": MONEY_TOTAL}


@dataclass(frozen=True)
class Tally:
    """Grouping columns plus three measures that summarize the joined rows each row represents.

    ``pairs`` counts the joined rows, ``amounts`` counts those with a non-null amount, and ``total`` sums the
    amounts. The optimizer prunes the measures that a report does not use.
    """

    frame: DataFrame

    @classmethod
    def of(cls, df: DataFrame, *group_cols: Column | str, amount: str) -> Tally:
        """Create a tally that counts each row of ``df`` once."""
        return cls(
            df.select(
                *group_cols,
                F.lit(1).cast("bigint").alias("pairs"),
                F.col(amount).isNotNull().cast("bigint").alias("amounts"),
                F.col(amount).alias("total"),
            )
        )

    def by(self, *group_cols: str) -> Tally:
        """Group by ``group_cols`` and sum the measures."""
        sums = [
            F.expr(f"CAST(sum({name}) AS {dtype}) AS {name}")
            for name, dtype in _MEASURES.items()
        ]
        return Tally(self.frame.groupBy(*group_cols).agg(*sums))

    def times(self, other_df: DataFrame, join_key: str) -> Tally:
        """Multiply the measures by the number of matching rows in ``other_df``, dropping unmatched rows."""
        match_counts = other_df.groupBy(join_key).agg(F.count("*").alias("_partners"))
        scaled_measures = {
            name: F.expr(f"CAST({name} * _partners AS {dtype})")
            for name, dtype in _MEASURES.items()
        }
        return Tally(
            lookup_join(self.frame, match_counts, [join_key])
            .withColumns(scaled_measures)
            .drop("_partners")
        )

    def having(self, other_df: DataFrame, join_key: str) -> Tally:
        """Semi-join to ``other_df``, keeping rows with at least one match and leaving their measures unchanged."""
        return Tally(
            lookup_join(
                self.frame,
                other_df.select(join_key).distinct(),
                [join_key],
                "left_semi",
            )
        )

    def credit(self, other_df: DataFrame, join_key: str, *group_cols: str) -> Tally:
        """Join ``other_df`` to the measures aggregated by ``join_key`` and the low-cardinality ``group_cols``."""
        return Tally(
            lookup_join(other_df, self.by(join_key, *group_cols).frame, [join_key])
        )

    def select(self, *columns: Column | str, **aliases: Column | str) -> DataFrame:
        """Return the selected columns as a DataFrame, aliasing each keyword argument to its name."""
        aliased_cols = [
            (F.col(column) if isinstance(column, str) else column).alias(name)
            for name, column in aliases.items()
        ]
        return self.frame.select(*columns, *aliased_cols)
