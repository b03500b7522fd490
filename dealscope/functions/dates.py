"""Date helpers for data that uses 1900-01-01 as the sentinel for an unknown date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE = "1900-01-01"


def earliest_known_date(*columns: str) -> Column:
    """Return the earliest date across date or timestamp columns, ignoring nulls and ``UNKNOWN_DATE``."""
    sentinel = F.lit(UNKNOWN_DATE).cast("date")
    return F.least(
        *[F.nullif(F.col(column).cast("date"), sentinel) for column in columns]
    )
