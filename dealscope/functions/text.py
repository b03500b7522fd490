"""String helpers for coalescing blank values and quoting identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_blank(
    *columns: Column | str, otherwise: Column | str | None = None
) -> Column:
    """Return the first value that is neither null nor '', falling back to ``otherwise`` even if it is blank."""
    candidates = [F.nullif(column, F.lit("")) for column in columns]
    return (
        F.coalesce(*candidates)
        if otherwise is None
        else F.coalesce(*candidates, otherwise)
    )


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
