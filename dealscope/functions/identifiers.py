"""Cleaning and labelling of object identifiers such as ``c:1207``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BREAK_SPACE = "\u00a0"

# Entity type labels, keyed by identifier prefix.
KIND_LABELS = {"f": "Financial org", "c": "Company", "p": "Person"}

# Shared by the DataFrame API and the SQL function that views.publish() creates.
NORM_ID_SQL = r"lower(regexp_replace(btrim({}), r'[\x00-\x1F\x7F\xA0]', ''))"


def clean_id(column: str, trim: bool = True) -> Column:
    """Optionally trim surrounding spaces, then remove no-break spaces and convert to lowercase."""
    return F.lower(
        F.replace(F.btrim(column) if trim else column, F.lit(NO_BREAK_SPACE))
    )


def norm_id(column: str) -> Column:
    """Normalise an identifier like :func:`clean_id`, also removing control characters.

    Not idempotent, so apply it only once: a space after a leading no-break space is kept by the first pass
    but trimmed by a second.
    """
    return F.expr(NORM_ID_SQL.format(column))


def extract_id_number(column: str) -> Column:
    """Return the second colon-separated field of an identifier, or '' if it has none."""
    return F.split_part(column, F.lit(":"), F.lit(2))


def fallback_label(column: str) -> Column:
    """Build a display name, such as 'Company 1207', from a normalised identifier."""
    labels = [
        F.when(
            F.col(column).startswith(prefix),
            F.concat(F.lit(f"{label} "), extract_id_number(column)),
        )
        for prefix, label in KIND_LABELS.items()
    ]
    return F.coalesce(*labels, column)
