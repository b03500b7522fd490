"""Parse and format single CSV records: comma-delimited, with doubled quotes and no backslash escapes.

``from_csv`` cannot be used for ingestion, since it repairs malformed quoting instead of reporting it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The quantifiers are possessive so that matching a long field neither backtracks nor recurses.
UNCLOSED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?>{UNCLOSED_FIELD_PATTERN}"|[^",]*+)'
RECORD_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def split_record(column: str) -> Column:
    """Split a CSV record into fields, or return null if its quoting is malformed. Unquoted empty fields become null."""
    return F.expr(rf"""transform(
        CASE
            WHEN NOT contains({column}, '"') THEN split({column}, ',')
            WHEN {column} RLIKE r'\A{RECORD_PATTERN}\z' THEN regexp_extract_all(',' || {column}, r',({FIELD_PATTERN})')
        END,
        field -> CASE
            WHEN startswith(field, '"') THEN replace(substring(field, 2, length(field) - 2), '""', '"')
            WHEN field <> '' THEN field
        END)""")


def format_record(values: Iterable[Column]) -> Column:
    """Format values as a CSV record with minimal quoting. Null and '' are written as empty fields."""
    fields = []
    for value in values:
        text = F.coalesce(value.cast("string"), F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        fields.append(F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text))
    return F.concat_ws(",", *fields)
