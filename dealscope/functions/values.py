"""Strict parsing of strings into typed values.

Spark's casts are too lenient for ingestion: they accept '2011' as a date, '1d' as a double and 'y' as
true. Here a regex validates the format first and the cast only checks the range.

The builders return SQL strings, because a wide table needs hundreds of these expressions and one parsed
string is far cheaper to send to the JVM than a tree of Column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealscope.schemas import MONEY

# Accepted input formats for each type.
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"
YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{YEAR_PATTERN}-\d\d-\d\d"
MONTH_FIRST_DATE_PATTERN = rf"\d\d/\d\d/{YEAR_PATTERN}"
YEAR_FIRST_DATE_PATTERN = rf"{YEAR_PATTERN}/\d\d/\d\d"
ISO_TIMESTAMP_PATTERN = rf"{ISO_DATE_PATTERN}(?: \d\d:\d\d:\d\d)?"
TRUE_VALUES = ("t", "true", "1", "yes")


def full_match_sql(text: str, pattern: str) -> str:
    """Build a SQL predicate that checks ``text`` fully matches ``pattern``, ignoring surrounding spaces."""
    return rf"{text} RLIKE r'\A *+{pattern} *+\z'"


def _parse_datetime_sql(text: str, iso_pattern: str, data_type: str) -> str:
    return rf"""try_cast(CASE
        WHEN {full_match_sql(text, iso_pattern)} THEN {text}
        WHEN {full_match_sql(text, MONTH_FIRST_DATE_PATTERN)} THEN regexp_replace({text}, r'(\d+)/(\d+)/(\d+)', '$3-$1-$2')
        WHEN {full_match_sql(text, YEAR_FIRST_DATE_PATTERN)} THEN replace({text}, '/', '-')
    END AS {data_type})"""


def _parse_money_sql(text: str) -> str:
    # The magnitude is checked as a double first: rescaling '1e-999999999' as a decimal would stall a task.
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN NOT {full_match_sql(text, DECIMAL_PATTERN)} THEN NULL
        WHEN {magnitude} < 1e-5 THEN CAST(0 AS {MONEY})
        WHEN {magnitude} < 1e21 THEN try_cast({text} AS {MONEY})
    END"""


def parse_sql(text: str, data_type: str) -> str:
    """Build a SQL expression that parses ``text`` as ``data_type``, returning null for invalid input.

    Booleans are never null: they are true for a case-insensitive match in ``TRUE_VALUES``, and false otherwise.
    """
    if data_type == "string":
        return text
    if data_type == "boolean":
        return f"coalesce(lower({text}) IN {TRUE_VALUES}, false)"
    if data_type in ("int", "bigint"):
        return f"CASE WHEN {full_match_sql(text, INTEGER_PATTERN)} THEN try_cast({text} AS {data_type}) END"
    if data_type == "double":
        number = f"try_cast({text} AS double)"
        return f"CASE WHEN {full_match_sql(text, DECIMAL_PATTERN)} AND abs({number}) < double('inf') THEN {number} END"
    if data_type == MONEY:
        return _parse_money_sql(text)
    if data_type in ("date", "timestamp_ntz"):
        return f"CAST({_parse_datetime_sql(text, ISO_TIMESTAMP_PATTERN, 'timestamp_ntz')} AS {data_type})"
    raise ValueError(f"no parser for type {data_type!r}")


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd, MM/dd/yyyy or yyyy/MM/dd date, ignoring surrounding spaces. Return null if invalid."""
    return F.expr(_parse_datetime_sql(column, ISO_DATE_PATTERN, "date"))


def parse_iso_date(column: str) -> Column:
    """Parse a date in exactly yyyy-MM-dd format. Return null if invalid."""
    return F.when(
        F.col(column).rlike(rf"\A{ISO_DATE_PATTERN}\z"), F.col(column).try_cast("date")
    )
