"""Parsing, validation and deduplication of CSV records."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.csv_text import split_record
from dealscope.functions.dates import UNKNOWN_DATE
from dealscope.functions.values import parse_sql
from dealscope.operators.matching import Match
from dealscope.operators.ordering import top_k_per_group
from dealscope.operators.skew import (
    HotKeys,
    LookupTable,
    lookup_join,
    materialise_for_sizing,
)
from dealscope.schemas import LAYOUTS, OBJECTS, TableLayout

# Rejection reasons, in order of precedence. A record gets the first one that applies.
MALFORMED_REASONS = ("unknown_file", "quoting", "field_count", "bad_value")
ORPHANED = "orphaned"
DUPLICATE = "duplicate"

# Maps each parent table to the :func:`build_key_lookup` result for its :func:`distinct_parent_keys`.
ParentKeyLookups = Mapping[TableLayout, LookupTable]

REJECTION_SCHEMA = "record_no bigint, file_name string, reason string, column_name string, bad_value string, csv_text string"
_REJECTION_COLUMNS = [column.split()[0] for column in REJECTION_SCHEMA.split(", ")]


def parse_records(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Parse one file's records into typed columns. ``reason`` is null unless the record is malformed."""
    column_exprs = []
    for position, (name, dtype) in enumerate(layout.types.items()):
        field_expr = f"get(fields, {position})"
        value_expr = (
            f"btrim({field_expr})"
            if name in layout.object_references
            else parse_sql(field_expr, dtype)
        )
        column_exprs.append(f"{value_expr} AS {name}")
    failure_cases = [
        f"WHEN {name} IS NULL AND get(fields, {position}) <> '' THEN {position}"
        for position, (name, dtype) in enumerate(layout.types.items())
        if dtype != "string"
    ]
    typed_df = records.withColumn("fields", split_record("csv_text")).selectExpr(
        "*", *column_exprs
    )
    checked_df = typed_df.selectExpr(
        "*",
        f"{_array_sql(layout.types)} AS names",
        f"CASE {' '.join(failure_cases)} END AS failure",
    )
    return _with_rejection_reason(checked_df).selectExpr(
        *_REJECTION_COLUMNS, *layout.types
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the records that :func:`parse_records` would reject, in a single scan over any mix of files."""
    name_cases = " ".join(
        f"WHEN '{layout.file_name}' THEN {_array_sql(layout.types)}"
        for layout in LAYOUTS
    )
    type_cases = " ".join(
        f"WHEN '{layout.file_name}' THEN {_array_sql(layout.types.values())}"
        for layout in LAYOUTS
    )
    checked_types = sorted(
        {dtype for layout in LAYOUTS for dtype in layout.types.values()}
        - {"string", "boolean"}
    )
    failure_cases = " ".join(
        f"WHEN '{dtype}' THEN {parse_sql('text', dtype)} IS NULL"
        for dtype in checked_types
    )
    failure_flags = f"zip_with(fields, CASE file_name {type_cases} END, (text, kind) -> text <> '' AND CASE kind {failure_cases} END)"
    checked_df = records.withColumn("fields", split_record("csv_text")).selectExpr(
        "*",
        f"CASE file_name {name_cases} END AS names",
        f"int(nullif(array_position({failure_flags}, true), 0) - 1) AS failure",
    )
    # A filter would be pushed down below the projections and parse every record several times.
    rejection_expr = (
        f"IF(reason IS NULL, NULL, array(struct({', '.join(_REJECTION_COLUMNS)})))"
    )
    return _with_rejection_reason(checked_df).selectExpr(f"inline({rejection_expr})")


def rejected_records(
    parsed_df: DataFrame,
    layout: TableLayout,
    existing_df: DataFrame,
    parent_keys: ParentKeyLookups,
) -> DataFrame:
    """Return the parsed records that fail validation, each with its rejection reason.

    Rows in ``existing_df`` take precedence over records with the same key. The checks process only keys and
    record numbers, once per record; the wide rows are joined to the results at the end.
    """
    if layout.parents or layout.key:
        check_results = _deduplicate_and_flag_orphans(
            parsed_df, layout, existing_df, parent_keys
        ).select("record_no", "orphaned")
        reason_expr = f"CASE WHEN orphaned THEN '{ORPHANED}' WHEN orphaned IS NULL THEN '{DUPLICATE}' END"
        parsed_df = parsed_df.join(check_results, "record_no", "left").withColumn(
            "reason", F.expr(f"coalesce(reason, {reason_expr})")
        )
    return parsed_df.filter("reason IS NOT NULL").selectExpr(*_REJECTION_COLUMNS)


def accepted_records(
    parsed_df: DataFrame,
    layout: TableLayout,
    existing_df: DataFrame,
    parent_keys: ParentKeyLookups,
) -> DataFrame:
    """Return the :func:`constraint_columns` of the parsed records that are not in :func:`rejected_records`."""
    return (
        _deduplicate_and_flag_orphans(parsed_df, layout, existing_df, parent_keys)
        .filter("NOT orphaned")
        .drop("orphaned")
    )


def constraint_columns(layout: TableLayout) -> list[str]:
    """Return the columns needed to validate a parsed record and the records that reference it."""
    columns = [
        "record_no",
        "reason",
        "id",
        layout.key,
        layout.version,
        *layout.checked_references,
    ]
    return [column for column in dict.fromkeys(columns) if column]


def distinct_parent_keys(
    df: DataFrame, layout: TableLayout, match_rule: Match = Match.EITHER
) -> DataFrame:
    """Return the distinct keys of a parent table that a foreign key can reference."""
    return (
        match_rule.keyed(df) if layout == OBJECTS else df.select(layout.key)
    ).distinct()


def build_key_lookup(keys: DataFrame) -> LookupTable:
    """Build a lookup table from distinct keys, computing its size once for reuse across checks."""
    return LookupTable.of(materialise_for_sizing(keys).withColumn("found", F.lit(True)))


def _deduplicate_and_flag_orphans(
    parsed_df: DataFrame,
    layout: TableLayout,
    existing_df: DataFrame,
    parent_keys: ParentKeyLookups,
) -> DataFrame:
    """Deduplicate the well-formed records and flag foreign key violations as ``orphaned``."""
    well_formed_df = parsed_df.select(*constraint_columns(layout)).filter(
        "reason IS NULL"
    )

    def with_found_flag(df: DataFrame, lookup: LookupTable, column: str) -> DataFrame:
        return lookup_join(
            df,
            lookup.renamed(column, "found"),
            [column],
            "left",
            HotKeys(well_formed_df.select(column)),
        )

    flagged_df = well_formed_df.withColumn("orphaned", F.lit(False))
    for column, parent in layout.checked_references.items():
        flagged_df = with_found_flag(flagged_df, parent_keys[parent], column)
        flagged_df = flagged_df.withColumn(
            "orphaned", F.expr("orphaned OR found IS NULL")
        ).drop("found")
    if not layout.key:
        return flagged_df
    deduplicated_df = with_found_flag(
        _select_record_per_key(flagged_df, layout),
        build_key_lookup(existing_df.select(layout.key).distinct()),
        layout.key,
    )
    return deduplicated_df.filter("orphaned OR found IS NULL").drop("found")


def _select_record_per_key(records: DataFrame, layout: TableLayout) -> DataFrame:
    """Keep one record per key, preferring the latest version and then the lowest ``record_no``.

    Orphans are never deduplicated, and null keys are deduplicated only in versioned tables.
    """
    if layout.version:
        order_by = [
            F.coalesce(layout.version, F.lit(UNKNOWN_DATE).cast("timestamp_ntz")).desc()
        ]
        skip_dedup = F.col("orphaned")
    else:
        order_by = []
        skip_dedup = F.col("orphaned") | F.col(layout.key).isNull()
    return top_k_per_group(
        records,
        [layout.key, F.when(skip_dedup, F.col("record_no"))],
        [*order_by, "record_no"],
        1,
    )


def _with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add the rejection reason and details, based on ``fields``, ``names`` and the index of the first ``failure``."""
    reason = F.expr("""CASE
        WHEN names IS NULL THEN 'unknown_file'
        WHEN fields IS NULL THEN 'quoting'
        WHEN size(fields) <> size(names) THEN 'field_count'
        WHEN failure IS NOT NULL THEN 'bad_value'
    END""")
    return df.withColumn("reason", reason).selectExpr(
        "*",
        "IF(reason = 'bad_value', get(names, failure), NULL) AS column_name",
        "IF(reason = 'bad_value', get(fields, failure), NULL) AS bad_value",
    )


def _array_sql(values: Iterable[str]) -> str:
    return f"array{tuple(values)}"
