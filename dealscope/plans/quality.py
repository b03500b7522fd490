"""Data quality checks for stored tables: row counts, missing values and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.frames import literal_frame, union_all
from dealscope.operators.matching import OBJECT_KEY, Match
from dealscope.operators.ordering import SortOrder
from dealscope.operators.skew import lookup_join
from dealscope.plans import reports, views
from dealscope.schemas import LAYOUTS, REPORTED_LAYOUTS, TableLayout
from dealscope.sources.tables import VentureTables

COVERAGE_COLUMNS = {
    "by_id": Match.ID,
    "by_entity": Match.ENTITY,
    "by_entity_trimmed": Match.ENTITY_TRIMMED,
    "by_either": Match.EITHER,
    "by_clean": Match.CLEAN,
    "by_norm": Match.NORM,
}
_COLUMN_KEYS = ["table_name", "column_name"]


def table_row_counts(
    db: VentureTables, layouts: Sequence[TableLayout] = REPORTED_LAYOUTS
) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        db.read(layout).selectExpr(
            f"'{layout.name}' AS table_name", "count(*) AS row_count"
        )
        for layout in layouts
    )


def preview_tables(db: VentureTables, rows: int = 10) -> dict[str, DataFrame]:
    """Return up to ``rows`` arbitrary rows from each table in ``REPORTED_LAYOUTS``."""
    return {
        layout.dataset_name: db.read(layout).limit(rows) for layout in REPORTED_LAYOUTS
    }


def preview_cells(db: VentureTables, rows: int = 10, country: str = "USA") -> DataFrame:
    """Unpivot :func:`preview_tables` and a country's latest objects into one table with a string value per row."""
    latest_objects = reports.recent_objects(
        db, country, "created_at", rows, all_columns=True
    )
    previews = [
        _unpivot_preview(name, df, ["id"])
        for name, df in preview_tables(db, rows).items()
    ]
    order_by = [F.desc_nulls_first("created_at"), "id"]
    return union_all(
        [
            *previews,
            _unpivot_preview(
                f"newest_{country.lower()}_objects", latest_objects, order_by
            ),
        ]
    )


def quality_checks(db: VentureTables) -> DataFrame:
    """Return one count per check. ``passed`` is set for the two invariant checks and is null otherwise."""
    counts = _integrity_checks(
        db,
        REPORTED_LAYOUTS,
        bad_acq_buyers_by_id="sum(buyers) FILTER (WHERE value IS NULL OR ids = 0)",
        bad_acq_targets_by_id="sum(targets) FILTER (WHERE value IS NULL OR ids = 0)",
        join_rows_now="sum(rounds * entities) FILTER (WHERE value IS NOT NULL)",
    )
    blank_name_check = _aggregate_checks(
        views.investor_deals(db),
        blanks_left="count_if(coalesce(investor_name, '') = '')",
    )
    passed = F.expr(
        "CASE check_name WHEN 'join_rows_now' THEN value > 0 WHEN 'blanks_left' THEN value = 0 END"
    )
    return union_all([counts, blank_name_check]).withColumn("passed", passed)


def audit_schema(db: VentureTables) -> DataFrame:
    """Run a read-only audit of the eleven loaded tables: row counts, orphaned references and missing values."""
    return _integrity_checks(db, LAYOUTS)


def orphan_references(db: VentureTables) -> DataFrame:
    """Return each orphaned foreign key value that a load would reject, with its stored row count."""
    references = _count_object_references(db).select(
        "*", Match.EITHER_TRIMMED.reference_key("reference")
    )
    object_keys = Match.EITHER_TRIMMED.keyed(db.objects).distinct()
    orphaned_object_refs = lookup_join(
        references, object_keys, [OBJECT_KEY], "left_anti"
    ).drop(OBJECT_KEY)
    orphaned_round_refs = (
        db.investments.groupBy("funding_round_id")
        .count()
        .join(
            db.funding_rounds.select("funding_round_id").distinct(),
            "funding_round_id",
            "left_anti",
        )
        .selectExpr("'investments'", "'funding_round_id'", "funding_round_id", "count")
    )
    return orphaned_object_refs.union(orphaned_round_refs)


def reference_match_coverage(db: VentureTables) -> DataFrame:
    """Count the rows that match an object under each match rule, per reference column."""
    match_rules = COVERAGE_COLUMNS.values()
    reference_keys = _count_object_references(db).select(
        *_COLUMN_KEYS,
        "row_count",
        F.posexplode(
            F.array(*[rule.reference_key("reference") for rule in match_rules])
        ).alias("way", OBJECT_KEY),
    )
    object_keys = F.posexplode(
        F.array(*[F.array(*rule.object_keys()) for rule in match_rules])
    )
    key_lookup = (
        db.objects.select(object_keys.alias("way", "keys"))
        .select("way", F.explode("keys").alias(OBJECT_KEY), F.lit(True).alias("found"))
        .distinct()
    )
    counts = (
        lookup_join(reference_keys, key_lookup, ["way", OBJECT_KEY], "left")
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.expr("sum(row_count) FILTER (WHERE way = 0) AS total"),
            *[
                F.expr(
                    f"sum(row_count) FILTER (WHERE way = {rule_index} AND found) AS {name}"
                )
                for rule_index, name in enumerate(COVERAGE_COLUMNS)
            ],
        )
    )
    reference_columns = [
        (layout.name, column)
        for layout in REPORTED_LAYOUTS
        for column in layout.object_references
    ]
    reference_columns_df = literal_frame(
        counts.sparkSession, reference_columns, "table_name string, column_name string"
    )
    return reference_columns_df.join(counts, _COLUMN_KEYS, "left").fillna(0)


def missing_founded_share(db: VentureTables) -> DataFrame:
    """Return the count and share of objects with no founding date, and how many of those dates can be derived."""
    return views.objects_with_derived_founded(db).selectExpr(
        "count(*) AS total",
        "count_if(founded_at IS NULL) AS missing",
        "count_if(founded_at IS NULL AND derived_founded_at IS NOT NULL) AS recovered",
        "try_divide(count_if(founded_at IS NULL), count(*)) AS missing_share",
    )


def _integrity_checks(
    db: VentureTables, layouts: Sequence[TableLayout], **extra_ref_checks: str
) -> DataFrame:
    row_counts = table_row_counts(db, layouts).selectExpr(
        "'rows_' || table_name AS check_name", "row_count AS value"
    )
    null_counts = _aggregate_checks(
        db.objects,
        null_founded_at="count_if(founded_at IS NULL)",
        null_funding_total_usd="count_if(funding_total_usd IS NULL)",
    )
    object_ref_checks = _aggregate_checks(
        _count_value_occurrences(
            db.objects.selectExpr("id AS ids", "entity_id AS entities"),
            db.acquisitions.selectExpr(
                "acquiring_object_id AS buyers", "acquired_object_id AS targets"
            ),
            db.funding_rounds.selectExpr("object_id AS rounds"),
        ),
        bad_acq_buyers="sum(buyers) FILTER (WHERE value IS NULL OR entities = 0)",
        bad_acq_targets="sum(targets) FILTER (WHERE value IS NULL OR entities = 0)",
        **extra_ref_checks,
    )
    round_ref_checks = _aggregate_checks(
        _count_value_occurrences(
            db.funding_rounds.selectExpr("funding_round_id AS rounds"),
            db.investments.selectExpr("funding_round_id AS investments"),
        ),
        bad_invest_round="sum(investments) FILTER (WHERE value IS NULL OR rounds = 0)",
    )
    return union_all([row_counts, null_counts, object_ref_checks, round_ref_checks])


def _unpivot_preview(
    preview_name: str, df: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Unpivot a preview to one row per cell. Rows are numbered in a single partition, so the input must be small."""

    def cast_to_string(column: str, dtype: str) -> Column:
        return (
            F.date_format(column, "yyyy-MM-dd HH:mm:ss")
            if "timestamp" in dtype
            else F.col(column).cast("string")
        )

    values = F.posexplode(
        F.array(*(cast_to_string(*column) for column in df.dtypes))
    ).alias("place", "value")
    cells = df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by))
    ).select("row_no", values)
    column_name = F.get(F.lit(df.columns), "place").alias("column_name")
    return cells.select(
        F.lit(preview_name).alias("preview"),
        "row_no",
        column_name,
        F.expr("place + 1 AS position"),
        "value",
    )


def _count_object_references(db: VentureTables) -> DataFrame:
    """Count rows per table, reference column and value. Pre-aggregating reduces each hot key to one row."""
    unpivoted = union_all(
        db.read(layout)
        .select(F.lit(layout.name).alias("table_name"), *layout.object_references)
        .unpivot(
            "table_name", list(layout.object_references), "column_name", "reference"
        )
        for layout in REPORTED_LAYOUTS
        if layout.object_references
    )
    return unpivoted.groupBy(*_COLUMN_KEYS, "reference").agg(
        F.count("*").alias("row_count")
    )


def _count_value_occurrences(*tables: DataFrame) -> DataFrame:
    """Return one row per distinct ``value``, with its occurrence count in each input column.

    This lets a single aggregation serve all join key checks between these columns.
    """
    unpivoted = union_all(
        table.unpivot([], table.columns, "source", "value") for table in tables
    )
    count_exprs = [
        F.expr(f"count_if(source = '{column}') AS {column}")
        for table in tables
        for column in table.columns
    ]
    return unpivoted.groupBy("value").agg(*count_exprs)


def _aggregate_checks(rows: DataFrame, **aggregates: str) -> DataFrame:
    totals = rows.selectExpr(
        *[
            f"coalesce({aggregate}, 0) AS {name}"
            for name, aggregate in aggregates.items()
        ]
    )
    return totals.unpivot([], list(aggregates), "check_name", "value")
