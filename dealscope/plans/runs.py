"""The analytics and chart reporting jobs, which read the stored tables and write results to a directory."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators import statistics
from dealscope.operators.frames import union_all
from dealscope.operators.ordering import SortOrder, top_k
from dealscope.plans import charts, quality, reports, views
from dealscope.runtime import checkpoint, map_concurrently
from dealscope.sources import exports
from dealscope.sources.tables import VentureTables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20
EXPORT_ROWS = 100

SHEETS: Mapping[str, Callable[[VentureTables], DataFrame]] = {
    "investor_types": lambda db: charts.deals_by_investor_type(db).drop("share_pct"),
    "top_buyers": charts.top_buyers,
    "countries_2005_2015": charts.top_countries_raised,
    "top_inv_by_year": charts.top_investors_by_year,
    "seriesA_USA": charts.series_a_amounts,
    "funding_vs_acq": lambda db: charts.funding_vs_acquisitions(db).drop("company_id"),
}


@dataclass(frozen=True)
class _Analysis:
    """An analysis to preview in the log. If ``export`` is set, the columns keyed in ``columns`` are written to CSV."""

    name: str
    build: Callable[[VentureTables], DataFrame]
    order: SortOrder
    export: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    # Log every row. Intended for results whose row count does not depend on the data.
    log_whole: bool = False


def _analyses() -> list[_Analysis]:
    return [
        _Analysis(
            "quality_checks", quality.quality_checks, ["check_name"], log_whole=True
        ),
        _Analysis(
            "top_funded_companies",
            lambda db: reports.top_funded_companies(db, EXPORT_ROWS),
            reports.funding_sort_order(),
            "company_funding_top100",
            {"name": "name", "total_raised_usd": "amount_usd"},
        ),
        _Analysis(
            "raised_by_year",
            views.raised_by_year,
            [F.asc_nulls_last("year")],
            "raised_by_year",
            {"year": "year", "raised_usd": "amount_usd"},
        ),
        _Analysis(
            "top_investors",
            lambda db: reports.top_investors(db, EXPORT_ROWS),
            reports.deals_sort_order(),
            "top_investors_top100",
            {"investor_id": "investor_id", "investor_name": "name", "deals": "deals"},
        ),
        _Analysis(
            "ipo_raised_by_year_country",
            reports.ipo_raised_by_year_country,
            ["year", F.desc("ipo_count"), F.asc_nulls_last("country_code")],
        ),
        _Analysis(
            "top_acquirers_cleaned",
            reports.top_acquirers_cleaned,
            [F.desc("deals"), "buyer"],
        ),
    ]


def run_analytics(db: VentureTables, export_dir: str) -> DataFrame:
    """Register the views, log the quality checks and a preview of each analysis, and export three reports.

    A failed check is logged and does not stop the run. Returns the exported rows, read back from the CSV
    files and mapped to a common schema.
    """
    spark = db.spark
    views.publish(db)

    def run_analysis(analysis: _Analysis) -> DataFrame | None:
        df = checkpoint(analysis.build(db)) if analysis.export else analysis.build(db)
        preview_df = (
            df.orderBy(*analysis.order)
            if analysis.log_whole
            else top_k(df, analysis.order, PREVIEW_ROWS)
        )
        preview_rows = preview_df.collect()
        log.info(
            "%s\n%s",
            analysis.name,
            "\n".join(" | ".join(map(str, row)) for row in [df.columns, *preview_rows]),
        )
        if analysis.export is None:
            return None
        exports.write_csv(
            df, list(analysis.columns), analysis.order, export_dir, analysis.export
        )
        written_df = exports.read_csv(
            spark, df.select(*analysis.columns).schema, export_dir, analysis.export
        )
        return written_df.withColumnsRenamed(dict(analysis.columns)).withColumn(
            "report", F.lit(analysis.export)
        )

    exported_df = union_all(
        df
        for df in map_concurrently(spark, run_analysis, _analyses())
        if df is not None
    )
    return exported_df.selectExpr(
        "report", "int(position)", "investor_id", "name", "year", "amount_usd", "deals"
    )


def export_company_funding(db: VentureTables, export_dir: str) -> DataFrame:
    """Export the full funding ranking as the CSV report ``company_funding``, and return its lines."""
    columns = ["entity_id", "name", "total_raised_usd"]
    funding_df = views.company_funding(db).select(*columns)
    return exports.write_csv(
        funding_df, columns, reports.funding_sort_order(), export_dir, "company_funding"
    )


def run_chart_report(db: VentureTables, output_dir: str) -> DataFrame:
    """Write the six sheets, the remaining chart datasets and a manifest, and return the sheets' column statistics."""
    spark = db.spark

    def write_datasets(
        builders: Mapping[str, Callable[[VentureTables], DataFrame]],
    ) -> dict[str, DataFrame]:
        dfs = map_concurrently(
            spark,
            lambda name: exports.write_dataset(builders[name](db), output_dir, name),
            builders,
        )
        return dict(zip(builders, dfs))

    datasets = write_datasets(
        {**SHEETS, "top_countries_per_year": charts.top_countries_per_year}
    )
    datasets |= write_datasets(
        {
            "series_a_histogram": lambda _: charts.amount_histogram(
                datasets["seriesA_USA"]
            ),
            "country_bubbles": lambda _: charts.country_bubbles(
                datasets["top_countries_per_year"]
            ),
        }
    )
    exports.write_manifest(datasets, output_dir)
    return statistics.describe_sheets({name: datasets[name] for name in SHEETS})
