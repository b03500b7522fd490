"""Views, data quality checks, reports and chart data built on the stored venture tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.plans import acquisitions, charts, quality, reports, runs, views
from dealscope.runtime import new_scratch_path
from dealscope.sources.clustering import cluster_tables
from dealscope.sources.tables import VentureTables, read_table


def run_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views, run the checks and analyses, and return the rows of the three CSV exports."""
    return runs.run_analytics(
        VentureTables.from_folder(spark, data_dir), new_scratch_path(spark, "analytics")
    )


def run_chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all chart and sheet datasets, and return each sheet's column metadata."""
    return runs.run_chart_report(
        VentureTables.from_folder(spark, data_dir), new_scratch_path(spark, "charts")
    )


def export_company_funding_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full funding ranking as CSV, and return its numbered lines."""
    return runs.export_company_funding(
        VentureTables.from_folder(spark, data_dir), new_scratch_path(spark, "export")
    )


def write_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered copies of the tables for data skipping, and profile their lookup columns."""
    return cluster_tables(
        VentureTables.from_folder(spark, data_dir), new_scratch_path(spark, "clustered")
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row counts, orphaned foreign keys, missing values and the two invariants."""
    return quality.quality_checks(VentureTables.from_folder(spark, data_dir))


def preview_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten rows of each main table and the ten latest US objects, unpivoted to one row per value."""
    return quality.preview_cells(VentureTables.from_folder(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return quality.table_row_counts(VentureTables.from_folder(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each orphaned foreign key value with its row count."""
    return quality.orphan_references(VentureTables.from_folder(spark, data_dir))


def reference_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreign keys that resolve to an object under each matching strategy."""
    return quality.reference_match_coverage(VentureTables.from_folder(spark, data_dir))


def missing_founded_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many objects lack a founding date, and for how many of those it can be derived."""
    return quality.missing_founded_share(VentureTables.from_folder(spark, data_dir))


def objects_with_derived_founded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each object's recorded and derived founding dates."""
    objects = views.objects_with_derived_founded(
        VentureTables.from_folder(spark, data_dir)
    )
    return objects.select(
        "id", "entity_type", "name", "country_code", "founded_at", "derived_founded_at"
    )


def company_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total raised, round count and latest round for each funded object."""
    return views.company_funding(VentureTables.from_folder(spark, data_dir))


def investor_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's name and deal count."""
    return views.investor_deals(VentureTables.from_folder(spark, data_dir))


def investor_deals_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's deal count, using the manually maintained alias where one exists."""
    aliases = read_table(spark, data_dir, "investor_alias")
    return views.investor_deals_aliased(
        VentureTables.from_folder(spark, data_dir), aliases
    )


def raised_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount raised per year."""
    return views.raised_by_year(VentureTables.from_folder(spark, data_dir))


def top_funded_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by total amount raised."""
    return reports.top_funded_companies(VentureTables.from_folder(spark, data_dir))


def top_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 investors by deal count."""
    return reports.top_investors(VentureTables.from_folder(spark, data_dir))


def ipo_raised_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPO count and amount raised per year and country, for IPOs with ISO-formatted dates."""
    return reports.ipo_raised_by_year_country(
        VentureTables.from_folder(spark, data_dir)
    )


def ipo_count_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count IPOs per year and country, accepting any of three date formats."""
    return reports.ipo_count_by_year_country(VentureTables.from_folder(spark, data_dir))


def top_acquirers_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active acquirers, joined on cleaned prefixed IDs."""
    return reports.top_acquirers_cleaned(VentureTables.from_folder(spark, data_dir))


def top_acquirers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active acquirers, joined on unprefixed numeric entity IDs."""
    return reports.top_acquirers(VentureTables.from_folder(spark, data_dir))


def recent_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently updated US objects."""
    return reports.recent_objects(VentureTables.from_folder(spark, data_dir))


def latest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest funding rounds, with company names."""
    return reports.latest_rounds(VentureTables.from_folder(spark, data_dir))


def round_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round counts and size statistics per year."""
    return reports.round_stats_by_year(VentureTables.from_folder(spark, data_dir))


def round_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round counts and size statistics per round type, ranked by total amount."""
    return reports.round_stats_by_type(VentureTables.from_folder(spark, data_dir))


def avg_round_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank round types by average amount raised."""
    return reports.avg_round_by_type(VentureTables.from_folder(spark, data_dir))


def top_round_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten round types by total amount raised."""
    return reports.top_round_types(VentureTables.from_folder(spark, data_dir))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by object count."""
    return reports.top_cities(VentureTables.from_folder(spark, data_dir))


def avg_round_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by average round size."""
    return reports.avg_round_by_country(VentureTables.from_folder(spark, data_dir))


def frequent_raisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 company names by funding, among those with more than five rounds."""
    return reports.frequent_raisers(VentureTables.from_folder(spark, data_dir))


def youngest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently founded objects."""
    return reports.youngest_companies(VentureTables.from_folder(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by the total amount their companies raised."""
    return reports.country_totals(VentureTables.from_folder(spark, data_dir))


def investor_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals per investor and year."""
    return reports.investor_activity_by_year(VentureTables.from_folder(spark, data_dir))


def investor_raised_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a yearly time series of amounts raised for each stored investor, ready to plot."""
    return charts.investor_raised_series(VentureTables.from_folder(spark, data_dir))


def deals_by_investor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal count and share of all deals per investor type."""
    return charts.deals_by_investor_type(VentureTables.from_folder(spark, data_dir))


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten acquirers by acquisition count, joined on exact IDs."""
    return charts.top_buyers(VentureTables.from_folder(spark, data_dir))


def top_countries_raised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by amount raised from 2005 to 2015 in rounds with investors."""
    return charts.top_countries_raised(VentureTables.from_folder(spark, data_dir))


def top_investors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly amount raised in the rounds of the five most active investors."""
    return charts.top_investors_by_year(VentureTables.from_folder(spark, data_dir))


def series_a_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return US Series A round amounts, one row per investment."""
    return charts.series_a_amounts(VentureTables.from_folder(spark, data_dir))


def series_a_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of US Series A round sizes."""
    return charts.series_a_histogram(VentureTables.from_folder(spark, data_dir))


def funding_vs_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funded company's total funding and the number of times it was acquired."""
    return charts.funding_vs_acquisitions(VentureTables.from_folder(spark, data_dir))


def top_countries_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by amount raised for each year since 2005."""
    return charts.top_countries_per_year(VentureTables.from_folder(spark, data_dir))


def country_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bubble sizes and axis ranges for the animated country chart."""
    return charts.country_bubbles(top_countries_per_year(spark, data_dir))


def funding_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each funding total and acquisition count onto a min-median-max color scale."""
    return charts.funding_color_scale(VentureTables.from_folder(spark, data_dir))


def round_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of round size, per round type and overall."""
    return charts.round_amount_quantiles(VentureTables.from_folder(spark, data_dir))


def ultimate_acquirer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ultimate owner of each acquired company."""
    return acquisitions.ultimate_acquirer(VentureTables.from_folder(spark, data_dir))


def acquisition_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each funded company's fitted probability of having been acquired, given its total funding."""
    tables = VentureTables.from_folder(spark, data_dir)
    return acquisitions.train_acquisition_odds(
        tables, new_scratch_path(spark, "models")
    )
