"""Datasets for each chart and report sheet. Rendering is left to downstream tools."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.numbers import clip, mean_amount
from dealscope.functions.text import first_non_blank
from dealscope.operators import statistics
from dealscope.operators.matching import OBJECT_KEY, Match
from dealscope.operators.ordering import top_k, top_k_per_group
from dealscope.operators.skew import lookup_join, repeat_rows
from dealscope.operators.tally import Tally
from dealscope.plans import reports
from dealscope.runtime import checkpoint
from dealscope.sources.tables import VentureTables

# Bubble chart settings: quantiles for the axis limits and size cap, and the maximum bubble size in pixels.
AXIS_QUANTILES = (0.05, 0.98)
SIZE_QUANTILE = 0.95
MAX_BUBBLE_SIZE = 120

CHART_PERCENTILES = (5, 50, 95, 98)


def deals_by_investor_type(db: VentureTables, match: Match = Match.ID) -> DataFrame:
    """Return the count and share of investments per investor type, excluding those with no matching round."""
    deals = db.investments.select(
        "funding_round_id", match.reference_key("investor_object_id")
    )
    investor_type = first_non_blank("entity_type", otherwise=F.lit("Unknown")).alias(
        "investor_type"
    )
    type_totals = (
        Tally.of(db.funding_rounds, "funding_round_id", amount="raised_amount_usd")
        .credit(deals, "funding_round_id")
        .credit(match.keyed(db.objects, investor_type), OBJECT_KEY)
        .by("investor_type")
    )
    return statistics.share_of_total(
        type_totals.select("investor_type", deals="pairs"), "deals"
    )


def top_buyers(db: VentureTables, k: int = 10, match: Match = Match.ID) -> DataFrame:
    """Return the top ``k`` buyers by acquisition count. By default, both parties match on exact prefixed IDs."""
    return reports.rank_buyers(db, _display_name(), match, k).select("buyer", "deals")


def top_countries_raised(
    db: VentureTables,
    start: date = date(2005, 1, 1),
    end: date = date(2015, 12, 31),
    k: int = 10,
    per_investor: bool = True,
    match: Match = Match.EITHER,
) -> DataFrame:
    """Return the top ``k`` countries by amount raised in rounds with investments. Null totals sort first.

    If ``per_investor`` is true, each round is counted once per investment.
    """
    rounds = db.funding_rounds.filter(F.col("funded_at").between(start, end))
    countries = (
        _tally_rounds_with_investments(db, rounds, per_investor, match)
        .credit(_country_lookup(db, match), OBJECT_KEY)
        .by("country")
    )
    return top_k(
        countries.select("country", raised_usd="total"),
        [F.desc_nulls_first("raised_usd"), "country"],
        k,
    )


def top_investors_by_year(
    db: VentureTables, k: int = 5, match: Match = Match.ID
) -> DataFrame:
    """Return the yearly amount raised in the rounds of the top ``k`` investors by deal count.

    The top IDs are selected before the join to objects, so unmatched IDs leave fewer than ``k`` investors.
    """
    investor_key = match.reference_key("investor_object_id")
    yearly_totals = checkpoint(
        reports.tally_investments_by_investor_year(
            db.funding_rounds, db.investments, investor_key
        ).frame
    )
    deal_counts = Tally(yearly_totals).by("investor_id").frame
    top_ids = F.broadcast(
        top_k(
            deal_counts, [F.desc("pairs"), F.asc_nulls_last("investor_id")], k
        ).select("investor_id")
    )
    investors = match.keyed(
        db.objects, _display_name().alias("investor"), name="investor_id"
    )
    # Small enough to broadcast: each of the k investors has one row per calendar year.
    totals = Tally(
        investors.join(
            F.broadcast(yearly_totals.join(top_ids, "investor_id")), "investor_id"
        )
    ).by("year", "investor")
    return totals.select("year", "investor", raised_usd="total")


def investor_raised_series(db: VentureTables, match: Match = Match.ID) -> DataFrame:
    """Return a yearly series of the amount raised in each investor's rounds, excluding unmatched investors."""
    rounds = db.funding_rounds.filter(
        "funded_at IS NOT NULL AND raised_amount_usd IS NOT NULL"
    )
    yearly_totals = reports.tally_investments_by_investor_year(
        rounds, db.investments, match.reference_key("investor_object_id")
    )
    investors = match.keyed(
        db.objects, "id", _display_name().alias("investor"), name="investor_id"
    )
    totals = Tally(investors.join(yearly_totals.frame, "investor_id")).by(
        "id", "investor", "year"
    )
    points = totals.select(
        "investor", investor_id="id", years="year", raised_usd="total"
    )
    return statistics.series_by_key(
        points, ["investor_id", "investor"], "years", "raised_usd"
    )


def round_amount_counts(
    db: VentureTables,
    type_pattern: str = "series_a",
    country: str = "USA",
    per_investor: bool = True,
    match: Match = Match.EITHER,
) -> DataFrame:
    """Return the frequency (``rounds``) of each positive amount among a country's rounds with investments.

    ``type_pattern`` is a case-insensitive LIKE pattern, so the default also matches 'series-a' and 'Series A'.
    If ``per_investor`` is true, each round is counted once per investment.
    """
    rounds = db.funding_rounds.filter(
        F.col("funding_round_type").ilike(type_pattern)
    ).filter("raised_amount_usd > 0")
    companies = match.keyed(db.objects.filter(F.col("country_code") == country))
    amounts = _tally_rounds_with_investments(
        db, rounds, per_investor, match, "raised_amount_usd"
    ).times(companies, OBJECT_KEY)
    return amounts.by("raised_amount_usd").select("raised_amount_usd", rounds="pairs")


def series_a_amounts(db: VentureTables, match: Match = Match.EITHER) -> DataFrame:
    """Return the amounts of US Series A rounds, with one row per investment."""
    return repeat_rows(round_amount_counts(db, match=match), "rounds")


def amount_histogram(
    amounts: DataFrame, weight_col: str | None = None, bins: int = 30
) -> DataFrame:
    """Compute a histogram of ``raised_amount_usd``. The input is scanned twice, so it should be materialized."""
    return statistics.histogram(
        amounts, "raised_amount_usd", bins, weight_col
    ).withColumnRenamed("count", "rounds")


def series_a_histogram(db: VentureTables, match: Match = Match.EITHER) -> DataFrame:
    """Compute a histogram of :func:`series_a_amounts` from frequency counts, without expanding them into rows."""
    return amount_histogram(checkpoint(round_amount_counts(db, match=match)), "rounds")


def round_amount_quantiles(db: VentureTables) -> DataFrame:
    """Compute approximate percentiles of round size, per round type (scope 'type') and overall (scope 'all')."""
    amounts = db.funding_rounds.selectExpr(
        "stack(2, 'type', funding_round_type, 'all', string(NULL)) AS (scope, funding_round_type)",
        "raised_amount_usd AS amount",
    )
    return statistics.sketched_percentiles(
        amounts, ["scope", "funding_round_type"], "amount", CHART_PERCENTILES
    )


def funding_vs_acquisitions(
    db: VentureTables, match: Match = Match.EITHER
) -> DataFrame:
    """Return each object with positive total funding and the number of times a known buyer acquired it.

    ``match`` applies only to funding rounds. Acquisition buyers and targets are joined on exact IDs.
    """
    companies = match.keyed(
        db.objects,
        F.col("id").alias("company_id"),
        _display_name().alias("company_name"),
    )
    funded_companies = (
        Tally.of(
            db.funding_rounds,
            match.reference_key("object_id"),
            amount="raised_amount_usd",
        )
        .credit(companies, OBJECT_KEY)
        .by("company_id", "company_name")
        .select("company_id", "company_name", total_raised="total")
        .filter("total_raised > 0")
    )
    deals = db.acquisitions.selectExpr(
        "acquiring_object_id AS id", "acquired_object_id AS company_id"
    )
    acquisition_counts = (
        lookup_join(deals, db.objects.select("id"), ["id"], "left_semi")
        .groupBy("company_id")
        .count()
    )
    return funded_companies.join(acquisition_counts, "company_id", "left").selectExpr(
        "company_id",
        "company_name",
        "total_raised",
        "coalesce(count, 0) AS acquisitions_as_target",
    )


def funding_color_scale(db: VentureTables, match: Match = Match.EITHER) -> DataFrame:
    """Compute min-max color scale positions for the numeric columns of :func:`funding_vs_acquisitions`."""
    company_metrics = checkpoint(
        funding_vs_acquisitions(db, match).drop("company_name")
    )
    return statistics.colour_scale(
        company_metrics, ["company_id"], ["total_raised", "acquisitions_as_target"]
    )


def top_countries_per_year(
    db: VentureTables, start_year: int = 2005, k: int = 10, match: Match = Match.EITHER
) -> DataFrame:
    """Return the top ``k`` countries by amount raised per year, counting only rounds with a positive amount."""
    rounds = db.funding_rounds.filter(
        (F.col("funded_at") >= date(start_year, 1, 1))
        & (F.col("raised_amount_usd") > 0)
    )
    group_cols = match.reference_key("object_id"), F.year("funded_at").alias("year")
    avg_raised = mean_amount(F.col("total"), F.col("pairs"))
    countries = (
        Tally.of(rounds, *group_cols, amount="raised_amount_usd")
        .credit(_country_lookup(db, match), OBJECT_KEY, "year")
        .by("year", "country")
        .select(
            "year", "country", deals="pairs", raised_usd="total", avg_raised=avg_raised
        )
    )
    return top_k_per_group(countries, ["year"], [F.desc("raised_usd"), "country"], k)


def country_bubbles(countries: DataFrame) -> DataFrame:
    """Compute bubble sizes and log-scale axis ranges for the output of :func:`top_countries_per_year`.

    The input has only a few rows per year, so the built-in exact percentile is safe to use.
    """
    clipped = countries.select(
        "year",
        "country",
        clip(F.col("deals"), low=1).alias("deals"),
        clip(F.col("avg_raised"), low=1.0).alias("avg_raised"),
        F.col("raised_usd").cast("double").alias("size_val"),
    )
    bubbles = checkpoint(clipped)
    size_cap = F.percentile("size_val", SIZE_QUANTILE)
    axis_limits = [
        F.log10(F.percentile(column, quantile)).alias(f"{axis}_{bound}")
        for axis, column in (("x", "deals"), ("y", "avg_raised"))
        for bound, quantile in zip(("lo", "hi"), AXIS_QUANTILES)
    ]
    chart_params = bubbles.agg(
        F.struct(
            size_cap.alias("cap"),
            (2 * size_cap / MAX_BUBBLE_SIZE**2).alias("size_ref"),
            *axis_limits,
        )
    )
    return (
        bubbles.withColumn("chart", chart_params.scalar())
        .select(*bubbles.columns, "chart.*")
        .withColumn("size_val", clip(F.col("size_val"), high=F.col("cap")))
        .drop("cap")
    )


def _display_name() -> Column:
    return first_non_blank("name", otherwise="id")


def _country_lookup(db: VentureTables, match: Match) -> DataFrame:
    return match.keyed(
        db.objects,
        first_non_blank("country_code", otherwise=F.lit("UNK")).alias("country"),
    )


def _tally_rounds_with_investments(
    db: VentureTables,
    rounds: DataFrame,
    per_investor: bool,
    match: Match,
    *group_cols: str,
) -> Tally:
    """Aggregate the rounds that have at least one investment, keyed by object."""
    tally = Tally.of(
        rounds,
        "funding_round_id",
        match.reference_key("object_id"),
        *group_cols,
        amount="raised_amount_usd",
    )
    return (tally.times if per_investor else tally.having)(
        db.investments, "funding_round_id"
    )
