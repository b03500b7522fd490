"""Ranking and trend reports for funding, investors, acquisitions and IPOs.

Every ranking specifies null ordering and tie-breakers, so top-k results are deterministic. Reports
that join to objects take a ``match`` rule; use ``Match.ID`` when all references are prefixed.
Investor name resolution is the only exception, as it tries both join keys in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.identifiers import norm_id
from dealscope.functions.numbers import mean_amount
from dealscope.functions.text import first_non_blank
from dealscope.functions.values import parse_date, parse_iso_date
from dealscope.operators.matching import OBJECT_KEY, Match
from dealscope.operators.ordering import SortOrder, top_k, with_position
from dealscope.operators.skew import lookup_join
from dealscope.operators.tally import Tally
from dealscope.plans import views
from dealscope.sources.tables import VentureTables


def funding_sort_order() -> SortOrder:
    """Return the sort order for the company funding ranking."""
    return [F.desc_nulls_last("total_raised_usd"), "entity_id"]


def deals_sort_order() -> SortOrder:
    """Return the sort order for the investor ranking."""
    return [F.desc("deals"), F.asc_nulls_last("investor_id")]


def top_funded_companies(
    db: VentureTables, k: int = 20, match: Match = Match.CLEAN
) -> DataFrame:
    """Return the top ``k`` objects by total amount raised."""
    return top_k(
        views.company_funding(db, match).drop("country_code"), funding_sort_order(), k
    )


def top_investors(db: VentureTables, k: int = 20) -> DataFrame:
    """Return the top ``k`` investors by deal count."""
    return top_k(views.investor_deals(db), deals_sort_order(), k)


def country_totals(db: VentureTables, match: Match = Match.CLEAN) -> DataFrame:
    """Rank all countries by the all-time total raised by their companies."""
    totals_df = _tally_rounds_by(db, "country_code", match).select(
        "country_code", total_raised_usd="total"
    )
    return _rank_by_total(totals_df, "total_raised_usd", "country_code")


def recent_objects(
    db: VentureTables,
    country: str = "USA",
    timestamp_col: str = "updated_at",
    k: int = 20,
    all_columns: bool = False,
) -> DataFrame:
    """Return a country's ``k`` most recent objects by ``timestamp_col``. Null timestamps sort first."""
    columns = ["*"] if all_columns else ["id", "name", "country_code", timestamp_col]
    objects_df = db.objects.filter(F.col("country_code") == country).select(*columns)
    return top_k(objects_df, [F.desc_nulls_first(timestamp_col), "id"], k)


def youngest_companies(db: VentureTables, k: int = 20) -> DataFrame:
    """Return the ``k`` most recently founded objects, by derived founding date."""
    dated_df = views.objects_with_derived_founded(db).filter(
        "derived_founded_at IS NOT NULL"
    )
    ranked_df = top_k(dated_df, [F.desc("derived_founded_at"), "id"], k)
    return ranked_df.select("id", "name", "derived_founded_at", "country_code")


def top_cities(db: VentureTables, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by object count, across all object types."""
    city_counts_df = (
        db.objects.filter("city <> ''")
        .groupBy("city")
        .agg(F.count("*").alias("companies"))
    )
    return top_k(city_counts_df, [F.desc("companies"), "city"], k)


def latest_rounds(
    db: VentureTables, k: int = 20, match: Match = Match.ENTITY_TRIMMED
) -> DataFrame:
    """Return the latest funding rounds, with one row per matching object. Null dates sort first."""
    sort_order = [F.desc_nulls_first("funded_at"), "id"]
    rounds_df = db.funding_rounds.select(
        match.reference_key("object_id"),
        "id",
        "funded_at",
        "funding_round_type",
        "raised_amount_usd",
    )
    companies_df = match.keyed(db.objects, F.col("id").alias("company_id"), "name")
    matched_df = lookup_join(
        rounds_df, companies_df.select(OBJECT_KEY).distinct(), [OBJECT_KEY], "left_semi"
    )
    # The top k joined rows can only come from the top k matched rounds, so apply the limit before the join.
    joined_df = companies_df.join(
        F.broadcast(top_k(matched_df, sort_order, k)), OBJECT_KEY
    )
    return top_k(joined_df, [*sort_order, "company_id"], k).select(
        "id",
        "company_id",
        "funded_at",
        "name",
        "funding_round_type",
        "raised_amount_usd",
    )


def round_stats_by_year(db: VentureTables) -> DataFrame:
    """Return the round count and the mean, minimum and maximum amount per year."""
    return _round_stats(db, F.year("funded_at").alias("year")).selectExpr(
        "year",
        "rounds_cnt",
        "avg_usd AS avg_raised_usd",
        "min_usd AS min_raised_usd",
        "max_usd AS max_raised_usd",
    )


def round_stats_by_type(db: VentureTables) -> DataFrame:
    """Return the round count and the total, mean, minimum and maximum amount per round type, ranked by total."""
    return _rank_by_total(
        _round_stats(db, "funding_round_type"), "total_usd", "funding_round_type"
    )


def avg_round_by_type(db: VentureTables) -> DataFrame:
    """Return round types sorted by mean amount, descending."""
    stats_df = _round_stats(db, "funding_round_type").select(
        "funding_round_type", "rounds_cnt", "avg_usd"
    )
    return stats_df.orderBy(
        F.desc_nulls_last("avg_usd"), F.asc_nulls_last("funding_round_type")
    )


def top_round_types(db: VentureTables, k: int = 10) -> DataFrame:
    """Return the top ``k`` round types by total amount raised."""
    totals_df = _round_stats(db, "funding_round_type").selectExpr(
        "funding_round_type", "total_usd AS total_raised_usd"
    )
    return top_k(
        totals_df,
        [F.desc_nulls_last("total_raised_usd"), F.asc_nulls_last("funding_round_type")],
        k,
    )


def avg_round_by_country(
    db: VentureTables, k: int = 20, match: Match = Match.ENTITY_TRIMMED
) -> DataFrame:
    """Return the top ``k`` countries by mean round size."""
    country_stats_df = _tally_rounds_by(db, "country_code", match).select(
        "country_code",
        rounds_cnt="pairs",
        avg_raised_usd=mean_amount(F.col("total"), F.col("amounts")),
    )
    return top_k(
        country_stats_df,
        [F.desc_nulls_last("avg_raised_usd"), F.asc_nulls_last("country_code")],
        k,
    )


def frequent_raisers(
    db: VentureTables,
    rounds_threshold: int = 5,
    k: int = 20,
    match: Match = Match.ENTITY_TRIMMED,
) -> DataFrame:
    """Return the top ``k`` company names by total raised, among those with more than ``rounds_threshold`` rounds.

    Companies that share a name are aggregated together.
    """
    totals_df = _tally_rounds_by(db, "name", match).select(
        "name", rounds_cnt="pairs", total_raised_usd="total"
    )
    frequent_df = totals_df.filter(F.col("rounds_cnt") > rounds_threshold)
    return top_k(
        frequent_df,
        [F.desc_nulls_last("total_raised_usd"), F.asc_nulls_last("name")],
        k,
    )


def investor_activity_by_year(db: VentureTables) -> DataFrame:
    """Count deals per normalised investor id and funding year."""
    tally = tally_investments_by_investor_year(
        db.funding_rounds, db.investments, norm_id("investor_object_id")
    )
    return tally.select("investor_id", "year", deals="pairs")


def tally_investments_by_investor_year(
    rounds_df: DataFrame, investments_df: DataFrame, investor_id: Column
) -> Tally:
    """Join investments to their rounds and aggregate by investor and year.

    The full round amount is attributed to each investment.
    """
    deals_df = investments_df.select(
        "funding_round_id", investor_id.alias("investor_id")
    )
    round_tally = Tally.of(
        rounds_df,
        "funding_round_id",
        F.year("funded_at").alias("year"),
        amount="raised_amount_usd",
    )
    return round_tally.credit(deals_df, "funding_round_id", "year").by(
        "investor_id", "year"
    )


def ipo_raised_by_year_country(
    db: VentureTables, match: Match = Match.ENTITY
) -> DataFrame:
    """Return the count and local-currency total raised per year and country, for IPOs with an ISO date."""
    ipo_tally = _tally_ipos(db, parse_iso_date("public_at"), match)
    return ipo_tally.select(
        "year", "country_code", ipo_count="pairs", raised_local_sum="total"
    )


def ipo_count_by_year_country(
    db: VentureTables, match: Match = Match.ENTITY
) -> DataFrame:
    """Count IPOs per year and country, accepting any of the three supported date formats."""
    return _tally_ipos(db, parse_date("public_at"), match).select(
        "year", "country_code", ipo_count="pairs"
    )


def top_acquirers(
    db: VentureTables, k: int = 20, match: Match = Match.ENTITY
) -> DataFrame:
    """Return the top ``k`` acquirers by deal count, with the total price paid.

    By default, acquirers and targets are joined on unprefixed entity ids.
    """
    return rank_buyers(
        db, first_non_blank("name", "permalink", otherwise="entity_id"), match, k
    )


def top_acquirers_cleaned(
    db: VentureTables, k: int = 20, match: Match = Match.CLEAN_UNTRIMMED_ID
) -> DataFrame:
    """Return the top ``k`` acquirers by deal count, with the total price paid.

    By default, acquirers and targets are joined on cleaned prefixed ids.
    """
    return rank_buyers(
        db, first_non_blank("name", "permalink", otherwise="id"), match, k
    )


def rank_buyers(
    db: VentureTables, buyer_label: Column, match: Match, k: int
) -> DataFrame:
    """Return the top ``k`` buyer labels by number of acquisitions whose target matches an object.

    Prices are summed without currency conversion.
    """
    join_keys = match.reference_key("acquiring_object_id"), match.reference_key(
        "acquired_object_id", "target_key"
    )
    buyer_tally = (
        Tally.of(db.acquisitions, *join_keys, amount="price_amount")
        .times(match.keyed(db.objects, name="target_key"), "target_key")
        .credit(match.keyed(db.objects, buyer_label.alias("buyer")), OBJECT_KEY)
        .by("buyer")
    )
    return top_k(
        buyer_tally.select("buyer", deals="pairs", total_price="total"),
        [F.desc("deals"), "buyer"],
        k,
    )


def _round_stats(db: VentureTables, group_col: Column | str) -> DataFrame:
    return db.funding_rounds.groupBy(group_col).agg(
        F.count("*").alias("rounds_cnt"),
        F.sum("raised_amount_usd").alias("total_usd"),
        mean_amount(F.sum("raised_amount_usd"), F.count("raised_amount_usd")).alias(
            "avg_usd"
        ),
        F.min("raised_amount_usd").alias("min_usd"),
        F.max("raised_amount_usd").alias("max_usd"),
    )


def _tally_rounds_by(db: VentureTables, group_col: str, match: Match) -> Tally:
    round_tally = Tally.of(
        db.funding_rounds, match.reference_key("object_id"), amount="raised_amount_usd"
    )
    return round_tally.credit(match.keyed(db.objects, group_col), OBJECT_KEY).by(
        group_col
    )


def _tally_ipos(db: VentureTables, ipo_date: Column, match: Match) -> Tally:
    ipos_df = db.ipos.withColumn("public_at", F.col("public_at").cast("string"))
    dated_df = ipos_df.withColumn("year", F.year(ipo_date)).filter("year IS NOT NULL")
    ipo_tally = Tally.of(
        dated_df, match.reference_key("object_id"), "year", amount="raised_amount"
    )
    return ipo_tally.credit(
        match.keyed(db.objects, "country_code"), OBJECT_KEY, "year"
    ).by("year", "country_code")


def _rank_by_total(totals_df: DataFrame, total_col: str, name_col: str) -> DataFrame:
    ranked_df = with_position(
        totals_df,
        [F.desc_nulls_last(total_col), F.asc_nulls_last(name_col)],
        name="total_rank",
    )
    return ranked_df.withColumn("total_rank", F.expr("int(total_rank + 1)"))
