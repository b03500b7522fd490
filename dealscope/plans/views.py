"""The four base views used by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.dates import earliest_known_date
from dealscope.functions.identifiers import (
    NORM_ID_SQL,
    fallback_label,
    extract_id_number,
    norm_id,
)
from dealscope.functions.text import first_non_blank
from dealscope.operators.matching import OBJECT_KEY, Match
from dealscope.operators.skew import HotKeys, lookup_join, materialise_for_sizing
from dealscope.schemas import REPORTED_LAYOUTS
from dealscope.sources.tables import VentureTables

# Source columns for an investor's display name, in priority order.
NAME_COLUMNS = ("name", "permalink", "normalized_name", "domain")


def objects_with_derived_founded(db: VentureTables) -> DataFrame:
    """Add ``derived_founded_at`` to objects: the founding date, falling back to the earliest activity date."""
    first_activity_date = earliest_known_date(
        "first_milestone_at", "first_funding_at", "created_at"
    )
    return db.objects.withColumn(
        "derived_founded_at", F.coalesce("founded_at", first_activity_date)
    )


def company_funding(db: VentureTables, match: Match = Match.CLEAN) -> DataFrame:
    """Return the total raised, round count and latest round date for each funded object.

    The ``entity_id`` column holds the object's prefixed ``id``, which is the only unique key.
    """
    funding_df = db.funding_rounds.groupBy(match.reference_key("object_id")).agg(
        F.sum("raised_amount_usd").alias("total_raised_usd"),
        F.count("*").alias("rounds_count"),
        F.max("funded_at").alias("last_round_at"),
    )
    companies_df = match.keyed(
        db.objects, F.col("id").alias("entity_id"), "name", "country_code"
    )
    funded_df = lookup_join(
        companies_df, materialise_for_sizing(funding_df), [OBJECT_KEY]
    ).drop(OBJECT_KEY)
    if len(match.object_keys()) == 1:
        return funded_df
    sum_exprs = [
        F.sum(name).cast(funded_df.schema[name].dataType)
        for name in ("total_raised_usd", "rounds_count")
    ]
    combined_df = funded_df.groupBy("entity_id", "name", "country_code").agg(
        *sum_exprs, F.max("last_round_at")
    )
    return combined_df.toDF(*funded_df.columns)


def investor_deals(db: VentureTables) -> DataFrame:
    """Return the investment count and display name for each investor."""
    return resolve_investor_names(count_deals_by_investor(db), db.objects)


def count_deals_by_investor(db: VentureTables) -> DataFrame:
    """Count investments per normalised investor id."""
    return db.investments.groupBy(
        norm_id("investor_object_id").alias("investor_id")
    ).agg(F.count("*").alias("deals"))


def resolve_investor_names(deals_df: DataFrame, objects_df: DataFrame) -> DataFrame:
    """Look up each investor's name by full id, then by numeric id, falling back to a label derived from the id.

    If several objects match, the lexicographically smallest name is used, so the joins never fan out.
    """
    label = F.min(first_non_blank(*[F.btrim(column) for column in NAME_COLUMNS]))
    by_id_df = objects_df.groupBy(norm_id("id").alias("investor_id")).agg(
        label.alias("name_by_id")
    )
    by_number_df = objects_df.groupBy(F.btrim("entity_id").alias("number")).agg(
        label.alias("name_by_number")
    )
    keyed_df = deals_df.withColumn("number", extract_id_number("investor_id"))
    hot_keys = HotKeys(keyed_df.select("number"))
    joined_df = lookup_join(
        keyed_df.join(by_id_df, "investor_id", "left"),
        by_number_df,
        ["number"],
        "left",
        hot_keys,
    )
    investor_name = F.coalesce(
        "name_by_id", "name_by_number", fallback_label("investor_id")
    )
    return joined_df.select(
        "investor_id", investor_name.alias("investor_name"), "deals"
    )


def investor_deals_aliased(db: VentureTables, aliases_df: DataFrame) -> DataFrame:
    """Return :func:`investor_deals` with manual name overrides (``investor_id``, ``investor_name``) applied."""
    overrides_df = aliases_df.groupBy(norm_id("investor_id").alias("investor_id")).agg(
        F.min(first_non_blank(F.btrim("investor_name"))).alias("alias")
    )
    return lookup_join(
        investor_deals(db), overrides_df, ["investor_id"], "left"
    ).selectExpr(
        "investor_id",
        "coalesce(alias, investor_name) AS investor_name",
        "deals",
        "alias IS NOT NULL AS aliased",
    )


def raised_by_year(db: VentureTables) -> DataFrame:
    """Return the total raised per calendar year. Undated rounds are grouped under a null year."""
    rounds_by_year = db.funding_rounds.groupBy(F.year("funded_at").alias("year"))
    return rounds_by_year.agg(F.sum("raised_amount_usd").alias("raised_usd"))


def publish(db: VentureTables) -> None:
    """Register the reporting tables and the four views as temp views, and ``norm_id(text)`` as a SQL function."""
    for layout in REPORTED_LAYOUTS:
        db.read(layout).createOrReplaceTempView(layout.name)
    for build_view in (
        objects_with_derived_founded,
        company_funding,
        investor_deals,
        raised_by_year,
    ):
        build_view(db).createOrReplaceTempView(build_view.__name__)
    db.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION norm_id(id STRING) RETURNS STRING RETURN {NORM_ID_SQL.format('id')}"
    )
