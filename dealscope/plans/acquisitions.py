"""Resolve the ultimate owners of acquired companies and model the acquisition probability of funded companies."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.identifiers import norm_id
from dealscope.operators.chains import find_roots
from dealscope.operators.ordering import top_k_per_group
from dealscope.plans import charts
from dealscope.runtime import checkpoint
from dealscope.sources.files import Folder
from dealscope.sources.tables import VentureTables

ODDS_MODEL_NAME = "acquisition_odds"


def ultimate_acquirer(db: VentureTables) -> DataFrame:
    """Return each target's direct owner (its latest acquirer) and the root of its ownership chain.

    ``ultimate_owner`` and ``hops`` are null if the chain leads into a cycle.
    """
    deals = db.acquisitions.select(
        norm_id("acquired_object_id").alias("node"),
        norm_id("acquiring_object_id").alias("parent"),
        "acquired_at",
        "id",
    ).filter("node <> '' AND parent <> '' AND node <> parent")
    owners = top_k_per_group(
        deals, ["node"], [F.desc_nulls_last("acquired_at"), F.desc("id")], 1
    )
    return find_roots(owners).toDF("target", "owner", "ultimate_owner", "hops")


def train_acquisition_odds(db: VentureTables, models: str) -> DataFrame:
    """Fit a logistic regression of acquisition status on log total funding, and score every funded company.

    The model is saved under the ``models`` directory for :func:`score_acquisition_odds`. Nothing is trained
    or saved if there are no funded companies.
    """
    companies = checkpoint(_build_company_features(db))
    if companies.isEmpty():
        return companies.withColumn("probability", F.lit(None).cast("double"))
    training_df = companies.select(
        array_to_vector(F.array(F.log10("total_raised"))).alias("features"),
        F.expr("double(acquired) AS label"),
    )
    model = LogisticRegression(family="binomial", regParam=0.0, tol=1e-9).fit(
        training_df
    )
    with Folder(db.spark, models).publishing(ODDS_MODEL_NAME, replace=True) as path:
        model.save(path)
    return _score_companies(companies, model)


def score_acquisition_odds(db: VentureTables, models: str) -> DataFrame:
    """Score every funded company with a saved model, without training."""
    return _score_companies(
        _build_company_features(db),
        LogisticRegressionModel.load(f"{models}/{ODDS_MODEL_NAME}"),
    )


def _build_company_features(db: VentureTables) -> DataFrame:
    funded_df = charts.funding_vs_acquisitions(db)
    return funded_df.selectExpr(
        "company_id", "total_raised", "acquisitions_as_target > 0 AS acquired"
    )


def _score_companies(companies: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Apply the intercept and coefficient as a column expression to avoid serializing the model to executors."""
    log_odds = model.intercept + float(model.coefficients[0]) * F.log10("total_raised")
    return companies.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
