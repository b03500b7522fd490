"""Exchange-rate dashboard. All rates are scraped as currency units per US dollar."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.numbers import float_divide
from dealscope.operators import timeseries
from dealscope.plans.monitoring import panels
from dealscope.plans.monitoring.panels import Dashboard, Panel

RATE_PREFIX = "fx_rate_usd_"
CURRENCIES = ("kzt", "eur", "rub", "gbp", "cny")
CROSS_CURRENCY = "eur"
CHANGE_WINDOW_SECONDS = 600

HEALTH_PANELS = (
    Panel("api_ok", ("fx_api_request_success",)),
    Panel("api_latency", ("fx_api_request_latency_seconds",)),
    Panel("rates_count", ("fx_rate_count",)),
    Panel("scrape_age", ("fx_exporter_scrape_timestamp",), panels.age),
    Panel("data_age", ("fx_api_last_update_unix",), panels.age),
)
DASHBOARD = Dashboard(
    "fx",
    ("panel", "currency", "job", "instance", "labels"),
    thresholds={
        "api_ok": [1],
        "scrape_age": [80],
        "average_rate": [80],
        "rate": [80],
        "cross_rate": [50, 80, 100],
    },
)
_KEY_COLUMNS = ("currency", "job", "instance", "labels", "t")


def feed_health(samples: DataFrame) -> DataFrame:
    """Return request success, latency, rate count and staleness for each feed."""
    return panels.evaluate_gauge_panels(samples, HEALTH_PANELS)


def rate_change(
    samples: DataFrame, currencies: Collection[str] = CURRENCIES
) -> DataFrame:
    """Compute the counter rate of each exchange rate over a ten-minute window.

    Exchange rates are gauges, so every decrease looks like a counter reset. The result shows activity, not slope.
    """
    return timeseries.counter_rate(
        _exchange_rate_series(samples, currencies), CHANGE_WINDOW_SECONDS
    ).select(*_KEY_COLUMNS, "value")


def cross_rate(
    samples: DataFrame, currencies: Collection[str] = CURRENCIES
) -> DataFrame:
    """Return each currency's USD rate and, where the same feed also quotes EUR, its EUR cross rate."""
    quotes = timeseries.resample_last(
        _exchange_rate_series(samples, [*currencies, CROSS_CURRENCY]),
        together="currency",
    )
    feed_window = Window.partitionBy(
        *[column for column in quotes.columns if column not in ("currency", "value")]
    )
    eur_rate = F.max(F.when(F.col("currency") == CROSS_CURRENCY, F.col("value"))).over(
        feed_window
    )
    eur_cross_rate = float_divide(F.col("value"), F.col("euro"))
    requested_quotes = quotes.withColumn("euro", eur_rate).filter(
        F.col("currency").isin(*currencies)
    )
    return requested_quotes.select(
        *_KEY_COLUMNS,
        F.col("value").alias("usd_rate"),
        eur_cross_rate.alias("cross_rate"),
    )


def average_rate(samples: DataFrame) -> DataFrame:
    """Compute the unweighted mean of all USD rates across all feeds at each step."""
    quotes = timeseries.resample_last(
        timeseries.to_series(samples.filter(F.col("metric").startswith(RATE_PREFIX)))
    )
    return quotes.groupBy("t").agg(
        F.count("*").alias("n_series"), F.avg("value").alias("value")
    )


def dashboard(
    samples: DataFrame,
    output: str,
    end: datetime | None = None,
    currencies: Collection[str] = CURRENCIES,
) -> DataFrame:
    """Refresh all panels over a six-hour range and return the current values with their threshold bands."""
    span = panels.dashboard_span(samples, end)
    recent_samples = panels.filter_samples_for_span(samples, span)
    rates = cross_rate(recent_samples, currencies).withColumnRenamed("usd_rate", "rate")
    panel_dfs = [
        feed_health(recent_samples),
        panels.with_panel_name(rate_change(recent_samples, currencies), "rate_change"),
        panels.with_panel_name(average_rate(recent_samples), "average_rate"),
        rates.unpivot(
            list(_KEY_COLUMNS), ["rate", "cross_rate"], "panel", "value"
        ).filter("value IS NOT NULL"),
    ]
    return DASHBOARD.refresh(panel_dfs, span, output)


def _exchange_rate_series(samples: DataFrame, currencies: Collection[str]) -> DataFrame:
    rate_samples = samples.filter(
        timeseries.selector([RATE_PREFIX + currency for currency in currencies])
    )
    currency = F.expr(f"substring(metric, {len(RATE_PREFIX) + 1}) AS currency")
    return timeseries.to_series(rate_samples, currency).drop("metric")
