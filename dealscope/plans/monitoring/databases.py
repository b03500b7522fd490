"""Database dashboard. Functions with a ``database`` filter include all databases when it is omitted."""

from __future__ import annotations

from datetime import datetime
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.numbers import float_divide
from dealscope.operators import timeseries
from dealscope.operators.timeseries import TimeRange
from dealscope.plans.monitoring import panels
from dealscope.plans.monitoring.panels import Dashboard, Panel

CACHE_WINDOW_SECONDS = 300


def _uptime_minutes(start_time: Column) -> Column:
    return panels.age(start_time) / 60


def _hit_pct(hit: Column, read: Column) -> Column:
    return float_divide(hit, hit + read) * 100


GAUGE_PANELS = (
    Panel(
        "db_exporter_uptime",
        ("process_start_time_seconds",),
        _uptime_minutes,
        job="postgres_exporter",
    ),
    Panel(
        "host_exporter_uptime",
        ("process_start_time_seconds",),
        _uptime_minutes,
        job="node_exporter",
    ),
    Panel("connections", ("pg_stat_activity_count",), having="datname"),
    Panel("size_mb", ("pg_database_size_bytes",), panels.megabytes, having="datname"),
    Panel(
        "rows_processed",
        ("pg_stat_database_tup_returned", "pg_stat_database_tup_fetched"),
        add,
        having="datname",
    ),
)
RATE_PANELS = tuple(
    Panel(counter, (f"pg_stat_database_{counter}",), having="datname")
    for counter in (
        "blks_read",
        "blks_hit",
        "tup_fetched",
        "tup_returned",
        "xact_commit",
        "xact_rollback",
    )
)
CACHE_HIT_PANEL = Panel(
    "cache_hit_pct",
    ("pg_stat_database_blks_hit", "pg_stat_database_blks_read"),
    _hit_pct,
    having="datname",
)
DASHBOARD = Dashboard(
    "db",
    ("panel", "job", "instance", "labels"),
    thresholds={
        "db_exporter_uptime": [1],
        "size_mb": [2000],
        "status": [1],
        "blks_hit": [100, 1000, 1001],
        "cache_hit_pct": [80, 90, 100],
    },
)


def gauges(samples: DataFrame, database: str | None = None) -> DataFrame:
    """Return connections, size and rows processed per database, plus exporter uptimes in minutes."""
    return panels.evaluate_gauge_panels(
        _filter_by_database(samples, database), GAUGE_PANELS
    )


def activity_rates(samples: DataFrame, database: str | None = None) -> DataFrame:
    """Compute per-second rates of disk reads, cache hits, tuples, commits and rollbacks for each database."""
    return panels.evaluate_rate_panels(
        _filter_by_database(samples, database), RATE_PANELS
    )


def cache_hit_pct(samples: DataFrame, database: str | None = None) -> DataFrame:
    """Compute the block cache hit percentage over a five-minute window. Idle databases yield NaN."""
    return panels.evaluate_rate_panels(
        _filter_by_database(samples, database), [CACHE_HIT_PANEL], CACHE_WINDOW_SECONDS
    ).drop("panel")


def status(samples: DataFrame, span: TimeRange) -> DataFrame:
    """Return whether any server was up at each step of ``span``. Steps with no data are 0 and flagged ``absent``."""
    up_series = timeseries.to_series(
        panels.filter_samples_for_span(samples, span).filter(
            timeseries.selector(["pg_up"])
        )
    )
    any_up = (
        timeseries.resample_last(up_series)
        .groupBy("t")
        .agg(F.max("value").alias("value"))
    )
    return timeseries.fill_missing_steps(any_up, span.grid(samples.sparkSession), 0.0)


def dashboard(
    samples: DataFrame,
    output: str,
    end: datetime | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh all panels over a six-hour range and return the current values with their threshold bands."""
    span = panels.dashboard_span(samples, end)
    recent_samples = panels.filter_samples_for_span(samples, span)
    panel_dfs = [
        gauges(recent_samples, database),
        activity_rates(recent_samples, database),
        panels.with_panel_name(
            cache_hit_pct(recent_samples, database), CACHE_HIT_PANEL.name
        ),
        panels.with_panel_name(status(samples, span), "status"),
    ]
    return DASHBOARD.refresh(panel_dfs, span, output)


def _filter_by_database(samples: DataFrame, database: str | None) -> DataFrame:
    """Filter samples to the given database, keeping those with no ``datname`` label, such as uptimes."""
    database_label = timeseries.label("datname")
    return (
        samples
        if database is None
        else samples.filter(database_label.isNull() | (database_label == database))
    )
