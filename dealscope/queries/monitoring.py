"""Time series, panel and dashboard queries on the ``metric_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import timeseries
from dealscope.plans.monitoring import databases, exchange_rates, hosts, panels
from dealscope.runtime import new_scratch_path
from dealscope.sources.tables import read_table


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_samples")


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series to 15-second intervals, forward-filling the latest value for up to five minutes."""
    series = timeseries.to_series(_read_samples(spark, data_dir))
    return timeseries.resample_last(series).select(
        *timeseries.SERIES_KEY_COLUMNS, "t", "value"
    )


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-second rate of every counter over a one-minute sliding window."""
    counters = timeseries.to_series(
        _read_samples(spark, data_dir).filter(timeseries.is_counter())
    )
    return timeseries.counter_rate(counters).select(
        *timeseries.SERIES_KEY_COLUMNS, "t", "value"
    )


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label values of every metric, used to populate dashboard filters."""
    return timeseries.label_values(_read_samples(spark, data_dir))


def db_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the database dashboard, and return its current values and threshold bands."""
    return databases.dashboard(
        _read_samples(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def db_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return connections, size and rows processed per database, and exporter uptimes."""
    return databases.gauges(_read_samples(spark, data_dir))


def db_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether any database server was up at each time step in the last six hours."""
    samples_df = _read_samples(spark, data_dir)
    return databases.status(samples_df, panels.dashboard_span(samples_df))


def db_activity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-second rates of disk reads, cache hits, tuples, commits and rollbacks for each database."""
    return databases.activity_rates(_read_samples(spark, data_dir))


def db_cache_hit_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block cache hit percentage per database."""
    return databases.cache_hit_pct(_read_samples(spark, data_dir))


def host_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the host dashboard, and return its current values and threshold bands."""
    return hosts.dashboard(
        _read_samples(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def host_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running processes, load, uptime, memory usage and swap usage per host."""
    return hosts.gauges(_read_samples(spark, data_dir))


def host_cpu_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CPU usage percentage per host."""
    return hosts.cpu_pct(_read_samples(spark, data_dir))


def host_disk_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk usage percentage of each host's file systems."""
    return hosts.disk_pct(_read_samples(spark, data_dir))


def host_io_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network and disk throughput per device."""
    return hosts.io_rates(_read_samples(spark, data_dir))


def host_cpu_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each host's CPU usage was in the critical (red) threshold band."""
    return hosts.find_high_cpu_episodes(_read_samples(spark, data_dir))


def fx_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the exchange-rate dashboard, and return its current values and threshold bands."""
    return exchange_rates.dashboard(
        _read_samples(spark, data_dir), new_scratch_path(spark, "dashboard")
    )


def fx_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success status, latency, rate count and staleness of each exchange-rate feed."""
    return exchange_rates.feed_health(_read_samples(spark, data_dir))


def fx_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counter rate of each exchange rate over a ten-minute window."""
    return exchange_rates.rate_change(_read_samples(spark, data_dir))


def fx_cross_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's exchange rate against USD and EUR."""
    return exchange_rates.cross_rate(_read_samples(spark, data_dir))


def fx_average_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all USD exchange rates."""
    return exchange_rates.average_rate(_read_samples(spark, data_dir))
