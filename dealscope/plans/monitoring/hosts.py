"""Host dashboard. For a single host, filter the samples by ``instance`` first."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.numbers import float_divide
from dealscope.operators import timeseries
from dealscope.operators.skew import estimate_num_partitions
from dealscope.plans.monitoring import panels
from dealscope.plans.monitoring.panels import Dashboard, Panel


def _used_pct(free: Column, total: Column) -> Column:
    return 100 * (1 - float_divide(free, total))


GAUGE_PANELS = (
    Panel("procs_running", ("node_procs_running",)),
    Panel("load1", ("node_load1",)),
    Panel(
        "uptime_hours",
        ("node_time_seconds", "node_boot_time_seconds"),
        lambda now, boot_time: (now - boot_time) / 3600,
    ),
    Panel(
        "memory_pct",
        ("node_memory_MemAvailable_bytes", "node_memory_MemTotal_bytes"),
        _used_pct,
    ),
    Panel(
        "swap_pct",
        ("node_memory_SwapFree_bytes", "node_memory_SwapTotal_bytes"),
        _used_pct,
    ),
)
RATE_PANELS = (
    Panel("net_transmit_mb", ("node_network_transmit_bytes_total",), panels.megabytes),
    Panel("net_receive_mb", ("node_network_receive_bytes_total",), panels.megabytes),
    Panel("disk_read_mb", ("node_disk_read_bytes_total",), panels.megabytes),
    Panel("disk_write_mb", ("node_disk_written_bytes_total",), panels.megabytes),
    Panel("disk_read_ops", ("node_disk_reads_completed_total",)),
)
DASHBOARD = Dashboard(
    "host",
    ("panel", "job", "instance", "labels"),
    thresholds={
        "procs_running": [1],
        "load1": [80],
        "uptime_hours": [80],
        "memory_pct": [80],
        "swap_pct": [10, 50],
        "cpu_pct": [80],
        "disk_pct": [50, 85],
    },
    no_value={"swap_pct": 0.0},
)


def gauges(samples: DataFrame) -> DataFrame:
    """Return running processes, load, uptime, and memory and swap usage. Swap usage is NaN for hosts without swap."""
    return panels.evaluate_gauge_panels(samples, GAUGE_PANELS)


def io_rates(samples: DataFrame) -> DataFrame:
    """Compute network and disk throughput (MB/s) and disk read IOPS for each device."""
    return panels.evaluate_rate_panels(samples, RATE_PANELS)


def is_idle_cpu_sample() -> Column:
    """Return a predicate that matches raw samples of the per-core CPU idle time counter."""
    return timeseries.selector(["node_cpu_seconds_total"], mode="idle")


def busy_pct() -> Column:
    """Return an aggregate expression that computes a host's CPU utilization from its per-core idle rates."""
    return (100 - 100 * F.avg("value")).alias("value")


def cpu_band() -> Column:
    """Return the threshold band for CPU utilization: 1 if high, otherwise 0."""
    return panels.rounded_band(F.col("value"), DASHBOARD.thresholds["cpu_pct"])


def cpu_pct(samples: DataFrame) -> DataFrame:
    """Compute CPU utilization per host over a one-minute sliding window."""
    series = timeseries.to_series(samples.filter(is_idle_cpu_sample()))
    num_partitions = estimate_num_partitions(series)
    idle_rates = timeseries.counter_rate(series, tasks=num_partitions)
    return timeseries.group_series(idle_rates, ["instance"], num_partitions).agg(
        busy_pct()
    )


def find_high_cpu_episodes(samples: DataFrame) -> DataFrame:
    """Find the contiguous intervals during which each host's CPU utilization was in the high band."""
    return timeseries.find_consecutive_runs(cpu_pct(samples).filter(cpu_band() > 0))


def disk_pct(samples: DataFrame) -> DataFrame:
    """Compute each host's disk usage percentage, aggregated across all of its file systems."""
    size_metric = "node_filesystem_size_bytes"
    free_metric = "node_filesystem_free_bytes"
    series = timeseries.to_series(
        samples.filter(timeseries.selector([size_metric, free_metric]))
    )
    num_partitions = estimate_num_partitions(series)
    totals = timeseries.group_series(
        timeseries.resample_last(series, tasks=num_partitions),
        ["instance"],
        num_partitions,
    ).agg(
        F.expr(f"sum(value) FILTER (WHERE metric = '{size_metric}') AS size"),
        F.expr(f"sum(value) FILTER (WHERE metric = '{free_metric}') AS free"),
    )
    usage_pct = float_divide(F.expr("size - free"), F.col("size")) * 100
    return totals.filter("size IS NOT NULL AND free IS NOT NULL").select(
        "instance", "t", usage_pct.alias("value")
    )


def dashboard(
    samples: DataFrame,
    output: str,
    end: datetime | None = None,
    instance: str | None = None,
) -> DataFrame:
    """Refresh all panels over a six-hour range for one or all hosts, and return current values with threshold bands."""
    span = panels.dashboard_span(samples, end)
    recent_samples = panels.filter_samples_for_span(samples, span).filter(
        timeseries.selector(instance=instance)
    )
    panel_dfs = [
        gauges(recent_samples),
        io_rates(recent_samples),
        panels.with_panel_name(cpu_pct(recent_samples), "cpu_pct"),
        panels.with_panel_name(disk_pct(recent_samples), "disk_pct"),
    ]
    return DASHBOARD.refresh(panel_dfs, span, output)
