"""Streaming counter rates and CPU utilization over out-of-order samples.

A window's rate is emitted as soon as it has two samples, and updated whenever another sample changes it. It is
finalized once no on-time sample can fall into the window. Files must be processed in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.operators import timeseries
from dealscope.operators.timeseries import (
    MICROS_PER_SECOND,
    RATE_WINDOW_SECONDS,
    SERIES_KEY_COLUMNS,
    STEP_SECONDS,
)
from dealscope.plans.monitoring import hosts
from dealscope.schemas import METRIC_SAMPLES_SCHEMA
from dealscope.streaming.feeds import Feed
from dealscope.streaming.windows import WindowTable

# Samples that arrive more than this many seconds after their event time are dropped.
MAX_DELAY_SECONDS = 300

_KEYS = ("label_set", *SERIES_KEY_COLUMNS)


def track_counter_rates(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain rates for all counters over a one-minute sliding window. Read them with :func:`read_counter_rates`."""
    rates = compute_windowed_rates(
        feed.read(spark, METRIC_SAMPLES_SCHEMA), timeseries.is_counter()
    )
    return feed.start(
        rates, _open_window_table(spark, table, _select_series_rates).commit, "update"
    )


def read_counter_rates(
    spark: SparkSession, table: str, hours: Iterable[int] | None = None
) -> DataFrame:
    """Read the rates computed so far, optionally restricted to the given epoch hours."""
    return _open_window_table(spark, table, _select_series_rates).read(hours)


def track_host_cpu(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Maintain per-host CPU utilization over one-minute tumbling windows. Read it with :func:`read_host_cpu`.

    State is keyed by core, so a host with many cores is distributed across tasks. Open windows are also stored
    per core; closed windows are aggregated per host.
    """
    rates = compute_windowed_rates(
        feed.read(spark, METRIC_SAMPLES_SCHEMA), hosts.is_idle_cpu_sample(), step=60
    )
    return feed.start(
        rates, _open_window_table(spark, table, _aggregate_host_cpu).commit, "update"
    )


def read_host_cpu(
    spark: SparkSession, table: str, hours: Iterable[int] | None = None
) -> DataFrame:
    """Read per-minute CPU utilization and threshold bands, optionally restricted to the given epoch hours."""
    return _open_window_table(spark, table, _aggregate_host_cpu).read(hours)


def compute_windowed_rates(
    samples: DataFrame,
    counter_filter: Column,
    window: int = RATE_WINDOW_SECONDS,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Compute :func:`timeseries.counter_rate` on a stream in update mode, including the latest arrival time.

    Overlapping windows share a state row, so each sample is stored in at most two rows rather than one per window.
    """
    slide = max(window // step, 1) * step
    state_window = F.window(
        "moment",
        *[
            f"{seconds} seconds"
            for seconds in (window + slide - step, slide, -window % step)
        ],
    )
    # Each group spans less than two windows of one series, so it holds only a few scrapes, deduplicated before the shuffle.
    state = (
        _filter_on_time_series(samples, counter_filter)
        .groupBy(*_KEYS, state_window)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(unix_micros(ts) AS at, value))) AS seen"
            ),
            F.expr("max(received_at) AS received_at"),
        )
    )
    steps = f"sequence(unix_micros(window.start) + {window * MICROS_PER_SECOND}, unix_micros(window.end), {step * MICROS_PER_SECOND})"
    in_window = f"sample.at <= step AND sample.at > step - {window * MICROS_PER_SECOND}"
    is_max_for_timestamp = "NOT sample.at <=> get(seen, i + 1).at"
    windows = state.selectExpr("*", f"explode({steps}) AS step").selectExpr(
        "*",
        f"filter(seen, (sample, i) -> {in_window} AND {is_max_for_timestamp}) AS kept",
    )
    reset_corrections = "transform(kept, (sample, i) -> IF(get(kept, i + 1).value < sample.value, sample.value, 0))"
    window_stats = windows.selectExpr(
        "*",
        "size(kept) AS samples",
        "get(kept, 0).at AS first_at",
        "get(kept, 0).value AS first",
        "try_element_at(kept, -1).at AS last_at",
        "try_element_at(kept, -1).value AS last",
        f"aggregate({reset_corrections}, 0D, (lost, fall) -> lost + fall) AS lost",
    )
    return timeseries.extrapolate_rate(window_stats, [*_KEYS, "received_at"], window)


def _open_window_table(
    spark: SparkSession, path: str, summarize: Callable[[DataFrame], DataFrame]
) -> WindowTable:
    return WindowTable(
        spark,
        path,
        _KEYS,
        timeseries.SERIES_SCHEMA,
        MAX_DELAY_SECONDS + RATE_WINDOW_SECONDS + 1,
        summarize,
    )


def _select_series_rates(rates: DataFrame) -> DataFrame:
    return rates.select(*SERIES_KEY_COLUMNS, "t", "value")


def _aggregate_host_cpu(idle_rates: DataFrame) -> DataFrame:
    return (
        idle_rates.groupBy("instance", "t")
        .agg(hosts.busy_pct())
        .withColumn("band", hosts.cpu_band())
    )


def _filter_on_time_series(samples: DataFrame, predicate: Column) -> DataFrame:
    """Return the on-time samples that match ``predicate``, with a watermark on ``moment``.

    Lateness depends on a sample's own event and arrival times, not on micro-batch boundaries.
    The watermark only evicts state that on-time samples can no longer update.
    """
    delay = f"{MAX_DELAY_SECONDS + 1} seconds"
    on_time_samples = samples.filter(
        predicate
        & F.expr(
            f"unix_micros(received_at) - unix_micros(ts) <= {MAX_DELAY_SECONDS * MICROS_PER_SECOND}"
        )
    )
    # Spark's windows are [start, end). Subtracting one microsecond makes them (start, end].
    event_time = F.expr("timestamp_micros(unix_micros(ts) - 1)")
    series = (
        timeseries.to_series(on_time_samples, "received_at")
        .withColumn("moment", event_time)
        .withWatermark("moment", delay)
    )
    # This branch emits no rows, but Spark uses the minimum of the two watermarks. That prevents a
    # future-dated sample from closing the windows of all other series.
    arrival_watermark_df = (
        samples.selectExpr("received_at AS moment")
        .withWatermark("moment", delay)
        .filter("moment IS NULL")
    )
    return series.unionByName(arrival_watermark_df, allowMissingColumns=True)
