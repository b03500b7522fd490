"""Ingest streaming metric samples and track the current value of each series."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.functions.numbers import band
from dealscope.operators import timeseries
from dealscope.operators.skew import (
    fits_broadcast,
    repartition_by_keys,
    estimate_num_partitions,
)
from dealscope.plans.monitoring import databases, exchange_rates, hosts, panels
from dealscope.schemas import METRIC_SAMPLES_SCHEMA
from dealscope.sources.warehouse import BatchTable, HourlyTable
from dealscope.streaming.feeds import (
    Feed,
    parse_batch_number,
    list_previous_batches,
    commit_changes,
    list_completed_stream_batches,
)

BATCHES_PER_SNAPSHOT = 20
MAX_PUSHDOWN_RANGES = 32

_CURRENT_VALUES_SCHEMA = (
    f"{timeseries.SERIES_SCHEMA}, ts timestamp, value double, band int"
)
_SAMPLE_KEY = ["ts", "value", "metric", "job", "instance", "labels"]


def ingest_samples(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Append each distinct sample to the ``table`` path exactly once, however late it arrives.

    Samples are deduplicated against the table itself, so the job has no unbounded state. The table is
    partitioned by hour and sorted by minute, and each batch is compared only with the minutes it covers. This
    also makes replays idempotent. Samples without a finite value are quarantined.
    """
    samples_table = _open_samples_table(spark, table)
    quarantine_table = open_quarantine_table(spark, table)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        quarantine_table.finish_merge()
        quarantine_table.append(
            batch_df.filter(~F.coalesce(timeseries.is_finite_sample(), F.lit(False))),
            batch_name,
        )
        quarantine_table.compact(
            list_completed_stream_batches(quarantine_table, batch_name)
        )

        # Maps are not comparable, so represent the labels as a sorted array of their non-empty entries.
        label_entries = F.expr(
            "filter(sort_array(map_entries(labels)), entry -> entry.value <> '')"
        )
        valid_df = batch_df.filter(timeseries.is_finite_sample()).withColumn(
            "labels", label_entries
        )
        time_ranges = timeseries.TimeRange.around(valid_df, MAX_PUSHDOWN_RANGES)
        hours = [
            hour
            for hour in samples_table.hours()
            if any(hour in time_range.hours() for time_range in time_ranges)
        ]
        for hour in hours:
            samples_table.hour(hour).finish_merge()
        stored_df = samples_table.read(hours).filter(
            reduce(
                or_,
                (time_range.covers("ts") for time_range in time_ranges),
                F.lit(False),
            )
        )
        new_df = _deduplicate_new_samples(
            valid_df, stored_df.withColumn("labels", F.map_entries("labels"))
        )
        samples_table.append(
            new_df.withColumns(
                {
                    "labels": F.map_from_entries("labels"),
                    "hour": timeseries.epoch_hour("ts"),
                }
            ),
            batch_name,
        )

    return feed.start(feed.read(spark, METRIC_SAMPLES_SCHEMA), write_batch)


def read_stored_samples(spark: SparkSession, table: str) -> DataFrame:
    """Read the samples written by :func:`ingest_samples`. Dashboards use the ``hour`` column for partition pruning."""
    return _open_samples_table(spark, table).read()


def read_dashboard_samples(
    spark: SparkSession, table: str, end: datetime | None = None
) -> DataFrame:
    """Read the samples for a dashboard ending at ``end`` (default: now), without listing other hourly partitions.

    A Parquet table of samples that was not written by :func:`ingest_samples` is returned in full.
    """
    samples_table = _open_samples_table(spark, table)
    latest_hour = next(
        (
            hour
            for hour in reversed(samples_table.hours())
            if samples_table.hour(hour).batches()
        ),
        None,
    )
    if latest_hour is None:
        return spark.read.schema(METRIC_SAMPLES_SCHEMA).parquet(table)
    return samples_table.read(
        panels.dashboard_span(samples_table.read([latest_hour]), end).hours(
            panels.LOOKBACK_SECONDS
        )
    )


def open_quarantine_table(spark: SparkSession, table: str) -> BatchTable:
    """Return the table of samples quarantined by :func:`ingest_samples`."""
    return BatchTable(spark, f"{table}/_set_aside/samples", METRIC_SAMPLES_SCHEMA)


def track_current_values(spark: SparkSession, feed: Feed, table: str) -> StreamingQuery:
    """Upsert the latest sample and threshold band for each series. State holds one row per series and never expires.

    Each batch writes only the series it updated. Periodically, a batch is merged with the preceding ones
    into a full snapshot, which bounds how much :func:`read_current_values` has to merge. Superseded batches
    are removed after a delay, so that in-flight readers can finish.
    """
    changelog = BatchTable(spark, table, _CURRENT_VALUES_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if parse_batch_number(batch_name) % BATCHES_PER_SNAPSHOT == 0 and (
            previous_batches := list_previous_batches(batch_name, BATCHES_PER_SNAPSHOT)
        ):
            batch_df = _newest(
                batch_df.unionByName(changelog.read_batches(*previous_batches))
            )
        commit_changes(changelog, batch_df, batch_name)
        if (
            parse_batch_number(batch_name) % BATCHES_PER_SNAPSHOT
            == BATCHES_PER_SNAPSHOT - 1
        ):
            changelog.retire(
                list_previous_batches(batch_name, 2 * BATCHES_PER_SNAPSHOT - 1)[
                    : 1 - BATCHES_PER_SNAPSHOT
                ]
            )

    return feed.start(
        _newest(timeseries.to_series(feed.read(spark, METRIC_SAMPLES_SCHEMA))),
        upsert_batch,
        "update",
    )


def read_current_values(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest value of each series from the table maintained by :func:`track_current_values`."""
    changelog = BatchTable(spark, table, _CURRENT_VALUES_SCHEMA)
    batch_names = changelog.batches()[-1:]
    if batch_names:
        batch_names += list_previous_batches(
            batch_names[0], parse_batch_number(batch_names[0]) % BATCHES_PER_SNAPSHOT
        )
    return _newest(changelog.read_batches(*batch_names)).drop("label_set")


def _open_samples_table(spark: SparkSession, table: str) -> HourlyTable:
    return HourlyTable(
        spark,
        table,
        METRIC_SAMPLES_SCHEMA,
        [F.expr("unix_seconds(ts) div 60"), "metric"],
    )


def _deduplicate_new_samples(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the earliest arrival of each sample not already in ``stored``. Keys with a null never match stored rows.

    A single aggregation finds duplicates both within the batch and against ``stored``, with partitions sized by row count.
    """
    scrape_keys = incoming.select("instance", "ts").distinct()
    if fits_broadcast(scrape_keys):
        stored = stored.join(F.broadcast(scrape_keys), scrape_keys.columns, "left_semi")
    existing_keys = stored.select(*_SAMPLE_KEY, F.lit(True).alias("is_stored")).dropna()
    combined_df = incoming.withColumn("is_stored", F.lit(False)).unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        repartition_by_keys(
            combined_df,
            ["ts", *timeseries.SERIES_KEY_COLUMNS],
            estimate_num_partitions(combined_df),
            from_scan=True,
        )
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.min("received_at").alias("received_at"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter("NOT is_stored")
        .drop("is_stored")
    )


def _newest(series: DataFrame) -> DataFrame:
    """Return the latest sample and threshold band for each series, breaking timestamp ties by the larger value."""
    keys = ["label_set", *timeseries.SERIES_KEY_COLUMNS]
    latest_df = series.groupBy(*keys).agg(
        F.max(F.struct("ts", "value")).alias("newest")
    )
    return latest_df.select(*keys, "newest.*").withColumn("band", _metric_band())


def _metric_band() -> Column:
    """Return the dashboard threshold band of a raw value, for metrics that a panel displays directly."""
    metric, value = F.col("metric"), F.col("value")
    db_thresholds, host_thresholds, fx_thresholds = (
        module.DASHBOARD.thresholds for module in (databases, hosts, exchange_rates)
    )
    return (
        F.when(metric == "pg_up", band(value, db_thresholds["status"]))
        .when(
            metric == "pg_database_size_bytes",
            band(panels.megabytes(value), db_thresholds["size_mb"]),
        )
        .when(
            metric == "node_procs_running",
            band(value, host_thresholds["procs_running"]),
        )
        .when(metric == "node_load1", band(value, host_thresholds["load1"]))
        .when(metric == "fx_api_request_success", band(value, fx_thresholds["api_ok"]))
        .when(
            metric.startswith(exchange_rates.RATE_PREFIX),
            band(value, fx_thresholds["rate"]),
        )
        .otherwise(0)
    )
