"""Tests that streaming jobs match their batch equivalents, even after a crash forces a micro-batch replay."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.operators import skew, timeseries
from dealscope.operators.ordering import top_k_per_group
from dealscope.operators.records import REJECTION_SCHEMA
from dealscope.plans import loading
from dealscope.plans.monitoring import databases, hosts, panels
from dealscope.sources import key_index, warehouse
from dealscope.sources.files import Folder
from dealscope.sources.tables import VentureTables, read_table
from dealscope.streaming import rates, rounds, samples
from dealscope.streaming.feeds import Feed
from tests.odd_rows import MIDNIGHT
from tests.plain_load import ReferenceLoader
from tests.support import (
    assert_same_rows,
    physical_plan,
    read_rows,
    list_scratch_files,
    settings,
    write_rows,
)


class CrashingFeed(Feed):
    """File feed that fails after writing its second micro-batch, before Spark commits it."""

    def start(self, stream_df, write_batch, mode="append"):
        written_batches = []

        def write_then_crash(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            written_batches.append(batch_name)
            if len(written_batches) == 2:
                raise ConnectionError("made-up crash")

        return super().start(stream_df, write_then_crash, mode)


def run_with_crash(tmp_path, schema, rows, start_query):
    """Split rows into four single-file micro-batches, run the job until it crashes, then resume it to completion."""
    input_dir = Path(tmp_path, "arrivals")
    input_dir.mkdir()
    for i in range(4):
        write_rows(
            input_dir / f"{i}.parquet",
            schema,
            rows[i * len(rows) // 4 : (i + 1) * len(rows) // 4],
        )
        os.utime(input_dir / f"{i}.parquet", (1e9 + i, 1e9 + i))
    feed_paths = (str(input_dir), f"{tmp_path}/checkpoint")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        start_query(CrashingFeed(*feed_paths, files_per_batch=1)).awaitTermination()
    query = start_query(Feed(*feed_paths, files_per_batch=1))
    query.awaitTermination()
    return query


@pytest.fixture
def run_on_samples(spark, odd_folder, tmp_path):
    def run(job):
        rows = read_rows(odd_folder, "metric_samples")
        table_path = f"{tmp_path}/table"
        return run_with_crash(
            tmp_path,
            schemas.METRIC_SAMPLES_SCHEMA,
            rows,
            lambda feed: job(spark, feed, table_path),
        )

    return run


@pytest.fixture
def all_samples(spark, odd_folder):
    return read_table(spark, odd_folder, "metric_samples")


@pytest.fixture
def punctual(all_samples):
    return all_samples.filter(
        F.col("received_at") <= F.col("ts") + timedelta(minutes=5)
    )


def test_samples_are_ingested_exactly_once(
    spark, run_on_samples, all_samples, tmp_path
):
    run_on_samples(samples.ingest_samples)
    stored_df = samples.read_stored_samples(spark, f"{tmp_path}/table")
    assert_same_rows(
        timeseries.to_series(stored_df), timeseries.to_series(all_samples).distinct()
    )
    quarantined_count = (
        samples.open_quarantine_table(spark, f"{tmp_path}/table").read().count()
    )
    assert (
        quarantined_count
        == all_samples.count() - timeseries.to_series(all_samples).count()
        > 0
    )


def test_counter_rates_match_batch_and_expired_state_is_evicted(
    spark, run_on_samples, punctual, tmp_path
):
    query = run_on_samples(rates.track_counter_rates)
    expected_df = timeseries.counter_rate(
        timeseries.to_series(punctual.filter(timeseries.is_counter()))
    )
    assert_same_rows(
        rates.read_counter_rates(spark, f"{tmp_path}/table"),
        expected_df.select(*timeseries.SERIES_KEY_COLUMNS, "t", "value"),
    )
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        sum(m.numRowsRemoved for m in state_metrics)
        > 0
        == sum(m.numRowsDroppedByWatermark for m in state_metrics)
    )


def test_per_minute_host_cpu_matches_batch(spark, run_on_samples, punctual, tmp_path):
    run_on_samples(rates.track_host_cpu)
    expected_df = (
        hosts.cpu_pct(punctual)
        .filter("second(t) = 0")
        .selectExpr("*", "int(round(value, 6) >= 80)")
    )
    assert_same_rows(rates.read_host_cpu(spark, f"{tmp_path}/table"), expected_df)


@pytest.mark.parametrize("batches", [2, samples.BATCHES_PER_SNAPSHOT])
def test_current_values_ignore_late_older_samples(
    spark, run_on_samples, all_samples, tmp_path, monkeypatch, batches
):
    monkeypatch.setattr(samples, "BATCHES_PER_SNAPSHOT", batches)
    run_on_samples(samples.track_current_values)
    current_df = samples.read_current_values(spark, f"{tmp_path}/table")
    latest_df = top_k_per_group(
        timeseries.to_series(all_samples),
        timeseries.SERIES_KEY_COLUMNS,
        [F.desc("ts"), F.desc("value")],
        1,
    )
    assert_same_rows(current_df.drop("band"), latest_df.drop("label_set"))
    assert all(
        row.band == (row.value >= 1)
        for row in current_df.filter("metric = 'pg_up'").collect()
    )
    assert current_df.filter("metric LIKE 'pg_stat%' AND band <> 0").isEmpty()


def test_rounds_are_merged_exactly_once_even_with_null_keys(
    spark, odd_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(warehouse, "BATCHES_PER_MERGE", 2)
    layout = schemas.FUNDING_ROUNDS
    reference = ReferenceLoader.of_folder(odd_folder).run([layout])
    records = [
        record
        for record in reference.records
        if record["file_name"] in (layout.file_name, "Objects.csv")
    ]
    tables = loading.create_dry_run_warehouse(
        VentureTables.from_folder(spark, odd_folder), [schemas.OBJECTS, layout]
    )
    table = tables.table(layout)
    files_before = list_scratch_files(spark)
    run_with_crash(
        tmp_path,
        schemas.CSV_RECORDS_SCHEMA,
        records,
        lambda feed: rounds.load_rounds(feed, tables),
    )
    assert any(row["funding_round_id"] is None for row in reference.added[layout.name])
    assert_same_rows(
        table.read().drop("batch"),
        [row.values() for row in reference.tables[layout.name]],
    )

    input_count = sum(record["file_name"] == layout.file_name for record in records)
    assert table.read_set_aside(
        REJECTION_SCHEMA, *set(table.batches()) - {loading.INITIAL_BATCH}
    ).count() == (input_count - len(reference.added[layout.name]))
    assert len(table.batches()) == 3 and all(
        tables.root in str(file) for file in list_scratch_files(spark) - files_before
    )


def sample(offset_seconds, value, metric="pg_up", instance="a"):
    ts = MIDNIGHT + timedelta(seconds=offset_seconds)
    return dict(
        metric=metric,
        job="j",
        instance=instance,
        labels={},
        ts=ts,
        value=value,
        received_at=ts,
    )


def make_feed(tmp_path, batches):
    (tmp_path / "arrivals").mkdir()
    for i, rows in enumerate(batches):
        write_rows(
            tmp_path / "arrivals" / f"{i}.parquet", schemas.METRIC_SAMPLES_SCHEMA, rows
        )
        os.utime(tmp_path / "arrivals" / f"{i}.parquet", (1e9 + i, 1e9 + i))
    return Feed(f"{tmp_path}/arrivals", f"{tmp_path}/checkpoint", files_per_batch=1)


def test_metric_bands_change_exactly_at_thresholds(spark, tmp_path):
    thresholds = {
        "pg_up": 1,
        "node_procs_running": 1,
        "fx_api_request_success": 1,
        "node_load1": 80,
    }
    thresholds |= {"fx_rate_usd_kzt": 80, "pg_database_size_bytes": 2_097_152_000}
    rows = [
        sample(0, threshold - 0.01 + band / 100, metric, str(band))
        for metric, threshold in thresholds.items()
        for band in (0, 1)
    ]
    samples.track_current_values(
        spark, make_feed(tmp_path, [rows]), f"{tmp_path}/table"
    ).awaitTermination()
    current_df = samples.read_current_values(spark, f"{tmp_path}/table").select(
        "instance", "band"
    )
    assert_same_rows(current_df, [("0", 0), ("1", 1)] * 6)


@pytest.mark.parametrize("job", [samples.ingest_samples, rates.track_counter_rates])
def test_files_scanned_per_batch_stay_bounded(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr(warehouse, "BATCHES_PER_MERGE", 3)
    file_counts = []
    for table_class, method in (
        (warehouse.BatchTable, "read_batches"),
        (warehouse.HourlyTable, "read"),
    ):

        def read_and_count_files(*args, original_read=getattr(table_class, method)):
            file_counts.append(len((df := original_read(*args)).inputFiles()))
            return df

        monkeypatch.setattr(table_class, method, read_and_count_files)
    batches = [
        [
            sample(offset, offset * 2.0, "bytes_total")
            for offset in range(n * 120, n * 120 + 121, 15)
        ]
        for n in range(16)
    ]
    table_path = f"{tmp_path}/table"
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        job(spark, make_feed(tmp_path, batches), table_path).awaitTermination()
    assert 0 < max(file_counts) <= 3
    assert (
        len(
            [
                file
                for file in Path(table_path).rglob("*.parquet")
                if "_replaced" not in file.parts
            ]
        )
        <= 8
    )
    if job is samples.ingest_samples:
        assert samples.read_stored_samples(spark, table_path).count() == 16 * 8 + 1
    else:
        expected_df = timeseries.counter_rate(
            timeseries.to_series(spark.read.parquet(f"{tmp_path}/arrivals"))
        )
        assert_same_rows(
            rates.read_counter_rates(spark, table_path),
            expected_df.select(*timeseries.SERIES_KEY_COLUMNS, "t", "value"),
        )


def test_dashboard_prunes_hourly_partitions_outside_its_time_range(spark, tmp_path):
    rows = [sample(-1700 * n, float(n % 2)) for n in range(110)]
    table_path = f"{tmp_path}/table"
    samples.ingest_samples(
        spark, make_feed(tmp_path, [rows]), table_path
    ).awaitTermination()
    stored_df = samples.read_stored_samples(spark, table_path)
    source_df = spark.read.parquet(f"{tmp_path}/arrivals")
    hour_partitions = sorted(Path(table_path).glob("hour=*"))

    def corrupt_partitions(folders):
        # Corrupt the files so that any attempt to read them fails.
        for file in (file for folder in folders for file in folder.rglob("*.parquet")):
            file.write_bytes(b"unreadable")

    corrupt_partitions(hour_partitions[:-8])
    time_range = panels.dashboard_span(source_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "PartitionFilters: [hour" in physical_plan(
            databases.status(stored_df, time_range)
        )
    for samples_df in (stored_df, samples.read_dashboard_samples(spark, table_path)):
        assert_same_rows(
            databases.status(samples_df, time_range),
            databases.status(source_df, time_range),
        )
    corrupt_partitions(hour_partitions[:-1])
    assert len(hour_partitions) > 48 and panels.dashboard_span(stored_df) == time_range


def test_interrupted_compaction_is_recovered(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "BATCHES_PER_MERGE", 2)
    table = warehouse.BatchTable(spark, tmp_path, "id bigint")
    original_rename = Folder.rename
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1), str(batch_id))

    def rename_or_crash(folder, old_name, new_name):
        if old_name == "batch=1":
            raise ConnectionError("made-up crash")
        original_rename(folder, old_name, new_name)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "rename", rename_or_crash)
        table.compact(["0", "1"])
    table.finish_merge()
    assert len(table.batches()) == 2 and sorted(
        row.id for row in table.read().collect()
    ) == [0, 1, 2]


def test_key_lookup_prunes_index_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "BYTES_PER_BUCKET", 3000)
    table = warehouse.BatchTable(spark, tmp_path, "id bigint")
    table.append(spark.range(10_000), "large")
    table.append(spark.range(-3, 0, 1, 1), "small")
    candidates_df = key_index.read_candidate_keys(
        table, lambda df: df, spark.range(-2, 20_000, 7000)
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert (
        {-2, 6998} <= candidate_ids
        and len(candidate_ids) < 2500
        and len(candidates_df.inputFiles()) <= 4
    )
    assert table.read().count() == 10_003


def test_large_batch_is_written_in_parallel(spark, tmp_path, monkeypatch, as_if_large):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    num_tasks = 2 * max(spark.sparkContext.defaultParallelism, 8)
    rows = [sample(n % 60, 1.0, instance=str(n)) for n in range(20 * num_tasks)]
    table_path = tmp_path / "table"
    feed = make_feed(tmp_path, [rows, [*rows[::2], sample(0, 2.0, instance="0")] * 2])
    samples.ingest_samples(spark, feed, str(table_path)).awaitTermination()
    assert len(list(table_path.glob("hour=*/batch=000000000000-*/*.parquet"))) == min(
        num_tasks, skew.STREAMED_PARTITIONS
    )
    assert samples.read_stored_samples(spark, str(table_path)).count() == len(rows) + 1


def test_open_windows_are_colocated_by_series(spark, tmp_path, as_if_large):
    rows = [
        sample(offset, offset * 2.0, "bytes_total", instance)
        for offset in range(0, 600, 15)
        for instance in "abc"
    ]
    rates.track_counter_rates(
        spark, make_feed(tmp_path, [rows]), f"{tmp_path}/table"
    ).awaitTermination()
    windows_df = spark.read.parquet(str(min(tmp_path.glob("table/open/batch=*"))))
    assert windows_df.select("instance", "_metadata.file_name").distinct().count() == 3
