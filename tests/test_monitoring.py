"""Tests for the time-series operators and dashboards: hand-computed results, options and physical plans."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from dealscope.operators import skew, timeseries
from dealscope.plans.monitoring import databases, exchange_rates, hosts, panels
from dealscope.queries import read_reference_sql, monitoring
from dealscope.schemas import METRIC_SAMPLES_SCHEMA
from dealscope.sources.tables import read_table
from tests.odd_rows import MIDNIGHT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    frame,
    physical_plan,
    collect_rows,
    settings,
    write_tables,
)


def make_series_df(spark, points, label_sets=None):
    base_row = {"metric": "m", "job": "j", "instance": "i"}
    rows = [
        {
            **base_row,
            "labels": labels,
            "ts": MIDNIGHT + timedelta(seconds=offset),
            "value": value,
        }
        for labels in label_sets or [{}]
        for offset, value in points
    ]
    return timeseries.to_series(frame(spark, METRIC_SAMPLES_SCHEMA, rows))


def collect_values_by_second(df):
    return dict(
        collect_rows(
            df.select(F.unix_seconds("t") - int(MIDNIGHT.timestamp()), "value")
        )
    )


@pytest.fixture
def samples(spark, odd_folder):
    return read_table(spark, odd_folder, "metric_samples")


def test_resample_last_forward_fills_for_less_than_five_minutes(spark):
    assert collect_values_by_second(
        timeseries.resample_last(make_series_df(spark, [(-30, 1.0)]))
    ) == dict.fromkeys(range(-30, 270, 15), 1.0)


def test_resample_last_handles_pre_epoch_timestamps(spark):
    epoch = -int(MIDNIGHT.timestamp())
    resampled_df = timeseries.resample_last(
        make_series_df(spark, [(epoch - 20, 1.0)]), step=10, lookback=30
    )
    assert collect_values_by_second(resampled_df) == dict.fromkeys(
        [epoch - 20, epoch - 10, epoch], 1.0
    )


@pytest.mark.parametrize(
    ("values", "rate"),
    [([100, 115, 130, 145], 1.0), ([10, 25, 5, 20], 0.75), ([3, 3, 3, 3], 0)],
)
def test_counter_rate_matches_hand_computed_values(spark, values, rate):
    rates = collect_values_by_second(
        timeseries.counter_rate(
            make_series_df(spark, list(zip([15, 30, 45, 60], values)))
        )
    )
    assert sorted(rates) == [30, 45, 60, 75, 90] and rates[60] == pytest.approx(rate)


def test_label_sets_that_serialize_identically_remain_separate_series(spark):
    series_df = make_series_df(
        spark,
        [(0, 1.0)],
        [{"a": "1,b=2"}, {"b": "2", "a": "1"}, {"a": "1", "c": "", "b": "2"}],
    )
    assert (
        collect_rows(timeseries.resample_last(series_df, lookback=1).select("labels"))
        == [("a=1,b=2",)] * 2
    )


def test_selector_pattern_must_match_full_metric_name(samples):
    matched_df = samples.filter(
        timeseries.selector(pattern="pg_u|fx_rate_usd_[a-j].*", instance="a", job=None)
    )
    assert set(collect_rows(matched_df.select("metric", "instance"))) == {
        ("fx_rate_usd_eur", "a"),
        ("fx_rate_usd_jpy", "a"),
    }


@pytest.mark.parametrize(
    "name", ["resample_last", "db_cache_hit_pct", "host_cpu_episodes"]
)
def test_results_are_independent_of_time_block_size(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(timeseries, "BLOCK", 45)
    result_df = getattr(monitoring, name)(spark, odd_folder)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, read_reference_sql(name), odd_folder)


@pytest.mark.parametrize(
    "panel", [hosts.gauges, databases.cache_hit_pct, exchange_rates.cross_rate]
)
def test_combining_metrics_adds_no_scan_or_shuffle(samples, panel):
    plan = physical_plan(panel(samples))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2


def test_metric_and_time_filters_are_pushed_down(spark, samples):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed = physical_plan(
            databases.status(samples, panels.dashboard_span(samples))
        ).split("PushedFilters")[1]
    assert "EqualTo(metric,pg_up)" in pushed and "GreaterThan(ts," in pushed


def test_host_dashboard_filters_by_instance_and_end_time(spark, samples, tmp_path):
    current_df = hosts.dashboard(
        samples, str(tmp_path), MIDNIGHT + timedelta(seconds=14), instance="b"
    )
    assert collect_rows(current_df.agg(F.collect_set("instance"), F.max("t"))) == [
        (["b"], MIDNIGHT.replace(tzinfo=None))
    ]
    cpu_df = (
        spark.read.parquet(f"{tmp_path}/host_series")
        .filter("panel = 'cpu_pct'")
        .select("instance", "t", "value")
    )
    assert_same_rows(
        cpu_df,
        hosts.cpu_pct(samples).filter(
            (F.col("instance") == "b") & (F.col("t") <= MIDNIGHT)
        ),
    )


def test_dashboard_uses_lookback_samples_before_six_hour_range(
    spark, samples, tmp_path
):
    exchange_rates.dashboard(
        samples,
        str(tmp_path),
        MIDNIGHT + timedelta(hours=6, minutes=2),
        currencies=["kzt"],
    )
    series_df = spark.read.parquet(f"{tmp_path}/fx_series")
    in_range = (F.col("currency") == "kzt") & (
        F.col("t") > MIDNIGHT + timedelta(minutes=2)
    )
    rate_change_df = exchange_rates.rate_change(samples).filter(in_range)
    cross_rate_df = (
        exchange_rates.cross_rate(samples)
        .filter(in_range)
        .filter("cross_rate IS NOT NULL")
        .drop("usd_rate")
    )
    for panel, expected_df in (
        ("rate_change", rate_change_df),
        ("cross_rate", cross_rate_df),
    ):
        assert not expected_df.isEmpty()
        assert_same_rows(
            series_df.filter(F.col("panel") == panel).select(*rate_change_df.columns),
            expected_df,
        )


def test_database_filter_keeps_server_wide_panels(samples, tmp_path):
    current_rows = databases.dashboard(
        samples, str(tmp_path), database="idle"
    ).collect()
    assert {row.labels for row in current_rows} == {"", "datname=idle"}
    assert {"status", "db_exporter_uptime", "blks_hit"} <= {
        row.panel for row in current_rows
    }


@pytest.mark.parametrize(
    "name",
    [
        "db_dashboard",
        "db_activity_rates",
        "host_dashboard",
        "resample_last",
        "db_gauges",
        "host_io_rates",
    ],
)
def test_partitions_scale_with_sample_count_and_scan_stages_do_not_aggregate(
    spark, monkeypatch, as_if_large, name
):
    cores = spark.sparkContext.defaultParallelism
    data_dir = data_folder("sf0.001")
    plans = []

    def capture_plan_and_write(df, *args, write_dataset=panels.write_dataset):
        plans.append(physical_plan(df))
        return write_dataset(df, *args)

    monkeypatch.setattr(panels, "write_dataset", capture_plan_and_write)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 600 // max(cores, 8))
    result_df = getattr(monitoring, name)(spark, data_dir)
    plan = plans[0] if plans else physical_plan(result_df)
    assert not any(
        "Aggregate" in fragment.split("Exchange")[-1]
        for fragment in plan.split("FileScan")[:-1]
    )
    assert max(map(int, re.findall(r"(\d+)\), REPARTITION", plan))) > max(cores, 8)
    assert_matches_sql(result_df, read_reference_sql(name), data_dir)


@pytest.fixture
def scraped(spark, tmp_path, monkeypatch, as_if_large):
    """Return a factory that creates enough samples per metric to require more tasks than there are cores."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1)

    def make_samples_df(metrics):
        base_row = {
            "job": "j",
            "instance": "i",
            "labels": {"datname": "shop", "mode": "idle"},
        }
        rows = [
            {
                **base_row,
                "metric": metric,
                "ts": MIDNIGHT + timedelta(seconds=15 * n),
                "value": 100.0 + 3 * n,
            }
            for metric in metrics
            for n in range(spark.sparkContext.defaultParallelism + 4)
        ]
        return read_table(
            spark, write_tables(tmp_path, {"metric_samples": rows}), "metric_samples"
        )

    return make_samples_df


def get_shuffle_origins(plan):
    """Return the shuffle origin of each Exchange in a physical plan."""
    return re.findall(r"Exchange .*, ([A-Z_]+), \[plan_id", plan)


@pytest.mark.parametrize(
    ("panel", "metric"),
    [
        (databases.activity_rates, "pg_stat_database_xact_commit"),
        (hosts.io_rates, "node_disk_reads_completed_total"),
    ],
)
def test_single_metric_rates_shuffle_only_with_explicit_partition_counts(
    scraped, panel, metric
):
    rates_df = panel(scraped([metric, metric]))
    assert get_shuffle_origins(physical_plan(rates_df)) == ["REPARTITION_BY_NUM"] * 2
    assert collect_values_by_second(rates_df)[60] == pytest.approx(0.2)


def test_host_dashboard_panels_shuffle_only_with_explicit_partition_counts(
    scraped, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_write(df, *args, write_dataset=panels.write_dataset):
        plans.append(physical_plan(df))
        return write_dataset(df, *args)

    monkeypatch.setattr(panels, "write_dataset", capture_plan_and_write)
    summed_metrics = [
        "node_cpu_seconds_total",
        "node_filesystem_size_bytes",
        "node_filesystem_free_bytes",
    ]
    current_df = hosts.dashboard(
        scraped(["node_load1", "node_disk_reads_completed_total", *summed_metrics]),
        f"{tmp_path}/out",
    )
    assert get_shuffle_origins(plans[0]) == ["REPARTITION_BY_NUM"] * 10
    assert sorted(row.panel for row in current_df.collect()) == [
        "cpu_pct",
        "disk_pct",
        "disk_read_ops",
        "load1",
    ]


def test_deduplication_buffers_samples_once_per_task(spark, as_if_large):
    points = [
        (-15, 1.0),
        (-15, 3.0),
        (-15, 3.0),
        (-15, float("nan")),
        (15, -2.0),
        (15, -4.0),
    ]
    resampled_df = timeseries.resample_last(make_series_df(spark, points), lookback=30)
    between_shuffles = physical_plan(resampled_df).split("Exchange")[1]
    assert len(re.findall(r"- (?:Sort|\w*HashAggregate)\b", between_shuffles)) == 1
    assert resampled_df.count() == 4 and collect_values_by_second(resampled_df) == {
        -15: 3.0,
        0: 3.0,
        15: -2.0,
        30: -2.0,
    }
