"""Metric time series on a regular grid: forward filling, counter rates and cross-series operations.

A *series frame* has one row per sample (``ts``, ``value``) and a *vector* has one row per grid step
(``t``, ``value``). In both, the remaining columns form the series key. Steps are multiples of the
step length since the epoch, so results do not depend on the session time zone.

Series are processed in time blocks, each including the few earlier samples its lookback needs. This limits
a task to one block of a series at a time, however long the series is. The task count scales with the sample count.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dealscope.operators.skew import repartition_by_keys, estimate_num_partitions

# Durations in seconds.
STEP_SECONDS = 15
LOOKBACK_SECONDS = 300
RATE_WINDOW_SECONDS = 60
BLOCK = 3600
CHUNK_SECONDS = 300
SECONDS_PER_HOUR = 3600

MICROS_PER_SECOND = 1_000_000
SERIES_KEY_COLUMNS = ("metric", "job", "instance", "labels")
SERIES_SCHEMA = (
    "label_set bigint, metric string, job string, instance string, labels string"
)


@dataclass(frozen=True)
class TimeRange:
    """The grid steps in ``(start, end]``, in epoch seconds."""

    start: int
    end: int

    @classmethod
    def ending(cls, end: float, seconds: int, step: int = STEP_SECONDS) -> TimeRange:
        """Return the range of length ``seconds`` that ends at ``end``, rounded down to a step."""
        aligned_end = int(end // step) * step
        return cls(aligned_end - seconds, aligned_end)

    @classmethod
    def latest(
        cls, samples: DataFrame, seconds: int, step: int = STEP_SECONDS
    ) -> TimeRange:
        """Return the range of length ``seconds`` up to the latest sample, or an empty range if there is none.

        If the table is partitioned by ``hour``, only the latest non-empty partition is scanned.
        """
        if "hour" in samples.columns:
            hours = {
                int(hour)
                for file in samples.inputFiles()
                for hour in re.findall(r"/hour=(-?\d+)/", file)
            }
            partitions = (
                samples.filter(F.col("hour") == hour)
                for hour in sorted(hours, reverse=True)
            )
            samples = next(
                (partition for partition in partitions if not partition.isEmpty()),
                samples,
            )
        latest_micros = samples.agg(F.unix_micros(F.max("ts"))).first()[0]
        return (
            cls(0, 0)
            if latest_micros is None
            else cls.ending(latest_micros // MICROS_PER_SECOND, seconds, step)
        )

    @classmethod
    def around(cls, samples: DataFrame, max_ranges: int) -> list[TimeRange]:
        """Return up to ``max_ranges`` minute-aligned ranges that cover every ``ts``, split at the longest gaps."""
        minute_ends = samples.selectExpr(
            f"60 * ({_floor_div('unix_micros(ts) - 1', 60 * MICROS_PER_SECOND)} + 1)"
        ).distinct()
        minute_ends = sorted(end for (end,) in minute_ends.collect())
        gaps = [
            (minute_ends[i] - minute_ends[i - 1], i) for i in range(1, len(minute_ends))
        ]
        splits = sorted(
            i for gap, i in sorted(gaps, reverse=True)[: max_ranges - 1] if gap > 60
        )
        return [
            cls(minute_ends[start] - 60, minute_ends[stop - 1])
            for start, stop in zip([0, *splits], [*splits, len(minute_ends)])
            if stop
        ]

    def hours(self, lookback: int = 0) -> range:
        """Return the epoch hours that overlap the interval matched by :meth:`covers`."""
        return range(
            (self.start - lookback) // SECONDS_PER_HOUR,
            self.end // SECONDS_PER_HOUR + 1,
        )

    def covers(self, column: str, lookback: int = 0) -> Column:
        """Return a predicate for timestamps in the range or up to ``lookback`` seconds before it."""
        start_ts = f"timestamp_seconds({self.start - lookback})"
        end_ts = f"timestamp_seconds({self.end})"
        return F.expr(f"{column} > {start_ts} AND {column} <= {end_ts}")

    def grid(self, spark: SparkSession, step: int = STEP_SECONDS) -> DataFrame:
        """Return one row per step ``t``."""
        steps = spark.range(self.start // step + 1, self.end // step + 1)
        return steps.selectExpr(f"timestamp_seconds(id * {step}) AS t")


def epoch_hour(column: str) -> Column:
    """Convert a timestamp to hours since the epoch, rounded down."""
    return F.expr(
        _floor_div(f"unix_micros({column})", SECONDS_PER_HOUR * MICROS_PER_SECOND)
    )


def label(name: str) -> Column:
    """Return a raw sample's label value, or null if it is missing or empty."""
    return (
        F.col(name)
        if name in ("job", "instance")
        else F.nullif(F.col("labels")[name], F.lit(""))
    )


def selector(
    metrics: Collection[str] | None = None,
    pattern: str | None = None,
    **labels: str | None,
) -> Column:
    """Build a filter for raw samples whose metric is in ``metrics`` and fully matches ``pattern``.

    Samples must also have the given ``labels``. Labels set to None are ignored.
    """
    condition = F.lit(True) if metrics is None else F.col("metric").isin(*metrics)
    if pattern is not None:
        condition &= F.col("metric").rlike(rf"\A(?:{pattern})\z")
    for name, value in labels.items():
        if value is not None:
            condition &= label(name) == value
    return condition


def is_counter() -> Column:
    """Return whether a sample's metric is a monotonic counter, based on exporter naming conventions."""
    return F.col("metric").endswith("_total") | F.col("metric").startswith(
        "pg_stat_database_"
    )


def is_finite_sample() -> Column:
    """Return whether a sample's value is finite. NaN is excluded because Spark sorts it above infinity."""
    return F.expr("value > double('-inf') AND value < double('inf')")


def to_series(samples: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Convert finite raw samples to a series frame, adding ``extra_keys`` to the series key.

    ``labels`` is serialized as comma-separated name=value pairs, sorted by name and without empty labels.
    Values may contain commas, so the ``label_set`` hash distinguishes label sets that serialize identically.
    """
    # An empty label produces a null pair, which both array_join and xxhash64 skip.
    pairs_sql = "transform(sort_array(map_keys(labels)), name -> name || '=' || nullif(labels[name], '')) AS pairs"
    label_hash = F.expr("xxhash64(job, instance, pairs) AS label_set")
    label_text = F.expr("array_join(pairs, ',') AS labels")
    valid_df = samples.filter(is_finite_sample()).selectExpr("*", pairs_sql)
    return valid_df.select(
        label_hash, "metric", "job", "instance", label_text, *extra_keys, "ts", "value"
    )


def resample_last(
    series: DataFrame,
    step: int = STEP_SECONDS,
    lookback: int = LOOKBACK_SECONDS,
    together: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the latest value in ``(t - lookback, t]`` for each series and step t.

    Series that differ only in the ``together`` column are co-partitioned, so pairing them needs no shuffle.
    Pass ``tasks`` if the samples were already counted with :func:`estimate_num_partitions`.
    """
    blocks, keys, window_spec = _assign_time_blocks(
        series, step, lookback, together, tasks or estimate_num_partitions(series)
    )
    next_sample_at = F.lead("at").over(window_spec)
    intervals = blocks.withColumn(
        "until", F.least(next_sample_at, F.expr(f"at + {lookback * MICROS_PER_SECOND}"))
    )
    return _explode_to_steps(intervals, "until", step).selectExpr(
        *keys, "timestamp_micros(step) AS t", "value"
    )


def counter_rate(
    series: DataFrame,
    window: int = RATE_WINDOW_SECONDS,
    step: int = STEP_SECONDS,
    together: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the per-second rate for each counter and step t with at least two samples in ``(t - window, t]``.

    A decrease is treated as a counter reset to zero. See :func:`resample_last` for ``together`` and ``tasks``.
    """
    blocks, keys, window_spec = _assign_time_blocks(
        series, step, window, together, tasks or estimate_num_partitions(series)
    )
    lagged_df = blocks.withColumns(
        {
            "prior_at": F.lag("at").over(window_spec),
            "prior": F.lag("value").over(window_spec),
        }
    )
    # Explode samples into their windows only after the last shuffle.
    windows = _explode_to_steps(
        lagged_df, f"at + {window * MICROS_PER_SECOND}", step
    ).groupBy(*keys, "step")
    summaries = windows.agg(
        F.expr("count(*) AS samples"),
        F.expr("min(at) AS first_at"),
        F.expr("max(at) AS last_at"),
        F.expr("min_by(value, at) AS first"),
        F.expr("max_by(value, at) AS last"),
        F.expr(
            f"sum(IF(value < prior AND prior_at > step - {window * MICROS_PER_SECOND}, prior, 0)) AS lost"
        ),
    )
    return extrapolate_rate(summaries, keys, window)


def extrapolate_rate(
    summaries: DataFrame, keys: Sequence[str], window: int
) -> DataFrame:
    """Convert per-window counter summaries to a vector of rates.

    A summary has the window end (``step``), the number of ``samples``, the ``first`` and ``last`` values
    with their timestamps in microseconds, and the counts ``lost`` to resets. The increase is extrapolated to
    the window boundaries, or by half the average sample interval where the series appears to start or end.
    The counter is never extrapolated below zero.
    """

    def build_extrapolation_sql(distance: str) -> str:
        # distance >= 1.1 * average sample interval, in integer arithmetic so the threshold is exact
        return f"IF(10 * ({distance}) * (samples - 1) >= 11 * span, span / (samples - 1) / 2, {distance})"

    head_sql = build_extrapolation_sql(
        f"first_at - step + {window * MICROS_PER_SECOND}"
    )
    tail_sql = build_extrapolation_sql("step - last_at")
    extrapolated_df = (
        summaries.filter("samples >= 2")
        .selectExpr("*", "last - first + lost AS rise", "last_at - first_at AS span")
        .selectExpr("*", f"{head_sql} AS head", f"{tail_sql} AS tail")
    )
    capped_head_sql = (
        "IF(rise > 0 AND first >= 0, least(head, span * first / rise), head)"
    )
    rate_sql = f"rise * (span + {capped_head_sql} + tail) / span / {window} AS value"
    return extrapolated_df.selectExpr(*keys, "timestamp_micros(step) AS t", rate_sql)


def pair_series(vector: DataFrame, side_col: str) -> DataFrame:
    """Pivot series that differ only in ``side_col`` (0 or 1) into ``left`` and ``right`` columns at each step.

    A missing side is null.
    """
    keys = [column for column in vector.columns if column not in (side_col, "value")]
    return vector.groupBy(*keys).agg(
        F.expr(f"max(IF({side_col} = 0, value, NULL)) AS left"),
        F.expr(f"max(IF({side_col} = 1, value, NULL)) AS right"),
    )


def group_series(vector: DataFrame, keys: Sequence[str], tasks: int) -> GroupedData:
    """Group series by ``keys`` and step, using ``tasks`` as the partition count estimated from their samples."""
    return repartition_by_keys(vector, [*keys, "t"], tasks).groupBy(*keys, "t")


def fill_missing_steps(vector: DataFrame, grid: DataFrame, default: float) -> DataFrame:
    """Fill ``grid`` steps that are missing from the vector with ``default`` and flag them as ``absent``."""
    fill_exprs = {
        "absent": F.col("value").isNull(),
        "value": F.coalesce("value", F.lit(default)),
    }
    return grid.join(vector, "t", "left").withColumns(fill_exprs)


def latest_values(vector: DataFrame) -> DataFrame:
    """Return each series' latest non-null, non-NaN value and its step, or null at its last step if it has none."""
    keys = [column for column in vector.columns if column not in ("t", "value")]
    valid_ts = "IF(value IS NULL OR isnan(value), NULL, t)"
    return vector.groupBy(*keys).agg(
        F.expr(f"coalesce(max({valid_ts}), max(t)) AS t"),
        F.expr(f"max_by(value, {valid_ts}) AS value"),
    )


def find_consecutive_runs(vector: DataFrame, step: int = STEP_SECONDS) -> DataFrame:
    """Return each series' maximal runs of consecutive steps: ``first_t``, ``last_t``, ``n_steps`` and ``peak``.

    Runs are found within blocks first. Only those that touch a block boundary, at most two per block,
    are then merged across the whole series.
    """
    keys = [column for column in vector.columns if column not in ("t", "value")]
    block_size = _steps_per_block(step)
    step_index = f"unix_seconds(t) div {step}"
    steps = vector.selectExpr(
        *keys, f"{step_index} AS first", f"{step_index} AS last", "value AS peak"
    )
    block_runs = _merge_runs(steps, keys, _floor_div("first", block_size))
    on_boundary = f"pmod(first, {block_size}) = 0 OR pmod(last + 1, {block_size}) = 0"
    return _merge_runs(block_runs, keys, f"IF({on_boundary}, NULL, first)").selectExpr(
        *keys,
        f"timestamp_seconds(first * {step}) AS first_t",
        f"timestamp_seconds(last * {step}) AS last_t",
        "last - first + 1 AS n_steps",
        "peak",
    )


def label_values(samples: DataFrame) -> DataFrame:
    """Return the distinct values of each metric's labels, with first-seen and last-seen timestamps."""
    labels = "concat(map_entries(labels), map_entries(map('job', job, 'instance', instance)))"
    return (
        samples.selectExpr("metric", f"inline({labels}) AS (label, label_value)", "ts")
        .filter("label_value <> ''")
        .groupBy("metric", "label", "label_value")
        .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )


def _assign_time_blocks(
    series: DataFrame, step: int, lookback: int, together: str | None, tasks: int
) -> tuple[DataFrame, list[str], WindowSpec]:
    """Deduplicate samples and assign each to every ``block`` that has a step within ``lookback`` seconds after it.

    Deduplication keeps the largest value per series and timestamp ``at``, and runs before partitioning by block.
    Duplicates are rare, so samples are first repartitioned into short time chunks of a series: a map-side
    aggregate would hold its whole file split in memory. Sort-based deduplication then needs one copy of
    a task's rows, whereas an aggregate would fill two hash tables.
    """
    series_keys = [column for column in series.columns if column not in ("ts", "value")]
    samples = series.select(*series_keys, F.unix_micros("ts").alias("at"), "value")
    # Hash the keys into one column: it sorts fast, and Spark can lose track of a partitioning with a constant key.
    chunk_key = F.xxhash64(
        *series_keys, F.expr(f"at div {CHUNK_SECONDS * MICROS_PER_SECOND}")
    )
    chunks = repartition_by_keys(
        samples.withColumn("piece", chunk_key), ["piece"], tasks, from_scan=True
    )
    row_number = F.row_number().over(
        Window.partitionBy("piece", "at", *series_keys).orderBy(F.desc("value"))
    )
    deduplicated_df = (
        chunks.withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("piece", "_place")
    )
    block_micros = _steps_per_block(step) * step * MICROS_PER_SECOND
    first_block = _floor_div("at", block_micros)
    last_block = _floor_div(f"at + {lookback * MICROS_PER_SECOND - 1}", block_micros)
    keys = [*series_keys, "block"]
    blocks = deduplicated_df.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS block"
    )
    partitioned_df = repartition_by_keys(
        blocks, [key for key in keys if key != together], tasks
    )
    return partitioned_df, keys, Window.partitionBy(*keys).orderBy("at")


def _explode_to_steps(blocks: DataFrame, end_sql: str, step: int) -> DataFrame:
    """Explode each sample into one row per ``step`` of its block in ``[at, end_sql)``, in microseconds."""
    step_micros = step * MICROS_PER_SECOND
    block_micros = _steps_per_block(step) * step_micros
    bounded_df = blocks.selectExpr(
        "*",
        f"greatest(at + pmod(-at, {step_micros}), block * {block_micros}) AS first_step",
        f"least({end_sql}, (block + 1) * {block_micros}) - 1 AS step_limit",
    )
    steps_sql = f"explode(sequence(first_step, step_limit, {step_micros}L)) AS step"
    return bounded_df.filter("first_step <= step_limit").selectExpr("*", steps_sql)


def _merge_runs(runs: DataFrame, keys: Sequence[str], partition_sql: str) -> DataFrame:
    """Merge adjacent runs that share a series key and a ``partition_sql`` value.

    Uses gaps and islands: the last step minus the cumulative step count is constant across adjacent runs.
    """
    cumulative_steps = F.sum(F.expr("last - first + 1")).over(
        Window.partitionBy(*keys, "part").orderBy("first")
    )
    return (
        runs.withColumn("part", F.expr(partition_sql))
        .withColumn("run", F.col("last") - cumulative_steps)
        .groupBy(*keys, "part", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("peak").alias("peak"),
        )
    )


def _steps_per_block(step: int) -> int:
    return max(BLOCK // step, 1)


def _floor_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) - pmod({dividend}, {divisor})) div {divisor}"
