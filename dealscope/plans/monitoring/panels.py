"""Panel evaluation, refresh and threshold band logic shared by the three dashboards."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.numbers import band
from dealscope.operators import timeseries
from dealscope.operators.frames import union_all
from dealscope.operators.timeseries import TimeRange
from dealscope.sources.exports import write_dataset

DASHBOARD_SECONDS = 6 * 3600
# Maximum lookback window across all panels.
LOOKBACK_SECONDS = 600
MEGABYTE = 1024 * 1024

PANEL_COLUMNS = ("panel", "job", "instance", "labels", "t")


@dataclass(frozen=True)
class Panel:
    """A panel that computes a value per series and step from one metric, or from two with matching labels.

    Attributes:
        formula: function that takes one column per metric. Defaults to the identity function.
        job: if set, include only series from this job.
        having: if set, include only series that have this label.
    """

    name: str
    metrics: tuple[str, ...]
    formula: Callable[..., Column] = lambda value: value
    job: str | None = None
    having: str | None = None

    def takes(self) -> Column:
        """Return a predicate that matches the raw samples used by this panel."""
        condition = timeseries.selector(self.metrics, job=self.job)
        return (
            condition & timeseries.label(self.having).isNotNull()
            if self.having
            else condition
        )


def age(moment: Column) -> Column:
    """Return the seconds elapsed from ``moment`` (epoch seconds) to the step time, independent of wall-clock time."""
    return F.unix_seconds("t") - moment


def megabytes(value: Column) -> Column:
    return value / MEGABYTE


def rounded_band(value: Column, thresholds: Sequence[float]) -> Column:
    """Return a value's threshold band, rounding first so that floating-point error cannot change the result."""
    return band(F.round(value, 6), thresholds)


def evaluate_gauge_panels(samples: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    """Evaluate panels on the latest metric values in a single scan. Each sample is assigned to at most one panel."""
    return _apply_formulas(
        timeseries.resample_last(_select_operands(samples, panels), together="side"),
        panels,
    )


def evaluate_rate_panels(
    samples: DataFrame,
    panels: Sequence[Panel],
    window: int = timeseries.RATE_WINDOW_SECONDS,
) -> DataFrame:
    """Evaluate panels on counter rates in a single scan. Each sample is assigned to at most one panel."""
    return _apply_formulas(
        timeseries.counter_rate(
            _select_operands(samples, panels), window, together="side"
        ),
        panels,
    )


def _select_operands(samples: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    predicates = [panel.takes() for panel in panels]
    panel_name = F.coalesce(
        *[F.when(predicate, panel.name) for predicate, panel in zip(predicates, panels)]
    )
    operand_index = (
        F.col("metric")
        .isin([metric for panel in panels for metric in panel.metrics[1:]])
        .cast("int")
    )
    matched_samples = samples.filter(reduce(or_, predicates))
    return timeseries.to_series(
        matched_samples, panel_name.alias("panel"), operand_index.alias("side")
    ).drop("metric")


def _apply_formulas(series: DataFrame, panels: Sequence[Panel]) -> DataFrame:
    if any(len(panel.metrics) > 1 for panel in panels):
        single_metric_panels = [
            panel.name for panel in panels if len(panel.metrics) == 1
        ]
        has_all_operands = F.col("panel").isin(single_metric_panels) | F.expr(
            "left IS NOT NULL AND right IS NOT NULL"
        )
        series, operands = timeseries.pair_series(series, "side").filter(
            has_all_operands
        ), [F.col("left"), F.col("right")]
    else:
        operands = [F.col("value")]
    value_exprs = [
        F.when(
            F.col("panel") == panel.name, panel.formula(*operands[: len(panel.metrics)])
        )
        for panel in panels
    ]
    return series.select(*PANEL_COLUMNS, F.coalesce(*value_exprs).alias("value"))


@dataclass(frozen=True)
class Dashboard:
    """Display configuration for a dashboard's panels.

    Attributes:
        keys: the columns that identify a series. Keys missing from a panel are filled with ''.
        thresholds: the lower bounds of each panel's bands.
        no_value: per-panel default for series with no numeric values. Without a default, such series are dropped.
    """

    name: str
    keys: tuple[str, ...]
    thresholds: Mapping[str, Sequence[float]]
    no_value: Mapping[str, float] = field(default_factory=dict)

    def refresh(
        self, panel_dfs: Iterable[DataFrame], span: TimeRange, output: str
    ) -> DataFrame:
        """Write the panel series within ``span``, then write and return their current values with threshold bands."""
        series = (
            union_all(panel_dfs)
            .filter(span.covers("t"))
            .fillna("", self.keys)
            .select(*self.keys, "t", "value")
        )
        series = write_dataset(series, output, f"{self.name}_series")

        panel_col = F.col("panel")
        display_value = F.coalesce(
            "value",
            *[
                F.when(panel_col == name, value)
                for name, value in self.no_value.items()
            ],
        )
        band_exprs = [
            F.when(panel_col == name, rounded_band(F.col("value"), bounds))
            for name, bounds in self.thresholds.items()
        ]
        current_values = (
            timeseries.latest_values(series)
            .withColumn("value", display_value)
            .filter("value IS NOT NULL")
            .select(
                *self.keys,
                "t",
                "value",
                F.coalesce(*band_exprs, F.lit(0)).alias("band"),
            )
        )
        return write_dataset(current_values, output, f"{self.name}_current")


def dashboard_span(samples: DataFrame, end: datetime | None = None) -> TimeRange:
    """Return the six-hour range ending at ``end`` (UTC if timezone-naive), or at the latest sample by default."""
    if end is None:
        return TimeRange.latest(samples, DASHBOARD_SECONDS)
    return TimeRange.ending(
        end.replace(tzinfo=end.tzinfo or timezone.utc).timestamp(), DASHBOARD_SECONDS
    )


def filter_samples_for_span(samples: DataFrame, span: TimeRange) -> DataFrame:
    """Filter samples to ``span`` plus the lookback window. Literal bounds allow predicate pushdown."""
    if "hour" in samples.columns:
        samples = samples.filter(F.col("hour").isin(*span.hours(LOOKBACK_SECONDS)))
    return samples.filter(span.covers("ts", LOOKBACK_SECONDS))


def with_panel_name(series: DataFrame, panel_name: str) -> DataFrame:
    return series.withColumn("panel", F.lit(panel_name))
