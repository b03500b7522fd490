"""Tables of windowed values that a stream updates until each window closes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.skew import repartition_by_keys, estimate_num_partitions
from dealscope.operators.timeseries import epoch_hour
from dealscope.runtime import map_concurrently
from dealscope.sources.warehouse import BatchTable, HourlyTable
from dealscope.streaming.feeds import list_previous_batches, commit_changes

# Open-window snapshots are retained for this many micro-batches so that in-flight readers can finish.
OPEN_WINDOW_SNAPSHOTS_RETAINED = 4


class WindowTable:
    """A table that writes closed windows once, partitioned by hour, and rewrites only the few open ones each batch.

    Change rows contain the ``keys``, the window end ``t``, a ``value``, and the ``received_at`` of the latest sample.

    Args:
        schema: DDL schema of the ``keys``.
        open_seconds: how long after its end a window can still be updated.
        summarize: transforms change rows into the table's output rows. Must preserve ``t``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        open_seconds: int,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._keys = keys
        self._open_seconds = open_seconds
        self._summary = summarize
        snapshot_schema = f"{schema}, t timestamp, value double, received_at timestamp, horizon bigint"
        self._open = BatchTable(spark, f"{path}/open", snapshot_schema)
        output_schema = summarize(self._open.read_batches()).schema.toDDL()
        self._closed = HourlyTable(spark, f"{path}/closed", output_schema, ["t"])

    def commit(self, changes: DataFrame, batch_name: str) -> None:
        """Finalize the windows behind the previous batch's watermark, and upsert ``changes`` into the rest."""
        previous_snapshot = self._open.read_batches(*list_previous_batches(batch_name))
        # Both event time and arrival time must have passed a window, so a single bad timestamp cannot close it.
        watermark_expr = (
            f"unix_seconds(least(max(received_at), max(t))) - {self._open_seconds}"
        )
        watermark = F.lit(
            previous_snapshot.selectExpr(
                f"greatest(max(horizon), {watermark_expr})"
            ).collect()[0][0]
        ).cast("bigint")
        is_closed = F.coalesce(F.unix_seconds("t") < watermark, F.lit(False))

        def write_closed_windows() -> None:
            self._closed.append(
                self._summary(previous_snapshot.filter(is_closed)).withColumn(
                    "hour", epoch_hour("t")
                ),
                batch_name,
            )

        versions = changes.withColumn("is_new", F.lit(True)).unionByName(
            previous_snapshot, allowMissingColumns=True
        )
        # Counting the changes would evaluate them twice, so estimate the partition count from the previous snapshot.
        open_windows = self._newest(
            versions.filter(~is_closed), estimate_num_partitions(previous_snapshot)
        ).withColumn("horizon", watermark)
        if self._open.holds(batch_name):
            commit_changes(self._open, changes, batch_name)
            return
        # The open-window snapshot is committed last, so its presence marks the batch as complete.
        with self._open.new_batch(batch_name) as pending_batch:
            map_concurrently(
                changes.sparkSession,
                lambda write: write(),
                [write_closed_windows, lambda: pending_batch.write(open_windows)],
            )
        self._open.retire(
            list_previous_batches(batch_name, OPEN_WINDOW_SNAPSHOTS_RETAINED + 1)[
                : 1 - OPEN_WINDOW_SNAPSHOTS_RETAINED
            ]
        )

    def read(self, hours: Iterable[int] | None = None) -> DataFrame:
        """Read the latest value of each window, optionally restricted to windows ending in the given epoch hours."""
        hours = None if hours is None else list(hours)
        latest_snapshot = self._open.read_batches(*self._open.batches()[-1:])
        # An in-progress batch may have closed windows that are still in the previous batch's snapshot.
        closed_windows = self._closed.read(hours).filter(
            F.unix_seconds("t") < latest_snapshot.select(F.max("horizon")).scalar()
        )
        open_windows = (
            latest_snapshot
            if hours is None
            else latest_snapshot.filter(epoch_hour("t").isin(hours))
        )
        return closed_windows.drop("hour").unionByName(self._summary(open_windows))

    def _newest(self, versions: DataFrame, num_partitions: int) -> DataFrame:
        """Return the latest version of each window. Partitioning by series and hour lets long keys compress well."""
        partition_keys = [*self._keys, "hour"]
        latest_exprs = [
            F.expr(f"max_by({column}, is_new IS TRUE) AS {column}")
            for column in ("value", "received_at")
        ]
        partitioned_df = repartition_by_keys(
            versions.withColumn("hour", epoch_hour("t")),
            partition_keys,
            num_partitions,
            from_scan=True,
        )
        return (
            partitioned_df.groupBy(*partition_keys, "t").agg(*latest_exprs).drop("hour")
        )
