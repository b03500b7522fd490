"""A streaming file source and helpers for idempotent micro-batch writes."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealscope.runtime import scratch_scope
from dealscope.sources.warehouse import MERGED_PREFIX, BatchTable

_NUMBER_DIGITS = 12


@dataclass(frozen=True)
class Feed:
    """A stream of Parquet files arriving in ``folder``, with the ``checkpoint`` location of its single consumer.

    A rates or current-values table is tied to its job's checkpoint: always reset the two together.

    Attributes:
        every_seconds: trigger interval. If unset, the job processes all available files and then stops.
        files_per_batch: maximum number of files per micro-batch, processed oldest first.
    """

    folder: str
    checkpoint: str
    every_seconds: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(schema).options(**options).parquet(self.folder)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and a name that is stable across replays.

        Names sort in batch order and are unique across jobs with different checkpoints. Scratch tables are
        scoped to their micro-batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, f"{batch_id:0{_NUMBER_DIGITS}d}-{query_id}")

        trigger = (
            {"processingTime": f"{self.every_seconds} seconds"}
            if self.every_seconds
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def parse_batch_number(batch_name: str) -> int:
    return int(batch_name[:_NUMBER_DIGITS])


def list_previous_batches(batch_name: str, count: int = 1) -> list[str]:
    """Return the names of up to ``count`` micro-batches immediately preceding ``batch_name``."""
    current_id = parse_batch_number(batch_name)
    return [
        f"{batch_id:0{_NUMBER_DIGITS}d}{batch_name[_NUMBER_DIGITS:]}"
        for batch_id in range(max(current_id - count, 0), current_id)
    ]


def commit_changes(table: BatchTable, changes: DataFrame, batch_name: str) -> None:
    """Commit a stateful micro-batch idempotently. A replayed batch is still evaluated to update the state store."""
    if table.holds(batch_name):
        changes.write.format("noop").mode("append").save()
    else:
        table.append(changes, batch_name)


def list_completed_stream_batches(table: BatchTable, current_batch: str) -> list[str]:
    """Return the completed batches written by streaming jobs, which are safe to compact."""
    stream_batch_pattern = re.compile(
        rf"\d{{{_NUMBER_DIGITS}}}-[0-9a-f-]{{36}}|{re.escape(MERGED_PREFIX)}[0-9a-f]{{32}}"
    )
    return [
        name
        for name in table.batches()
        if name != current_batch and stream_batch_pattern.fullmatch(name)
    ]
