"""Streaming ingestion of funding rounds, using the same rules as the batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealscope.operators.records import (
    REJECTION_SCHEMA,
    build_key_lookup,
    parse_records,
    distinct_parent_keys,
)
from dealscope.plans.loading import merge_records
from dealscope.runtime import materialize
from dealscope.schemas import CSV_RECORDS_SCHEMA, FUNDING_ROUNDS, OBJECTS, TableLayout
from dealscope.sources.key_index import read_candidate_keys
from dealscope.sources.warehouse import Warehouse
from dealscope.streaming.feeds import Feed, list_completed_stream_batches


def load_rounds(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Merge incoming funding round CSV records into the warehouse, one table batch per micro-batch.

    Records are validated against the objects stored at processing time. Replaying a committed micro-batch
    adds no rows, even for rounds without a key. Each micro-batch reads only the stored keys that could match
    its own, and small batches are compacted, so its cost does not grow with the age of the stream.
    """
    table = warehouse.table(FUNDING_ROUNDS)

    def read_existing_keys(layout: TableLayout, lookup_keys: DataFrame) -> DataFrame:
        return read_candidate_keys(
            warehouse.table(layout),
            lambda df: distinct_parent_keys(df, layout),
            lookup_keys,
        )

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.finish_merge()
        if not table.holds(batch_name):
            parsed_df = materialize(parse_records(batch_df, FUNDING_ROUNDS))
            parent_lookups = {
                OBJECTS: build_key_lookup(
                    read_existing_keys(OBJECTS, parsed_df.select("object_id"))
                )
            }
            existing_keys = read_existing_keys(
                FUNDING_ROUNDS, parsed_df.select(FUNDING_ROUNDS.key)
            )
            merge_records(
                parsed_df,
                FUNDING_ROUNDS,
                table,
                batch_name,
                existing_keys,
                parent_lookups,
            )
        table.compact(
            list_completed_stream_batches(table, batch_name),
            set_aside_schema=REJECTION_SCHEMA,
        )
        warehouse.refresh(FUNDING_ROUNDS)

    stream_df = feed.read(warehouse.spark, CSV_RECORDS_SCHEMA).filter(
        F.col("file_name") == FUNDING_ROUNDS.file_name
    )
    return feed.start(stream_df, merge_batch)
