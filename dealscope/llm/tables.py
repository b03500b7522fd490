"""Schemas and reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its stored schema, which may have wider types and more columns than ``CORPUS_SCHEMAS``.

    Also sets the session's Arrow batch size to 4 MB unless it is already configured. At Spark's 64 MB default,
    several batches per task would use more off-heap memory than the operators themselves.
    """
    if table_name not in CORPUS_SCHEMAS:
        raise ValueError(
            f"{table_name!r} is none of the corpus tables {sorted(CORPUS_SCHEMAS)}"
        )
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
