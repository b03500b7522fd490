"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and tokenisation.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with the labels and the benchmark.
All stages except the last return the columns of ``docs``. Handling of nulls, duplicate rows and extra columns
follows the underlying operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (
    bpe,
    decontamination,
    importance_resampling,
    minhash_dedup,
    secret_scan,
)
from dealscope.llm.queries import tokenizer_path
from dealscope.llm.tables import read_corpus_table
from dealscope.runtime import scratch_scope


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample documents, keeping a fraction equal to that labelled good, or all if there are no labels."""
    model = importance_resampling.fit_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return importance_resampling.resample(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each group's lowest id and all texts without words."""
    return minhash_dedup.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for non-null texts. No rows are dropped."""
    model = secret_scan.fit_secret_model(secret_scan.label_samples(docs))
    length = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return secret_scan.redact_secrets(docs, model).withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and the decoded text's SHA-256. Null texts have no tokens."""
    encoded = bpe.encode_documents(
        docs, bpe.load_tokenizer(spark, tokenizer_path()), decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", select_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with scratch_scope(spark) as materialize_result:
        for _, stage in filters:
            with scratch_scope(spark) as materialize_stage:
                docs = materialize_stage(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir))
