"""Entry points that run each corpus operator on ``(spark, data_dir)`` with its standard parameters.

Texts and token ids are reported as digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    importance_resampling,
    language_id,
    maxent_lm,
    minhash_dedup,
    sharding,
    substring_dedup,
)
from dealscope.llm.tables import read_corpus_table

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = 16


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = maxent_lm.train_maxent(docs.filter(~is_held_out))
    return maxent_lm.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans, and return word counts and a digest of each remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting those labelled good, and whether it is sampled."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = importance_resampling.fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return importance_resampling.score_and_select(docs, model)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page using a text model trained on the documents."""
    model = language_id.fit_text_model(read_corpus_table(spark, data_dir, "documents"))
    return language_id.identify_languages(
        read_corpus_table(spark, data_dir, "pages"), model
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's matches and connected component at a cosine similarity threshold of 0.9."""
    return embedding_dedup.find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and decoded text."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path(tokenizer_dir))
    return bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer, decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards balanced by row count."""
    sharded = sharding.shuffle_into_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS, stored=True
    )
    text = F.coalesce("text", F.lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 on word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return minhash_dedup.find_near_duplicates(docs, shingle_words=2, min_percent=80)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report which item matched."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


ALL = (
    language_model_scores,
    repeated_passages,
    quality_selection,
    page_languages,
    similar_embeddings,
    token_digests,
    shard_assignment,
    near_duplicate_groups,
    benchmark_contamination,
)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(directory, TOKENIZER_FILE)


def reference_sql(name: str) -> str:
    """Load a DuckDB reference query, which expects views named after the tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
