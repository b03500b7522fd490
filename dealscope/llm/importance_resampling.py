"""Importance resampling to select documents that resemble a target corpus.

The target and raw corpora are each modelled as a bag of hashed n-grams (unigrams, bigrams and word suffixes). A
document's importance weight is the ratio of its probabilities under the two models. Taking the top k log weights
after adding Gumbel noise samples without replacement in proportion to the weights (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import (
    Batches,
    hash_sample,
    split_batches,
    sum_partition_arrays,
    make_text_udf,
)
from dealscope.llm.text_arrays import (
    TokenizedTexts,
    combine,
    split_words,
    sum_per_text,
    text_bytes,
)
from dealscope.operators.ordering import with_position
from dealscope.runtime import materialize, scratch_scope

# Smoothing pseudocount: a bucket's observed ratio gets half weight when its expected target count equals this value.
SMOOTHING = 20


@dataclass(frozen=True)
class ImportanceModel:
    """Fitted model for computing importance weights and choosing the sample size.

    Attributes:
        log_ratios: the log ratio of target probability to raw probability for each bucket.
        bad_share: the fraction of labelled documents that are low quality.
        bad_examples: the ``doc_id`` values of a bounded sample of those documents.
    """

    log_ratios: Broadcast
    bad_share: float
    bad_examples: DataFrame

    def log_weight(self, text: Column) -> Column:
        """Return the natural log of the full text's importance weight, or 0 if it is null or has no words."""
        log_ratios = self.log_ratios

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            word_log_ratios = log_ratios.value[
                _ngram_buckets(words, len(log_ratios.value))
            ].sum(axis=0)
            return pa.array(sum_per_text(word_log_ratios, words.offsets))

        return make_text_udf(compute_log_weights, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_buckets: int = 1 << 18,
    max_examples: int = 200_000,
) -> ImportanceModel:
    """Fit the raw model on all ``docs`` and the target model on those with ``quality`` 1 in ``labels``.

    Samples at most ``max_examples`` ids from each class (good and bad). Labels with a null id or quality are ignored,
    and duplicate labels for an id resolve to the lowest quality. Without target text, all weights are 1.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    is_good = F.col("quality") == 1

    def count_ngrams(totals: np.ndarray, batches: Batches) -> None:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            bucket_ids = _ngram_buckets(words, n_buckets)
            in_target = np.repeat(
                batch["is_target"].is_valid().to_numpy(zero_copy_only=False),
                words.counts,
            )
            np.add.at(totals[0], bucket_ids.ravel(), 1)
            np.add.at(totals[1], bucket_ids[:, in_target].ravel(), 1)

    with scratch_scope(docs.sparkSession) as keep:
        doc_labels = materialize(doc_labels)
        bad_share = doc_labels.agg(
            F.zeroifnull(F.avg((~is_good).cast("double")))
        ).first()[0]
        bad_examples = keep(
            hash_sample(doc_labels.filter(~is_good), "doc_id", max_examples).select(
                "doc_id"
            )
        )
        target_ids = hash_sample(doc_labels.filter(is_good), "doc_id", max_examples)
        target_ids = F.broadcast(
            target_ids.select("doc_id", F.lit(True).alias("is_target"))
        )
        raw_counts, target_counts = sum_partition_arrays(
            docs.select("doc_id", "text").join(target_ids, "doc_id", "left"),
            count_ngrams,
            (2, n_buckets),
        )
    return ImportanceModel(
        docs.sparkSession.sparkContext.broadcast(
            _log_ratios(raw_counts, target_counts)
        ),
        bad_share,
        bad_examples,
    )


def score_and_select(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Score documents and flag an importance-weighted sample of ``k`` of them.

    By default ``k`` minimises the estimated number of misclassified documents, based on the ranks of the model's
    bad examples in ``docs``. If ``docs`` contains none of those examples, all documents are selected.

    Returns each row's ``doc_id``, ``log_weight``, ``gumbel_key`` and ``kept``. The noise is a hash of the seed,
    id and text, so the sample is independent of partitioning. Rows with a null id are sampled like any other.
    Duplicate rows tie, and all rows tied with the k-th are kept.
    """
    scored = _compute_importance_weights(docs, model, seed)
    return scored.withColumn(
        "kept", F.col("gumbel_key") >= _find_kth_largest_key(scored, model, k)
    )


def resample(
    docs: DataFrame, model: ImportanceModel, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`score_and_select` keeps, preserving all columns.

    The texts are scored a second time, which is cheaper than shuffling them for a join.
    """
    with scratch_scope(docs.sparkSession):
        threshold = _find_kth_largest_key(
            _compute_importance_weights(docs, model, seed), model, k
        )
    return docs.filter(
        model.log_weight(F.col("text")) + _gumbel_noise(seed) >= threshold
    )


def _ngram_buckets(words: TokenizedTexts, n_buckets: int) -> np.ndarray:
    """Return three rows of bucket ids: for each word, the bigram ending at it, and its two-byte suffix.

    All bigrams of a repeated word share one bucket, so repetition is detected regardless of the word. Suffixes
    capture case and punctuation even for words too rare to be informative on their own.
    """
    hashes = words.hashes()
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[words.offsets[:-1][words.counts > 0]] = 0
    bigrams = np.where(previous_hashes == hashes, 0, combine(previous_hashes, hashes))
    data, offsets = text_bytes(words.vocabulary)
    data = np.append(data, np.uint8(0))
    ends = offsets[1:]
    suffixes = combine(
        data[ends - 1].astype(np.uint64), data[np.maximum(ends - 2, offsets[:-1])]
    )
    return (np.stack([hashes, bigrams, suffixes[words.codes]]) % n_buckets).view(
        np.int64
    )


def _log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Compute per-bucket log ratios, smoothing target counts towards the raw model so unseen buckets are neutral."""
    raw_model = (raw_counts + 1 / len(raw_counts)) / (raw_counts.sum() + 1)
    target_model = (
        raw_model
        * (target_counts + SMOOTHING)
        / (target_counts.sum() * raw_model + SMOOTHING)
    )
    return np.log(target_model / target_model.sum() / raw_model).round(9)


def _gumbel_noise(seed: int) -> Column:
    bits = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "text")
    return -F.log(-F.log((F.shiftrightunsigned(bits, 12) + 0.5) / 2.0**52))


def _compute_importance_weights(
    docs: DataFrame, model: ImportanceModel, seed: int
) -> DataFrame:
    log_weight = model.log_weight(F.col("text"))
    scored = materialize(
        docs.select(
            "doc_id", log_weight.alias("log_weight"), _gumbel_noise(seed).alias("noise")
        )
    )
    return scored.select(
        "doc_id",
        "log_weight",
        (F.col("log_weight") + F.col("noise")).alias("gumbel_key"),
    )


def _find_kth_largest_key(
    scored: DataFrame, model: ImportanceModel, k: int | None
) -> float:
    """Find the k-th largest Gumbel key with a distributed sort, since k may cover most of the corpus."""
    ranked = with_position(
        scored.select("doc_id", "gumbel_key"), [F.desc("gumbel_key")]
    )
    n_rows = scored.count()
    k = _estimate_optimal_k(ranked, n_rows, model) if k is None else min(k, n_rows)
    return (
        ranked.filter(F.col("position") == k - 1).collect()[0].gumbel_key
        if k > 0
        else inf
    )


def _estimate_optimal_k(ranked: DataFrame, n_rows: int, model: ImportanceModel) -> int:
    """Estimate the cutoff that maximises the number of good documents kept minus the number of bad ones kept.

    Each bad example represents an equal share of all bad documents. Good examples are not used: the target model
    was trained on them, so they rank higher than comparable unseen documents.
    """
    bad_ranks = (
        ranked.join(F.broadcast(model.bad_examples), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("position"))
    )
    cutoffs = np.append(np.sort(bad_ranks.toArrow().column(1).to_numpy()), n_rows)
    expected_bad_counts = np.linspace(0, model.bad_share * n_rows, len(cutoffs))
    return int(cutoffs[np.argmax(cutoffs - 2 * expected_bad_counts)])
