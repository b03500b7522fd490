"""A hashed maximum-entropy language model with a class-factored softmax.

The model multiplies a smoothed unigram distribution by context-dependent factors::

    P(word | context) = P(class | context) * P(column | class, context) * P(word | class, column)

Classes are word frequency bins. Within a class, a frequent word has its own weight column and rarer words
with similar suffixes share one, so both softmaxes are small and exact. Every n-gram or skip-gram feature
of the context is hashed to one row of weights (Mikolov et al., "Strategies for Training Large Scale Neural
Network Language Models", 2011). Each task runs stochastic gradient descent on its partition and the updates
are merged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).

Only the weights and the most frequent words, both of fixed size, are broadcast. The counts of all other words
stay in a table that grows with the corpus and are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    collect_most_frequent,
    split_batches,
    sum_partition_arrays,
    to_objects,
)
from dealscope.llm.text_arrays import (
    TokenizedTexts,
    combine,
    offsets_to_text_indices,
    split_words,
    sum_per_text,
)
from dealscope.runtime import materialize, scratch_scope

MINIBATCH_SIZE = 4096
# Logits are clipped to this magnitude so that their exponentials fit in float32.
MAX_SCORE = 30


@dataclass(frozen=True)
class MaxentSettings:
    """Model and training hyperparameters.

    Attributes:
        templates: the context lags of each feature. ``(1, 2)`` is a trigram, ``(3,)`` skips two words.
        width: the number of classes, and of columns per class. Must be even.
        table_bits: the weight table has ``2 ** table_bits`` rows.
        frequent_words: the maximum number of words to broadcast. All other words share one column.
        smoothing: the pseudo-count added to every word, including the unknown word.
        learning_rate: the step size for a weight row used n times is ``learning_rate / (n + inertia)``.
    """

    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    width: int = 16
    table_bits: int = 18
    frequent_words: int = 1 << 18
    smoothing: float = 0.1
    learning_rate: float = 4.0
    inertia: float = 60.0
    epochs: int = 1


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary and unigram statistics of a model.

    Attributes:
        counts: ``word`` and its count ``n`` for every training token. The empty string is the end-of-text token.
        frequent: a broadcast of the frequent words' word-to-index map, counts by index, and cells by index.
            A cell is ``class * width + column``. Index -1 represents all other words.
        cell_shares: the unigram probability of each class (row) and column.
    """

    counts: DataFrame
    tokens: int
    smoothed_tokens: float
    frequent: Broadcast
    cell_shares: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    settings: MaxentSettings
    lexicon: Lexicon
    weights: Broadcast


def train_maxent(
    docs: DataFrame, settings: MaxentSettings = MaxentSettings()
) -> MaxentModel:
    """Train a model on all tokens in the ``text`` column.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. A null or
    empty text has only that token, and duplicate rows are counted separately. A model trained on empty input
    contains only the unknown word, with probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    weights = np.zeros((1 << settings.table_bits, settings.width), np.float32)
    with scratch_scope(spark) as retain:
        lexicon = _build_lexicon(retain(_count_words(texts)), settings)
        for _ in range(settings.epochs):
            weights = weights + _compute_epoch_update(
                texts, spark.sparkContext.broadcast(weights), lexicon, settings
            )
    return MaxentModel(settings, lexicon, spark.sparkContext.broadcast(weights))


def score_documents(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Score each document, producing one row per input row even if its id is null or duplicated.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under the unigram distribution) and ``score`` (log10 probability under the model).
    """
    settings = model.settings
    lexicon = model.lexicon
    weights_bc = model.weights
    vocab_bc = lexicon.frequent
    cell_probs = lexicon.cell_shares

    def score_partition(batches: Batches) -> Batches:
        word_to_id, counts, cells = vocab_bc.value
        log_counts = np.log10(counts + settings.smoothing)
        for batch in split_batches(batches):
            tokens = _tokens(batch["text"])
            token_ids = _lookup_token_ids(tokens, word_to_id)
            log_ratios = np.zeros(len(token_ids))
            for token_slice, weight_rows, prior, target in _iter_minibatches(
                tokens, cells[token_ids], cell_probs, settings
            ):
                ratios = _probability_ratios(weights_bc.value, weight_rows, prior)
                log_ratios[token_slice] += np.log10(
                    ratios[np.arange(len(target)), target]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.counts,
                    "log_counts": sum_per_text(log_counts[token_ids], tokens.offsets),
                    "lift": sum_per_text(log_ratios, tokens.offsets),
                    "rare": tokens.lists(token_ids < 0),
                }
            )

    schema = (
        "doc_id long, n_tokens long, log_counts double, lift double, rare array<string>"
    )
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition, schema
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Words outside the broadcast vocabulary were scored as unknown. Correct for those seen in training.
    corrections = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(lexicon.counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("n") / settings.smoothing + 1)).alias("gain"),
        )
    )
    base_score = (
        F.col("log_counts")
        + F.zeroifnull("gain")
        - F.col("n_tokens") * float(np.log10(lexicon.smoothed_tokens))
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.size("rare") + F.zeroifnull("known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift")).alias("score"),
    )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, lower=True).padded(1)


def _lookup_token_ids(
    tokens: TokenizedTexts, word_to_id: dict[bytes, int]
) -> np.ndarray:
    return np.fromiter(map(word_to_id.get, tokens.spellings(), repeat(-1)), np.int64)[
        tokens.codes
    ]


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, size=8 * MAX_BATCH_BYTES):
            tokens = _tokens(batch["text"])
            counts = np.bincount(tokens.codes)
            yield pa.record_batch({"word": tokens.vocabulary, "n": counts}).filter(
                counts > 0
            )

    return (
        texts.mapInArrow(count_partition, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _build_lexicon(counts: DataFrame, settings: MaxentSettings) -> Lexicon:
    vocab_size, num_tokens = counts.agg(F.count("*"), F.zeroifnull(F.sum("n"))).first()
    top_words = collect_most_frequent(counts, "word", settings.frequent_words)
    words = to_objects(top_words["word"].cast(pa.binary()))
    word_counts = np.append(top_words["n"].to_numpy(), 0)

    smoothed_tokens = num_tokens + settings.smoothing * (vocab_size + 1)
    probs = (word_counts + settings.smoothing) / smoothed_tokens
    probs[-1] += (
        num_tokens - word_counts.sum() + settings.smoothing * (vocab_size - len(words))
    ) / smoothed_tokens
    cells = _assign_cells(words, probs, settings.width)
    return Lexicon(
        counts,
        num_tokens,
        smoothed_tokens,
        counts.sparkSession.sparkContext.broadcast(
            ({w: i for i, w in enumerate(words)}, word_counts, cells)
        ),
        np.bincount(cells, probs, settings.width**2)
        .reshape(settings.width, -1)
        .astype(np.float32),
    )


def _assign_cells(words: np.ndarray, probs: np.ndarray, width: int) -> np.ndarray:
    """Bin words into classes by frequency, then bin each class into columns by word suffix."""
    suffix_keys = [word[::-1] for word in words] + [b"\xff"]
    cells = _equal_frequency_bins(probs, width) * width
    for first_cell in np.unique(cells):
        word_ids = sorted(
            np.flatnonzero(cells == first_cell), key=suffix_keys.__getitem__
        )
        cells[word_ids] += _equal_frequency_bins(probs[word_ids], width)
    return cells


def _equal_frequency_bins(probs: np.ndarray, num_bins: int) -> np.ndarray:
    if len(probs) <= num_bins:
        return np.arange(len(probs))
    return np.minimum(
        (np.cumsum(probs) - probs) / probs.sum() * num_bins, num_bins - 1
    ).astype(np.int64)


def _iter_minibatches(
    tokens: TokenizedTexts,
    cells: np.ndarray,
    cell_probs: np.ndarray,
    settings: MaxentSettings,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the inputs of the class softmax, then those of the column softmax, for each minibatch of tokens.

    Each item holds the token slice, each feature's weight row indices, the unigram prior, and the target labels.
    """
    hashes = tokens.hashes()
    position = (
        np.arange(len(hashes)) - tokens.offsets[offsets_to_text_indices(tokens.offsets)]
    )
    lags = {lag for template in settings.templates for lag in template}
    lagged_hashes = {
        lag: np.where(position >= lag, np.roll(hashes, lag), 0) for lag in lags
    }
    classes, columns = np.divmod(cells, settings.width)
    class_probs = cell_probs.sum(axis=1)
    column_probs = cell_probs / np.where(class_probs > 0, class_probs, 1)[:, None]
    shift = 64 - settings.table_bits
    for start in range(0, len(hashes), MINIBATCH_SIZE):
        token_slice = slice(start, start + MINIBATCH_SIZE)
        features = np.stack(
            [
                reduce(
                    combine,
                    [
                        *(lagged_hashes[lag][token_slice] for lag in template),
                        template_idx,
                    ],
                )
                for template_idx, template in enumerate(settings.templates)
            ]
        )
        column_features = combine(features, classes[token_slice].view(np.uint64) + 1)
        yield token_slice, (features >> shift).view(np.int64), class_probs, classes[
            token_slice
        ]
        yield token_slice, (column_features >> shift).view(np.int64), column_probs.take(
            classes[token_slice], axis=0
        ), columns[token_slice]


def _probability_ratios(
    weights: np.ndarray, weight_rows: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return P(label | context) divided by ``prior`` for each token and label."""
    logits = weights.take(weight_rows[0], axis=0)
    for feature_rows in weight_rows[1:]:
        logits += weights.take(feature_rows, axis=0)
    ratios = np.exp(logits.clip(-MAX_SCORE, MAX_SCORE, out=logits), out=logits)
    ratios /= np.einsum("...j,...j->...", ratios, prior)[:, None]
    return ratios


def _compute_epoch_update(
    texts: DataFrame,
    initial_weights_bc: Broadcast,
    lexicon: Lexicon,
    settings: MaxentSettings,
) -> np.ndarray:
    """Run one SGD epoch and merge the tasks' weight deltas, weighted by how often each task used each row."""
    vocab_bc = lexicon.frequent
    cell_probs = lexicon.cell_shares

    def train_partition(update: np.ndarray, batches: Batches) -> None:
        word_to_id, _, cells = vocab_bc.value
        weights = initial_weights_bc.value.copy()
        usage_counts = np.zeros(len(update), np.int64)
        for batch in split_batches(batches):
            tokens = _tokens(batch["text"])
            for _, weight_rows, prior, target in _iter_minibatches(
                tokens,
                cells[_lookup_token_ids(tokens, word_to_id)],
                cell_probs,
                settings,
            ):
                _apply_gradient_step(
                    weights, usage_counts, weight_rows, prior, target, settings
                )
        update[:, :-1] = (weights - initial_weights_bc.value) * (
            usage_counts + settings.inertia
        ).astype(np.float32)[:, None]
        update[:, -1] = usage_counts

    total = sum_partition_arrays(
        texts,
        train_partition,
        (1 << settings.table_bits, settings.width + 1),
        np.float32,
    )
    return total[:, :-1] / (total[:, -1:] + settings.inertia)


def _apply_gradient_step(
    weights: np.ndarray,
    usage_counts: np.ndarray,
    weight_rows: np.ndarray,
    prior: np.ndarray,
    target: np.ndarray,
    settings: MaxentSettings,
) -> None:
    gradient = _probability_ratios(weights, weight_rows, prior)
    gradient *= prior
    gradient[np.arange(len(target)), target] -= 1
    old_counts = usage_counts.take(weight_rows)
    np.add.at(usage_counts, weight_rows.ravel(), 1)
    new_counts = usage_counts.take(weight_rows)
    # Cap the learning rate so a minibatch changes no weight by more than 1, however often it uses the row.
    rates = np.minimum(
        settings.learning_rate / (new_counts + settings.inertia),
        1 / (new_counts - old_counts),
    ).astype(np.complex64)
    # The scatter update is the bottleneck. Viewing the arrays as complex64 updates two columns at once.
    for column_pair, pair_gradient in zip(
        weights.view(np.complex64).T, gradient.view(np.complex64).T.copy()
    ):
        np.subtract.at(
            column_pair, weight_rows.ravel(), (rates * pair_gradient).ravel()
        )
