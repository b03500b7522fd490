"""Language identification for web pages based on their text, markup and URL.

The signals are combined using Bayes' rule::

    P(language | page)  ~  P(text | language) * P(declared language | language) * P(language | URL)

The text model is naive Bayes over hashed byte trigrams. The other two factors need no labels: they are
estimated by aggregating the text model's predictions over all pages. The URL prior is smoothed hierarchically:
host towards domain, domain towards top-level domain (suffix), and suffix towards the global prior.
"""

from __future__ import annotations

import html
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.batches import (
    Batches,
    replace_invalid_utf8,
    split_batches,
    sum_partition_arrays,
    make_text_udf,
    to_objects,
)
from dealscope.llm.text_arrays import offsets_to_text_indices, text_bytes, window_starts
from dealscope.operators.skew import lookup_join
from dealscope.runtime import materialize

NGRAM_SIZE = 3
BUCKET_BITS = 16
MAX_LANGUAGES = 256
URL_LEVELS = ("host", "domain", "suffix")

# Matches boilerplate and markup. An unclosed element extends to the end of the input, which keeps matching linear.
_BOILERPLATE_PATTERN = r"(?is)<(script|style|nav|footer|aside|noscript|template)(?=[\s>]).*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\s(?:[^<>]*?\s)?(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*?content-language)[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]+)""",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# The last two labels of a host, or three under a generic second-level country domain, as in example.co.uk.
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
# Maps non-letter ASCII bytes to a space.
_LETTERS_ONLY = np.array(
    [code if code > 127 or chr(code).isalpha() else 32 for code in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model: alphabetically sorted languages and their log probabilities per trigram bucket."""

    languages: tuple[str, ...]
    log_probabilities: Broadcast

    def likelihoods(self, text: Column) -> Column:
        """Return an array of per-language likelihoods, normalized to sum to 1. HTML entities are unescaped first."""
        log_probs_bc = self.log_probabilities

        def classify(texts: pa.Array) -> pa.Array:
            unescaped = pa.array(
                map(html.unescape, to_objects(texts.fill_null(""))), pa.string()
            )
            buckets, text_indices = _hash_trigrams(unescaped)
            scores = np.column_stack(
                [
                    np.bincount(text_indices, row[buckets], len(texts))
                    for row in log_probs_bc.value
                ]
            )
            # Each byte appears in three trigrams, so scale the scores to avoid triple counting.
            probs = np.exp((scores - scores.max(axis=1, keepdims=True)) / NGRAM_SIZE)
            return pa.array(
                list(probs / probs.sum(axis=1, keepdims=True)), pa.list_(pa.float64())
            )

        return make_text_udf(classify, "array<double>")(text)


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit the text model by counting the trigrams in ``text`` per ``lang``.

    Rows with a null or blank language are ignored. If no rows remain, the model's only language is ``und``.
    """
    labelled = docs.select(F.lower(F.trim("lang")).alias("lang"), "text").filter(
        "lang != ''"
    )
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    languages = languages or ["und"]

    def count_trigrams(totals: np.ndarray, batches: Batches) -> None:
        for batch in split_batches(batches):
            buckets, text_indices = _hash_trigrams(replace_invalid_utf8(batch["text"]))
            lang_offsets = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
                << BUCKET_BITS
            )
            np.add.at(totals.ravel(), lang_offsets[text_indices] + buckets, 1)

    counts = sum_partition_arrays(
        labelled, count_trigrams, (len(languages), 1 << BUCKET_BITS)
    )
    # Interpolate with the pooled distribution so an unseen trigram has the same probability in every language.
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    probs = (
        0.99 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + 0.01 * pooled
    )
    return TextModel(
        tuple(languages),
        docs.sparkSession.sparkContext.broadcast(np.log(probs).astype(np.float32)),
    )


def identify_languages(
    pages: DataFrame, model: TextModel, prior_weight: float = 2.0
) -> DataFrame:
    """Predict the most probable language of each page from its ``url`` and ``html``.

    Returns one row per input row with ``page_id``, ``lang``, its ``probability``, and the signals used:
    ``text_lang`` (null if the text favours no language), ``declared_lang`` and ``host`` (null where absent).
    Missing signals are ignored, so a page with none gets the most likely language of undeclared pages.
    Ties are broken alphabetically, and duplicate rows are counted separately.

    Args:
        prior_weight: pseudo-count given to the parent prior at each smoothing level.
    """
    features = materialize(_extract_page_features(pages, model))
    num_languages = len(model.languages)
    global_prior, declaration_probs = _fit_declaration_model(
        features, num_languages, prior_weight
    )
    with_prior = _with_url_prior(
        features, URL_LEVELS, _array_literal(global_prior), num_languages, prior_weight
    )
    declared_probs = F.get(
        F.array(*map(_array_literal, declaration_probs)), F.col("declaration")
    )
    scored = with_prior.withColumn(
        "odds",
        _elementwise_product(
            _elementwise_product(F.col("likelihoods"), declared_probs), F.col("prior")
        ),
    )

    def argmax_language(values: str) -> Column:
        return F.element_at(
            F.lit(list(model.languages)),
            F.array_position(values, F.array_max(values)).cast("int"),
        )

    return scored.select(
        "page_id",
        argmax_language("odds").alias("lang"),
        (F.array_max("odds") / _array_sum(F.col("odds"))).alias("probability"),
        F.when(_array_sum(F.col("vote")) > 0, argmax_language("likelihoods")).alias(
            "text_lang"
        ),
        "declared_lang",
        "host",
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of each trigram whose middle byte is a letter."""
    data, offsets = text_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    letters = _LETTERS_ONLY[data]
    starts, trigram_offsets = window_starts(offsets, NGRAM_SIZE)
    is_valid = letters[1:][starts] != 32
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[starts[is_valid]]
    # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS).astype(
        np.int64
    ), offsets_to_text_indices(trigram_offsets)[is_valid]


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return one narrow feature row per page.

    ``vote`` is the page's contribution to the priors: its text likelihoods, or zeros if they are uniform.
    """

    def extract_or_null(text: Column, pattern: str) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))

    parsed = pages.select(
        "page_id",
        extract_or_null(F.lower("url"), _HOST_PATTERN).alias("host"),
        F.lower(
            F.coalesce(
                *(
                    extract_or_null(F.col("html"), pattern)
                    for pattern in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared_lang"),
        model.likelihoods(F.regexp_replace("html", _BOILERPLATE_PATTERN, " ")).alias(
            "likelihoods"
        ),
    )
    is_informative = F.array_max("likelihoods") > F.array_min("likelihoods")
    # Encoding: 0 = no declaration, 1 = language unknown to the model, 2 and up = the model's languages.
    declaration_idx = F.zeroifnull(
        F.array_position(F.lit(list(model.languages)), F.col("declared_lang")) + 1
    )
    return parsed.withColumns(
        {
            "domain": F.coalesce(
                extract_or_null(F.col("host"), _DOMAIN_PATTERN), "host"
            ),
            "suffix": F.substring_index("host", ".", -1),
            "declaration": declaration_idx.cast("int"),
            "vote": F.when(is_informative, F.col("likelihoods")).otherwise(
                _array_literal(np.zeros(len(model.languages)))
            ),
        }
    )


def _fit_declaration_model(
    features: DataFrame, num_languages: int, prior_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate P(language) and P(declaration | language), with a prior that declarations are usually correct."""
    soft_counts = np.zeros((num_languages + 2, num_languages))
    for declaration_idx, totals in (
        features.groupBy("declaration")
        .agg(_elementwise_sum("vote", num_languages))
        .collect()
    ):
        soft_counts[declaration_idx] = totals
    prior = np.vstack(
        [
            np.full(num_languages, 0.3),
            np.full(num_languages, 0.05),
            0.6 * np.eye(num_languages) + 0.05 / num_languages,
        ]
    )
    smoothed = soft_counts + prior_weight * prior
    return smoothed.sum(axis=0) / smoothed.sum(), smoothed / smoothed.sum(axis=0)


def _with_url_prior(
    df: DataFrame,
    levels: Sequence[str],
    global_prior: Column,
    num_languages: int,
    prior_weight: float,
) -> DataFrame:
    """Add a leave-one-out ``prior``: the ``vote`` of the group's other rows, smoothed towards the group's own prior.

    Each group's weight at the next level is capped at 1, so a very large host cannot dominate its suffix.
    """
    if not levels:
        return df.withColumn("prior", global_prior)
    key = levels[0]
    groups = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*levels)
        .agg(_elementwise_sum("vote", num_languages).alias("votes"))
    )
    groups = materialize(groups.withColumn("total", _array_sum(F.col("votes"))))
    groups = groups.withColumn(
        "vote",
        F.transform("votes", lambda count: count / F.greatest("total", F.lit(1.0))),
    )
    groups = _with_url_prior(
        groups, levels[1:], global_prior, num_languages, prior_weight
    )
    smoothed_counts = F.zip_with(
        "votes", "prior", lambda count, prior: count + prior_weight * prior
    )
    joined = lookup_join(
        df, groups.select(key, smoothed_counts.alias("pooled")), [key], "left"
    )
    leave_one_out = F.zip_with(
        "pooled", "vote", lambda total, vote: F.greatest(total - vote, F.lit(1e-12))
    )
    prior = _elementwise_product(
        leave_one_out, F.array_repeat(1 / _array_sum(leave_one_out), num_languages)
    )
    return joined.withColumn("prior", F.coalesce(prior, global_prior)).drop("pooled")


def _array_literal(values: np.ndarray) -> Column:
    return F.lit(np.asarray(values, np.float64))


def _elementwise_sum(col_name: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(col_name)[index]) for index in range(size)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _elementwise_product(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)
