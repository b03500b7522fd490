from collections import Counter
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealscope.llm import maxent_lm, queries
from dealscope.llm.maxent_lm import MaxentSettings, score_documents, train_maxent
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    plain_words,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, data_folder


def test_sample_scores_match_reference_sql_and_context_improves_held_out_scores(spark):
    scores = queries.language_model_scores(spark, data_folder("sf0.01"))
    assert_matches_sql(
        scores.drop("score"),
        queries.reference_sql("unigram_scores"),
        data_folder("sf0.01"),
    )
    gain = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.1


@pytest.fixture(scope="module")
def odd_model(spark):
    return train_maxent(
        make_documents_df(spark, edge_case_documents()),
        MaxentSettings(frequent_words=300, table_bits=12),
    )


def test_edge_cases_and_rare_words_get_exact_unigram_scores(spark, odd_model):
    counts = Counter(
        token
        for _, text in edge_case_documents()
        for token in [*plain_words(text, lower=True), ""]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    rows = [*edge_case_documents(), (1, "unseen WORD " + generate_text(Random(5), 50))]
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*plain_words(text, lower=True), ""]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(log10((n + 0.1) / total) for n in freqs),
            )
        )
    scores = score_documents(make_documents_df(spark, rows), odd_model)
    assert_same_rows(scores.drop("score"), expected)
    assert all(-np.inf < row.score < 0 for row in scores.collect())


def test_next_token_probabilities_sum_to_one(odd_model):
    priors = odd_model.lexicon.cell_shares
    tokens = maxent_lm._tokens(pa.array(["again ka lo"]))
    total = 0
    for cell in np.flatnonzero(priors):
        batches = maxent_lm._iter_minibatches(
            tokens, np.full(4, cell), priors, odd_model.settings
        )
        ratios = [
            maxent_lm._probability_ratios(odd_model.weights.value, *inputs)[
                -1, targets[-1]
            ]
            for _, *inputs, targets in batches
        ]
        total += priors.flat[cell] * np.prod(ratios)
    assert (
        total == pytest.approx(1, abs=1e-4)
        and np.abs(odd_model.weights.value).max() > 0.1
    )


def test_skip_gram_features_learn_non_adjacent_dependencies(spark):
    rng = Random(2)
    rows = [
        (n, f"open{n % 7} filler{rng.randrange(9)} close{n % 7}") for n in range(3000)
    ]
    eval_docs = make_documents_df(
        spark, [(0, "open3 filler1 close3"), (1, "open3 filler1 close4")]
    )
    model = train_maxent(
        make_documents_df(spark, rows),
        MaxentSettings(templates=((1,), (2,)), table_bits=12, epochs=3),
    )
    match_score, mismatch_score = (
        row.score
        for row in score_documents(eval_docs, model).orderBy("doc_id").collect()
    )
    assert match_score > mismatch_score + 0.5


def test_empty_corpus_model_treats_all_tokens_as_unknown(spark):
    model = train_maxent(make_documents_df(spark, []), MaxentSettings(table_bits=8))
    assert_same_rows(
        score_documents(make_documents_df(spark, [(1, "two words")]), model),
        [(1, 3, 0, 0.0, 0.0)],
    )
