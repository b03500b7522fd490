from random import Random

import numpy as np
import pytest

from dealscope.llm import importance_resampling
from dealscope.llm.importance_resampling import (
    fit_quality_model,
    resample,
    score_and_select,
)
from dealscope.llm.tables import read_corpus_table
from dealscope.operators.frames import literal_frame
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder


def test_selection_matches_held_out_labels(spark):
    docs, labels = (
        read_corpus_table(spark, data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    selection = score_and_select(
        docs, fit_quality_model(docs, labels.filter("doc_id % 4 > 0"))
    )
    held_out = selection.join(labels.filter("doc_id % 4 = 0"), "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    selection_rates = dict(held_out.groupBy("quality").avg("kept").collect())
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.05


@pytest.fixture(scope="module")
def mixed(spark):
    """Return documents of mixed quality and a model fitted on them.

    IDs 0-59 are prose and IDs 60-79 are synthetic low-quality text. Every other one is labelled.
    """
    rng = Random(4)
    rows = [
        (
            n,
            (
                generate_text(rng, 80)
                if n < 60
                else generate_text(rng, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(80)
    ]
    label_rows = [(n, int(n < 60)) for n in range(0, 80, 2)] + [
        (None, 1),
        (3, None),
        (0, 1),
        (60, 1),
        (777, 0),
    ]
    labels = with_clashing_columns(
        literal_frame(spark, label_rows, "doc_id long, quality int")
    )
    docs = make_documents_df(spark, rows + edge_case_documents())
    return docs, fit_quality_model(docs, labels)


def test_edge_cases_are_scored_and_resample_matches_selection(mixed):
    docs, model = mixed
    selection = score_and_select(docs, model)
    resampled = resample(docs.repartition(5), model)
    assert resampled.columns == docs.columns and selection.count() == docs.count()
    assert_same_rows(
        resampled.select("doc_id"), selection.filter("kept").select("doc_id")
    )
    by_id = {row.doc_id: row for row in selection.collect()}
    assert [by_id[n].log_weight for n in (9001, 9002, 9003)] == [0, 0, 0]
    assert (
        all(by_id[n].kept for n in range(60))
        and sum(by_id[n].kept for n in range(60, 80)) <= 4
    )


@pytest.mark.parametrize("k", [0, 7, 1000])
def test_selects_requested_sample_size(mixed, k):
    docs, model = mixed
    assert score_and_select(docs.filter("doc_id BETWEEN 0 AND 79"), model, k).filter(
        "kept"
    ).count() == min(k, 80)


def test_keeps_all_rows_tied_at_cutoff(mixed):
    docs, model = mixed
    assert resample(docs.filter("doc_id = 9009"), model, k=1).count() == 2


def test_gumbel_max_samples_in_proportion_to_weights(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'' AS text")
    noise = (
        docs.select(importance_resampling._gumbel_noise(seed=3))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    sampled_indices = (noise.reshape(-1, 3) + np.log([1, 2, 7])).argmax(axis=1)
    np.testing.assert_allclose(
        np.bincount(sampled_indices) / 10_000, [0.1, 0.2, 0.7], atol=0.02
    )


def test_keeps_all_documents_without_labels(spark):
    docs = make_documents_df(spark, edge_case_documents())
    model = fit_quality_model(
        docs, literal_frame(spark, [], "doc_id long, quality int")
    )
    assert {
        (row.log_weight, row.kept) for row in score_and_select(docs, model).collect()
    } == {(0, True)}
