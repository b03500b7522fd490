from random import Random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dealscope.llm import queries
from dealscope.llm.__main__ import main
from dealscope.llm.tables import read_corpus_table
from dealscope.runtime import materialize
from tests.llm.corpus import (
    mutate_text,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def test_each_stage_is_applied_and_preserves_edge_case_rows_and_schema(spark, tmp_path):
    rng = Random(17)
    benchmark_item = generate_text(rng, 30)
    texts = {n: generate_text(rng, 120) for n in range(60)}
    # Add synthetic low-quality text, exact and near duplicates, a leaked benchmark item and a password.
    texts |= {n: generate_text(rng, 100).replace(" ", "### ") for n in range(60, 70)}
    texts |= {
        70: texts[1],
        71: mutate_text(rng, texts[1], 1),
        72: f"{generate_text(rng, 90)} {benchmark_item}",
    }
    texts[73] = (
        secret_prefix := generate_text(rng, 90) + " password="
    ) + "not-a-real-one"
    rows = [*texts.items(), *edge_case_documents()]
    folder = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": n, "text": text, "n_chars": None if text is None else len(text)}
            for n, text in rows
        ],
        labels=[
            {"doc_id": n, "quality": int(not 60 <= n < 70)}
            for n in (*range(70), 9007, 9010)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_item}],
    )
    docs = with_clashing_columns(read_corpus_table(spark, folder, "documents"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 70), [70, 71, 9005], [72], []]
    ):
        result, rows = materialize(stage(spark, docs, folder)), [
            row for row in rows if row[0] not in dropped_ids
        ]
        assert result.dtypes == docs.dtypes
        assert_same_rows(result.select("doc_id"), [row[:1] for row in rows])
        docs = result
    redacted = secret_prefix + "<REDACTED>"
    assert collect_rows(docs.filter("doc_id = 73").select("text", "n_chars")) == [
        (redacted, len(redacted))
    ]

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = [
        (n, tokenizer.encode(text or "").ids)
        for n, text in collect_rows(docs.select("doc_id", "text"))
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize("query", [*queries.ALL, corpus_pipeline.run])
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_result_and_tolerates_invalid_utf8(spark, tmp_path):
    # Deliberately corrupt the text: the byte 0xFF is never valid in UTF-8.
    spark.sql(
        "SELECT 1L AS doc_id, string(X'61FF20') || 'token=made-up' AS text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(["secret_spans", str(tmp_path), str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/secret_spans").first().spans == "assign:3:16"
