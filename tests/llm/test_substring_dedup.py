from math import inf
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from dealscope.llm import queries, substring_dedup
from dealscope.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    plain_words,
    generate_text,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    physical_plan,
)


def brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    docs = [
        (doc_id, inf if doc_id is None else doc_id, plain_words(text))
        for doc_id, text in rows
    ]
    min_rank = {
        ngram: rank
        for _, rank, words in sorted(docs, key=lambda doc: -doc[1])
        for ngram in get_ngrams(words)
    }
    for doc_id, rank, words in docs:
        seen, removed = set(), set()
        for start, ngram in enumerate(get_ngrams(words)):
            if min_rank[ngram] < rank or ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def test_sample_documents_match_reference_sql_and_are_shuffled_once(spark):
    result = queries.repeated_passages(spark, data_folder("sf0.01"))
    assert_matches_sql(
        result, queries.reference_sql("repeated_passages"), data_folder("sf0.01")
    )
    assert (
        physical_plan(result).partition("Initial Plan")[0].count("ReusedExchange") == 2
    )


@pytest.mark.parametrize(
    ("window", "counters"), [(20, 4.0), (20, 0.01), (3, 4.0), (1, 1.0)]
)
def test_edge_cases_match_brute_force_regardless_of_sketch_saturation(
    spark, window, counters
):
    rng = Random(3)
    passage = generate_text(rng, 60).split()
    rows = edge_case_documents() + [(None, " ".join(passage))]
    for doc_id in rng.sample(range(100), 60):
        start = rng.randrange(40)
        excerpt = "\n".join(passage[start : start + rng.choice([19, 20, 21, 55])])
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(30))} {excerpt} {generate_text(rng, rng.randrange(3))}",
            )
        )
    assert_same_rows(
        remove_repeated_passages(make_documents_df(spark, rows), window, counters),
        brute_force(rows, window),
    )


def test_merged_sketch_flags_all_duplicates_with_few_false_positives():
    addresses = (
        np.random.default_rng(0)
        .choice(1 << 32, 20_000, replace=False)
        .astype(np.uint32)
    )
    blocks = [addresses[:10_400], addresses[9_600:]]
    parts = {
        "block": [0, 1],
        "shard": [0, 0],
        "addresses": list(map(bytes, blocks)),
        "repeated": [bytes(1300)] * 2,
    }
    bitmap = substring_dedup.merge_sketch_parts(pa.table(parts), 4.0)["suspected"][
        0
    ].as_py()
    is_candidate = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    assert is_candidate[9_600:].all() and is_candidate[:9_600].mean() < 0.02
