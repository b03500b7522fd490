import re
from collections import Counter
from math import log1p
from random import Random

import numpy as np
import pytest

from dealscope.llm import decontamination, queries
from dealscope.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from dealscope.operators.frames import literal_frame
from dealscope.runtime import materialize
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    data_folder,
    physical_plan,
    read_rows,
    settings,
)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        literal_frame(spark, rows, "item_id long, text string")
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def brute_force(rows, items):
    """Yield reference matches using IDF-weighted shingle containment over the whole document.

    No test document scatters an item across passages, so this equals passage-level containment.
    """
    items = [
        (item_id, frozenset(item_shingles))
        for item_id, text in items
        if (item_shingles := shingles(text))
    ]
    distinct_items = {item_shingles for _, item_shingles in items}
    frequencies = Counter(
        shingle for item_shingles in distinct_items for shingle in item_shingles
    )
    idf = {
        shingle: log1p(len(distinct_items) / count)
        for shingle, count in frequencies.items()
    }
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item_shingles in items:
            if (
                score := round(
                    sum(map(idf.get, item_shingles & doc_shingles))
                    / sum(map(idf.get, item_shingles)),
                    9,
                )
            ) >= 0.8:
                yield doc_id, item_id, score


def test_sample_documents_match_brute_force(spark):
    folder = data_folder("sf0.01")
    docs, items = (
        [tuple(row.values())[:2] for row in read_rows(folder, name)]
        for name in ("documents", "benchmark")
    )
    contaminated_ids = {doc_id for doc_id, *_ in brute_force(docs, items)}
    flags = queries.benchmark_contamination(spark, folder).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids
    assert_same_rows(
        flags, [(doc_id, doc_id in contaminated_ids) for doc_id, _ in docs]
    )


def test_multi_pass_matching_finds_items_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_INDEX_ROWS", 150_000)
    rng = Random(14)
    template = generate_text(rng, 45)
    items = [(length, generate_text(rng, length)) for length in (*range(1, 64), 500)]
    items += [(600 + n, f"{template} {generate_text(rng, 8)}") for n in range(30)] + [
        (700, None),
        (None, items[20][1]),
    ]
    rows = edge_case_documents() + [(800, template), (801, items[70][1])]
    for length, text in items[:64]:
        words = text.split()
        variants = [
            text,
            ",\n".join(words).upper(),
            " ".join(words[: length // 2]),
            " ".join(words[length // 8 :]),
        ]
        variants.append(
            " ".join([*words[: length // 2], "changed", *words[length // 2 + 1 :]])
        )
        for variant_index, variant in enumerate(variants):
            padding = [
                generate_text(rng, rng.choice([0, rng.randrange(40)])) for _ in range(2)
            ]
            rows.append(
                (
                    10_000 + 10 * length + variant_index,
                    f"{padding[0]} {variant} {padding[1]}",
                )
            )
    matches = find_benchmark_matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    actual = {row[:2]: row[2] for row in matches.collect()}
    expected = {row[:2]: row[2] for row in brute_force(rows, items)}
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    # Only a word substitution can push all of an item's windows outside the Hamming radius.
    missed = expected.keys() - actual.keys()
    assert all(doc_id % 10 == 4 for doc_id, _ in missed) and len(missed) <= 3
    assert 800 not in dict(actual.keys()) and actual[801, 606] == 1


def test_flag_and_drop_handle_edge_cases(spark):
    item = generate_text(Random(15), 20)
    items = make_benchmark_df(spark, [(8, item), (7, item), (7, item), (9, "")])
    clean_rows = edge_case_documents()
    docs = make_documents_df(spark, [*clean_rows, (1, item), (1, item)])
    expected = [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows] + [
        (1, True, 2, 7, 1.0)
    ] * 2
    assert_same_rows(flag_contaminated(docs, items), expected)
    assert_same_rows(
        drop_contaminated(docs, items), make_documents_df(spark, clean_rows)
    )


def test_fingerprints_match_bitwise_majority_and_codegen_fits_jit_limit(spark):
    hashes = np.random.default_rng(4).integers(-(2**63), 2**63, size=45)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = [
        (
            size,
            start,
            np.packbits(2 * bits[start : start + size].sum(axis=0) > size)
            .view(np.int64)
            .item(),
        )
        for size in decontamination.WINDOW_STEPS
        for start in range(0, 46 - size, 2)
    ]
    hashed_texts = [(hashes.tolist(), size, 2) for size in decontamination.WINDOW_STEPS]
    hashed_texts = materialize(
        literal_frame(spark, hashed_texts, "hashes array<long>, size int, step int")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        windows = decontamination.fingerprint_windows(hashed_texts)
        code = spark._jvm.PythonSQLUtils.explainString(
            windows._jdf.queryExecution(), "codegen"
        )
    assert_same_rows(windows, expected)
    assert max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
    ) < 8000 and "Python" not in physical_plan(windows)


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_join_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = Random(16)
    schema = "size int, fingerprint long"
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randrange(12)))
        for _ in range(600)
    ]
    windows = literal_frame(
        spark, [(9, -77 ^ mask) for mask in flip_masks] + [(15, -77)], schema
    )
    benchmark_windows = literal_frame(spark, [(9, -77)], schema)
    joined = decontamination.join_within_radius(
        windows, benchmark_windows, MatchSettings(radius=radius)
    )
    expected = {(9, -77 ^ mask) for mask in flip_masks if mask.bit_count() <= radius}
    assert_same_rows(joined.select("size", "fingerprint").distinct(), expected)
