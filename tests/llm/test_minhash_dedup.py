from itertools import combinations
from random import Random

import numpy as np
import pytest

from dealscope.llm import components, minhash_dedup, queries, sieve
from dealscope.llm.components import connected_components
from dealscope.llm.minhash_dedup import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
    hamming_join,
)
from dealscope.llm.tiles import replicate_to_tile_pairs
from dealscope.operators.frames import literal_frame
from tests.llm.corpus import (
    make_documents_df,
    mutate_text,
    edge_case_documents,
    plain_words,
    generate_text,
    find_connected_components,
)
from tests.support import assert_same_rows, data_folder, read_rows


def brute_force(rows, shingle_size):
    shingle_sets = []
    for doc_id, text in rows:
        words = plain_words(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (
                doc_id,
                {" ".join(words[start : start + shingle_size]) for start in starts},
            )
        )
    nodes = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(nodes, 2)
        if 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) > 0
        and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = find_connected_components(dict(nodes), edges)
    return [
        (doc_id, len(shingles), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_sample_documents_match_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_rows(data_folder("sf0.01"), "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_folder("sf0.01")),
        brute_force(rows, 2),
    )


@pytest.mark.parametrize(("size", "tile_rows"), [(2, minhash_dedup.TILE_ROWS), (5, 16)])
def test_edge_cases_chains_and_hot_groups_match_brute_force(
    spark, monkeypatch, size, tile_rows
):
    monkeypatch.setattr(minhash_dedup, "TILE_ROWS", tile_rows)
    rng = Random(11)
    original = generate_text(rng, 150)
    chain = [generate_text(rng, 200)]
    for _ in range(15):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts = [
        mutate_text(rng, original, rng.choice([0, 1, 2, 3, 4, 6, 9]))
        for _ in range(120)
    ] + chain
    texts += ["a b c d e f g h i", "A b c d e f g h i j k", "a b c d e f g h x y"]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        (None, original),
        *edge_case_documents(),
    ]
    assert_same_rows(
        find_near_duplicates(make_documents_df(spark, rows), size),
        brute_force(rows, size),
    )


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    text = generate_text(Random(12), 100)
    expected_rows = [(1, text), (1, text), (3, None), (4, None), (None, text)]
    docs = make_documents_df(spark, [*expected_rows, (2, text + " more")])
    assert_same_rows(
        drop_near_duplicates(docs), make_documents_df(spark, expected_rows)
    )


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(chunks=5, chunk_length=7, chunk_errors=2)]
)
def test_hamming_join_finds_all_pairs_within_radius_with_evenly_spread_mismatches(
    spark, index
):
    rng, rows = np.random.default_rng(3), []
    for pair_id in range(60):
        signature = rng.integers(256, size=index.length, dtype=np.uint8)
        chunk_positions = rng.permuted(
            rng.permutation(np.arange(index.length).reshape(index.chunks, -1)), axis=1
        )
        mutated = signature.copy()
        mutated[chunk_positions.T.ravel()[: index.radius + pair_id % 2]] ^= 0x81
        rows += [(pair_id, signature.tobytes()), (100 + pair_id, mutated.tobytes())]
    edges = hamming_join(literal_frame(spark, rows, "id long, signature binary"), index)
    assert_same_rows(
        edges.distinct(), [(100 + pair_id, pair_id) for pair_id in range(0, 60, 2)]
    )


def test_tiling_skips_pairs_of_settled_members_in_large_group(spark):
    members = spark.range(10_000).selectExpr(
        "1 AS group", "id", "0.01D AS load", "id >= 50 AS settled"
    )
    row_counts = [
        row[-1]
        for row in replicate_to_tile_pairs(members, ["group"])
        .groupBy("low_tile", "high_tile")
        .count()
        .collect()
    ]
    assert len(row_counts) == 101 and max(row_counts) < 200


@pytest.mark.parametrize("in_memory", [1, components.LINKS_IN_MEMORY])
def test_connected_components_of_shuffled_path_and_star_across_partitions(
    spark, as_if_large, monkeypatch, in_memory
):
    monkeypatch.setattr(components, "LINKS_IN_MEMORY", in_memory)
    path = Random(13).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 900)),
        (7, 7),
        (None, 3),
        (1000, None),
    ]
    result = connected_components(literal_frame(spark, edges, components.EDGE_SCHEMA))
    assert_same_rows(
        result, [(n, 0) for n in range(1, 100)] + [(n, 400) for n in range(401, 900)]
    )


@pytest.mark.parametrize("word_bits", [sieve.WORD_BITS, 1])
def test_exclude_doc_ids_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(sieve, "WORD_BITS", word_bits)
    docs = spark.range(-500, 500).toDF("doc_id")
    excluded = spark.range(-500, 500, 5).selectExpr("int(id) AS doc_id")
    assert_same_rows(
        sieve.exclude_doc_ids(docs, excluded), docs.filter("doc_id % 5 != 0")
    )
    assert (sieve.BloomFilter(excluded).possible(docs, "doc_id").count() == 200) == (
        word_bits > 1
    )
