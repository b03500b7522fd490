import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealscope.llm import queries
from dealscope.llm.sharding import (
    sample_without_replacement,
    allocate_partition_rows,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import make_documents_df, edge_case_documents
from tests.support import (
    assert_same_rows,
    data_folder,
    physical_plan,
    read_rows,
    collect_rows,
)


def assert_shards_balanced_and_contiguous(sharded, num_shards):
    assignments = collect_rows(sharded.select("shard", "slot"))
    assert sorted(assignments) == sorted(
        (n % num_shards, n // num_shards) for n in range(len(assignments))
    )


def test_sample_documents_are_sharded_evenly_in_one_exchange(spark):
    result = queries.shard_assignment(spark, data_folder("sf0.01"))
    assert physical_plan(result).count("Exchange") == 1
    assert_shards_balanced_and_contiguous(result, 16)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(data_folder("sf0.01"), "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_sharding_preserves_edge_case_rows_and_columns(spark, shards):
    docs = make_documents_df(spark, edge_case_documents())
    sharded = shuffle_into_shards(docs.selectExpr("*", "'old' AS slot"), shards)
    assert_same_rows(sharded.drop("shard", "slot"), docs)
    assert_shards_balanced_and_contiguous(sharded, shards)


def test_skewed_partitions_are_shuffled_deterministically_by_seed(spark, tmp_path):
    skewed_df = spark.range(0, 9000, 1, 1).union(spark.range(9000, 12_001, 1, 6))
    sharded, same_seed, other_seed = (
        shuffle_into_shards(skewed_df, 3, seed, stored=True) for seed in (1, 1, 2)
    )
    assert (
        sorted(collect_rows(sharded))
        == sorted(collect_rows(same_seed))
        != sorted(collect_rows(other_seed))
    )
    assert np.abs(np.corrcoef(np.array(collect_rows(sharded)).T)[0, 1:]).max() < 0.04

    write_shards(sharded, str(tmp_path), "shards")
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == [*range(4001)]


def test_per_partition_allocations_have_exact_marginal_totals_at_scale():
    counts = np.array([5 * 10**10, 0, 7, 3 * 10**10, 1])
    shard_sizes = np.full(8, 10**10 + 1)
    matrix = np.array(
        [
            allocate_partition_rows(
                np.cumsum([0, *counts]), shard_sizes, partition, seed=4
            )
            for partition in range(5)
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == counts).all()
        and (matrix.sum(axis=0) == shard_sizes).all()
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    outcome_counts = Counter(
        tuple(sample_without_replacement(np.array([2, 3, 4]), 4, rng))
        for _ in range(6000)
    )
    for (a, b, c), count in outcome_counts.items():
        assert count / 6000 == pytest.approx(
            comb(2, a) * comb(3, b) * comb(4, c) / comb(9, 4), abs=0.02
        )
