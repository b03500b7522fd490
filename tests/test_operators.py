from collections import Counter
from decimal import Decimal
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.operators import skew, statistics
from dealscope.operators.chains import find_roots
from dealscope.operators.frames import literal_frame
from dealscope.operators.matching import Match
from dealscope.operators.ordering import (
    top_k_per_group,
    with_position,
    with_running_total,
)
from dealscope.runtime import materialize
from tests.support import assert_same_rows, physical_plan, collect_rows, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN id % 40 END AS key"
    tags = [(1, "a"), (1, "b"), (2, "c"), (5, None), (None, "d"), (99, "e")]
    df = spark.range(0, 600, 1, 12).selectExpr("id", key_expr)
    lookup_df = literal_frame(spark, tags, "key long, tag string")
    assert_same_rows(
        skew.lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("hot_key", "partitions"), [("1", 100), ("NULL", 100), ("1", 1)]
)
def test_hot_key_is_distributed_across_partitions(
    spark, as_if_large, hot_key, partitions
):
    skewed_df = spark.range(0, 20_000, 1, partitions).selectExpr(
        f"IF(id % 4 > 0, {hot_key}, id) AS key"
    )
    joined_df = skew.lookup_join(
        skewed_df, spark.range(20_000).selectExpr("id AS key", "id"), ["key"], "left"
    )
    partition_sizes = Counter(
        partition
        for partition, _ in collect_rows(joined_df.select(F.spark_partition_id(), "id"))
    )
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 4
    )


def test_fits_broadcast_accepts_only_small_tables(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(10**10))


def test_lookup_join_does_not_broadcast_underestimated_exploded_projection(spark):
    null_columns = [f"string(NULL) AS unused_{i}" for i in range(38)]
    columns = ["'c:' || id AS id", "string(id) AS entity_id", *null_columns]
    objects_df = materialize(spark.range(100_000).selectExpr(*columns))
    lookup_df = Match.EITHER.keyed(objects_df, name="key")
    df = spark.range(200_000).selectExpr("string(id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastExchange" in physical_plan(df.join(lookup_df, "key"))
        joined_df = skew.lookup_join(df, lookup_df, ["key"])
        assert (
            "Broadcast" not in physical_plan(joined_df) and joined_df.count() == 100_000
        )


def test_repeat_rows_replicates_by_count_column(spark, as_if_large):
    counts_df = literal_frame(
        spark, [("a", 0), ("b", 3), ("c", 100), (None, 4)], "name string, times long"
    )
    assert Counter(collect_rows(skew.repeat_rows(counts_df, "times"))) == {
        ("b",): 3,
        ("c",): 100,
        (None,): 4,
    }


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in physical_plan(top_k_df)
    assert_same_rows(top_k_df, [(0, 98), (0, 96), (1, 99), (1, 97)])


def test_positions_and_running_totals_span_partitions(spark, as_if_large):
    rng = Random(2)
    sizes = {"a": 1, "hot": 400, None: 60}
    groups = {
        name: sorted(rng.sample(range(-500, 500), size)) for name, size in sizes.items()
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = literal_frame(spark, rng.sample(rows, len(rows)), "name string, value long")
    assert_same_rows(
        with_position(df, ["value"], ["name"]),
        [
            (name, value, position)
            for name, values in groups.items()
            for position, value in enumerate(values)
        ],
    )
    assert_same_rows(
        with_running_total(df, ["value"], "value", ["name"]).select(
            "name", "value", "before", "overall"
        ),
        [
            (name, value, preceding_total, sum(values))
            for name, values in groups.items()
            for value, preceding_total in zip(values, accumulate(values, initial=0))
        ],
    )


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = Random(3)
    tied_values = [rng.choice([0, 0, 0, rng.randrange(99)]) for _ in range(300)]
    groups = {"one": [4], "few": [1, 2, 10], "tied": tied_values}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"lo": 0, "p5": 0.05, "mid": 0.5, "p98": 0.98, "hi": 1}
    assert_same_rows(
        statistics.exact_quantiles(
            literal_frame(spark, rows, "name string, value int"),
            ["name"],
            "value",
            quantiles,
        ),
        [
            (name, *map(float, np.quantile(values, list(quantiles.values()))))
            for name, values in groups.items()
        ],
    )


@pytest.mark.parametrize("kind", ["int", "double", "decimal(24,4)"])
@pytest.mark.parametrize("values", [[0, 5, 10], [3, 3], [], [-7, 0, 1, 1, 9]])
def test_histograms_match_numpy(spark, kind, values):
    df = literal_frame(spark, [(value,) for value in [*values, None]], f"amount {kind}")
    counts, edges = (array.tolist() for array in np.histogram(values, 4))
    assert_same_rows(
        statistics.histogram(df, "amount", 4),
        zip(range(1, 5), edges, edges[1:], counts),
    )


def test_shares_round_half_up(spark):
    shares_df = statistics.share_of_total(
        literal_frame(spark, [(1,), (15,)], "deals long"), "deals"
    )
    assert_same_rows(shares_df, [(1, Decimal("6.3")), (15, Decimal("93.8"))])


def test_numeric_detection_ignores_thousands_separators(spark):
    sheet_df = literal_frame(
        spark,
        [(" 1,200 ", "NaN", None), ("x", "1d", None)],
        "sums string, words string, void int",
    )
    profile_df = statistics.describe_sheets({"sheet": sheet_df}).select(
        "column_name", "is_numeric", "median_value"
    )
    assert_same_rows(
        profile_df,
        [("sums", True, None), ("words", False, None), ("void", False, None)],
    )


def test_find_roots_handles_long_chain_star_and_cycle(spark):
    chain = [(node, node - 1, 0, node) for node in range(1, 301)]
    star = [(node, 7, 0, 8) for node in range(1000, 1100)]
    cycle_with_tail = [
        (2000 + n, 2000 + (n + 1 if n < 20 else 14), None, None) for n in range(21)
    ]
    expected = chain + star + cycle_with_tail
    edges_df = literal_frame(
        spark, [row[:2] for row in expected], "node long, parent long"
    )
    assert_same_rows(find_roots(edges_df), expected)
