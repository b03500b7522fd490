import pytest
from pyspark.sql import functions as F

from dealscope.llm import groups
from dealscope.llm.groups import join_groups
from dealscope.runtime import materialize
from tests.support import assert_same_rows

ROW_COUNT = 12_000


@pytest.fixture(scope="module")
def members(spark):
    """Return skewed rows: two hot keys (a third and a tenth of rows), null keys (a third) and small groups."""
    group_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN NULL WHEN id < 3600 THEN -2 ELSE id div 5 END"
    return materialize(
        spark.range(ROW_COUNT).selectExpr("id", f"{group_expr} AS group")
    )


@pytest.fixture(scope="module")
def leaders(members):
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), F.min("id").alias("leader")
    )
    return materialize(group_stats.filter("size > 1"))


@pytest.mark.parametrize(
    ("how", "max_hot"), [("inner", groups.MAX_HOT_GROUPS), ("left", 1)]
)
def test_join_groups_matches_plain_join(
    members, leaders, as_if_large, monkeypatch, how, max_hot
):
    monkeypatch.setattr(groups, "MAX_HOT_GROUPS", max_hot)
    df = members.withColumn("id", F.expr("IF(id % 7 = 0, NULL, id div 2)"))
    assert_same_rows(
        join_groups(df, leaders, ["group"], how=how),
        df.join(leaders.drop("size"), "group", how),
    )


def test_hot_and_null_keys_do_not_skew_partitions(members, leaders, as_if_large):
    joined = join_groups(members, leaders, ["group"], how="left")
    partition_stats = (
        joined.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("leader"))
        .collect()
    )
    assert (
        len(partition_stats) == 8
        and max(stats.rows for stats in partition_stats) < ROW_COUNT / 6
    )
