"""Verify query results against their reference SQL, where it exists."""

import pytest

from dealscope.queries import all_queries, read_reference_sql, has_reference_sql
from tests.support import assert_matches_sql, data_folder, physical_plan, settings

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(spark, name):
    data_dir = data_folder("sf0.01")
    result_df = QUERIES[name](spark, data_dir)
    for slow_operator in ("Python", "CartesianProduct", "NestedLoopJoin"):
        assert slow_operator not in physical_plan(result_df)
    assert_matches_sql(result_df, read_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_large_table_plans_outside_utc(
    spark, odd_folder, as_if_large, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            QUERIES[name](spark, odd_folder), read_reference_sql(name), odd_folder
        )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_folder, name):
    result_df = QUERIES[name](spark, empty_folder)
    if name in QUERIES_WITH_REFERENCE_SQL:
        assert_matches_sql(result_df, read_reference_sql(name), empty_folder)
    else:
        assert result_df.count() == {
            "load_delivery": 11,
            "load_delivery_strict": 11,
            "write_table_layout": 9,
        }.get(name, 0)
