"""Tests for the venture reports, covering hand-calculated results, options and side effects."""

import logging
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from dealscope import schemas
from dealscope.operators.matching import Match
from dealscope.plans import acquisitions, charts, reports, runs, views
from dealscope.sources import clustering
from dealscope.sources.tables import VentureTables
from tests.support import (
    assert_same_rows,
    data_folder,
    frame,
    physical_plan,
    read_rows,
    collect_rows,
)


def tables(spark, **rows_by_table):
    return VentureTables(
        spark,
        lambda layout: frame(
            spark, layout.stored_schema, rows_by_table.get(layout.name, [])
        ),
    )


def make_funding_round(object_id, amount, year=2010, key="r", id=0):
    return {
        "id": id,
        "funding_round_id": key,
        "object_id": object_id,
        "raised_amount_usd": Decimal(amount),
        "funded_at": year and date(year, 1, 1),
        "funding_round_type": "series-b",
    }


@pytest.fixture
def sample(spark):
    return VentureTables.from_folder(spark, data_folder("sf0.01"))


def test_investor_name_resolves_by_id_then_entity_id_then_entity_type(spark):
    db = tables(
        spark,
        objects=[
            {"id": "f:1", "name": "Alpha"},
            {"id": "c:2", "entity_id": "2", "name": " ", "domain": "Beta"},
        ],
        investments=[
            {"investor_object_id": investor_id}
            for investor_id in ("F:1", "f:2", "p:3", "x:4")
        ],
    )
    assert [row[1] for row in sorted(collect_rows(views.investor_deals(db)))] == [
        "Alpha",
        "Beta",
        "Person 3",
        "x:4",
    ]


def test_round_is_counted_per_investment_unless_per_investor_is_false(spark):
    db = tables(
        spark,
        objects=[{"id": "7", "entity_id": "7", "country_code": "KAZ"}],
        funding_rounds=[
            make_funding_round("7", 100),
            make_funding_round("7", 5, key="unbacked"),
        ],
        investments=[{"funding_round_id": "r"}] * 3,
    )
    assert collect_rows(charts.top_countries_raised(db)) == [("KAZ", 300)]
    assert collect_rows(charts.top_countries_raised(db, per_investor=False)) == [
        ("KAZ", 100)
    ]
    assert collect_rows(
        charts.round_amount_counts(db, "Series_B", "KAZ", per_investor=False)
    ) == [(100, 1)]


def test_latest_rounds_are_sorted_and_can_match_on_prefixed_ids(spark):
    rounds = [
        make_funding_round("c:1", 1, year, id=id)
        for id, year in enumerate([2012, 2013, None, 2013])
    ]
    db = tables(spark, objects=[{"id": "c:1", "entity_id": "1"}], funding_rounds=rounds)
    assert reports.latest_rounds(db).isEmpty()
    assert [
        row.id for row in reports.latest_rounds(db, k=3, match=Match.ID).collect()
    ] == [2, 1, 3]


def test_recent_objects_supports_custom_country_and_sort_column(spark):
    objects = [
        {"id": f"c:{year}", "country_code": "KAZ", "created_at": datetime(year, 1, 1)}
        for year in (2001, 2002)
    ]
    assert (
        reports.recent_objects(tables(spark, objects=objects), "KAZ", "created_at", k=1)
        .first()
        .id
        == "c:2002"
    )


def test_equal_averages_break_ties_by_country_code(spark):
    objects = [
        {"id": object_id, "entity_id": object_id, "country_code": object_id}
        for object_id in "12"
    ]
    db = tables(
        spark,
        objects=objects,
        funding_rounds=[make_funding_round("1", "0.1")] * 3
        + [make_funding_round("2", "0.1")],
    )
    assert reports.avg_round_by_country(db, k=1).first().country_code == "1"


def test_hot_key_in_every_table_is_aggregated_without_join_explosion(spark):
    def replicate_row(layout, row):
        return frame(spark, layout.stored_schema, [row]).selectExpr(
            "*", "explode(sequence(1, 100000))"
        )

    db = VentureTables.from_frames(
        spark,
        objects=replicate_row(schemas.OBJECTS, {"id": "c:1", "entity_id": "1"}),
        funding_rounds=replicate_row(
            schemas.FUNDING_ROUNDS, make_funding_round("1", 2)
        ),
        investments=replicate_row(schemas.INVESTMENTS, {"funding_round_id": "r"}),
    )
    assert collect_rows(charts.top_countries_raised(db)) == [("UNK", 2 * 10**15)]


def test_scan_uses_predicate_pushdown_and_column_pruning(sample):
    plan = physical_plan(charts.top_countries_per_year(sample))
    assert "GreaterThanOrEqual(funded_at,2005-01-01)" in plan
    assert "ReadSchema: struct<id:string,entity_id:string,country_code:string>" in plan


def test_run_analytics_registers_views_logs_results_and_overwrites_exports(
    spark, sample, odd_folder, tmp_path, caplog
):
    runs.run_analytics(VentureTables.from_folder(spark, odd_folder), str(tmp_path))
    with caplog.at_level(logging.INFO, "dealscope"):
        exported_df = runs.run_analytics(sample, str(tmp_path))
    assert exported_df.filter("report = 'top_investors_top100'").count() == 100
    assert "blanks_left" in caplog.text and "top_acquirers_cleaned" in caplog.text
    assert_same_rows(
        spark.sql("SELECT * FROM company_funding"), views.company_funding(sample)
    )
    assert spark.sql("SELECT norm_id(' F:1\\t')").first()[0] == "f:1"
    headers = {
        "company_funding_top100": b"name,total_raised_usd\r\n",
        "top_investors_top100": b"investor_id,investor_name,deals\r\n",
        "raised_by_year": b"year,raised_usd\r\n",
    }
    for name, header in headers.items():
        (csv_file,) = Path(tmp_path, name).glob("*.csv")
        assert csv_file.read_bytes().startswith(header)


def test_chart_report_manifest_lists_all_outputs(spark, sample, tmp_path):
    runs.run_chart_report(sample, str(tmp_path))
    manifest = dict(collect_rows(spark.read.parquet(f"{tmp_path}/manifest")))
    assert set(manifest) == {
        *runs.SHEETS,
        "series_a_histogram",
        "top_countries_per_year",
        "country_bubbles",
    }
    assert all(
        pq.read_table(tmp_path / name).num_rows == count
        for name, count in manifest.items()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/series_a_histogram"),
        charts.series_a_histogram(sample),
    )


def test_clustering_preserves_rows_and_range_partitions_files(
    spark, odd_folder, tmp_path, as_if_large
):
    db = VentureTables.from_folder(spark, odd_folder)
    clustering.cluster_tables(db, str(tmp_path))
    profile_df = clustering.cluster_tables(db, str(tmp_path))

    expected = []
    for layout, columns in clustering.LOOKUP_COLUMNS.items():
        assert_same_rows(
            VentureTables.from_folder(spark, str(tmp_path)).read(layout),
            db.read(layout),
        )
        for column in columns:
            values = [row[column] for row in read_rows(odd_folder, layout.dataset_name)]
            expected.append(
                (
                    layout.dataset_name,
                    column,
                    len(values),
                    values.count(None),
                    len(set(values) - {None}),
                )
            )
    assert_same_rows(profile_df, expected)

    part_files = sorted(Path(tmp_path, "investments.parquet").glob("*.parquet"))
    ids_per_file = [
        sorted(pq.read_table(file)["investor_object_id"].drop_null().to_pylist())
        for file in part_files
    ]
    ids_in_file_order = [investor_id for ids in ids_per_file for investor_id in ids]
    assert len(part_files) > 1 and ids_in_file_order == sorted(ids_in_file_order)


def test_approximate_percentiles_are_input_values_within_rank_tolerance(
    spark, odd_folder
):
    for folder in (odd_folder, data_folder("sf0.1")):
        groups = {}
        for row in read_rows(folder, "funding_rounds"):
            if row["raised_amount_usd"] is not None:
                for group in (("all", None), ("type", row["funding_round_type"])):
                    groups.setdefault(group, []).append(row["raised_amount_usd"])
        result = collect_rows(
            charts.round_amount_quantiles(VentureTables.from_folder(spark, folder))
        )
        assert_same_rows(
            [row[:3] for row in result],
            [(*group, p) for group in groups for p in (5, 50, 95, 98)],
        )
        for scope, round_type, percentile, n, amount in result:
            amounts = sorted(groups[scope, round_type])
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = n / 1000 + 1
            assert (
                n == len(amounts)
                and min_rank <= max_rank
                and min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance
            )


def test_acquisition_odds_match_maximum_likelihood_fit(sample, tmp_path):
    scored_df = acquisitions.train_acquisition_odds(sample, str(tmp_path))
    _, totals, labels, probabilities = zip(*collect_rows(scored_df))
    features = np.column_stack(
        [np.ones(len(totals)), np.log10(np.array(totals, float))]
    )
    weights = np.zeros(2)
    for _ in range(30):
        fitted = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * fitted * (1 - fitted) @ features,
            features.T @ (labels - fitted),
        )
    np.testing.assert_allclose(probabilities, fitted, rtol=1e-3)
    assert_same_rows(
        acquisitions.score_acquisition_odds(sample, str(tmp_path)), scored_df
    )


@pytest.mark.parametrize(
    ("totals", "bought", "expected"),
    [
        ([1, 10, 100], [], None),
        ([1, 10], [0, 1], None),
        ([1, 10, 100], [2], None),
        ([5, 5, 5, 5], [0], 0.25),
    ],
)
def test_acquisition_odds_handle_degenerate_training_data(
    spark, tmp_path, totals, bought, expected
):
    db = tables(
        spark,
        objects=[{"id": str(n)} for n in range(len(totals))],
        funding_rounds=[
            make_funding_round(str(n), total) for n, total in enumerate(totals)
        ],
        acquisitions=[
            {"acquiring_object_id": "0", "acquired_object_id": str(n)} for n in bought
        ],
    )
    probabilities = [
        row.probability
        for row in acquisitions.train_acquisition_odds(db, str(tmp_path)).collect()
    ]
    assert len(probabilities) == len(totals) and all(0 <= p <= 1 for p in probabilities)
    assert expected is None or probabilities == pytest.approx([expected] * len(totals))
