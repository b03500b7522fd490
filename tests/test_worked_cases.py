"""Small test cases with expected results calculated by hand, independently of the SQL definitions."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, log10, nan

import pytest
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.operators.frames import literal_frame
from dealscope.operators.matching import Match
from dealscope.plans import charts, quality, reports, views
from dealscope.plans.monitoring import databases, exchange_rates, hosts, panels
from tests.odd_rows import MIDNIGHT
from tests.support import assert_same_rows, frame, collect_rows
from tests.test_reports import make_funding_round, tables

NBSP = "\N{NO-BREAK SPACE}"


@pytest.fixture(scope="module")
def db(spark):
    def make_acquisition(buyer, target, price):
        return {
            "acquiring_object_id": buyer,
            "acquired_object_id": target,
            "price_amount": price and Decimal(price),
        }

    def make_ipo(public_at, object_id, amount=None):
        return {
            "public_at": public_at,
            "object_id": object_id,
            "raised_amount": amount and Decimal(amount),
        }

    funded_ids = ["1", " 2", "c:1", f"C:1{NBSP}", "c:\t1", None]
    return tables(
        spark,
        objects=[
            {
                "id": "c:1",
                "entity_id": "1",
                "name": "Alder",
                "country_code": "USA",
                "founded_at": date(2001, 2, 3),
            },
            {
                "id": "f:1",
                "entity_id": "1",
                "name": "",
                "permalink": "/birch",
                "funding_total_usd": Decimal(0),
            },
            {
                "id": " c:2",
                "entity_id": "2",
                "country_code": "USA",
                "created_at": datetime(2010, 1, 2, 3, 4, 5, 999),
            },
        ],
        funding_rounds=[
            make_funding_round(object_id, 10**n, id=n)
            for n, object_id in enumerate(funded_ids)
        ],
        investments=[
            {
                "funding_round_id": round_id,
                "funded_object_id": "c:1",
                "investor_object_id": "f:1",
            }
            for round_id in ("r", "r ", None)
        ],
        acquisitions=[
            make_acquisition("1", "1", 5),
            make_acquisition("2", "2", None),
            make_acquisition(" C:1", "f:1", 7),
            make_acquisition("c:2", "c:1", 9),
        ],
        ipos=[
            make_ipo("2011-02-03", "1", 4),
            make_ipo("02/03/2011", "2", 5),
            make_ipo("2012/02/29", "2"),
            make_ipo("2011-02-29", "2"),
            make_ipo("2011-02-03", "c:1"),
        ],
    )


def test_quality_checks(db):
    counts = {
        "rows_objects": 3,
        "rows_funding_rounds": 6,
        "rows_investments": 3,
        "rows_acquisitions": 4,
    }
    counts |= {
        "bad_acq_buyers": 2,
        "bad_acq_targets": 2,
        "bad_acq_buyers_by_id": 4,
        "bad_acq_targets_by_id": 2,
    }
    counts |= {
        "rows_ipos": 5,
        "bad_invest_round": 2,
        "null_founded_at": 2,
        "null_funding_total_usd": 2,
    }
    expected = [(*count, None) for count in counts.items()] + [
        ("join_rows_now", 2, True),
        ("blanks_left", 0, True),
    ]
    assert_same_rows(quality.quality_checks(db), expected)


def test_orphan_references(db):
    expected = [
        ("funding_rounds", "object_id", value, 1)
        for value in (f"C:1{NBSP}", "c:\t1", None)
    ]
    expected += [
        ("investments", "funding_round_id", value, 1) for value in ("r ", None)
    ]
    expected += [
        ("acquisitions", "acquiring_object_id", value, 1) for value in (" C:1", "c:2")
    ]
    assert_same_rows(quality.orphan_references(db), expected)


def test_match_coverage(db):
    coverage_df = quality.reference_match_coverage(db)
    coverage_df = coverage_df.filter(
        "table_name = 'funding_rounds' OR column_name LIKE 'acquiring%'"
    )
    assert_same_rows(
        coverage_df.drop("table_name", "column_name"),
        [(6, 1, 1, 2, 2, 2, 3), (4, 0, 2, 2, 2, 2, 2)],
    )


def test_top_acquirers_reflect_join_fan_out(db):
    assert collect_rows(reports.top_acquirers(db)) == [
        ("/birch", 2, 10),
        ("Alder", 2, 10),
        ("2", 1, None),
    ]
    assert collect_rows(reports.top_acquirers_cleaned(db)) == [("Alder", 1, 7)]
    assert collect_rows(reports.top_acquirers(db, match=Match.CLEAN)) == [
        ("2", 1, 9),
        ("Alder", 1, 7),
    ]


def test_ipos_by_year_and_country(db):
    assert_same_rows(
        reports.ipo_raised_by_year_country(db),
        [(2011, "USA", 1, 4), (2011, None, 1, 4)],
    )
    assert_same_rows(
        reports.ipo_count_by_year_country(db),
        [(2011, "USA", 2), (2011, None, 1), (2012, "USA", 1)],
    )


def test_funding_totals_respect_match_rule(db):
    def collect_totals(df, *columns):
        return dict(collect_rows(df.select(*columns)))

    assert collect_totals(
        views.company_funding(db), "entity_id", "total_raised_usd"
    ) == {"c:1": 1100}
    assert collect_totals(
        views.company_funding(db, Match.EITHER), "entity_id", "total_raised_usd"
    ) == {"c:1": 101, "f:1": 1}
    assert collect_totals(
        charts.funding_vs_acquisitions(db, Match.NORM), "company_id", "total_raised"
    ) == {"c:1": 11_100}
    by_country_df = charts.top_countries_per_year(db, match=Match.ENTITY_TRIMMED)
    assert collect_totals(by_country_df, "country", "raised_usd") == {
        "USA": 11,
        "UNK": 1,
    }
    assert charts.top_investors_by_year(db, match=Match.ENTITY).isEmpty()


def test_previews_render_all_columns_as_strings(db):
    preview_rows = {}
    cells = quality.preview_cells(db, rows=4).orderBy("position").collect()
    for preview, row_no, column, position, value in cells:
        assert position == len(preview_rows.setdefault((preview, row_no), {})) + 1
        preview_rows[preview, row_no][column] = value
    row_counts = {
        "venture_objects": 3,
        "funding_rounds": 4,
        "investments": 3,
        "acquisitions": 4,
        "ipos": 4,
    }
    row_counts["newest_usa_objects"] = 2
    assert preview_rows.keys() == {
        (name, n + 1) for name, count in row_counts.items() for n in range(count)
    }
    first_object = preview_rows["newest_usa_objects", 1]
    second_object = preview_rows["newest_usa_objects", 2]
    first_round = preview_rows["funding_rounds", 1]
    assert list(first_object) == list(schemas.OBJECTS.types)
    assert (first_object["founded_at"], first_object["created_at"]) == (
        "2001-02-03",
        None,
    )
    assert second_object["created_at"] == "2010-01-02 03:04:05"
    assert (first_round["id"], first_round["raised_amount_usd"]) == ("0", "1.0000")
    assert [
        preview_rows["venture_objects", 3][column]
        for column in ("name", "funding_total_usd")
    ] == ["", "0.0000"]


def test_country_bubbles(spark):
    rows = [
        (2010, "A", 1, 0.5, 0.5),
        (2010, "B", 11, 100.0, 101.0),
        (2011, "A", 111, 1100.0, 201.0),
    ]
    countries_df = literal_frame(
        spark,
        rows,
        "year int, country string, deals long, raised_usd double, avg_raised double",
    )
    chart_params = (2000 / 14400, log10(2), log10(107), log10(11), log10(197))
    expected = [
        (2010, "A", 1, 1.0, 0.5),
        (2010, "B", 11, 101.0, 100.0),
        (2011, "A", 111, 201.0, 1000.0),
    ]
    assert_same_rows(
        charts.country_bubbles(countries_df),
        [(*row, *chart_params) for row in expected],
    )


def test_funding_color_scale(spark):
    raised = {"a": 10, "b": 20, "c": 40, "d": 130}
    db = tables(
        spark,
        objects=[{"id": name} for name in raised],
        funding_rounds=[
            make_funding_round(name, amount) for name, amount in raised.items()
        ],
        acquisitions=[{"acquiring_object_id": "a", "acquired_object_id": "d"}] * 2,
    )
    scale_positions = {"a": 0.0, "b": 0.25, "c": 0.55, "d": 1.0}
    expected = [
        (
            name,
            "total_raised",
            float(raised[name]),
            scale_positions[name],
            name == "a",
            name == "d",
        )
        for name in raised
    ]
    expected += [
        (name, "acquisitions_as_target", 0.0, 0.5, True, False) for name in "abc"
    ]
    expected += [("d", "acquisitions_as_target", 2.0, 1.0, False, True)]
    assert_same_rows(charts.funding_color_scale(db), expected)


def make_samples_df(spark, rows):
    columns = ("metric", "instance", "labels", "ts", "value")
    timestamped_rows = [
        (*series_key, MIDNIGHT + timedelta(seconds=offset), float(value))
        for *series_key, offset, value in rows
    ]
    return frame(
        spark,
        schemas.METRIC_SAMPLES_SCHEMA,
        [dict(zip(columns, row), job="node_exporter") for row in timestamped_rows],
    )


def test_disk_usage_aggregates_size_and_free_space_separately(spark):
    size_bytes = [
        ("a", "/", 100),
        ("a", "/data", 300),
        ("empty", "/", 0),
        ("odd", "/", 0),
        ("no free", "/", 5),
    ]
    free_bytes = [
        ("a", "/", 40),
        ("a", "/other", 60),
        ("empty", "/", 0),
        ("odd", "/", 1),
    ]
    rows = [
        (f"node_filesystem_{kind}_bytes", host, {"mountpoint": mount}, 0, value)
        for kind, values in (("size", size_bytes), ("free", free_bytes))
        for host, mount, value in values
    ]
    usage_df = (
        hosts.disk_pct(make_samples_df(spark, rows))
        .filter(F.col("t") == MIDNIGHT)
        .drop("t")
    )
    assert_same_rows(usage_df, [("a", 75.0), ("empty", nan), ("odd", -inf)])


def test_high_cpu_episode_is_not_split_at_midnight(spark):
    # The core is 100% idle, except within 60 seconds either side of midnight, when it is 10% idle.
    idle_samples = [
        (offset, 1000 + offset - 0.9 * min(max(offset, -60), 60))
        for offset in range(-300, 301, 15)
    ]
    samples_df = make_samples_df(
        spark,
        [
            ("node_cpu_seconds_total", "a", {"mode": "idle"}, offset, value)
            for offset, value in idle_samples
        ],
    )
    start_ts, end_ts = (
        MIDNIGHT.replace(tzinfo=None) + timedelta(seconds=offset)
        for offset in (-15, 60)
    )
    assert_same_rows(
        hosts.find_high_cpu_episodes(samples_df), [("a", start_ts, end_ts, 6, 90.0)]
    )


@pytest.mark.parametrize(
    ("module", "single", "several"),
    [
        (
            databases,
            {"db_exporter_uptime": 1, "size_mb": 2000, "status": 1},
            {"blks_hit": [100, 1000, 1001], "cache_hit_pct": [80, 90, 100]},
        ),
        (
            hosts,
            {
                "procs_running": 1,
                "load1": 80,
                "uptime_hours": 80,
                "memory_pct": 80,
                "cpu_pct": 80,
            },
            {"swap_pct": [10, 50], "disk_pct": [50, 85]},
        ),
        (
            exchange_rates,
            {"api_ok": 1, "scrape_age": 80, "average_rate": 80, "rate": 80},
            {"cross_rate": [50, 80, 100]},
        ),
    ],
)
def test_band_thresholds_are_inclusive_after_rounding(
    spark, tmp_path, module, single, several
):
    rows = [("other", "0", MIDNIGHT, 1e9)] + [
        (
            panel,
            f"{lower_band + band_increment} {epsilon}",
            MIDNIGHT,
            threshold - epsilon,
        )
        for panel, thresholds in (
            {name: [value] for name, value in single.items()} | several
        ).items()
        for lower_band, threshold in enumerate(thresholds)
        for band_increment, epsilon in enumerate([1e-6, 1e-7])
    ]
    series_df = literal_frame(
        spark, rows, "panel string, instance string, t timestamp, value double"
    )
    series_df = series_df.withColumns(
        dict.fromkeys(["job", "labels", "currency"], F.lit(""))
    )
    current_rows = module.DASHBOARD.refresh(
        [series_df], panels.dashboard_span(series_df, MIDNIGHT), str(tmp_path)
    ).collect()
    assert len(current_rows) == len(rows) and all(
        row.band == int(row.instance[0]) for row in current_rows
    )
