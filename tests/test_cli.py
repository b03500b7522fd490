import pytest

from dealscope import cli, schemas
from tests.odd_rows import SQUARE_PLY
from tests.support import data_folder

pytestmark = pytest.mark.usefixtures("spark")


def test_query_prints_and_writes_result(spark, tmp_path, capsys):
    cli.main(
        [
            "--rows",
            "3",
            "query",
            "top_cities",
            data_folder("sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "companies" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top_cities").count() == 10


def test_sql_and_preview_read_source_tables(capsys):
    source_args = ["--data", data_folder("sf0.001")]
    cli.main(
        [
            "sql",
            "SELECT count(*) > 0 AS funded FROM company_funding f JOIN objects ON id = f.entity_id",
            *source_args,
        ]
    )
    assert "true" in capsys.readouterr().out
    cli.main(["--rows", "2", "preview", *source_args])
    stdout = capsys.readouterr().out
    assert (
        "stock_symbol" in stdout
        and sum(line.startswith("|") for line in stdout.splitlines()) == 5 * 3
    )


def test_analytics_exports_report_after_partial_strict_load(tmp_path):
    records = {
        "objects": {"id": "c:1", "entity_id": "1", "name": '"Alder, Inc."'},
        "funding_rounds": {"object_id": " c:1", "raised_amount_usd": "1e3"},
        "ipos": {"id": "not a number"},
    }
    for layout in schemas.LAYOUTS:
        lines = [",".join(layout.types)]
        if layout.name in records:
            lines.append(
                ",".join(records[layout.name].get(name, "") for name in layout.types)
            )
        (tmp_path / layout.file_name).write_text("\n".join(lines))

    with pytest.raises(SystemExit, match="ipos.csv: the record at line 2"):
        cli.main(["load", str(tmp_path), "deals", "monday", "--strict"])
    cli.main(["analytics", f"{tmp_path}/out", "--schema", "deals"])
    (report_path,) = (tmp_path / "out" / "company_funding_top100").glob("*.csv")
    assert (
        report_path.read_bytes()
        == b'name,total_raised_usd\r\n"Alder, Inc.",1000.0000\r\n'
    )


def test_builds_dashboard_from_streamed_samples(spark, tmp_path):
    spark.read.parquet(
        f"{data_folder('sf0.001')}/metric_samples.parquet"
    ).write.parquet(f"{tmp_path}/arrivals")
    cli.main(
        [
            "stream-samples",
            "ingest",
            f"{tmp_path}/arrivals",
            f"{tmp_path}/samples",
            f"{tmp_path}/checkpoint",
        ]
    )
    options = ["--currencies", "kzt", "--end", "2024-03-10T00:00"]
    cli.main(["dashboard", "fx", f"{tmp_path}/samples", str(tmp_path), *options])
    assert {
        row.currency for row in spark.read.parquet(f"{tmp_path}/fx_current").collect()
    } == {"", "kzt"}


def test_voxelizes_imported_ply_with_custom_voxel_size(spark, tmp_path):
    (tmp_path / "square.ply").write_text(SQUARE_PLY)
    cli.main(["import-ply", str(tmp_path), f"{tmp_path}/meshes"])
    cli.main(
        ["voxels", f"{tmp_path}/meshes", f"{tmp_path}/out", "--voxel-size", "0.45"]
    )
    assert spark.read.parquet(f"{tmp_path}/out/voxels.parquet").count() == 5 * 3
