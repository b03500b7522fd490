import csv
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from dealscope.functions.csv_text import split_record
from dealscope.operators.frames import literal_frame
from dealscope.sources import csv_files, exports
from dealscope.sources.csv_files import CsvFiles
from tests.support import collect_rows, settings


def generate_edge_case_rows(count):
    rng = Random(4)
    tokens = ["a", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", "#"]
    return [
        ["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3)]
        for _ in range(count)
    ]


def test_reads_records_spanning_file_splits_and_blocks(spark, tmp_path, monkeypatch):
    rows = generate_edge_case_rows(600)
    with open(tmp_path / "a.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["one", "t\nwo", "three"], *rows])
    monkeypatch.setattr(csv_files, "LINES_PER_BLOCK", 3)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        files = CsvFiles.from_folder(spark, str(tmp_path), ["a.csv", "absent.csv"])
    assert files.headers == {"a.csv": ["one", "t\nwo", "three"]}
    fields_df = files.records.orderBy("record_no").select(split_record("csv_text"))
    assert [fields for (fields,) in collect_rows(fields_df)] == rows


def test_malformed_quoting_affects_only_its_own_line(spark, tmp_path):
    # Synthetic mix of valid records and records with malformed quoting.
    records = [
        '1,5" disk',
        "2,plain",
        '3,"never closed',
        "4,plain",
        '5,"two\nlines"',
        "",
        '6,"x"y',
        '7,"left open',
    ]
    (tmp_path / "a.csv").write_text("\n".join(["id,text", *records]))
    records_df = CsvFiles.from_folder(spark, str(tmp_path), ["a.csv"]).records.orderBy(
        "record_no"
    )
    assert collect_rows(records_df.select("record_no", "csv_text")) == list(
        zip([2, 3, 4, 5, 6, 8, 9, 10], records)
    )


def test_csv_export_is_sorted_across_part_files_and_overwrites_previous(
    spark, tmp_path, as_if_large
):
    rows = [
        (number, *fields) for number, fields in enumerate(generate_edge_case_rows(200))
    ]
    df = literal_frame(spark, rows, "number int, a string, b string, line string")
    for sort_order in (F.asc("number"), F.desc("number")):
        lines_df = exports.write_csv(
            df, df.columns, [sort_order], str(tmp_path), "report"
        )

    expected = io.StringIO()
    csv.writer(expected).writerows([df.columns, *reversed(rows)])
    part_files = sorted(Path(tmp_path, "report").glob("part-*.csv"))
    assert len(part_files) > 1
    assert (
        b"".join(path.read_bytes() for path in part_files).decode()
        == expected.getvalue()
    )
    assert (
        "".join(f"{line}\r\n" for _, line in sorted(collect_rows(lines_df)))
        == expected.getvalue()
    )
    loaded_df = exports.read_csv(spark, df.schema, str(tmp_path), "report")
    assert sorted(collect_rows(loaded_df)) == [
        (position, *row) for position, row in enumerate(reversed(rows), start=1)
    ]


def test_dataset_overwrite_survives_failure_and_works_in_place(spark, tmp_path):
    original_df = exports.write_dataset(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="made-up failure"):
        exports.write_dataset(
            original_df.filter("raise_error('made-up failure') IS NULL"),
            str(tmp_path),
            "numbers",
        )
    updated_df = exports.write_dataset(
        original_df.filter("id > 0"), str(tmp_path), "numbers"
    )
    assert sorted(collect_rows(updated_df)) == [(1,), (2,)]
    (backup_path,) = tmp_path.glob("_replaced/*/numbers")
    assert spark.read.parquet(str(backup_path)).count() == 3
