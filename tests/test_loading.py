import pytest
from pyspark.sql import functions as F

from dealscope import schemas
from dealscope.operators.matching import Match
from dealscope.plans import loading, quality, quick_import
from dealscope.queries import loading as queries
from dealscope.sources import csv_files
from dealscope.sources.csv_files import CsvFiles
from dealscope.sources.tables import VentureTables, read_table
from dealscope.sources.warehouse import BatchTable, Warehouse
from tests import plain_load
from tests.plain_load import ReferenceLoader
from tests.support import (
    assert_same_rows,
    data_folder,
    frame,
    read_rows,
    collect_rows,
    list_scratch_files,
)


def open_files_and_warehouse(spark, data_dir, layouts=schemas.LAYOUTS):
    files = CsvFiles.from_records(read_table(spark, data_dir, "csv_records"))
    return files, loading.create_dry_run_warehouse(
        VentureTables.from_folder(spark, data_dir), layouts
    )


def values(rows):
    return [tuple(row.values()) for row in rows]


def write_csv_files(output_dir, records):
    for layout in schemas.LAYOUTS:
        lines = [
            record["csv_text"]
            for record in records
            if record["file_name"] == layout.file_name
        ]
        (output_dir / layout.file_name).write_bytes(
            "\r\n".join([",".join(layout.types), *lines, ""]).encode()
        )


def assert_load_matches_reference(spark, data_dir):
    expected = ReferenceLoader.of_folder(data_dir).run()
    files, warehouse = open_files_and_warehouse(spark, data_dir)
    assert_same_rows(
        loading.load_delivery(files, warehouse, "first"), expected.report()
    )
    for layout in schemas.LAYOUTS:
        assert_same_rows(
            loading.read_inserted_rows(warehouse, "first", layout),
            values(expected.added[layout.name]),
        )
    rejected_df = loading.read_rejected_rows(
        warehouse, "first", schemas.OBJECTS
    ).filter("reason <> 'duplicate'")
    assert_same_rows(
        rejected_df.drop("csv_text"),
        [row for row in expected.malformed() if row[1] == "objects.csv"],
    )


def test_load_matches_reference_on_sample_data(spark):
    assert_load_matches_reference(spark, data_folder("sf0.01"))


def test_load_matches_reference_on_edge_cases(spark, odd_folder, as_if_large):
    assert_load_matches_reference(spark, odd_folder)


@pytest.mark.parametrize("table", [layout.name for layout in schemas.LAYOUTS])
def test_single_table_load_inserts_same_rows_as_full_delivery(spark, odd_folder, table):
    expected = ReferenceLoader.of_folder(odd_folder).run().added[table]
    assert expected
    assert_same_rows(
        getattr(queries, f"load_{table}")(spark, odd_folder), values(expected)
    )


def test_validation_quarantines_every_malformed_record(spark, odd_folder, tmp_path):
    reference = ReferenceLoader.of_folder(odd_folder)
    files = CsvFiles.from_records(read_table(spark, odd_folder, "csv_records"))
    assert_same_rows(
        loading.validate_delivery(files, str(tmp_path)), reference.malformed()
    )
    raw_csv = {record["record_no"]: record["csv_text"] for record in reference.records}
    assert all(
        raw_csv[row.record_no] == row.csv_text
        for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    )


def test_reload_inserts_only_rows_without_a_key(spark, odd_folder):
    layouts = [schemas.OBJECTS, schemas.PEOPLE, schemas.DEGREES, schemas.FUNDS]
    files, warehouse = open_files_and_warehouse(spark, odd_folder, layouts)
    for delivery_id in ("first", "second"):
        loading.load_tables(files, warehouse, delivery_id, layouts)
    expected = ReferenceLoader.of_folder(odd_folder).run(layouts).run(layouts)
    for layout in layouts:
        assert all(row.get(layout.key) is None for row in expected.added[layout.name])
        assert_same_rows(
            loading.read_inserted_rows(warehouse, "second", layout),
            values(expected.added[layout.name]),
        )


def test_strict_load_stops_at_first_malformed_file(spark, odd_folder):
    reference = ReferenceLoader.of_folder(odd_folder)
    excluded_record_nos = [
        row[0]
        for row in reference.malformed()
        if row[1] in ("objects.csv", "people.csv")
    ]
    failed_record_no = min(
        row[0] for row in reference.malformed() if row[1] == "offices.csv"
    )
    files, warehouse = open_files_and_warehouse(spark, odd_folder)
    files = CsvFiles.from_records(
        files.records.filter(~F.col("record_no").isin(excluded_record_nos))
    )

    reference.run(schemas.LAYOUTS[:2])
    statuses = (
        [("loaded", None)] * 2
        + [("failed", failed_record_no)]
        + [("not_run", None)] * 8
    )
    expected = [
        (name, *status, len(rows))
        for (name, rows), status in zip(reference.tables.items(), statuses)
    ]
    assert_same_rows(loading.load_delivery_strict(files, warehouse, "first"), expected)


def test_load_folder_stops_at_missing_file_and_resumes(spark, tmp_path):
    records = read_rows(data_folder("sf0.01"), "csv_records")
    write_csv_files(tmp_path, records)
    incomplete_dir = tmp_path / "early"
    incomplete_dir.mkdir()
    for name in set(schemas.FILE_NAMES) - {"milestones.csv"}:
        (incomplete_dir / name).write_bytes((tmp_path / name).read_bytes())
    expected = ReferenceLoader(
        {layout.name: [] for layout in schemas.LAYOUTS}, records
    ).run()

    with pytest.raises(FileNotFoundError, match="milestones.csv"):
        loading.load_folder(
            spark,
            str(incomplete_dir),
            "resumed",
            "d-1",
            location=f"{tmp_path}/the tables",
        )
    assert spark.table("resumed.degrees").count() == len(expected.tables["degrees"]) > 0
    assert spark.table("resumed.funds").isEmpty()

    assert_same_rows(
        loading.load_folder(spark, str(tmp_path), "resumed", "d-1"), expected.report()
    )
    for table in ("objects", "degrees", "milestones", "funds"):
        assert_same_rows(
            spark.table(f"resumed.{table}"), values(expected.tables[table])
        )
    assert (
        dict(
            quality.audit_schema(VentureTables.from_schema(spark, "resumed")).collect()
        )
        == expected.audit()
    )


def test_load_recovers_records_between_stray_quotes_and_removes_scratch_files(
    spark, tmp_path
):
    # Synthetic records. The two stray quotes would merge 5,002 lines into one record with too few fields.
    lines = [
        '1,a,,,,,,,"never closed,,',
        *(f"{n},{n},,,,,,,plain,," for n in range(5000)),
        '2,b,,,,,,,,,disk 5"',
    ]
    lines.append('3,c,,,,,,,"two,\n""lines""",,')
    write_csv_files(
        tmp_path,
        [{"file_name": "relationships.csv", "csv_text": line} for line in lines],
    )
    scratch_files_before = list_scratch_files(spark)
    report_df = loading.load_folder(spark, str(tmp_path), "stray_quotes", "first")
    assert collect_rows(report_df.filter("records_read > 0")) == [
        ("relationships", 5003, 2, 0, 0, 5001, 5001)
    ]
    assert list_scratch_files(spark) == scratch_files_before


def test_oversized_record_fails_load_with_line_number(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 10_000)
    # Synthetic records. The stray quotes merge lines into one record that happens to have the expected field count.
    lines = [
        "0,z,,,,,,,,,",
        '1,a,,,,,,,"never closed,,',
        *["9,9,,,,,,,plain,,"] * 500,
        '2,b,,,,,,,disk 5",,',
    ]
    write_csv_files(
        tmp_path,
        [{"file_name": "relationships.csv", "csv_text": line} for line in lines],
    )
    with pytest.raises(
        ValueError, match="relationships.csv: the record at line 3 runs over 502 lines"
    ):
        loading.load_folder(spark, str(tmp_path), "huge_record", "first")


def test_warehouse_rejects_schema_with_non_batch_tables(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/objects")
    with pytest.raises(ValueError, match="not in batches"):
        Warehouse.for_schema(spark, "foreign", str(tmp_path))


def test_entity_match_rule_checks_foreign_keys_against_entity_id_only(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    objects_df = frame(
        spark, schemas.OBJECTS.stored_schema, [{"id": "p:7", "entity_id": "7"}]
    )
    loading.bootstrap_warehouse(
        VentureTables.from_frames(spark, objects=objects_df),
        warehouse,
        [schemas.OBJECTS],
    )
    lines = ["1,p:7,,,,", "2, 7 ,,,,"]
    records = [
        {"record_no": n, "file_name": "people.csv", "csv_text": line}
        for n, line in enumerate(lines)
    ]
    files = CsvFiles.from_records(frame(spark, schemas.CSV_RECORDS_SCHEMA, records))
    loading.load_tables(files, warehouse, "first", [schemas.PEOPLE], Match.ENTITY)
    assert collect_rows(
        warehouse.table(schemas.PEOPLE).read().select("id", "object_id")
    ) == [(2, "7")]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "numbers", "id bigint")
    with pytest.raises(ConnectionError), table.new_batch("007") as staged_batch:
        staged_batch.write(spark.range(5))
        raise ConnectionError
    assert table.read().isEmpty() and not table.holds("007")

    table.append(spark.range(2), "007")
    table.append(spark.range(2), "007")
    assert_same_rows(table.read(), [(0, "007"), (1, "007")])
    with pytest.raises(ValueError):
        table.append(spark.range(2), "../elsewhere")


def test_quick_import_infers_types_from_all_values(spark, odd_folder, tmp_path):
    for data_dir in (odd_folder, data_folder("sf0.01")):
        expected = []
        reference = ReferenceLoader.of_folder(data_dir)
        rejected_record_nos = {
            row[0] for row in reference.malformed() if row[2] != "bad_value"
        }
        accepted_records = [
            record
            for record in reference.records
            if record["record_no"] not in rejected_record_nos
        ]
        for layout in schemas.LAYOUTS:
            records = [
                record
                for record in accepted_records
                if record["file_name"] == layout.file_name
            ]
            columns = zip(*[plain_load.split(record["csv_text"]) for record in records])
            for position, (name, fields) in enumerate(
                zip(layout.types, columns), start=1
            ):
                non_empty = [field for field in fields if field]
                is_numeric = bool(non_empty) and all(
                    map(plain_load.NUMBER_PATTERN.fullmatch, non_empty)
                )
                expected.append(
                    (
                        layout.name,
                        name,
                        position,
                        len(fields),
                        len(fields) - len(non_empty),
                        is_numeric,
                    )
                )
        files = CsvFiles.from_records(read_table(spark, data_dir, "csv_records"))
        assert_same_rows(quick_import.import_files(files, str(tmp_path)), expected)


def test_import_csv_folder_skips_missing_and_empty_files(spark, tmp_path):
    text = "n,Size (m.),on,at,,N\n1,1e3,2020-01-02,01/02/2020,NA,\n+2, .5,,2020-01-02 03:04:05,7,\n"
    (tmp_path / "my deals+.csv").write_text(text)
    (tmp_path / "header.csv").write_text("a,b\n")
    (tmp_path / "nothing.csv").write_text("")
    file_names = ["absent.csv", "header.csv", "nothing.csv", "my deals+.csv"]
    profile_df = quick_import.import_csv_folder(
        spark, str(tmp_path), f"{tmp_path}/out", file_names
    )
    assert {(row.table_name, row.row_count) for row in profile_df.collect()} == {
        ("my deals+", 2)
    }
    assert spark.read.parquet(f"{tmp_path}/out/my deals+").dtypes == [
        ("n_1", "bigint"),
        ("Size (m.)", "double"),
        ("on", "date"),
        ("at", "timestamp_ntz"),
        ("column_5", "string"),
        ("N_6", "string"),
    ]
