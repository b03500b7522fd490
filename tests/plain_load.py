"""Row-by-row reference implementation of the load rules in plain Python, used to verify the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from dealscope.schemas import LAYOUTS, REPORTED_LAYOUTS, TableLayout
from tests.support import read_rows

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
DATE_FORMATS = {
    "9999-99-99": "%Y-%m-%d",
    "99/99/9999": "%m/%d/%Y",
    "9999/99/99": "%Y/%m/%d",
    "9999-99-99 99:99:99": "%Y-%m-%d %H:%M:%S",
}


class MalformedRecordError(Exception):
    """Raised when a record cannot be parsed. Its args are the reason, column name and invalid value."""


def split(text: str) -> list[str | None]:
    fields, current, state = [], "", "start"
    for char in text + ",":
        if state == "quoted":
            state, current = (
                ("closed", current) if char == '"' else (state, current + char)
            )
        elif char == ",":
            fields.append(None if state == "start" else current)
            state, current = "start", ""
        elif char == '"' and state != "bare":
            state, current = "quoted", current + char * (state == "closed")
        elif char == '"' or state == "closed":
            raise MalformedRecordError("quoting", None, None)
        else:
            state, current = "bare", current + char
    if state != "start":
        raise MalformedRecordError("quoting", None, None)
    return fields


def parse_value(text: str | None, data_type: str):
    if data_type == "boolean":
        return (text or "").lower() in ("t", "true", "1", "yes")
    if data_type == "string" or not text:
        return text if data_type == "string" else None
    text = text.strip(" ")
    if data_type in ("date", "timestamp_ntz"):
        timestamp = datetime.strptime(
            text, DATE_FORMATS.get(re.sub("[0-9]", "9", text), "no such shape")
        )
        return timestamp.date() if data_type == "date" else timestamp
    if not NUMBER_PATTERN.fullmatch(text):
        raise ValueError(text)
    if data_type in ("int", "bigint"):
        value = int(text)
        limit = 2 ** (31 if data_type == "int" else 63)
        in_range = -limit <= value < limit
    elif data_type == "double":
        value = float(text)
        in_range = math.isfinite(value)
    else:
        value = (
            Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))
            + 0
        )
        in_range = abs(value) < 10**20
    if not in_range:
        raise ValueError(text)
    return value


def parse_record(record: dict) -> dict:
    layout = next(
        (layout for layout in LAYOUTS if layout.file_name == record["file_name"]), None
    )
    if layout is None:
        raise MalformedRecordError("unknown_file", None, None)
    fields, row = split(record["csv_text"]), {}
    if len(fields) != len(layout.types):
        raise MalformedRecordError("field_count", None, None)
    for (name, data_type), text in zip(layout.types.items(), fields):
        try:
            row[name] = (
                text.strip(" ")
                if text and name.endswith("object_id")
                else parse_value(text, data_type)
            )
        except ValueError:
            raise MalformedRecordError("bad_value", name, text) from None
    return row


@dataclass
class ReferenceLoader:
    """In-memory loader that tracks each table's rows, plus the inserted rows and outcome counts of its latest load."""

    tables: dict[str, list[dict]]
    records: list[dict]
    added: dict[str, list[dict]] = field(default_factory=dict)
    counts: dict[str, Counter] = field(default_factory=dict)

    @classmethod
    def of_folder(cls, data_dir: str) -> ReferenceLoader:
        tables = {
            t.name: read_rows(data_dir, t.dataset_name) if t in REPORTED_LAYOUTS else []
            for t in LAYOUTS
        }
        return cls(
            tables,
            sorted(
                read_rows(data_dir, "csv_records"),
                key=lambda record: record["record_no"],
            ),
        )

    def malformed(self) -> list[tuple]:
        errors = []
        for record in self.records:
            try:
                parse_record(record)
            except MalformedRecordError as error:
                errors.append((record["record_no"], record["file_name"], *error.args))
        return errors

    def run(self, layouts=LAYOUTS) -> ReferenceLoader:
        for layout in layouts:
            self._load(layout)
        return self

    def audit(self):
        objects = self.tables["objects"]
        acquisitions = self.tables["acquisitions"]
        entity_ids = {row["entity_id"] for row in objects} - {None}
        round_ids = {
            row["funding_round_id"] for row in self.tables["funding_rounds"]
        } - {None}
        return {f"rows_{name}": len(rows) for name, rows in self.tables.items()} | {
            "bad_acq_buyers": sum(
                row["acquiring_object_id"] not in entity_ids for row in acquisitions
            ),
            "bad_acq_targets": sum(
                row["acquired_object_id"] not in entity_ids for row in acquisitions
            ),
            "bad_invest_round": sum(
                row["funding_round_id"] not in round_ids
                for row in self.tables["investments"]
            ),
            "null_founded_at": sum(row["founded_at"] is None for row in objects),
            "null_funding_total_usd": sum(
                row["funding_total_usd"] is None for row in objects
            ),
        }

    def report(self) -> list[tuple]:
        outcomes = ("malformed", "orphaned", "duplicate", "added")
        return [
            (
                name,
                counts.total(),
                *[counts[outcome] for outcome in outcomes],
                len(self.tables[name]),
            )
            for name, counts in self.counts.items()
        ]

    def _load(self, layout: TableLayout) -> None:
        counts, rows, inserted_rows = Counter(), [], []
        for record in self.records:
            if record["file_name"] == layout.file_name:
                try:
                    rows.append(parse_record(record))
                except MalformedRecordError:
                    counts["malformed"] += 1
        if layout.name == "objects":
            rows.sort(
                key=lambda row: row["updated_at"] or datetime(1900, 1, 1), reverse=True
            )

        object_ids = {
            row[key] for row in self.tables["objects"] for key in ("id", "entity_id")
        } - {None}
        round_ids = {
            row["funding_round_id"] for row in self.tables["funding_rounds"]
        } - {None}
        existing_keys = {row.get(layout.key) for row in self.tables[layout.name]} - {
            None
        }
        for row in rows:
            foreign_key_checks = [
                value in object_ids
                for name, value in row.items()
                if name.endswith("object_id")
            ]
            foreign_key_checks += (
                [row["funding_round_id"] in round_ids]
                if layout.name == "investments"
                else []
            )
            if layout.name != "relationships" and not all(foreign_key_checks):
                counts["orphaned"] += 1
            elif row.get(layout.key) in existing_keys:
                counts["duplicate"] += 1
            else:
                counts["added"] += 1
                inserted_rows.append(row)
                if row.get(layout.key) is not None or layout.name == "objects":
                    existing_keys.add(row[layout.key])
        self.tables[layout.name] += inserted_rows
        self.added[layout.name], self.counts[layout.name] = inserted_rows, counts
