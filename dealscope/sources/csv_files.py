"""Read CSV files into a DataFrame of raw records.

A quoted field may contain line breaks. Spark's ``multiLine`` reader handles this by reading each file in a
single task, and it hides malformed quoting. This reader splits files across tasks like plain text, and then
reassembles multiline records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dealscope.functions.csv_text import (
    FIELD_PATTERN,
    UNCLOSED_FIELD_PATTERN,
    RECORD_PATTERN,
    split_record,
)
from dealscope.operators.frames import literal_frame
from dealscope.operators.ordering import with_position
from dealscope.operators.skew import lookup_join, repeat_rows
from dealscope.runtime import materialize, new_scratch_path, scratch_scope
from dealscope.schemas import CSV_RECORDS_SCHEMA, FILE_NAMES, LAYOUTS
from dealscope.sources.files import Folder
from dealscope.sources.lines import read_lines

LINES_PER_BLOCK = 100_000
# Limit on the bytes a task buffers to assemble one record, including a fixed overhead per line.
MAX_RECORD_BYTES = 16 << 20
BYTES_PER_LINE = 32

_ENDS_INSIDE_QUOTES = rf"\A(?:{FIELD_PATTERN},)*+{UNCLOSED_FIELD_PATTERN}\z"
_ENDS_RECORD = rf"\A{RECORD_PATTERN}\r?\z"


@dataclass(frozen=True)
class CsvFiles:
    """Raw records and headers of a set of CSV files.

    Attributes:
        records: ``record_no`` (unique within a file, increasing in file order), ``file_name`` and
            ``csv_text``, excluding headers and line terminators.
        headers: the column names of each file that is present.
    """

    records: DataFrame
    headers: Mapping[str, Sequence[str | None]]

    @classmethod
    def from_records(cls, records: DataFrame) -> CsvFiles:
        """Wrap an existing DataFrame of raw records. All venture files are treated as present."""
        return cls(
            records, {layout.file_name: list(layout.types) for layout in LAYOUTS}
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, file_names: Iterable[str] = FILE_NAMES
    ) -> CsvFiles:
        """Read the named UTF-8 files, skipping missing ones. Records are numbered by their first line (1-based)."""
        source = Folder(spark, folder)
        existing_files = [name for name in file_names if source.contains(name)]
        if not existing_files:
            return cls(literal_frame(spark, [], CSV_RECORDS_SCHEMA), {})
        staging_path = new_scratch_path(spark, "records")
        with scratch_scope(spark):
            assemble_records(
                read_lines(spark, [source / name for name in existing_files])
            ).selectExpr(
                "line_no + 1 AS record_no",
                "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
                "csv_text",
            ).write.partitionBy(
                "file_name"
            ).parquet(
                staging_path
            )
        records = spark.read.schema(CSV_RECORDS_SCHEMA).parquet(staging_path)
        headers = dict(
            records.filter("record_no = 1")
            .select("file_name", split_record("csv_text"))
            .collect()
        )
        return cls(
            records.filter("record_no > 1"),
            {name: headers.get(name) or [] for name in existing_files},
        )

    def of(self, file_name: str) -> DataFrame:
        return self.records.filter(F.col("file_name") == file_name)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble numbered lines into records with ``path``, the first ``line_no`` and ``csv_text``.

    Lines are merged only if they form a correctly quoted record with the same field count as the header. A stray
    or unclosed quote therefore corrupts only its own line, not the rest of the file.

    Raises:
        ValueError: if a multiline record exceeds ``MAX_RECORD_BYTES``. Records are never truncated.
    """
    spans = materialize(_filter_spans_by_field_count(_find_quoted_spans(lines), lines))
    if (
        oversized := spans.filter(F.col("bytes") > MAX_RECORD_BYTES)
        .orderBy("path", "first_line")
        .first()
    ):
        raise ValueError(
            f"{oversized.path}: the record at line {oversized.first_line + 1} runs over {oversized.lines} lines "
            f"and is larger than {MAX_RECORD_BYTES} bytes; look for a stray quote there"
        )
    tagged_lines = lines.join(
        _explode_span_lines(spans).hint("merge"), ["line_no", "path"], "left"
    )
    unmerged = tagged_lines.filter("first_line IS NULL").select(
        "line_no", "path", "line"
    )
    merged = (
        tagged_lines.filter("first_line IS NOT NULL")
        .groupBy("first_line", "path")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
            )
        )
    )
    return unmerged.union(merged).select(
        "path", "line_no", F.regexp_replace("line", r"\r\z", "").alias("csv_text")
    )


def _explode_span_lines(spans: DataFrame) -> DataFrame:
    exploded = repeat_rows(
        spans.select("path", "first_line", "lines"), "lines", number="line_no"
    )
    return exploded.withColumn("line_no", F.expr("first_line + line_no"))


def _filter_spans_by_field_count(spans: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep spans whose field count matches the file's header and add ``bytes``, without concatenating lines."""
    text = F.expr("""IF(line_no > first_line, '"' || line, line)""")
    delimiter_count = F.length(F.regexp_replace(text, r'"[^"]*+(?:"|\z)|[^",]++', ""))
    span_stats = (
        lines.join(
            _explode_span_lines(spans).hint("merge"), ["line_no", "path"], "left"
        )
        .filter("first_line IS NOT NULL OR line_no = 0")
        .fillna(0, "first_line")
        .groupBy("path", "first_line")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + BYTES_PER_LINE).alias("bytes"),
            F.sum(delimiter_count).alias("commas"),
        )
    )
    span_stats = materialize(span_stats)
    return lookup_join(
        span_stats,
        span_stats.filter("first_line = 0").select("path", "commas"),
        ["path", "commas"],
    )


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Find line ranges spanned by multiline quoted fields, as ``first_line`` and a ``lines`` count."""
    continuation = F.concat(F.lit('"'), "line")
    quoted_lines = lines.filter(F.col("line").contains('"')).select(
        "path",
        "line_no",
        F.col("line").rlike(_ENDS_INSIDE_QUOTES).alias("opens"),
        continuation.rlike(_ENDS_INSIDE_QUOTES).alias("stays"),
        continuation.rlike(_ENDS_RECORD).alias("closes"),
    )
    # A line that can neither continue nor close an open field is parsed as the start of a new record.
    transitions = {
        "from_outside": F.col("opens"),
        "from_inside": F.expr("stays OR (opens AND NOT closes)"),
    }
    boundaries = (
        _with_quote_state(quoted_lines.withColumns(transitions))
        .withColumn("is_end", F.expr("inside AND closes"))
        .filter("is_end OR (opens AND NOT (inside AND stays))")
    )
    # Pair each span end with the preceding boundary, which is always a span start.
    boundaries = with_position(
        materialize(boundaries.select("path", "line_no", "is_end")), ["path", "line_no"]
    )
    starts = boundaries.selectExpr("position + 1 AS position", "line_no AS first_line")
    spans = boundaries.filter("is_end").join(starts, "position")
    return spans.selectExpr("path", "first_line", "line_no - first_line + 1 AS lines")


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add an ``inside`` column that flags lines starting within a quoted field.

    The state depends on all preceding lines, so it is computed with a two-level prefix scan: transitions are
    accumulated within blocks of lines, and then over one row per block.
    """
    block_window = Window.partitionBy("block", "path").orderBy("line_no")
    file_window = Window.partitionBy("path").orderBy("block")
    lines = materialize(
        _accumulate_quote_transitions(
            lines.withColumn("block", F.expr(f"line_no div {LINES_PER_BLOCK}")),
            block_window,
        )
    )
    block_transitions = [
        F.max_by(column, "line_no").alias(column)
        for column in ("from_outside", "from_inside")
    ]
    blocks = lines.groupBy("path", "block").agg(*block_transitions)
    block_start_states = _accumulate_quote_transitions(blocks, file_window).select(
        "path",
        "block",
        F.lag("from_outside", default=False).over(file_window).alias("entered_inside"),
    )
    ends_in_quotes = F.expr("IF(entered_inside, from_inside, from_outside)")
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(block_window), "entered_inside"
    )
    return lines.join(block_start_states, ["block", "path"]).withColumn(
        "inside", starts_in_quotes
    )


def _accumulate_quote_transitions(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A transition records whether text ends inside quotes for each start state (outside or inside). It either
    sets, preserves or toggles the state, so a sequence reduces to the last state set and the toggles after it.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    is_flipped = F.count_if(outside & ~inside).over(window) % 2 == 1
    base_state = F.last(
        F.when(outside == inside, outside != F.col("flipped")), ignorenulls=True
    ).over(window)
    transitions = {
        "from_outside": F.expr("coalesce(setting, false) <> flipped"),
        "from_inside": F.expr("coalesce(setting, true) <> flipped"),
    }
    return (
        rows.withColumn("flipped", is_flipped)
        .withColumn("setting", base_state)
        .withColumns(transitions)
    )
