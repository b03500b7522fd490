import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.functions import csv_text, identifiers, numbers, values
from dealscope.operators.frames import literal_frame
from dealscope.schemas import MONEY
from tests import odd_rows, plain_load
from tests.support import collect_rows


def evaluate(spark, expression, inputs, data_type="string"):
    df = literal_frame(spark, [(value,) for value in inputs], f"input {data_type}")
    return [value for (value,) in collect_rows(df.select(expression))]


def test_norm_id_trims_spaces_before_removing_other_whitespace(spark):
    inputs = [" F:10\u00a0\t", "\u00a0 c:1", "P:\x7f3\x00", None]
    assert evaluate(spark, identifiers.norm_id("input"), inputs) == [
        "f:10",
        " c:1",
        "p:3",
        None,
    ]
    assert evaluate(spark, identifiers.clean_id("input"), inputs) == [
        "f:10\t",
        " c:1",
        "p:\x7f3\x00",
        None,
    ]


def test_fallback_labels(spark):
    labels = evaluate(
        spark,
        identifiers.fallback_label("input"),
        ["f:1", "c:2:9", "p", "x:4", "", None],
    )
    assert labels == ["Financial org 1", "Company 2", "Person ", "x:4", "", None]


@pytest.mark.parametrize("kind", odd_rows.VALID_TEXTS_BY_TYPE)
def test_parse_sql_handles_valid_and_invalid_values(spark, kind):
    valid = odd_rows.VALID_TEXTS_BY_TYPE[kind]
    invalid = [*odd_rows.INVALID_TEXTS_BY_TYPE[kind], "", None]
    parse_expr = F.expr(values.parse_sql("input", kind))
    assert evaluate(spark, parse_expr, valid) == [
        plain_load.parse_value(text, kind) for text in valid
    ]
    assert evaluate(spark, parse_expr, invalid) == [
        False if kind == "boolean" else None
    ] * len(invalid)


def test_parse_sql_does_not_hang_on_extreme_exponents(spark):
    parse_expr = F.expr(values.parse_sql("input", MONEY))
    assert evaluate(spark, parse_expr, ["1e-999999999", "1e999999999"]) == [
        Decimal(0),
        None,
    ]


def test_date_parsers_accept_only_supported_formats(spark):
    inputs = [
        "2010-03-04",
        " 03/04/2010",
        "2010/03/04",
        "02/30/2010",
        "2010-03-04\n",
        "2010-03-04 00:00:00",
    ]
    assert (
        evaluate(spark, values.parse_date("input"), inputs)
        == [date(2010, 3, 4)] * 3 + [None] * 3
    )
    assert (
        evaluate(spark, values.parse_iso_date("input"), inputs)
        == [date(2010, 3, 4)] + [None] * 5
    )


def test_split_record_parses_fields_and_rejects_malformed_quoting(spark):
    cases = {
        '1,,""': ["1", None, ""],
        "": [None],
        '"a,""b""\n",c\\,': ['a,"b"\n', "c\\", None],
        '"' + 'x""' * 100_000 + '"': ['x"' * 100_000],
        '"open': None,
        '"a""': None,
        'in"side': None,
        '"closed" ,b': None,
    }
    assert evaluate(spark, csv_text.split_record("input"), cases) == list(
        cases.values()
    )


def test_format_record_quotes_only_where_needed(spark):
    record_expr = csv_text.format_record([F.col("input"), F.lit(1)])
    lines = evaluate(spark, record_expr, [None, "", " #a\\ ", "a,b", 'a"b', "a\rb"])
    assert lines == [",1", ",1", " #a\\ ,1", '"a,b",1', '"a""b",1', '"a\rb",1']


def test_division_by_zero(spark):
    results = evaluate(
        spark,
        numbers.float_divide(F.col("input"), F.lit(0.0)),
        [2.0, -2.0, None, 0.0],
        "double",
    )
    assert results[:3] == [math.inf, -math.inf, None] and math.isnan(results[3])


def test_clip_preserves_null_and_band_lower_bounds_are_inclusive(spark):
    assert evaluate(
        spark, numbers.clip(F.col("input"), 1, 3), [0, 2, 9, None], "int"
    ) == [1, 2, 3, None]
    assert evaluate(
        spark, numbers.band(F.col("input"), [10, 50]), [9, 10, 50], "int"
    ) == [0, 1, 2]
