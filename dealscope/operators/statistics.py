"""Statistics for charts and report sheets: percentages, histograms, quantiles and colour scales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from dealscope.functions.text import quote_identifier
from dealscope.functions.values import DECIMAL_PATTERN, full_match_sql
from dealscope.operators.frames import literal_frame, union_all
from dealscope.operators.ordering import with_running_total
from dealscope.operators.skew import lookup_join, materialise_for_sizing


def share_of_total(
    df: DataFrame, count_col: str, output_col: str = "share_pct"
) -> DataFrame:
    """Add each row's percentage of the ``count_col`` total, rounded half up to one decimal place."""
    tenths_sql = f"(2000 * CAST({count_col} AS decimal(20,0)) + _total) div (2 * nullif(_total, 0))"
    return (
        df.withColumn("_total", df.agg(F.sum(count_col)).scalar())
        .withColumn(output_col, F.expr(f"CAST(({tenths_sql}) * 0.1 AS decimal(4,1))"))
        .drop("_total")
    )


def series_by_key(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Collect ``x_col`` and ``y_col`` into arrays per key, sorted by ``x_col``, which must have low cardinality."""
    points = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(x_col, y_col))).alias("_points")
    )
    return points.select(
        *keys,
        F.col("_points")[x_col].alias(x_col),
        F.col("_points")[y_col].alias(y_col),
    )


def histogram(
    df: DataFrame, value_col: str, num_bins: int, weight_col: str | None = None
) -> DataFrame:
    """Count values in ``num_bins`` equal-width bins between their minimum and maximum.

    Returns ``bin`` (one-based), ``bin_start``, ``bin_end`` and ``count``, including empty bins. The last bin
    includes the maximum. If all values are equal, the range is padded by 0.5 on each side; with no values it is 0 to 1.
    Decimals and integers are binned with exact arithmetic, so a value on an edge falls in the bin that starts there.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    values = df.select(F.col(value_col).alias("value"), weight.alias("weight")).filter(
        "value IS NOT NULL"
    )
    padding = "IF(min(value) = max(value), 0.5, 0)"
    bounds = values.selectExpr(
        f"struct(coalesce(min(value) - {padding}, 0) AS lo, coalesce(max(value) + {padding}, 1) AS hi)"
    ).scalar()

    scaled_offset = f"(value - span.lo) * {num_bins}"
    range_width = "(span.hi - span.lo)"
    is_float = isinstance(values.schema["value"].dataType, (DoubleType, FloatType))
    bin_index = (
        f"floor({scaled_offset} / {range_width})"
        if is_float
        else f"{scaled_offset} div {range_width}"
    )
    binned_df = values.withColumn("span", bounds).selectExpr(
        f"least({bin_index} + 1, {num_bins}) AS bin", "weight"
    )
    all_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).selectExpr(
        "id AS bin", "0 AS weight"
    )
    return (
        binned_df.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("weight").alias("count"))
        .withColumn("span", bounds)
        .selectExpr(
            "int(bin) AS bin",
            f"double(span.lo) + (bin - 1) * double({range_width}) / {num_bins} AS bin_start",
            f"double(span.lo) + bin * double({range_width}) / {num_bins} AS bin_end",
            "count",
        )
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles of each group's non-null values, one named column per level.

    The built-in ``percentile`` collects a group's distinct values in one task. This counts them, uses a
    distributed sort, and combines only the values at the requested ranks.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked_df = with_running_total(counts, [value_col], "copies", group_cols)

    def build_quantile_sql(level: float) -> str:
        rank = f"{level}D * (overall - 1)"
        lower = f"max(IF(before <= floor({rank}), double({value_col}), NULL))"
        upper = f"max(IF(before <= ceil({rank}), double({value_col}), NULL))"
        return f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})"

    return ranked_df.groupBy(*group_cols).agg(
        *[
            F.expr(build_quantile_sql(level)).alias(name)
            for name, level in levels.items()
        ]
    )


def sketched_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each group's percentiles with mergeable sketches, with a rank error of at most ``n / accuracy``.

    Returns the group columns, ``percentile``, ``n`` and ``value_col``. Sketches store doubles, which cannot
    represent every decimal, so a second pass maps each estimate back to the group's original value.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(
        F.struct(*group_cols).alias("_group"),
        F.col(value_col).cast("double").alias("_rough"),
        value_col,
    )
    levels = [percentile / 100 for percentile in percentiles]
    sketches = values.groupBy("_group").agg(
        F.count("*").alias("n"),
        F.percentile_approx("_rough", levels, accuracy).alias("_answers"),
    )
    estimates = materialise_for_sizing(sketches).select(
        "_group", "n", F.posexplode("_answers").alias("_level", "_rough")
    )
    return (
        lookup_join(values, estimates, ["_group", "_rough"])
        .groupBy("_group", "_level", "n")
        .agg(F.min(value_col).alias(value_col))
        .select(
            "_group.*",
            F.get(F.lit(list(percentiles)), "_level").alias("percentile"),
            "n",
            value_col,
        )
    )


def colour_scale(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Scale each of ``columns`` so that its minimum maps to 0, its median to 0.5 and its maximum to 1.

    Returns the keys, ``column_name``, ``value``, ``scale_position``, ``is_min`` and ``is_max``.
    """
    numeric_df = df.select(
        *keys, *[F.col(column).cast("double").alias(column) for column in columns]
    )
    cells = numeric_df.unpivot(list(keys), list(columns), "column_name", "value")
    quantiles = exact_quantiles(
        cells, ["column_name"], "value", {"lo": 0, "mid": 0.5, "hi": 1}
    )
    # Safe to broadcast: there is only one row of quantiles per column.
    return cells.join(F.broadcast(quantiles), "column_name", "left").selectExpr(
        *keys,
        "column_name",
        "value",
        """CASE
            WHEN value < mid THEN 0.5D * (value - lo) / (mid - lo)
            WHEN value > mid THEN 0.5D + 0.5D * (value - mid) / (hi - mid)
            WHEN value = mid THEN 0.5D
        END AS scale_position""",
        "value = lo AS is_min",
        "value = hi AS is_max",
    )


def describe_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per sheet and column with its row count, numeric flag, minimum, median and maximum.

    A string column counts as numeric if any of its values is a number after removing commas.
    """
    keys = ["sheet", "column_name"]
    cells = union_all(
        sheet.select(
            F.lit(name).alias("sheet"), F.inline(F.array(*_cell_expressions(sheet)))
        )
        for name, sheet in sheets.items()
    )
    column_stats = cells.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.bool_or("is_numeric").alias("is_numeric")
    )
    quantiles = exact_quantiles(
        cells, keys, "number", {"min_value": 0, "median_value": 0.5, "max_value": 1}
    )
    sheet_columns = [
        (name, column) for name, sheet in sheets.items() for column in sheet.columns
    ]
    return (
        literal_frame(
            cells.sparkSession, sheet_columns, "sheet string, column_name string"
        )
        .join(column_stats, keys, "left")
        .join(quantiles, keys, "left")
        .fillna({"row_count": 0, "is_numeric": False})
    )


def _cell_expressions(sheet: DataFrame) -> list[Column]:
    cells = []
    for field in sheet.schema:
        column = quote_identifier(field.name)
        if isinstance(field.dataType, NumericType):
            numeric_value = column
            is_numeric = f"{column} IS NOT NULL"
        else:
            numeric_value = "NULL"
            is_numeric = full_match_sql(
                f"replace(string({column}), ',')", DECIMAL_PATTERN
            )
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.expr(f"double({numeric_value}) AS number"),
                F.expr(f"{is_numeric} AS is_numeric"),
            )
        )
    return cells
