"""Read text files as numbered lines, splitting large files across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators.ordering import assign_positions
from dealscope.runtime import materialize


def read_lines(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Return ``path``, zero-based ``line_no`` and ``line``. Lines are split on LF; a preceding CR is preserved."""
    lines = spark.read.text(list(paths), lineSep="\n", **options).selectExpr(
        _path("_metadata.file_path"),
        "value AS line",
        "_metadata.file_block_start AS _slice",
        "monotonically_increasing_id() AS _row",
    )
    return assign_positions(materialize(lines), ["path"], "line_no")


def read_texts(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Return each file's ``path`` and full ``text``. Use only for files known to be small."""
    texts = spark.read.text(list(paths), wholetext=True, **options)
    return texts.selectExpr(_path("_metadata.file_path"), "value AS text")


def list_files(spark: SparkSession, paths: Sequence[str], **options: str) -> DataFrame:
    """Return the ``path`` of every file :func:`read_lines` reads, including empty files, which produce no lines.

    Empty files appear only in Spark's own file listing, which is converted to rows inside the JVM.
    """
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        spark.read.text(list(paths), **options)._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files.toSeq(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uris.toDF(), spark).selectExpr(_path("value"))


def _path(uri_column: str) -> str:
    """Build a SQL expression that normalizes a URI, since Spark formats hostless URIs in two ways."""
    return f"replace({uri_column}, ':///', ':/') AS path"
