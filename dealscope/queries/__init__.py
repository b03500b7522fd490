"""Entry points that run each report and job with default parameters, as functions of ``(spark, data_dir)``.

``data_dir`` is a directory of ``<table>.parquet`` datasets and is never modified. Jobs write their output to a new
directory under ``spark.checkpoint.dir``; call them through ``dealscope.plans`` to choose the output path.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame, SparkSession

from dealscope.queries import geometry, loading, monitoring, venture

_SQL_DIR = files(__name__) / "sql"


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in this package, keyed by name."""
    return {
        name: function
        for module in (loading, venture, monitoring, geometry)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_reference_sql(name: str) -> str:
    """Return a query's reference DuckDB SQL, which reads from views named after the tables.

    These statements, in the ``sql`` directory, define the expected results that the Spark plans are tested against.
    """
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(sql: str) -> str:
    """Replace each ``$name`` placeholder with the reference SQL of that name, as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{read_reference_sql(name)})" for name in template.get_identifiers()}
    )
