from __future__ import annotations

import pytest

from dealscope.operators import skew
from dealscope.session import build_session
from tests import odd_rows
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Create a data directory of small tables filled with edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_rows.tables())


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(odd_rows.tables(), [])
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths on small inputs: salted keys, many partitions and no broadcast joins."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf):
        yield
