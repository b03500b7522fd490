from pathlib import Path
from types import SimpleNamespace

import pytest

from dealscope import runtime
from dealscope.sources.files import KEEP_REPLACED_SETTING, Folder
from tests.support import list_scratch_files


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = runtime.get_shared_folder(spark).removeprefix("file:")
    assert all(
        folder in file for file in runtime.materialize(spark.range(3)).inputFiles()
    )
    assert (
        runtime.checkpoint(spark.range(3)).count() == 3
        and folder in spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 1, 2]
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unrelated_file = Path(runtime.get_shared_folder(spark), "notes.txt")
    unrelated_file.write_text("not the library's")
    existing_df = runtime.materialize(spark.range(2))
    files_before = list_scratch_files(spark)
    with pytest.raises(ZeroDivisionError), runtime.scratch_scope(spark) as retain:
        scratch_dfs = runtime.map_concurrently(
            spark, runtime.materialize, [spark.range(3), spark.range(4)]
        )
        retained_df = retain(scratch_dfs[0].union(scratch_dfs[1]).coalesce(1))
        raise ZeroDivisionError
    assert len(list_scratch_files(spark) - files_before) == 1
    assert (existing_df.count(), retained_df.count(), unrelated_file.exists()) == (
        2,
        7,
        True,
    )


def test_retention_expires_only_unmodified_outputs_of_current_run(spark, tmp_path):
    def publish(text):
        with Folder(session, tmp_path).publishing("report", replace=True) as path:
            Path(path).mkdir()
            Path(path, "rows.txt").write_text(text)

    session = spark.newSession()
    session.conf.set(KEEP_REPLACED_SETTING, "2")
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "rows.txt").write_text("there before")
    publish("annotated")
    (tmp_path / "report" / "remark.txt").write_text("remark")
    for version in range(6):
        publish(str(version))
    archived_contents = {
        file.read_text() for file in tmp_path.glob("_replaced/*/report/*")
    }
    assert archived_contents == {"there before", "annotated", "remark", "3", "4"}
