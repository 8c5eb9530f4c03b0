"""Tests for scratch storage, staging and file sources."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tableferry.errors import SettingsError
from tableferry.parallel import parallel_map
from tableferry.sinks.stage import Stage
from tableferry.sources.files import read_partitioned_table
from tableferry.storage import (
    Folder,
    RunFolder,
    scratch_root,
    scratch_tables,
    scratch_tidied,
    materialize_result,
)
from tests.helpers import row_multiset


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_root_uses_shared_checkpoint_dir():
    assert (
        scratch_root(make_cluster_session("hdfs:///shared/")).path
        == "hdfs:///shared/tableferry"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch_root(make_cluster_session(None))


@pytest.mark.parametrize("run_id", ["..", "/", "../../kept", "*"])
def test_run_folder_prevents_path_traversal_via_run_id(spark, tmp_path, run_id):
    (tmp_path / "kept").touch()
    folder = RunFolder(Folder(spark, str(tmp_path)), "stage", run_id)
    Path(folder.path).mkdir()
    folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "other")
    assert folder.names() == ["note"] and folder.read_text("note") == "é"


def test_stage_snapshots_orc_source_and_preserves_string_partition_keys(
    spark, tmp_path
):
    rows = [(1, "0024"), (2, " 7"), (3, None)]
    path = str(tmp_path / "orc")
    source_df = spark.createDataFrame(rows, "id int, key string")
    source_df.write.partitionBy("key").orc(path)
    with Stage(Folder(spark, str(tmp_path)), "long name " * 40) as stage:
        stage.write(spark.range(5))
        staged_df = stage.write(read_partitioned_table(spark, path, source_df.schema))
        source_df.limit(1).write.mode("overwrite").orc(path)
        assert row_multiset(staged_df) == row_multiset(rows)
    assert not stage.folder.exists()


def test_restaging_table_leaves_single_folder(spark, tmp_path):
    root = Folder(spark, str(tmp_path))
    Stage(root, "mail").write(spark.range(5))
    assert (
        Stage(root, "mail").write(spark.range(2)).count() == 2
        and len(root.names()) == 1
    )


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(
        spark, "passing"
    ) as materialize:
        file = materialize(spark.range(3)).inputFiles()[0]
        raise ZeroDivisionError
    assert not Folder(spark, file).exists()


def test_scratch_cleanup_removes_only_results_created_in_context(spark):
    outer_file = materialize_result(spark.range(2), "result").inputFiles()[0]
    with scratch_tidied():
        inner_file = materialize_result(spark.range(3), "result").inputFiles()[0]
    assert [Folder(spark, file).exists() for file in (outer_file, inner_file)] == [
        True,
        False,
    ]


def test_parallel_map_preserves_order_and_assigns_scheduler_pools(spark):
    def tag_with_pool(number):
        return number, spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    numbers, pools = zip(
        *parallel_map(spark, tag_with_pool, range(9), at_once=2), strict=True
    )
    assert numbers == tuple(range(9)) and all(pools) and len(set(pools)) <= 2
