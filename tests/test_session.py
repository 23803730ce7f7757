"""Tests for the shared checkpoint directory, bounded collects and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from wardlight import session
from wardlight.sources.folder import Folder
from wardlight.sources.tables import read_train


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = session.checkpoint(spark.range(10))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 10
    assert Path(Folder.for_job(spark, "job", None).root).parent == checkpoint_dir


def test_only_library_managed_folders_can_be_overwritten(spark, tmp_path):
    managed_folder = Folder.for_job(spark, "job", str(tmp_path / "own"))
    managed_folder.write_json("report.json", {})
    assert Folder.for_job(spark, "job", managed_folder.root) == managed_folder
    with pytest.raises(FileExistsError):
        Folder.for_job(spark, "job", str(tmp_path))


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.configure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_explicit_conf_and_are_reverted(spark, small_dir):
    original_conf = spark.conf.getAll
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with session.default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    read_train(spark, small_dir)
    assert spark.conf.getAll == original_conf


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(session.collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        session.collect_bounded(spark.range(5), 4, "rows")


def test_repartition_if_small_skips_input_with_enough_partitions(spark):
    large_df = spark.range(
        1000, numPartitions=spark.sparkContext.defaultParallelism + 1
    )
    assert session.repartition_if_small(large_df, "id") is large_df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert session.run_concurrently(
        spark, [spark.range(n).count for n in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
