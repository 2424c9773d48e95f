from pathlib import Path
from types import SimpleNamespace

import pytest

from dailylake.runtime import (
    run_concurrently,
    materialize,
    scratch_path,
    get_shared_dir,
    store,
    tidy,
)
from dailylake.sources.files import staging_folder


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > paths_before
    assert Path(scratch_path(spark, "trial")).parent == checkpoint_dir


def test_tidy_cleans_up_intermediate_data_and_keeps_result(spark):
    @tidy
    def doubled(df):
        return store(materialize(df), "step").selectExpr("2 * id AS id")

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("part-*"))
    assert sorted(row.id for row in doubled(spark.range(3)).collect()) == [0, 2, 4]
    assert {
        path.parent.name.partition("-")[0]
        for path in set(checkpoint_dir.rglob("part-*")) - paths_before
    } == {"doubled"}


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_staging_folder_is_deleted_on_context_exit(spark):
    with staging_folder(spark, "trial") as staging_dir:
        assert Path(staging_dir).is_dir()
    assert not Path(staging_dir).exists()
    assert Path(staging_dir).parent.is_dir()


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
