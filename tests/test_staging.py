"""Tests for the location, size estimation and cleanup of staged intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, lit, repeat

from statefold.operators import components, joins
from statefold.session import enable_local_folder_fallback
from statefold.staging import (
    LOCAL_FOLDER_VARIABLE,
    ScratchFolder,
    get_shared_folder,
    stage,
    temporary_stages,
)


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).frame.inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir():
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)
    assert get_shared_folder(session) == "hdfs:///shared"


def test_broadcast_threshold_uses_uncompressed_size(spark):
    def stage_large_rows(count: int):
        return stage(
            spark.range(count).select(array(repeat(lit("x"), 2**20)).alias("texts"))
        )

    assert stage_large_rows(9).fits_broadcast
    assert not stage_large_rows(11).fits_broadcast
    assert (stage_large_rows(0).row_count, stage_large_rows(0).byte_count) == (0, 0)


def test_scratch_folder_cleanup_deletes_only_its_own_files(spark):
    other_folder = ScratchFolder(spark, "scratch")
    with ScratchFolder(spark, "scratch") as folder:
        Path(folder, "file").touch()
    assert not Path(folder).exists()
    assert Path(other_folder.path).exists()


def test_local_folder_fallback_must_be_explicitly_enabled(monkeypatch):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    monkeypatch.delenv(LOCAL_FOLDER_VARIABLE, raising=False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    enable_local_folder_fallback()
    assert get_shared_folder(session).startswith("file:")


def test_connected_components_limits_staging_per_iteration_and_cleans_up(
    large_scale_spark, monkeypatch
):
    staged = []

    def stage_spy(df):
        staged.append(stage(df))
        return staged[-1]

    for module in (components, joins):
        monkeypatch.setattr(module, "stage", stage_spy)
    nodes_df = large_scale_spark.range(30).withColumn("label", col("id"))
    edges_df = nodes_df.select(col("id").alias("a"), (col("id") + 1).alias("b"))
    labelled_df = components.with_component(nodes_df, "label", edges_df, salt_by=["id"])

    assert labelled_df.select("label").distinct().count() == 1
    iterations = sum(result.frame.columns == ["a", "b"] for result in staged) - 1
    assert len(staged) <= 3 * iterations
    assert sum(Path(result.folder.path).exists() for result in staged) == 1


def test_temporary_stages_are_deleted_on_context_exit(spark):
    outer_stage = stage(spark.range(1))
    with temporary_stages():
        temp_stage = stage(outer_stage.frame)
    assert (
        Path(outer_stage.folder.path).exists()
        and not Path(temp_stage.folder.path).exists()
    )
