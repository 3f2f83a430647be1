"""Tests for scratch files, checkpoints and session configuration."""

from pathlib import Path

import pytest

from tallygraph.session import run_in_parallel, partitions_for, settings
from tallygraph.storage import (
    checkpoint,
    require_no_path_overlap,
    new_scratch_path,
    scratch_scope,
    stage,
    write_table,
)


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "work").startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_files(spark, tmp_path):
    outer_df = stage(spark.range(3), "outer")
    with scratch_scope():
        inner_files = stage(spark.range(3), "inner").inputFiles()
        output_df = write_table(checkpoint(spark.range(4)), str(tmp_path / "kept"))
    assert not any(Path(uri.removeprefix("file:")).exists() for uri in inner_files)
    assert (outer_df.count(), output_df.count()) == (3, 4)


def test_checkpoint_is_reliable_and_survives_cache_clear(spark):
    checkpointed_df = checkpoint(spark.range(100).repartition(3))
    spark.catalog.clearCache()
    assert (
        "ReliableCheckpointRDD"
        in checkpointed_df._jdf.queryExecution().toRdd().toDebugString()
    )
    assert checkpointed_df.count() == 100


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    input_df = write_table(spark.range(3), str(tmp_path / "table"))
    require_no_path_overlap(input_df, str(tmp_path / "table-2"))
    for path in (tmp_path / "table", tmp_path):
        with pytest.raises(ValueError, match="holds the input"):
            require_no_path_overlap(input_df, str(path))


def test_settings_are_restored_after_exception(spark):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.shuffle.partitions": 77, "made.up": 1}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("made.up", None),
    ) == (original, None)


def test_partition_count_respects_partition_size_limits(spark):
    assert partitions_for(spark, 10**12, least=10, most=10**6) == 10**6
    assert partitions_for(spark, 0, least=10, most=100) <= 2


def test_run_in_parallel_preserves_input_order(spark):
    assert run_in_parallel(spark, lambda n: spark.range(n).count(), [5, 1, 3]) == [
        5,
        1,
        3,
    ]
