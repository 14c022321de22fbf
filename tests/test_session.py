"""The shared checkpoint folder and scratch paths."""

from __future__ import annotations

import time

import pytest

from tablewright.session import checkpoint_root, scratch_path, session_settings, unique_name
from tablewright.sources.tables import ScratchTables


def test_scratch_paths_live_under_the_checkpoint_folder_and_never_repeat(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/tablewright/x-")
    assert unique_name("t") != unique_name("t")


def test_scratch_table_leaves_no_shuffle_files(spark):
    def shuffled():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllBlocks().mkString(",").split(",") if name.startswith("shuffle_")}

    before = shuffled()
    table = ScratchTables(spark).write(spark.range(1000).repartition(3, "id"), "numbers")
    end = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000


def test_session_settings_are_put_back(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    with pytest.raises(ValueError, match="stop"), session_settings(spark, {key: "7", "spark.tablewright.unset": "1"}):
        assert spark.conf.get(key) == "7"
        raise ValueError("stop")
    assert spark.conf.get(key) == before
    assert spark.conf.get("spark.tablewright.unset", None) is None
