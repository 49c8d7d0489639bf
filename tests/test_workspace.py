"""Job outputs go to fresh folders below the session's shared checkpoint folder."""

from __future__ import annotations

from logweave import workspace


def test_new_folders_are_unique_and_below_the_shared_root(spark):
    root = workspace.shared_root(spark)
    a = workspace.new_folder(spark, "report")
    b = workspace.new_folder(spark, "report")
    assert a != b
    assert a.startswith(root + "/logweave/report/") and b.startswith(root + "/logweave/report/")


def test_shared_root_follows_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert workspace.shared_root(spark) == configured.rstrip("/")
