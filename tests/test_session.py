"""The workspace lives under the session's checkpoint folder and deletes only
the folders it handed out."""

import os

from civicframe.session import Workspace, checkpoint_root, path_exists


def test_workspace_under_checkpoint_root(spark):
    ws = Workspace(spark)
    assert ws.root.startswith(checkpoint_root(spark))
    assert ws.path("x") != ws.path("x")


def test_discard_removes_only_own_folders(spark, scratch):
    ws = Workspace(spark, scratch)
    mine = ws.materialize(spark.range(3), "mine")
    assert mine.count() == 3
    other = os.path.join(scratch, "kept")
    spark.range(2).write.parquet(other)
    made = list(ws.created)
    ws.discard()
    assert not any(path_exists(spark, p) for p in made)
    assert path_exists(spark, other)
