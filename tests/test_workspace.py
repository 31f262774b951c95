"""Scratch folders live under the session's checkpoint folder and are never reused."""

from __future__ import annotations

import os

from tallyframe.workspace import checkpoint_root, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "report"), scratch_dir(spark, "report")
    assert a != b
    for path in (a, b):
        assert path.startswith(root + "/report-")
        assert not os.path.exists(path.replace("file:", ""))
