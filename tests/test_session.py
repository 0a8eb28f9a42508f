"""Session helpers: the shared checkpoint folder and fresh scratch folders."""

from spamsift.session import checkpoint_root, scratch_path


def test_scratch_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
