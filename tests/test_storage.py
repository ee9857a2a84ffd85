"""Job output folders land under the session's checkpoint directory and never repeat."""

import weakref

from scoreroute.storage import checkpoint_root, ensure_checkpoint_dir, free_shuffles, new_folder


def test_new_folders_are_fresh_and_shared(spark):
    root = checkpoint_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert ensure_checkpoint_dir(spark)


def test_plans_no_longer_referred_to_are_released(spark):
    rows = spark.range(10).repartition(3)
    rows.count()
    plan = weakref.ref(rows._jdf)
    del rows
    free_shuffles(spark)
    assert plan() is None
