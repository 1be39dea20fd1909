"""Session helpers: the checkpoint folder rule and sizing settings."""

from critiq.session import checkpoint_root, cluster_settings, scratch_path


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir()
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(root)


def test_cluster_settings_scale_with_the_input():
    small = cluster_settings(10 << 30, executor_cores=4, executors=10)
    large = cluster_settings(100 << 40, executor_cores=4, executors=1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 80
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
