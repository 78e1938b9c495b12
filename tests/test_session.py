"""Where jobs write: the shared folder named by the session."""

from __future__ import annotations

from tablekit.session import shared_root, small_arrow_batches, source_tag, work_dir


def test_shared_root_follows_the_checkpoint_folder(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "shared" / "checkpoints"))
    try:
        root = shared_root(spark)
        assert root.endswith("/shared/checkpoints")
        run_a = work_dir(spark, "job", fresh=True)
        run_b = work_dir(spark, "job", fresh=True)
        assert run_a != run_b and run_a.startswith(root + "/tablekit/job/run-")
        assert work_dir(spark, "job", "x") == root + "/tablekit/job/x"
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before.rsplit("/", 1)[0])


def test_source_tag_is_stable_per_location():
    assert source_tag("/data/a") == source_tag("/data/a/")
    assert source_tag("/data/a") != source_tag("/data/b")
    assert len(source_tag("/data/a")) == 12


def test_arrow_batch_limits_are_restored(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key, None)
    with small_arrow_batches(spark):
        assert spark.conf.get(key) == "32"
    assert spark.conf.get(key, None) == before
