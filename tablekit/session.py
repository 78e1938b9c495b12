"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, and splits skewed join keys.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tablekit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their outputs, quarantines and stream checkpoints under it,
    so they survive the loss of any executor. The setting is read from the
    session; when the SparkContext already has a checkpoint folder, that one
    is used (Spark starts it from the same setting, plus a unique subfolder).
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    root = sc_dir.rsplit("/", 1)[0] if sc_dir else spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session with no setting: every task runs on this
        # machine, so a fresh local folder is shared by all of them.
        import tempfile

        root = tempfile.mkdtemp(prefix="tablekit-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running tablekit jobs")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder under the shared root for one job's outputs.

    ``fresh=True`` appends a unique run id, so a run never writes over the
    output of an earlier one.
    """
    path = "/".join([shared_root(spark), "tablekit", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def source_tag(path: str) -> str:
    """A short stable tag naming an input location, for per-source state."""
    import hashlib

    # A path with a scheme names the same place from every working directory.
    place = path.rstrip("/") if "://" in path else os.path.abspath(path)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


class small_arrow_batches:
    """Cap Arrow batches sent to Python while a block runs, then restore.

    Decoding steps receive whole files per row; with the default of 10,000
    rows per batch a task could hold gigabytes of file bytes at once.
    """

    SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "32",
                "spark.sql.execution.arrow.maxBytesPerBatch": str(128 * 1024 * 1024)}

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.SETTINGS.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
