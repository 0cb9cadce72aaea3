"""Session settings and shared working folders.

The caller owns the SparkSession. ``build_session`` is a convenience for
scripts and tests; library functions only read settings from the session
they are given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quillguard", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time, AQE and skew-join handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder of its own; a cluster
    session without it is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="quillguard-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/quillguard/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the files.

    Used where a job's later steps reuse a result many times: the plan that
    follows starts from the stored rows instead of carrying (and re-planning)
    the whole lineage, and a lost executor costs a re-read, not a recompute.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """Spread rows over the cluster's cores when the input has fewer partitions.

    CPU-heavy text steps on a table stored as a few large files would
    otherwise run in a handful of tasks. A table already split into at least
    ``defaultParallelism`` partitions, as any large input is, is returned
    unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
