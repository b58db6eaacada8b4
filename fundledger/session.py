"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed join partitions from runtime sizes; the session time zone is fixed so
# that zone-less timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "fundledger", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or stage tables write below
    this folder, which must be visible to every executor.  It is read from the
    session; a job never invents a machine-local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a private
        # temporary folder serves as its checkpoint folder.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fundledger-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder of the job ``name`` below the checkpoint root.

    A job that keeps tables or progress names the ``source`` it reads: every run
    over that source gets the same folder, so it resumes or replaces what an
    earlier run left.  Without a source the folder is new for each run.
    """
    own = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:32] if source else uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/fundledger/{name}/{own}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that a local test can inspect the folder."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
