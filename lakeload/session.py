"""Session helpers: where jobs write their tables, and the settings a job run needs.

A job writes intermediate and output tables under a *work root*.  On a cluster that
root is the shared folder named by ``spark.checkpoint.dir``: every executor can read
it, and it survives the loss of any executor.  Only a ``local[...]`` session without
that setting gets a fresh folder of its own, so that tests and laptops need no setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder that jobs of this session may write to.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it is
    unset on a local master, a new folder is made and registered as the checkpoint
    folder; on a cluster an unset value is an error, since a machine-local folder
    would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="lakeload-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root, for one run of one job.

    Results are returned as lazy DataFrames over files in this folder, so it is never
    reused or removed by the run that made it.
    """
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def job_session(spark: SparkSession) -> SparkSession:
    """An isolated session for one job run.

    Views registered by the job stay out of the caller's session.  The settings follow
    the semantics job SQL was written for: non-ANSI casts (a bad cast gives NULL) and
    dynamic partition overwrite for ``INSERT OVERWRITE``.  All else is as the caller's
    session has it now, settings changed since it started included, but for those that
    belong to the running application and can't change in any session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            try:
                session.conf.set(key, value)
            except AnalysisException as exc:
                if not (exc.getCondition() or "").startswith("CANNOT_MODIFY"):
                    raise
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return session
