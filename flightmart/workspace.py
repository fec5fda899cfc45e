"""Where jobs put the tables they write when the caller names no target.

Written tables and checkpoints go under the session's shared checkpoint
folder (``spark.checkpoint.dir``), which every executor can reach. On a
cluster the folder must be set: a folder local to one machine would break as
soon as tasks run on other hosts. Only a local-mode session, where driver
and executors share one machine, gets a fresh local folder when none is set.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="flightmart-")
    context.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return posixpath.join(shared_dir(spark), "flightmart", f"{label}-{uuid.uuid4().hex}")
