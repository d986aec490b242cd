"""Where jobs keep checkpoints, staged inputs and output tables.

Everything goes under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at storage every executor
can reach. Only a local session without that setting gets a fresh temporary
folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets one up for local sessions only."""
    root = spark.conf.get(_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder all executors share")
        root = tempfile.mkdtemp(prefix="tvpulse-")
        spark.conf.set(_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workdir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tvpulse/{job}/{uuid.uuid4().hex}"
