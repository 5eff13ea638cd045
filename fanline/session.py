"""Where jobs keep what they write: the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must reach it, so tables, stream checkpoints and cut
    lineage live there.  A session without one (a local run or a test) gets
    a fresh folder of its own, recorded as the session's checkpoint folder so
    later calls share it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that every executor reaches")
    else:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fanline-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, never reused folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def new_writer_id() -> str:
    """Identity of one writer: 32 hex digits, new for every checkpoint."""
    return uuid.uuid4().hex
