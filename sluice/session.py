"""Where jobs keep their checkpoints and intermediate tables.

Streaming checkpoints, sink directories and lineage-cutting copies must live on
storage that every executor and a restarted driver can reach. The cluster names
that folder in ``spark.checkpoint.dir``; jobs read it from the session. Only a
local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set one for a local session that lacks it)."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    in_context = spark.sparkContext.getCheckpointDir()
    if configured and not in_context:
        spark.sparkContext.setCheckpointDir(configured)  # a folder set on the session after start-up
    if configured or in_context:
        return (configured or in_context).rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sluice-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder so later stages do not recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
