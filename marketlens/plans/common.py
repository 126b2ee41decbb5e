"""Shared plumbing of the jobs: where they may write, and run identifiers."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders made for sessions that name no checkpoint folder, by application id.
_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lake tables, exports and checkpoints below it, so every executor sees the
    same files and a lost executor loses nothing. Only a local-mode session (as in tests)
    may leave the setting out; it then gets a private folder. A cluster session without
    it is refused, since a machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getConf().get(_CHECKPOINT_CONF, None) or spark.conf.get(_CHECKPOINT_CONF, None)
    if not current:
        current = _LOCAL_DIRS.get(sc.applicationId)
    if not current:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder on storage shared by all executors")
        current = tempfile.mkdtemp(prefix="marketlens-")
        _LOCAL_DIRS[sc.applicationId] = current
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def new_run_id() -> str:
    """A run identifier that sorts by start time (to the microsecond, UTC) and never
    repeats."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; nothing already there is ever overwritten."""
    return f"{work_dir(spark)}/marketlens/{job}/{new_run_id()}"
