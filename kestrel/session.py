"""Session-level helpers: the shared work folder and per-run output folders.

Jobs that write tables, stream checkpoints or quarantines put them under the
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name
storage every executor can reach (HDFS, S3, ABFS, a shared mount), so output
written by one executor survives its loss. Only a local-mode session that lacks
the setting falls back to a fresh temporary folder, since there the driver and
the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and stream state."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        chosen = spark.sparkContext.getCheckpointDir()
    except Exception:
        chosen = None
    if chosen:
        return chosen.rstrip("/")
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that every executor can reach"
        )
    app = spark.conf.get("spark.app.id", "") or "local"
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="kestrel-work-")
    return _LOCAL_FALLBACK[app]


def run_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/kestrel/{label}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
