"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings tuned for large scans of text-heavy news tables. AQE re-plans joins
# and coalesces or splits shuffle partitions at run time, so the static shuffle
# partition count only needs to be a sensible upper bound.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_local_work_root: dict[str, str] = {}


def build_session(app_name: str = "wirelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and tables this library writes.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh private folder, which is then also registered as
    the checkpoint folder so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares")
    key = sc.applicationId
    if key not in _local_work_root:
        _local_work_root[key] = tempfile.mkdtemp(prefix="wirelens-")
        sc.setCheckpointDir(_local_work_root[key] + "/checkpoints")
    return _local_work_root[key]


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
