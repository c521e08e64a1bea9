"""Session settings and the shared work folder.

Jobs that write intermediate tables or streaming progress put them under the folder the cluster names in
``spark.checkpoint.dir``.  A local session without that setting (tests, a laptop) gets a fresh temporary
folder; a cluster session without it is refused, because a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python call-site capture for every Column operation roughly doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def share_package(spark: SparkSession) -> None:
    """Let the session's Python workers import this library from the folder the caller has it from.

    Needed where the library is on the caller's path but not installed; the workers' own path stays.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [PACKAGE_ROOT, *paths]))


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = 8, extra: dict | None = None
) -> SparkSession:
    """A session with the recommended settings.

    Pass ``master=None`` and ``shuffle_partitions=None`` under ``spark-submit`` on a cluster, so that the
    cluster's own master and partition count apply.
    """
    builder = SparkSession.builder.appName("opticart").config("spark.ui.enabled", "false")
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    share_package(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="opticart-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sub = f"{name}-{uuid.uuid4().hex[:12]}"
    if "://" in root and not root.startswith("file:"):
        return root.rstrip("/") + "/" + sub
    path = os.path.join(_strip_scheme(root), sub)
    os.makedirs(path, exist_ok=True)
    return path


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
