"""Session helpers: the shared work folder and the settings the jobs rely on.

Jobs that write output or cut lineage need a folder every executor can reach.
It comes from the session: ``spark.grandlivre.workDir`` if set, else the
checkpoint folder named by ``spark.checkpoint.dir``. Only a local-mode session
with neither setting gets a private scratch folder, which is how tests run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.grandlivre.workDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a scratch one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.grandlivre.workDir) to a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="grandlivre-checkpoint-"))
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs create their own output folders."""
    configured = _conf(spark, WORK_DIR_CONF)
    if configured:
        return configured
    checkpoint = ensure_checkpoint_dir(spark)
    root = checkpoint
    if root.startswith("file:"):
        root = root[len("file:") :]
    return os.path.join(os.path.dirname(root.rstrip("/")), "grandlivre-work")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below :func:`work_root` for one run of ``name``."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with skew splitting."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
    }


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local-mode session.

    Jobs that run Python on executors (workbook reading and writing) call
    this. On a cluster the package is expected to be installed on the
    executors, or passed with ``--py-files``; nothing is shipped there.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or sc.applicationId in _SHIPPED:
        return
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="grandlivre-pkg-"), "grandlivre.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
