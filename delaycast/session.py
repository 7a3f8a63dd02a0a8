"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are written for.

    On a cluster, build the session with the launcher instead and keep the
    same SQL settings; ``spark.checkpoint.dir`` must then name shared storage.
    """
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("delaycast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    shared_dir(session)  # jobs cut lineage below it
    return session


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts, fitted models and written tables live below it, so every
    executor can read them.  Only a local session without the setting gets a
    fresh temporary folder; a cluster without it is refused.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="delaycast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def dataset_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """A folder below the shared folder for one job over one input folder."""
    tag = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/delaycast/{tag}/{job}"


def table_path(source_dir: str, name: str) -> str:
    """Path of one parquet table in an input folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
