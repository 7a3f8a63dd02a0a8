"""Where jobs write their tables and fitted state.

Every run writes into a fresh folder below the shared folder, so no run
ever deletes or overwrites what another run wrote.  Fitted artifacts are
registered in an append-only registry table; loading takes the newest
entry of a kind.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.session import dataset_dir


def new_run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fresh folder for one run of a job over one input folder."""
    return f"{dataset_dir(spark, data_dir, job)}/run-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and return it read back.

    Reading back cuts the lineage: later steps and retried tasks start from
    the written files, not from the upstream plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


class ArtifactStore:
    """Fitted state of one workflow: versioned folders plus a registry.

    ``save(kind, writer)`` calls ``writer(path)`` on a fresh folder and then
    appends a registry row, which is the commit point: a crash before it
    leaves an unreferenced folder, never a half-visible artifact.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def registry(self) -> str:
        return f"{self.root}/registry"

    def save(self, kind: str, writer: Callable[[str], None]) -> str:
        path = f"{self.root}/{kind}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer(path)
        entry = self.spark.createDataFrame(
            [(kind, path, time.time_ns())], "kind string, path string, saved_ns bigint"
        )
        entry.coalesce(1).write.mode("append").parquet(self.registry)
        return path

    def latest(self, kind: str) -> str | None:
        try:
            reg = self.spark.read.parquet(self.registry)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = (
            reg.where(F.col("kind") == kind)
            .orderBy(F.col("saved_ns").desc(), F.col("path").desc())
            .select("path")
            .first()
        )
        return row["path"] if row else None
