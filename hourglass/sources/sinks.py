"""Output folders and snapshot writes.

Jobs that write (snapshots, streaming sinks, checkpoints) put their files under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. Each run takes
a fresh sub-folder, so nothing a job did not create is ever overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hourglass.sources import files


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local-mode session without the setting (one machine, so every task sees
    the same disk) gets a fresh temporary folder, recorded as its checkpoint
    folder; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="hourglass-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a fresh run folder for ``job`` under the shared folder."""
    return out_dir if out_dir is not None else run_dir(spark, job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "hourglass", f"{job}-{uuid.uuid4().hex[:12]}")


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None,
                   key: str = "id") -> str:
    """Write a table as a new snapshot folder and mark it complete.

    Readers keep using the previous snapshot until the ``_SUCCESS`` marker of the
    new one exists; the previous snapshot is never touched.
    """
    path = os.path.join(root, f"snapshot-{uuid.uuid4().hex[:12]}")
    if partition_by:
        # Each task writes a contiguous run of partitions (few files per folder), and
        # the key splits a large partition value over several tasks.
        df = df.repartitionByRange(*partition_by, key)
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder once and continue from the written copy.

    Used where one intermediate feeds many branches or iterations: it is
    computed once, every reader sees the same rows, and a lost executor costs
    nothing but a second read of the files.
    """
    spark = df.sparkSession
    path = run_dir(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate results of one job that can be deleted once nothing reads them any more.

    A loop that stores a table in each round drops the one before it, so it needs the
    room of its last rounds only.
    """

    def __init__(self):
        self._stored: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        """As ``materialize``, into a folder that ``drop`` knows."""
        path = run_dir(df.sparkSession, "scratch")
        df.write.parquet(path)
        out = df.sparkSession.read.schema(df.schema).parquet(path)
        self._stored.append((out, path))
        return out

    def drop(self, *frames: DataFrame | None) -> None:
        """Delete what ``store`` wrote for these frames; others are left alone."""
        for df, path in [x for x in self._stored if any(x[0] is f for f in frames)]:
            files.delete(df.sparkSession, path)
        self._stored = [x for x in self._stored if not any(x[0] is f for f in frames)]
