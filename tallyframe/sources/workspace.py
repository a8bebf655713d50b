"""Folders for materialized intermediate results and job outputs.

On a cluster these must live on shared storage.  The shared folder is the one the
cluster names in ``spark.checkpoint.dir`` (or the SparkContext checkpoint
directory); an explicit ``tallyframe.output.dir`` setting wins for outputs.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "tallyframe.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir()
    if not found and sc.master.startswith("local"):
        # A single-machine session without a configured folder: its own disk is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-"))
        found = sc.getCheckpointDir()
    if not found:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)")
    return found


def output_root(spark: SparkSession) -> str:
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    # Every session checkpoints into a new folder below the configured one; outputs stay beside them.
    return posixpath.join(posixpath.dirname(checkpoint_dir(spark).rstrip("/")), "tallyframe-output")


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder of a job's outputs and progress over one input folder, the same for every run."""
    return posixpath.join(output_root(spark), f"{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    The result keeps its partitioning and row order, and survives executor loss.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tasks_for(df: DataFrame, rows_per_task: int) -> int:
    """Number of partitions that keeps each near ``rows_per_task`` rows; no fewer than run at once.

    Counts the rows, which takes only the file footers for a stored table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
