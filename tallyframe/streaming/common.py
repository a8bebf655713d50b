"""Shared pieces of the streaming jobs: sources, batch sinks and merged reads."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tallyframe.sources.tables import is_stored, read_stored, replace_table

BATCH_COL = "batch"


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(as_stream_path(spark, path))


def as_stream_path(spark: SparkSession, path: str) -> str:
    """The file stream source lists folders; a single file is addressed by a glob of itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = posixpath.split(path.rstrip("/"))
        return posixpath.join(parent, "{" + name + "}")
    return path


def source_run(spark: SparkSession, out_dir: str, path: str) -> str:
    """The folder below ``out_dir`` in which a stream over the files of ``path`` keeps output and progress.

    Spark remembers files by name.  So the files are recorded with their length and time: while
    all recorded ones are as they were, a stream goes on and reads only new ones; once one was
    replaced or removed, it starts over in a new folder.
    """
    identity = ["path", "length", "modificationTime"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(*identity)
    known, run = posixpath.join(out_dir, "files"), 0
    if is_stored(spark, known):
        seen = read_stored(spark, known)
        last = seen.agg(F.max("run")).first()[0]
        run = last if last is not None and seen.join(files, identity, "left_anti").isEmpty() else (last or 0) + 1
        if run == last and files.join(seen, identity, "left_anti").isEmpty():
            return posixpath.join(out_dir, f"run={run}")
    replace_table(files.withColumn("run", F.lit(run)), known)
    return posixpath.join(out_dir, f"run={run}")


def write_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Replace the partition of one micro-batch (idempotent on replay)."""
    df.write.mode("overwrite").parquet(posixpath.join(out_dir, f"{BATCH_COL}={batch_id}"))


def finished_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Numbers of the batch partitions below ``out_dir`` that were written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(out_dir, f"{BATCH_COL}=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(f.getPath().getParent().getName().split("=")[1]) for f in found]


def read_batches(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All batch partitions of a sink folder, with the ``batch`` column; empty when none exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    df = spark.read.option("basePath", out_dir).parquet(posixpath.join(out_dir, f"{BATCH_COL}=*"))
    return df.withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))


def run_to_end(writer, trigger_once: bool = True):
    """Start a stream writer, process everything available, and wait for it."""
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
    return query
