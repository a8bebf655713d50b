"""Corpus preparation from raw documents to a training order, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is written as
Parquet and read back as the next stage's documents.  Stages are stored below a folder named
for the state of the input files, so a stopped run goes on after its last finished stage, and
a changed input starts anew.

All stages take null and empty texts and repeated rows.  The quality rules reject texts
without words, of rows repeated in full one stays, secrets are masked in every copy alike,
and the order of documents that tie is fixed by a hash.  An empty table gives an empty order.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm import decontamination, mixing, quality_rules, secret_scan, simhash
from tallyframe.sources.tables import content_digest, is_stored, read_stored, replace_table
from tallyframe.sources.workspace import job_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    return quality_rules.keep_good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that hold benchmark passages."""
    return decontamination.keep_uncontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.mask_secrets(docs, job_dir(spark, "secret_ledger", tables_dir))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Copies of the documents in training order, mixed to the sources' target weights."""
    return mixing.training_order(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the training order.

    A finished stage over unchanged files is read and not computed again.
    """
    tables = [f"{tables_dir}/{name}.parquet" for name in ("documents", "labels", "benchmark")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables).select("path", "length", "modificationTime")
    folder = posixpath.join(job_dir(spark, "corpus", tables_dir), content_digest(files).replace(":", "_"))
    docs = spark.read.parquet(tables[0])
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        docs = read_stored(spark, path) if is_stored(spark, path) else replace_table(stage(spark, docs, tables_dir), path)
    return docs
