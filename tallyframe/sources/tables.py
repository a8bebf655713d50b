"""Parquet sources and sinks with declared schemas.

Tables live one per Parquet path (file or folder).  Reads validate the file
schema against the declared one instead of casting silently; writes replace or
extend a whole table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("inst_url", T.StringType()),
        T.StructField("table_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("variable", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("meta_id", T.StringType()),
        T.StructField("held_date", T.TimestampNTZType()),
        T.StructField("is_individual", T.BooleanType()),
        T.StructField("is_second_round", T.BooleanType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("main_name", T.StringType()),
        T.StructField("loc", T.StringType()),
        T.StructField("loc_id", T.StringType()),
        T.StructField("info", T.StringType()),
    ]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("handler", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

TERMS_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("term", T.StringType()),
    ]
)

RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_set", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("find", T.StringType()),
        T.StructField("replace_with", T.StringType()),
    ]
)

DECLARED = {
    "report_cells": CELLS_SCHEMA,
    "report_meta": META_SCHEMA,
    "crawled_pages": PAGES_SCHEMA,
    "profile_terms": TERMS_SCHEMA,
    "alias_rules": RULES_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def validate_schema(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Return ``df`` projected to ``schema`` after checking names and types exactly."""
    found = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, dtype in wanted.items():
        if name not in found:
            problems.append(f"missing column {name}")
        elif found[name] != dtype:
            problems.append(f"column {name} is {found[name].simpleString()}, declared {dtype.simpleString()}")
    for name in found:
        if name not in wanted:
            problems.append(f"undeclared column {name}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*schema.fieldNames())


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return validate_schema(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``, validated when its schema is declared."""
    path = table_path(tables_dir, name)
    if name in DECLARED:
        return read_declared(spark, path, DECLARED[name])
    return spark.read.parquet(path)


def scan_cells(spark: SparkSession, path: str) -> DataFrame:
    """Melted report cells in the cell layout: ``inst_url`` exposed as ``meta_id``.

    Rows are kept as stored, repeats included.
    """
    return read_declared(spark, path, CELLS_SCHEMA).withColumnRenamed("inst_url", "meta_id")


def scan_report_meta(spark: SparkSession, path: str, prefix: str = "hun-") -> DataFrame:
    """Report metadata with the election key added and the polling day renamed ``start_date``."""
    from tallyframe.functions.keys import election_key

    meta = read_declared(spark, path, META_SCHEMA)
    return meta.withColumn("eid", election_key("held_date", "is_individual", "is_second_round", prefix)).withColumnRenamed(
        "held_date", "start_date"
    )


#: A stored table has room for two copies: readers use one while the next is written to the other.
COPIES = ("a", "b")
_MARK = "_current="


def _current(spark: SparkSession, path: str):
    """File system, folder and mark of the stored table at ``path``; the mark's name tells its current copy."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, f"{_MARK}*"))
    return fs, hpath, found[0].getPath() if found else None


def is_stored(spark: SparkSession, path: str) -> bool:
    return _current(spark, path)[2] is not None


def stored_path(spark: SparkSession, path: str) -> str:
    """The folder with the current copy of the stored table at ``path``."""
    mark = _current(spark, path)[2]
    if mark is None:
        raise FileNotFoundError(f"no stored table at {path}")
    return posixpath.join(path, mark.getName().removeprefix(_MARK))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that ``replace_table`` wrote."""
    return spark.read.parquet(stored_path(spark, path))


def other_copy(copy: str | None) -> str:
    return COPIES[copy == COPIES[0]]


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the whole table at ``path`` and return it read back.

    The old rows stay in place and readable until the new ones are complete; then one rename
    moves the table's mark.  A write that stops midway changes nothing, and ``df`` may read the
    table that it replaces.
    """
    spark = df.sparkSession
    fs, folder, mark = _current(spark, path)
    copy = other_copy(mark and mark.getName().removeprefix(_MARK))
    df.write.mode("overwrite").parquet(posixpath.join(path, copy))
    moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, _MARK + copy)
    if not (fs.rename(mark, moved) if mark else fs.createNewFile(moved)):
        raise OSError(f"could not mark the new copy of {path}")
    return read_stored(spark, path)


def append_table(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to the stored table at ``path``."""
    df.write.mode("append").parquet(stored_path(df.sparkSession, path))


def purge_table(spark: SparkSession, schema: T.StructType, path: str) -> None:
    """Empty the table at ``path`` while keeping its schema."""
    replace_table(spark.createDataFrame([], schema), path)


def content_digest(df: DataFrame) -> str:
    """Equal for tables with the same rows in any order, different for others; one pass without a shuffle."""
    hashed = F.xxhash64(*df.columns).cast("decimal(38,0)")
    again = F.xxhash64(F.lit(1), *df.columns).cast("decimal(38,0)")
    return ":".join(map(str, df.agg(F.count(F.lit(1)), F.sum(hashed), F.sum(again)).first()))
