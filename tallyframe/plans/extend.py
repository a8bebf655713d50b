"""A stored election dataset that grows by polling days.

Each table has one part per added day, and one small table lists the parts that make up the
dataset.  It is replaced in one step after a day's ten parts are complete, so readers see all
of a day or nothing, and a part that is not listed does not count.

A part depends on the day's own reports and on the parts before it.  Both are recorded as
digests: adding a day whose reports are the same again costs one pass over them.
"""

from __future__ import annotations

import hashlib
import itertools
import posixpath

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from tallyframe.plans.entities import ElectionModel, distinct_reports
from tallyframe.plans.load import TABLE_ORDER, build_checked, release
from tallyframe.profile import Profile
from tallyframe.sources.tables import content_digest, is_stored, other_copy, read_stored, replace_table

FIRST_PART = "0-first"  # sorts before every date
#: Part of every digest; raise it when the tables come to be computed differently.
BUILD = 1


def dataset_parts(spark: SparkSession, out_dir: str) -> list[Row]:
    """(day, copy, digest) of the parts that make up the dataset, by day: one row per polling day."""
    listed = posixpath.join(out_dir, "parts")
    return read_stored(spark, listed).select("day", "copy", "digest").orderBy("day").collect() if is_stored(spark, listed) else []


def _read(spark: SparkSession, out_dir: str, name: str, parts: list[Row]) -> DataFrame:
    return spark.read.parquet(*[posixpath.join(out_dir, name, p["day"], p["copy"]) for p in parts])


def read_dataset_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One table of the dataset with all its parts."""
    return _read(spark, out_dir, name, dataset_parts(spark, out_dir))


def _list_parts(spark: SparkSession, out_dir: str, parts: list[tuple[str, str, str]]) -> None:
    replace_table(spark.createDataFrame(parts, "day string, copy string, digest string").coalesce(1), posixpath.join(out_dir, "parts"))


def keep_days(spark: SparkSession, out_dir: str, *days: str) -> None:
    """Take parts of other days off the list, and with them all later parts, as these build on them."""
    parts = dataset_parts(spark, out_dir)
    kept = list(itertools.takewhile(lambda p: p["day"] in days, parts))
    if len(kept) < len(parts):
        _list_parts(spark, out_dir, [tuple(p) for p in kept])


def store_part(cells: DataFrame, meta: DataFrame, profile: Profile, out_dir: str, day: str = FIRST_PART) -> None:
    """Store the reports in ``cells`` and ``meta`` as one part of all ten tables.

    ``day`` is the polling day as text; days are added in date order.  Vote ids go on from the
    parts before, and rows those parts already hold are not stored again.  If a part changes,
    later days leave the dataset, as their ids depended on it, and are to be added again.
    """
    spark = cells.sparkSession
    parts = dataset_parts(spark, out_dir)
    before, old = [p for p in parts if p["day"] < day], next((p for p in parts if p["day"] == day), None)
    sources = [str(BUILD), repr(profile), content_digest(cells), content_digest(meta), *(p["digest"] for p in before)]
    digest = hashlib.sha256("\n".join(sources).encode()).hexdigest()
    if old and old["digest"] == digest:
        return
    copy = other_copy(old and old["copy"])
    first_vote = _read(spark, out_dir, "vote_record", before).count() if before else 0
    model = ElectionModel(cells, meta, profile, shared=True, first_vote=first_vote)
    tables = build_checked(model, posixpath.join(out_dir, "problems", day))
    for name in TABLE_ORDER:
        rows = tables[name]
        if before and name not in ("vote_record", "run"):
            rows = rows.subtract(_read(spark, out_dir, name, before))
        rows.write.mode("overwrite").parquet(posixpath.join(out_dir, name, day, copy))
    release(tables)
    _list_parts(spark, out_dir, [*(tuple(p) for p in before), (day, copy, digest)])


def split_latest_day(cells: DataFrame, meta: DataFrame) -> tuple[str, tuple[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]:
    """The latest polling day, the (cells, metadata) of the other reports, and those of that day.

    Reports without metadata belong to the others.  The day's reports are looked up by hash:
    sorting the cells for it would take gigabytes in one task, as they compress so well.
    """
    day = meta.agg(F.date_format(F.max("held_date"), "yyyy-MM-dd")).first()[0]
    is_latest = F.coalesce(F.date_format("held_date", "yyyy-MM-dd") == F.lit(day), F.lit(False))
    ids = distinct_reports(meta).filter(is_latest).select(F.col("meta_id").alias("inst_url")).hint("shuffle_hash")
    others = cells.join(ids, "inst_url", "left_anti"), meta.filter(~is_latest)
    return day, others, (cells.join(ids, "inst_url", "left_semi"), meta.filter(is_latest))
