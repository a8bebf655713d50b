"""Reshaping: keyword tokens and flags, pivots, member splits, null handling and complete columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.functions.text import NBSP, STRIP_PATTERN


def keyword_text(c) -> Column:
    """Info text prepared for splitting: NBSP deleted, double spaces collapsed once,
    ``' - '`` turned into ``' + '``, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    col = F.replace(col, F.lit(NBSP), F.lit(""))
    col = F.replace(col, F.lit("  "), F.lit(" "))
    col = F.replace(col, F.lit(" - "), F.lit(" + "))
    return F.lower(col)


def keyword_tokens(c) -> Column:
    """Array of stripped tokens split at every '+', empty pieces kept; null for null text."""
    return F.transform(F.split(keyword_text(c), r"\+", -1), lambda t: F.regexp_replace(t, STRIP_PATTERN, ""))


def explode_keywords(df: DataFrame, key: str = "meta_id", col: str = "info") -> DataFrame:
    """One row per keyword token of each row with non-null text: (key, pos, kw)."""
    return df.filter(F.col(col).isNotNull()).select(key, F.posexplode(keyword_tokens(col)).alias("pos", "kw"))


def keyword_flag(c, keywords: Sequence[str]) -> Column:
    """True when any whole token equals one of the keywords; false for null text."""
    if not keywords:
        return F.lit(False)
    return F.coalesce(F.exists(keyword_tokens(c), lambda t: t.isin(*keywords)), F.lit(False))


def one_hot_keywords(df: DataFrame, keywords: Sequence[str], key: str = "meta_id", col: str = "info") -> DataFrame:
    """One boolean column per keyword (kw_1..kw_n); a keyword found nowhere gives all false.

    Computed row by row from the token array, so it needs no pivot and no shuffle.
    """
    tokens = keyword_tokens(col)
    return df.select(
        key,
        *[F.coalesce(F.array_contains(tokens, F.lit(kw)), F.lit(False)).alias(f"kw_{i + 1}") for i, kw in enumerate(keywords)],
    )


def pivot_mean(df: DataFrame, key: str, col: str, value: str, values: Sequence[str], prefix: str = "measure_") -> DataFrame:
    """Long to wide with the mean of repeated values; one column per listed value.

    Every key of ``df`` gives a row; a column is null where the key has no such value.

    Written as conditional aggregates (what ``pivot`` with a value list plans to),
    so no discovery job runs and partial aggregation happens before the shuffle.
    """
    return df.groupBy(key).agg(
        *[F.avg(F.when(F.col(col) == F.lit(v), F.col(value))).alias(f"{prefix}{i + 1}") for i, v in enumerate(values)]
    )


def max_of_measures(wide: DataFrame, key: str, measures: Sequence[str], out: str) -> DataFrame:
    """The greatest non-null measure of each row; rows with none are dropped."""
    greatest = F.greatest(*[F.col(m) for m in measures]) if len(measures) > 1 else F.col(measures[0])
    return wide.select(key, greatest.alias(out)).filter(F.col(out).isNotNull())


def split_members(df: DataFrame, col: str, sep: str = "-") -> DataFrame:
    """One row per piece of ``col`` split at every ``sep``; empty pieces kept, nothing trimmed."""
    import re

    return df.select(col, F.posexplode(F.split(F.col(col), re.escape(sep), -1)).alias("pos", "member"))


def keep_different(df: DataFrame, a: str, b: str) -> DataFrame:
    """Keep rows where ``a`` differs from ``b``; a null on either side keeps the row."""
    return df.filter(F.coalesce(F.col(a) != F.col(b), F.lit(True)))


def null_counts(df: DataFrame) -> dict[str, int]:
    """Null count of every column, computed in one aggregation job."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return row.asDict()


def drop_incomplete_columns(df: DataFrame) -> DataFrame:
    """Keep only the columns without nulls (an action decides the schema)."""
    counts = null_counts(df)
    return df.select(*[c for c in df.columns if counts[c] == 0])


def split_by_nullness(df: DataFrame, col: str) -> list[DataFrame]:
    """Split on whether ``col`` is null; each non-empty part keeps only its complete columns.

    One grouped aggregation computes the null counts of both parts.
    """
    stats = (
        df.groupBy(F.col(col).isNull().alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        .collect()
    )
    parts = []
    for row in sorted(stats, key=lambda r: r["_part"]):
        if row["_rows"] == 0:
            continue
        keep = [c for c in df.columns if row[c] == 0]
        cond = F.col(col).isNull() if row["_part"] else F.col(col).isNotNull()
        parts.append(df.filter(cond).select(*keep))
    return parts


def complete_columns(df: DataFrame, key: str, col: str, value: str) -> tuple[DataFrame, DataFrame]:
    """Long to wide with only the columns that every key has, and how far each is filled.

    ``df`` has one row per (key, col).  Returns the wide table, with ``key`` alone when no
    column is complete, and (col, reports, filled, complete) per column.  Only names of
    complete columns reach the driver, so at most as many as one key has.  Names that
    differ in case only get a number, as a table cannot hold both.
    """
    reports = df.select(key).distinct().count()
    filled = df.groupBy(col).agg(F.count(F.lit(1)).alias("filled")).select(
        col, F.lit(reports).cast("bigint").alias("reports"), "filled", (F.col("filled") == reports).alias("complete")
    )
    names = sorted(r[0] for r in filled.filter("complete").select(col).collect())
    taken, columns = {key.lower()}, []
    for name in names:
        out = next(n for n in (name, *(f"{name} ({i})" for i in range(2, len(names) + 3))) if n.lower() not in taken)
        taken.add(out.lower())
        columns.append(F.max(F.when(F.col(col) == F.lit(name), F.col(value))).alias(out))
    wide = df.groupBy(key).agg(*columns) if columns else df.select(key).distinct()
    return wide, filled
