"""Gap-free sequential ids over a total order, without a single-partition window.

Plan: range-partition on the ordering key (or reuse a range partitioning on a
prefix of it), sort within partitions, and materialize once with a reliable
checkpoint so partition contents can no longer change.  Then count rows per
partition -- a table with one row per partition, so its size is bounded by the
partition count, not by the data -- turn the counts into running offsets, and
broadcast them.  Each row's id is its partition offset plus its position in the
partition, read from ``monotonically_increasing_id`` (partition index in the
upper bits, position in the lower 33 bits).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tallyframe.sources.workspace import materialize


def sequential_ids(
    df: DataFrame,
    order: Sequence[str],
    id_col: str = "n",
    range_partitioned_prefix: Sequence[str] | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Add ``id_col`` = position (from 0) of each row in ``order``.

    ``order`` must be a total order over the rows (ties give an arbitrary but
    valid numbering).  If ``df`` is already range-partitioned on a prefix of
    ``order`` pass that prefix as ``range_partitioned_prefix`` to skip the shuffle.
    ``materialized=True`` says that ``df`` only filters and projects a checkpoint whose
    rows already stand in ``order``, so nothing is stored again.
    """
    order = list(order)
    if materialized:
        staged = df
    elif range_partitioned_prefix is None:
        staged = df.repartitionByRange(*order)
    else:
        prefix = list(range_partitioned_prefix)
        if order[: len(prefix)] != prefix:
            raise ValueError("range partitioning must be on a prefix of the order")
        staged = df
    if not materialized:
        staged = materialize(staged.sortWithinPartitions(*order))
    positioned = staged.withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_part", "_offset")
    numbered = positioned.join(F.broadcast(offsets), "_part").withColumn(
        id_col,
        F.col("_offset") + (F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)),
    )
    return numbered.drop("_part", "_mono", "_offset")
