"""A report holding most of all cells is processed by many tasks and loses nothing."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import cells as C
from tallyframe.plans import analytics as A
from tallyframe.plans.entities import ElectionModel, report_elections
from tallyframe.sources.tables import CELLS_SCHEMA, META_SCHEMA
from tests.test_golden import PROFILE


def _report(url, tables, rows, base):
    # Made-up vote tables for the test: header row, then serial, list name and count.
    out = []
    for t in range(1, tables + 1):
        out += [(url, t, 0, "0", "Sorszám"), (url, t, 0, "1", "Lista neve"), (url, t, 0, "2", "Szavazat")]
        for r in range(1, rows + 1):
            out += [(url, t, r, "0", str(r)), (url, t, r, "1", f"P{r % 3}"), (url, t, r, "2", str(base + r))]
    return out


def test_hot_report_is_spread_and_complete(spark):
    import datetime as dt

    hot = _report("hot", 300, 10, 100)
    cold = [c for i in range(100) for c in _report(f"r{i}", 1, 3, 7)]
    cells = spark.createDataFrame(hot + cold, CELLS_SCHEMA)
    meta = spark.createDataFrame(
        [(u, dt.datetime(2014, 4, 6), False, False, "R", "M", None, "001", None) for u in ["hot"] + [f"r{i}" for i in range(100)]],
        META_SCHEMA,
    )
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lifted = C.lift_labels(C.promote_headers(cells, PROFILE), PROFILE)
        parts = lifted.filter(F.col("inst_url") == "hot").select(F.spark_partition_id()).distinct().count()
        assert parts >= 4
        votes = C.vote_cells(C.normalize_cells(cells, PROFILE), PROFILE)
        totals = {r.org: r.votes for r in A.votes_by_org_election(A.votes_by_precinct_org(votes), report_elections(meta, PROFILE)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    want = {}
    for url, t, r, v, value in hot + cold:
        if r > 0 and v == "2":
            org = f"P{r % 3}"
            want[org] = want.get(org, 0) + int(value)
    assert totals == want


@pytest.mark.parametrize("by_range", [False, True])
def test_no_task_holds_more_cells_as_their_number_grows(spark, monkeypatch, by_range):
    monkeypatch.setattr(C, "CELLS_PER_TASK", 100)
    for reports in (150, 600):
        rows = [(f"r{i}", 0, r, "votes", str(r)) for i in range(reports) for r in range(1, 11)]
        lifted = C.lifted_cells(spark.createDataFrame(rows, CELLS_SCHEMA), PROFILE, by_range=by_range)
        held = [r["count"] for r in lifted.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == len(rows) and max(held) <= 300


def test_no_task_holds_more_sums_as_reports_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(C, "CELLS_PER_TASK", 100)
    for reports in (150, 600):
        rows = [(f"r{i}", 0, r, "votes", str(r)) for i in range(reports) for r in range(1, 11)]
        model = ElectionModel(spark.createDataFrame(rows, CELLS_SCHEMA), None, PROFILE)
        votes = spark.createDataFrame([(f"r{i}", f"P{p}", 1) for i in range(reports) for p in range(5)], "inst_url string, org__nid string, value bigint")
        shares = A.vote_share_by_precinct(votes, model.tasks)
        held = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(held) == reports * 5 and max(held) <= 150
