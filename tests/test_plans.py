"""Plan shape: no Python outside page reading, one cell shuffle, pushed filters."""

import os

from tallyframe.operators import checks
from tallyframe.plans import jobs
from tallyframe.plans.entities import ElectionModel
from tallyframe.plans.extend import split_latest_day
from tallyframe.sources.tables import read_table
from tests.test_golden import PROFILE


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalization_shuffles_and_scans_the_cells_once(spark, data_root):
    model = ElectionModel(read_table(spark, os.path.join(data_root, "sf0.001"), "report_cells"), None, PROFILE)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(model.normalized)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1


def test_header_filter_reaches_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.header_cells(spark, folder))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("EqualTo(row_no,0)" in line for line in pushed)


def test_only_page_reading_runs_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.tables_to_cells(spark, folder))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan
    assert "BatchEvalPython" not in plan


def test_vote_references_are_compared_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(checks, "VALUES_PER_TASK", 10)
    votes = spark.range(200).selectExpr("concat('vi-', id) as vid")
    runs = spark.range(190, 203).selectExpr("concat('vi-', id) as vote__vid").union(spark.sql("select 'vi-201' union all select null"))
    found = checks.check_references({"vote_record": votes, "run": runs})
    assert "hashpartitioning(value" in _plan(found) and ", 20), REPARTITION_BY_NUM" in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("run.vote__vid", "vi-200", 1), ("run.vote__vid", "vi-201", 2), ("run.vote__vid", "vi-202", 1)]


def test_references_share_one_grouping(spark):
    precincts = spark.sql("select 'p1' as pid, 'g1' as geo_parent__gid, 'e1' as election__eid union all select 'p2', 'g2', null union all select 'p3', 'g2', 'e2'")
    units = spark.sql("select 'g1' as gid union all select 'g1' union all select 'e2' union all select null")
    tables = {"election_precinct": precincts, "geographical_unit": units, "election": spark.sql("select 'e1' as eid union all select 'g2'")}
    found = checks.check_references(tables)
    assert "Join" not in _plan(found)
    assert sorted(map(tuple, found.collect())) == [("election_precinct.election__eid", "e2", 1), ("election_precinct.geo_parent__gid", "g2", 2)]


def test_cells_are_split_by_day_without_sorting_them(spark, data_root):
    cells, meta = (read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in ("report_cells", "report_meta"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, (others, _), (latest, _) = split_latest_day(cells, meta)
        plans = _plan(others), _plan(latest)
        assert others.count() + latest.count() == cells.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("ShuffledHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)
