"""Components, approximate aggregates and data checks against exact or brute-force answers."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.checks import check_keys, check_references
from tallyframe.operators.graph import bipartite_components
from tallyframe.plans import jobs
from tallyframe.plans.entities import ElectionModel
from tallyframe.profile import profile_from_tables
from tallyframe.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_components_match_union_find(spark):
    # Edges made up for the test: {a, b} share o1, {b, c} share o2, {d} alone, '' joins e.
    edges = [("a", "o1"), ("b", "o1"), ("b", "o2"), ("c", "o2"), ("d", "o3"), ("", "o4"), ("e", "o4")]
    df = spark.createDataFrame(edges, "party string, org string")
    got = {r.party: r.label for r in bipartite_components(df, "party", "org").collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "": "", "e": ""}


def test_components_of_a_long_chain_and_of_nothing(spark):
    # Parties made up for the test: each shares one organization with the next; missing sides link nothing.
    chain = [(f"p{i + k:02}", f"o{i}") for i in range(40) for k in (0, 1)]
    df = spark.createDataFrame([*chain, *chain[:3], (None, "o1"), ("p00", None), ("q", None)], "party string, org string")
    got = sorted((r.party, r.label) for r in bipartite_components(df, "party", "org").collect())
    assert got == [(f"p{i:02}", "p00") for i in range(41)]
    assert bipartite_components(df.limit(0), "party", "org").collect() == []


def test_coalition_blocs_match_union_find(spark, folder):
    aff = [(r.party__pid, r.org__nid) for r in jobs.build_affiliations(spark, folder).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, o in aff:
        a, b = find(("p", p)), find(("o", o))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for p, _ in aff:
        groups[find(("p", p))].append(p)
    want = {}
    for members in groups.values():
        members = sorted(set(members))
        for m in members:
            want[m] = (members[0], len(members))
    got = {r.party: (r.bloc, r.size) for r in jobs.coalition_blocs(spark, folder).collect()}
    assert got == want


def test_approximations_within_bounds(spark, folder):
    exact = {
        r.eid: r.n
        for r in jobs.candidate_totals(spark, folder).groupBy("eid").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    approx = {r.eid: r.approx_candidates for r in jobs.approx_distinct_candidates(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(0.95 * exact[e] <= approx[e] <= 1.05 * exact[e] for e in exact)

    model = ElectionModel(read_table(spark, folder, "report_cells"), read_table(spark, folder, "report_meta"), profile_from_tables(spark, folder))
    counts = defaultdict(list)
    for r in model.vote_cells.join(model.report_elections.withColumnRenamed("pid", "inst_url"), "inst_url").collect():
        counts[r.election__eid].append(r.value)
    for r in jobs.approx_vote_quantiles(spark, folder).collect():
        values = sorted(counts[r.eid])
        n = len(values)
        assert r.records == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_planted_key_and_reference_problems(spark):
    election = spark.createDataFrame([("e1", True, None), ("e1", False, None)], "eid string, is_individual boolean, start_date timestamp_ntz")
    precinct = spark.createDataFrame(
        [("p1", "n", "", 0.0, False, "g1", "e1"), ("p2", "n", "", None, False, "g9", "e2")],
        "pid string, name string, geo_info string, eligible_voters double, external_votes boolean, geo_parent__gid string, election__eid string",
    )
    geo = spark.createDataFrame([("g1", None, None)], "gid string, name string, level_info string")
    tables = {"election": election, "election_precinct": precinct, "geographical_unit": geo}
    keys = {(r.table, r.key, r.problem, r.rows) for r in check_keys(tables).collect()}
    assert ("election", "e1", "duplicate", 2) in keys
    assert ("election", None, "null:start_date", 2) in keys
    assert not any(t == "election_precinct" and p == "null:eligible_voters" for t, _, p, _ in keys)
    assert not any(t == "geographical_unit" for t, *_ in keys)
    refs = {(r.fk, r.value, r.rows) for r in check_references(tables).collect()}
    assert refs == {("election_precinct.geo_parent__gid", "g9", 1), ("election_precinct.election__eid", "e2", 1)}


def test_round_trips(spark, folder):
    replaced = jobs.replace_table_roundtrip(spark, folder)
    built = jobs.build_vote_records(spark, folder)
    assert replaced.schema.simpleString() == built.schema.simpleString()
    assert sorted(replaced.collect()) == sorted(built.collect())
    appended = jobs.append_table_roundtrip(spark, folder)
    assert sorted(appended.collect()) == sorted(jobs.build_geo_units(spark, folder).collect())
