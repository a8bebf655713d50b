"""Questions over the model, with results worked out by hand.

Votes, reports and statistics are made up for the tests.
"""

import datetime as dt

import pytest

from tallyframe.operators.graph import ancestors
from tallyframe.plans import analytics as A
from tallyframe.plans.entities import ElectionModel, report_elections
from tallyframe.plans.extend import read_dataset_table, split_latest_day, store_part
from tallyframe.plans.load import load_dataset
from tallyframe.sources.tables import CELLS_SCHEMA, META_SCHEMA, RULES_SCHEMA, read_stored
from tests.test_golden import CELLS, META, PROFILE, U1, U2, U3


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def votes(spark):
    data = [
        ("a&W=1", "X", 30, "Anna"),
        ("a&W=1", "X", 10, "Béla"),
        ("a&W=1", "Y", 40, "Csaba"),
        ("a&W=2", "X", 50, None),
        ("a&W=2", "Z-X-X", 0, None),
        ("b&W=1", "Y", 0, "Csaba"),
        ("c&W=2", "X", 7, None),
    ]
    return spark.createDataFrame(data, "inst_url string, org__nid string, value bigint, jelolt_neve string")


def test_shares_and_winners_with_ties_and_zero_totals(votes):
    shares = A.vote_share_by_precinct(votes)
    assert rows(shares) == [
        ("a&W=1", "X", 40, 0.5),
        ("a&W=1", "Y", 40, 0.5),
        ("a&W=2", "X", 50, 1.0),
        ("a&W=2", "Z-X-X", 0, 0.0),
        ("b&W=1", "Y", 0, None),
        ("c&W=2", "X", 7, 1.0),
    ]
    assert rows(A.precinct_winners(shares)) == [
        ("a&W=1", "X", 40, 0),
        ("a&W=1", "Y", 40, 0),
        ("a&W=2", "X", 50, 50),
        ("b&W=1", "Y", 0, 0),
        ("c&W=2", "X", 7, 7),
    ]


def test_totals_per_election_party_and_candidate(spark, votes):
    meta = spark.createDataFrame(
        [(u, dt.datetime(2010, 4, 11), u.endswith("1"), False, "R", "M", None, "1", None) for u in ("a&W=1", "a&W=2", "b&W=1")],
        META_SCHEMA,
    )
    reports = report_elections(meta, PROFILE)
    totals = A.votes_by_org_election(A.votes_by_precinct_org(votes), reports)
    indiv, party = "hun-2010-indiv-1", "hun-2010-party-1"
    assert rows(totals) == [(indiv, "X", 40, 2, 1), (indiv, "Y", 40, 2, 2), (party, "X", 50, 1, 1), (party, "Z-X-X", 0, 1, 1)]
    assert rows(A.party_votes_via_affiliation(totals)) == [(indiv, "X", 40, 1), (indiv, "Y", 40, 1), (party, "X", 50, 2), (party, "Z", 0, 1)]
    assert rows(A.candidate_totals(votes, reports, PROFILE)) == [(indiv, "Anna", 30, 1), (indiv, "Béla", 10, 1), (indiv, "Csaba", 40, 2)]


def test_split_tickets_need_both_ballots(votes):
    assert rows(A.split_ticket_votes(votes)) == [("a", "X", 40, 50, -10), ("a", "Y", 40, 0, 40), ("a", "Z-X-X", 0, 0, 0)]


def test_turnout_and_ballot_identities(spark):
    register, appeared = PROFILE.measures[0], PROFILE.turnout_measure
    valid, invalid = PROFILE.valid_ballots_measure, PROFILE.invalid_ballots_measure
    urn, unstamped = PROFILE.urn_ballots_measures
    data = [
        ("a", register, True, 100), ("a", register, True, 200), ("a", appeared, True, 75), ("a", register, False, 900),
        ("a", valid, True, 70), ("a", invalid, True, 5), ("a", urn, True, 75), ("a", unstamped, True, 1),
        ("b", appeared, True, 10), ("b", valid, True, 9), ("b", unstamped, True, 10),
        ("c", register, True, 0), ("c", appeared, True, 1),
        ("d", valid, True, 3), ("d", invalid, True, 1), ("d", unstamped, True, 5),
    ]
    statistics = spark.createDataFrame(data, "inst_url string, variable string, kept boolean, value bigint")
    assert rows(A.turnout_by_precinct(statistics, PROFILE)) == [("a", 150.0, 75.0, 0.5), ("c", 0.0, 1.0, None)]
    assert rows(A.statistic_identities(statistics, PROFILE)) == [
        ("a", 70.0, 5.0, 75.0, 0.0, True),
        ("b", 9.0, None, 10.0, None, None),
        ("d", 3.0, 1.0, 5.0, -1.0, False),
    ]
    groups = {(r.has_turnout, r.inst_url) for r in A.statistics_by_turnout(statistics, PROFILE).collect()}
    assert groups == {(True, "a"), (True, "b"), (True, "c"), (False, "d")}


def test_votes_count_once_in_every_unit_above(spark, votes):
    edges = [("country", "north"), ("country", "south"), ("north", "town"), ("south", "town"), ("north", "village")]
    hierarchy = spark.createDataFrame(edges, "parent__gid string, child__gid string")
    assert ("town", "country") in rows(ancestors(hierarchy, "child__gid", "parent__gid"))
    circle = spark.createDataFrame([("a", "b"), ("b", "a")], "p string, c string")
    assert rows(ancestors(circle, "c", "p")) == [("a", "a"), ("a", "b"), ("b", "a"), ("b", "b")]
    units = spark.createDataFrame([(g, g.upper(), "level") for g in ("country", "north", "south", "town", "village")], "gid string, name string, level_info string")
    places = spark.createDataFrame([("a&W=1", "e", "town"), ("b&W=1", "e", "village")], "pid string, eid string, gid string")
    got = {(r.gid, r.org): (r.name, r.votes, r.precincts) for r in A.results_by_geo_unit(votes, places, units, hierarchy).collect()}
    assert got == {
        **{(g, "X"): (g.upper(), 40, 1) for g in ("country", "north", "south", "town")},
        **{(g, "Y"): (g.upper(), 40, n) for g, n in (("country", 2), ("north", 2), ("south", 1), ("town", 1))},
        ("village", "Y"): ("VILLAGE", 0, 1),
    }


def test_swing_passes_over_elections_without_votes(spark):
    data = [("r1", "X", 30), ("r1", "Y", 10), ("r2", "X", 0), ("r3", "X", 10), ("r3", "Z", 10), ("r4", "X", 5)]
    votes = spark.createDataFrame(data, "inst_url string, org__nid string, value bigint")
    eids = {"r1": "hun-2002-party-1", "r2": "hun-2006-party-1", "r3": "hun-2010-party-1", "r4": "hun-2010-indiv-1"}
    places = spark.createDataFrame([(pid, eid, "g") for pid, eid in eids.items()], "pid string, eid string, gid string")
    now, before = eids["r3"], eids["r1"]
    assert rows(A.org_swing_by_settlement(votes, places, PROFILE)) == [
        (now, "g", "X", before, 0.5, 0.75, -0.25),
        (now, "g", "Y", before, 0.0, 0.25, -0.25),
        (now, "g", "Z", before, 0.5, 0.0, 0.5),
    ]


def test_rule_audit_counts_texts_at_their_turn(spark):
    rules = [("organization", 1, "KÖR", "K"), ("organization", 2, "KÖR", "Q"), ("organization", 3, "K", "M"), ("variable", 1, "szám", "db")]
    cells = [(False, "v", "a kör", None), (False, "v", "A", "Kör"), (False, "v", "a kör", None), (False, "v", "k", None), (True, "száma", None, None)]
    normalized = spark.createDataFrame(
        [(s, v, a, b, None) for s, v, a, b in cells],
        "is_statistic boolean, variable string, jelolo_szervezet string, partlista_neve string, lista_neve string",
    )
    got = A.alias_rule_audit(normalized, spark.createDataFrame([(*r,) for r in rules], RULES_SCHEMA), PROFILE)
    assert rows(got) == [
        ("organization", 1, "KÖR", 2, 3),
        ("organization", 2, "KÖR", 0, 0),
        ("organization", 3, "K", 3, 4),
        ("variable", 1, "szám", 1, 1),
    ]


def test_station_results_take_the_latest_row(spark, votes):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    links = [("a&W=1", t1, 9, 0, 1, 1, 1, 1, 1, "old", ""), ("a&W=1", t2, 3, 0, 1, 1, 1, 1, 1, "first", ""), ("a&W=1", t2, 3, 1, 1, 1, 1, 1, 1, "last", None)]
    stations = spark.createDataFrame(
        links,
        "url string, fetched_at timestamp, fetch_id int, row_pos int, ea int, maz int, taz int, sorsz int, w int, loc string, info string",
    )
    got = {(r.org, r.loc, r.info, r.votes) for r in A.station_results(votes, stations).collect()}
    assert got == {("X", "last", None, 40), ("Y", "last", None, 40)}


def test_flat_results_keep_votes_without_metadata(spark):
    model = ElectionModel(spark.createDataFrame(CELLS, CELLS_SCHEMA), spark.createDataFrame(META[:1] * 2, META_SCHEMA), PROFILE)
    got = [(r.vid[-1], r.eid, r.main_name, r.pid, r.precinct, r.external_votes, r.candidate, r.votes) for r in model.flat_results().collect()]
    station = ("hun-2010-indiv-1", "PÉCS", U1, "PÉCS-001", True)
    assert sorted(got, key=str) == [
        ("0", *station, "Minta Anna", 410),
        ("1", *station, "Példa Béla", 250),
        ("2", *station, "Teszt Csaba", 3),
        ("3", None, None, U2, None, None, None, 300),
        ("4", None, None, U2, None, None, None, 280),
    ]


def test_an_added_day_keeps_stored_ids_and_completes_every_table(spark, tmp_path):
    meta = [(U1, dt.datetime(2014, 4, 6), *META[0][2:]), *META[1:]]
    cells, meta = spark.createDataFrame(CELLS, CELLS_SCHEMA), spark.createDataFrame(meta, META_SCHEMA)
    day, others, latest = split_latest_day(cells, meta)
    out, full = str(tmp_path / "grown"), str(tmp_path / "full")
    store_part(*others, PROFILE, out)
    store_part(*latest, PROFILE, out, day)
    once = rows(read_dataset_table(spark, out, "vote_record"))
    assert [(r[0][-1], r[1], r[3]) for r in once] == [("0", 300, U2), ("1", 280, U2), ("2", 410, U1), ("3", 250, U1), ("4", 3, U1)]
    store_part(*latest, PROFILE, out, day)
    assert rows(read_dataset_table(spark, out, "vote_record")) == once
    load_dataset(cells, meta, PROFILE, full)
    for name in ("election", "geographical_unit", "district_hierarchy", "election_precinct", "nominating_organization", "party", "affiliation", "candidate"):
        assert rows(read_dataset_table(spark, out, name)) == rows(read_stored(spark, f"{full}/{name}")), name
    assert [(vid[-1], name) for vid, name in rows(read_dataset_table(spark, out, "run"))] == [
        ("2", "Minta Anna"), ("3", "Példa Béla"), ("4", "Teszt Csaba")
    ]
    assert U3 in {r.pid for r in read_dataset_table(spark, out, "election_precinct").collect()}
