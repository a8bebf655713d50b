"""A hand-derived example: two reports with cells, one without, in both dropping modes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans.entities import ElectionModel
from tallyframe.plans.load import load_dataset
from tallyframe.profile import Profile
from tallyframe.sources.tables import CELLS_SCHEMA, META_SCHEMA, read_stored

NB = " "

# Vocabulary and rules made up for the test, in the shape of the real profile.
PROFILE = Profile(
    labels=("Sorszám", "index", "Jelölt neve", "Jelölő szervezet(ek)", "A pártlista neve, azonosítója", "Lista neve"),
    measures=(
        "A választópolgárok száma összesen",
        "A névjegyzékben szereplők száma összesen",
        "m3",
        "m4",
        "m5",
        "m6",
    ),
    keywords=("küvi", "speciális"),
    sections=("info", "Pártlista"),
    capital="BUDAPEST",
    org_rules=(
        ("  ", " "),
        ("MALOMPARTI DALOS KÖR", "MDK"),
        ("ERDEI TÚRÁZÓK SZÖVETSÉGE", "ETSZ"),
        ("KÉK HEGYEK KÖRE", "KHK"),
        ("MDK-ETSZ", "ETSZ-MDK"),
        ("MEZEI HORGÁSZ TÁRSASÁG", "MHT"),
        ("FÜGGETLEN JELÖLT", "FÜGGETLEN"),
    ),
    variable_rules=(("  ", " "), ("választó polgár", "választópolgár"), ("A névjegyzékben lévő választópolgárok száma", "A névjegyzékben szereplők száma összesen")),
)

U1, U2, U3 = "m1", "m2", "m3"

# Made-up reports for the test.
META = [
    (U1, dt.datetime(2010, 4, 11), True, False, "BARANYA", "PÉCS", "Iskola u. 1.", "001", "Küvi - Speciális"),
    (U2, dt.datetime(2010, 4, 11), False, False, "BUDAPEST", "BUDAPEST I. KER.", "Fő u. 2.", "002", "akadálymentes"),
    (U3, dt.datetime(2010, 4, 25), True, True, "BARANYA", "PÉCS", None, "001", None),
]

CELLS = [
    (U1, 0, 0, "0", "A választó polgárok száma összesen"),
    (U1, 0, 1, "0", f"1{NB}200"),
    (U1, 1, 0, "0", "Sorszám"),
    (U1, 1, 0, "1", "Jelölt neve"),
    (U1, 1, 0, "2", "Jelölő szervezet(ek)"),
    (U1, 1, 0, "3", "Kapott érvényes szavazat"),
    (U1, 1, 1, "0", "1"),
    (U1, 1, 1, "1", "Minta Anna"),
    (U1, 1, 1, "2", "Erdei Túrázók Szövetsége-Kék Hegyek Köre"),
    (U1, 1, 1, "3", "410"),
    (U1, 1, 2, "0", "2"),
    (U1, 1, 2, "1", "Példa Béla"),
    (U1, 1, 2, "2", "Mezei Horgász Társaság"),
    (U1, 1, 2, "3", "250"),
    (U1, 1, 3, "0", "3"),
    (U1, 1, 3, "1", "Teszt Csaba"),
    (U1, 1, 3, "2", "Független jelölt"),
    (U1, 1, 3, "3", "3"),
    (U2, 0, 0, "index", "Pártlista"),
    (U2, 0, 0, "A névjegyzékben lévő választópolgárok száma", "900"),
    (U2, 0, 1, "index", "Nemzetiségi"),
    (U2, 0, 1, "A névjegyzékben lévő választópolgárok száma", "950"),
    (U2, 1, 0, "Sorszám", "1"),
    (U2, 1, 0, "Lista neve", "MDK-Etsz"),
    (U2, 1, 0, "Szavazat", "300"),
    (U2, 1, 1, "Sorszám", "2"),
    (U2, 1, 1, "Lista neve", "Mezei Horgász Társaság"),
    (U2, 1, 1, "Szavazat", "280"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    cells = spark.createDataFrame(CELLS + CELLS[:3], CELLS_SCHEMA)
    meta = spark.createDataFrame(META + META[:1], META_SCHEMA)
    return cells, meta


def _records_with_candidates(model):
    runs = model.runs().withColumnRenamed("vote__vid", "vid")
    return [
        (r.vid, r.vote_count, r.org__nid, r.precinct__pid, r.candidate__cid)
        for r in model.vote_records().join(runs, "vid", "left").orderBy("vid").collect()
    ]


def test_vote_records_default_mode(inputs):
    model = ElectionModel(*inputs, PROFILE)
    assert _records_with_candidates(model) == [
        ("vi-0000000000", 410, "ETSZ-KHK", U1, "Minta Anna"),
        ("vi-0000000001", 250, "MHT", U1, "Példa Béla"),
        ("vi-0000000002", 3, "FÜGGETLEN", U1, "Teszt Csaba"),
        ("vi-0000000003", 300, "ETSZ-MDK", U2, None),
        ("vi-0000000004", 280, "MHT", U2, None),
    ]


def test_vote_records_by_value_drop_count_equal_to_serial(inputs):
    model = ElectionModel(*inputs, PROFILE, drop_equal=True)
    assert _records_with_candidates(model) == [
        ("vi-0000000000", 410, "ETSZ-KHK", U1, "Minta Anna"),
        ("vi-0000000001", 250, "MHT", U1, "Példa Béla"),
        ("vi-0000000002", 300, "ETSZ-MDK", U2, None),
        ("vi-0000000003", 280, "MHT", U2, None),
    ]


def test_geography_and_precincts(inputs):
    model = ElectionModel(*inputs, PROFILE)
    units = {(r.gid, r.name, r.level_info) for r in model.geo_units().collect()}
    assert units == {
        ("hun-region93e2b0688c", "BARANYA", "county"),
        ("hun-region313509025f", "BUDAPEST", "settlement"),
        ("hun-main9556648e84", "PÉCS", "settlement"),
        ("hun-main00a2d583f0", "BUDAPEST I. KER.", "district"),
    }
    precincts = {r.pid: tuple(r)[1:] for r in model.precincts.collect()}
    assert precincts == {
        U1: ("PÉCS-001", "Iskola u. 1.", 1200.0, True, "hun-main9556648e84", "hun-2010-indiv-1"),
        U2: ("BUDAPEST I. KER.-002", "Fő u. 2.", 900.0, False, "hun-main00a2d583f0", "hun-2010-party-1"),
        U3: ("PÉCS-001", "", 0.0, False, "hun-main9556648e84", "hun-2010-indiv-2"),
    }


@pytest.mark.parametrize(
    "drop_equal, expected",
    [
        (False, {"election": 3, "district_hierarchy": 2, "nominating_organization": 4, "party": 5, "affiliation": 6, "run": 3, "candidate": 3}),
        (True, {"election": 3, "district_hierarchy": 2, "nominating_organization": 3, "party": 4, "affiliation": 5, "run": 2, "candidate": 2}),
    ],
)
def test_load_row_counts_and_rerun(spark, inputs, tmp_path, drop_equal, expected):
    out = str(tmp_path / "dataset")
    first = dict(load_dataset(*inputs, PROFILE, out, drop_equal=drop_equal).collect())
    assert {k: first[k] for k in expected} == expected
    assert first["vote_record"] == (5 if not drop_equal else 4)
    before = sorted(read_stored(spark, f"{out}/vote_record").collect())
    second = dict(load_dataset(*inputs, PROFILE, out, drop_equal=drop_equal).collect())
    assert first == second
    assert sorted(read_stored(spark, f"{out}/vote_record").collect()) == before
    problems = read_stored(spark, f"{out}/problems/references")
    assert problems.filter(F.col("fk") == "run.candidate__cid").count() == 0
