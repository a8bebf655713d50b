"""Edge cases of the semantic rules: means, chained rules, splits, bad counts, spaces, tokens."""

import datetime as dt

from pyspark.sql import functions as F

from tallyframe.functions.text import canonical_org, clean_text, count_reject_reason, parse_count
from tallyframe.operators import cells as C
from tallyframe.operators.reshape import explode_keywords, keyword_flag, max_of_measures, pivot_mean, split_members
from tallyframe.plans.entities import build_elections
from tallyframe.sources.tables import CELLS_SCHEMA, META_SCHEMA, read_stored
from tests.test_golden import PROFILE


def test_max_of_means(spark):
    df = spark.createDataFrame([("r", "A", 100), ("r", "A", 300), ("r", "B", 250)], "k string, v string, x long")
    wide = pivot_mean(df, "k", "v", "x", ["A", "B"])
    assert max_of_measures(wide, "k", ["measure_1", "measure_2"], "ev").collect()[0].ev == 250.0


def test_rules_chain_in_order(spark):
    df = spark.createDataFrame([("Erdei Túrázók Szövetsége Malomparti Dalos Kör",)], "o string")
    rules = (("ERDEI TÚRÁZÓK SZÖVETSÉGE", "ETSZ"), ("MALOMPARTI DALOS KÖR", "MDK"), ("ETSZ MDK", "ETSZ-MDK"))
    assert df.select(canonical_org(["o"], rules).alias("n")).first().n == "ETSZ-MDK"


def test_rule_may_leave_trailing_space_and_nulls_give_empty(spark):
    df = spark.createDataFrame([("a", None, None), (None, None, None)], "a string, b string, c string")
    got = [r.n for r in df.select(canonical_org(["a", "b", "c"], (("A", "X "),)).alias("n")).collect()]
    assert got == ["X ", ""]


def test_split_keeps_empty_members(spark):
    df = spark.createDataFrame([("A--B",), ("",), ("ÚJ BAL",)], "org string")
    got = sorted((r.org, r.pos, r.member) for r in split_members(df, "org").collect())
    assert got == [("", 0, ""), ("A--B", 0, "A"), ("A--B", 1, ""), ("A--B", 2, "B"), ("ÚJ BAL", 0, "ÚJ BAL")]


def test_count_parsing_and_reasons(spark):
    values = ["1\u00a0200", "n/a", "-", "", None, "12.5", "1 2", "-7", "99999999999999999999", "007", "\u00a0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.n, r.why) for r in df.select(parse_count("v").alias("n"), count_reject_reason("v").alias("why")).collect()]
    assert got == [
        (1200, None),
        (None, "not_integer"),
        (None, "not_integer"),
        (None, "empty"),
        (None, "null"),
        (None, "not_integer"),
        (None, "not_integer"),
        (-7, None),
        (None, "not_integer"),
        (7, None),
        (None, "empty"),
    ]


def test_three_spaces_become_two_and_strip_is_unicode(spark):
    df = spark.createDataFrame([(" A   b\t ",)], "s string")
    assert df.select(clean_text("s").alias("c")).first().c == "a  b"


def test_whole_tokens_only(spark):
    df = spark.createDataFrame([("1", "nem küvi"), ("2", "Küvi + x"), ("3", None), ("4", "a -  b")], "meta_id string, info string")
    flags = {r.meta_id: r.f for r in df.select("meta_id", keyword_flag("info", ["küvi"]).alias("f")).collect()}
    assert flags == {"1": False, "2": True, "3": False, "4": False}
    tokens = sorted((r.meta_id, r.pos, r.kw) for r in explode_keywords(df).collect())
    assert ("4", 0, "a") in tokens and ("4", 1, "b") in tokens


def test_shared_election_key_kept_twice(spark):
    meta = spark.createDataFrame(
        [
            ("a", dt.datetime(2010, 4, 11), True, False, "R", "M", None, None, None),
            ("b", dt.datetime(2010, 10, 3), True, False, "R", "M", None, None, None),
        ],
        META_SCHEMA,
    )
    rows = build_elections(meta, PROFILE).collect()
    assert len(rows) == 2 and {r.eid for r in rows} == {"hun-2010-indiv-1"}


def test_labels_exclusive_and_repeated_names(spark):
    # Made-up rows for the test: row 1 carries all three organization labels.
    cells = spark.createDataFrame(
        [
            ("u", 1, 0, "Jelölő szervezet(ek)", "A"),
            ("u", 1, 0, "A pártlista neve, azonosítója", "B"),
            ("u", 1, 0, "Szavazat", "5"),
            ("u", 1, 1, "Jelölő szervezet(ek)", "A"),
            ("u", 1, 1, "A pártlista neve, azonosítója", "B"),
            ("u", 1, 1, "Lista neve", "C"),
            ("u", 1, 1, "Szavazat", "6"),
            ("u", 1, 2, "0", "Jelölt neve"),
            ("u", 1, 2, "1", "Jelölt neve"),
        ],
        CELLS_SCHEMA,
    )
    normalized = C.normalize_cells(cells, PROFILE)
    violations = C.check_exclusive_labels(normalized, PROFILE).collect()
    assert [(r.row_no, r.org1, r.org2, r.org3) for r in violations] == [(1, "A", "B", "C")]
    votes = C.vote_cells(normalized, PROFILE).collect()
    assert [(r.row_no, r.value, r.org__nid) for r in votes] == [(0, 5, "AB")]
    keys = C.check_cell_keys(C.promote_headers(cells.filter(F.col("row_no") >= 0), PROFILE)).collect()
    assert keys == []


def test_header_equal_value_kept_by_default(spark):
    cells = spark.createDataFrame([("u", 0, 0, "0", "3"), ("u", 0, 1, "0", "3"), ("u", 0, 2, "0", "4")], CELLS_SCHEMA)
    default = sorted(r.value for r in C.promote_headers(cells, PROFILE).collect())
    by_value = sorted(r.value for r in C.drop_equal_values(cells, PROFILE).collect())
    assert default == ["3", "4"] and by_value == ["4"]


def test_strict_load_fails_on_bad_counts(spark, tmp_path):
    import pytest

    from tallyframe.operators.checks import CheckFailed
    from tallyframe.plans.load import load_dataset

    # A made-up report whose only count is unreadable.
    cells = spark.createDataFrame([("u", 1, 0, "Szavazat", "n/a"), ("u", 1, 0, "Lista neve", "X")], CELLS_SCHEMA)
    meta = spark.createDataFrame([("u", dt.datetime(2010, 4, 11), False, False, "R", "M", None, "001", None)], META_SCHEMA)
    with pytest.raises(CheckFailed):
        load_dataset(cells, meta, PROFILE, str(tmp_path / "strict"), strict=True)
    counts = dict(load_dataset(cells, meta, PROFILE, str(tmp_path / "lenient")).collect())
    assert counts["vote_record"] == 0
    assert read_stored(spark, str(tmp_path / "lenient" / "problems" / "quarantine")).count() == 1
