"""Generic reshaping operators on a small nullable frame."""

import pytest

from tallyframe.operators import cells as C
from tallyframe.operators.reshape import (
    complete_columns,
    drop_incomplete_columns,
    keep_different,
    split_by_nullness,
)
from tallyframe.schema import NOMINATING_ORGANIZATION, conform_to_entity
from tallyframe.sources.tables import CELLS_SCHEMA
from tests.test_golden import PROFILE


@pytest.fixture(scope="module")
def frame(spark):
    # Rows made up for the test, with nulls in different columns.
    return spark.createDataFrame(
        [(1, "a", None, 1.0), (2, "b", "x", None), (3, None, "y", 2.0), (3, None, "y", 2.0)],
        "k int, s string, t string, d double",
    )


def test_null_handling(frame):
    assert drop_incomplete_columns(frame).columns == ["k"]


def test_split_by_nullness(frame):
    parts = split_by_nullness(frame, "t")
    assert [p.columns for p in parts] == [["k", "t"], ["k", "s", "d"]]
    assert [p.count() for p in parts] == [3, 1]


def test_complete_columns(spark):
    rows = [("a", "X", 1.0), ("a", "x", 2.0), ("a", "K", 3.0), ("b", "X", 4.0), ("b", "x", 5.0), ("b", "K", 6.0), ("b", "y", 7.0)]
    wide, filled = complete_columns(spark.createDataFrame(rows, "k string, c string, v double"), "k", "c", "v")
    assert wide.columns == ["k", "K (2)", "X", "x (2)"]
    assert sorted(map(tuple, wide.collect())) == [("a", 3.0, 1.0, 2.0), ("b", 6.0, 4.0, 5.0)]
    assert sorted(map(tuple, filled.collect())) == [("K", 2, 2, True), ("X", 2, 2, True), ("x", 2, 2, True), ("y", 2, 1, False)]


def test_keep_different_keeps_nulls(frame):
    assert sorted(r.k for r in keep_different(frame, "s", "t").collect()) == [1, 2, 3, 3]


def test_conform_and_filter_cells(spark):
    df = spark.createDataFrame([("X", 1)], "name string, extra int")
    out = conform_to_entity(df, NOMINATING_ORGANIZATION, {"name": "nid"})
    assert out.columns == ["nid"]
    cells = spark.createDataFrame([("u", 0, 0, "0", "H"), ("u", 0, 1, "0", "5"), ("u", 0, 0, "Szavazat", "1")], CELLS_SCHEMA)
    assert [r.value for r in C.filter_cells(cells, PROFILE).collect()] == ["H"]
    assert [r.value for r in C.filter_cells(cells, PROFILE, "Szavazat").collect()] == ["1"]
