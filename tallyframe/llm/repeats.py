"""Find windows of text that occur more than once in a corpus, exactly and in groups of bounded size.

A window is a fixed number of units (words or bytes).  Its anchor is the smallest hash among
the short grams inside it, so equal windows have equal anchors wherever they lie, and
neighbouring windows mostly share one.  A run of neighbouring windows with one anchor is one
row, and only rows whose anchor turns up again are followed further:

1. Runs are counted by anchor, without their texts.
2. Texts are joined with their shared runs and send each run's piece of text to its anchor.
3. Each task sorts the suffixes of the pieces of whole anchors, a few megabytes at a time.
   Anchors with too many runs for that are split by the windows themselves, which are
   counted by Spark with partial sums.

Equal texts are followed once.  What is found comes back as unit ranges per distinct text.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.text import Texts, slices
from tallyframe.sources.workspace import materialize

#: Longest run of windows in one row.
MAX_RUN = 512
#: Runs of one anchor that a task may hold; an anchor with more is split by its windows.
GROUP_RUNS = 8_192
#: Of windows counted by Spark, those with more than this part of all rows are joined by broadcast.
HOT_SHARE = 10_000
#: Rows by which the pieces of a task are taken up.
SORT_ROWS = 256


class Units(Protocol):
    """How texts are read: ``length`` units make a window.

    A task sorts ``sort_bytes`` of pieces at a time, more only for a single anchor.
    """

    length: int
    sort_bytes: int

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, first unit within it, anchor, and place of the anchor's gram, of every window in order."""

    def place(self, texts: Texts, doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges of the units from ``first`` to ``last`` of documents."""

    def repeats(self, pieces: list[bytes], counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece, first unit and length of the repeats that start at the first ``counts`` units of each piece.

        ``first`` is the smallest document that holds a piece's text.
        """

    def parts(self, piece: bytes, count: int) -> list[bytes]:
        """The first ``count`` windows of a piece, in one form for equal ones."""


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cut(units: Units, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, anchor, first window, number of windows, and times its anchor counts, of every run."""
    doc, first, anchor, place = units.windows(texts)
    if not len(doc):
        return doc, doc, doc, doc, doc
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (anchor[1:] != anchor[:-1])]))
    size = np.diff(np.append(new, len(doc)))
    pieces = -(-size // MAX_RUN)
    step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(new, pieces) + step * MAX_RUN
    n = np.minimum(np.repeat(size, pieces) - step * MAX_RUN, MAX_RUN)
    # A gram at several places of a run: the run may repeat itself.
    moved = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
    twice = moved[at + n - 1] > moved[at]
    return doc[at], anchor[at].view(np.int64), first[at].astype(np.int32), n.astype(np.int32), 1 + twice


def _runs(units: Units):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                doc, anchor, lo, n, times = _cut(units, texts)
                if len(doc):
                    row = pa.array(doc)
                    yield pa.record_batch([pa.array(anchor), part.column("key").take(row), part.column("doc_id").take(row), pa.array(lo), pa.array(n), pa.array(times)], ["anchor", "key", "doc_id", "lo", "n", "times"])

    return run


def _text_of_runs(units: Units, texts: Texts, doc: np.ndarray, lo: np.ndarray, n: np.ndarray) -> Iterator[tuple[slice, list[bytes]]]:
    """The text of each run, some thousand runs at a time."""
    begin, end = units.place(texts, doc, lo, lo + n - 1 + units.length - 1)
    whole = texts.data.tobytes()
    for at in range(0, len(doc), 4096):
        to = slice(at, at + 4096)
        yield to, [whole[a:b] for a, b in zip(begin[to].tolist(), end[to].tolist(), strict=True)]


def _pieces(units: Units):
    """Runs with their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                runs = part.column("runs")
                doc, rows = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy()), runs.flatten()
                anchor, lo, n = (rows.field(k).to_numpy() for k in range(3))
                for to, text in _text_of_runs(units, texts, doc, lo, n):
                    which = pa.array(doc[to])
                    yield pa.record_batch([pa.array(anchor[to]), part.column("key").take(which), part.column("first").take(which), pa.array(lo[to]), pa.array(n[to]), pa.array(text, pa.binary())], ["anchor", "key", "first", "lo", "n", "piece"])

    return run


def _windows(units: Units, anchors: np.ndarray):
    """A digest of each window that has one of the ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                doc, anchor, lo, n, _ = _cut(units, texts)
                found = np.isin(anchor, anchors)
                if not found.any():
                    continue
                doc, lo, n = doc[found], lo[found], n[found]
                for to, text in _text_of_runs(units, texts, doc, lo, n):
                    count = n[to]
                    digest = [hashlib.blake2b(w, digest_size=16).digest() for piece, k in zip(text, count.tolist(), strict=True) for w in units.parts(piece, k)]
                    which = pa.array(np.repeat(doc[to], count))
                    place = np.repeat(lo[to] - np.cumsum(count) + count, count) + np.arange(count.sum())
                    yield pa.record_batch([pa.array(digest, pa.binary()), part.column("key").take(which), part.column("doc_id").take(which), pa.array(place.astype(np.int32))], ["window", "key", "doc_id", "lo"])

    return run


def _solve(units: Units):
    """Ranges of repeated windows among rows sorted by anchor."""

    def found(table: pa.Table) -> pa.RecordBatch:
        which, place, size = units.repeats(table["piece"].to_pylist(), table["n"].to_numpy(), table["first"].to_numpy(zero_copy_only=False))
        start = table["lo"].to_numpy()[which] + place
        return pa.record_batch([table["key"].combine_chunks().take(pa.array(which)), pa.array(start.astype(np.int32)), pa.array((start + size).astype(np.int32))], ["key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in itertools.chain(batches, [None]):
            for at in range(0, batch.num_rows if batch else 1, SORT_ROWS):
                if batch:
                    held.append(batch.slice(at, SORT_ROWS))
                    size += held[-1].get_total_buffer_size() * held[-1].num_rows // max(batch.num_rows, 1)
                if not held or (batch and size < units.sort_bytes):
                    continue
                table = pa.Table.from_batches(held).combine_chunks()
                anchor = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1])) if batch else len(anchor)
                if whole:
                    yield found(table.slice(0, whole).combine_chunks())
                    held = table.slice(whole).combine_chunks().to_batches()
                    size = size * (len(anchor) - whole) // len(anchor)

    return run


def _joined(windows: DataFrame, seen: DataFrame) -> DataFrame:
    """``windows`` with what is known of them in ``seen``, whose ``times`` counts their rows.

    A window that holds more than one row in HOT_SHARE would burden one task; there are fewer
    than HOT_SHARE such windows, so they are broadcast and their rows stay where they are.
    """
    seen = materialize(seen)
    total = seen.agg(F.sum("times")).first()[0] or 0
    often = F.col("times") > max(total // HOT_SHARE, 1)
    hot = F.broadcast(seen.filter(often))
    rest = windows.join(F.broadcast(seen.filter(often).select("window")), "window", "left_anti")
    return windows.join(hot, "window").unionByName(rest.join(seen.filter(~often), "window"))


def repeated_ranges(texts: DataFrame, units: Units, later_only: bool, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(key, ranges) of the distinct texts in (key, doc_id, text) rows that hold repeated windows.

    ``key`` identifies a text.  ``ranges`` are the [start, end) units covered by windows that
    also start elsewhere in the distinct texts; with ``later_only``, by windows that also start
    in a text whose smallest doc_id is smaller.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    runs = texts.mapInArrow(_runs(units), f"anchor long, key binary, doc_id {kind}, lo int, n int, times long")
    runs = materialize(runs.groupBy("anchor", "key", "lo", "n").agg(F.min("doc_id").alias("first"), F.max("times").alias("times")))
    shared = runs.groupBy("anchor").agg(F.sum("times").alias("runs")).filter("runs > 1")
    small = runs.join(shared.filter(F.col("runs") <= group_runs).select("anchor"), "anchor")
    lists = small.groupBy("key").agg(F.min("first").alias("first"), F.collect_list(F.struct("anchor", "lo", "n")).alias("runs"))
    sources = texts.join(lists, "key").filter(F.col("doc_id").eqNullSafe(F.col("first")))
    pieces = sources.select("key", "first", "text", "runs").mapInArrow(_pieces(units), f"anchor long, key binary, first {kind}, lo int, n int, piece binary")
    ranges = pieces.repartition("anchor").sortWithinPartitions("anchor", "key", "lo").mapInArrow(_solve(units), "key binary, start int, end int")
    # Each has more than ``group_runs`` runs, so they are few enough for every task, and no text has to be sent.
    large = np.array([r[0] for r in shared.filter(F.col("runs") > group_runs).select("anchor").collect()], np.int64)
    if len(large):
        found = texts.mapInArrow(_windows(units, large), f"window binary, key binary, doc_id {kind}, lo int")
        windows = materialize(found.groupBy("window", "key", "lo").agg(F.min("doc_id").alias("first")))
        seen = windows.groupBy("window").agg(F.count("*").alias("times"), F.min("first").alias("least"))
        hit = _joined(windows, seen.filter("times > 1")).filter("first > least" if later_only else "times > 1")
        ranges = ranges.unionByName(hit.select("key", F.col("lo").alias("start"), (F.col("lo") + units.length).alias("end")))
    return ranges.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def covered(ranges: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Flags of the units that lie in a document's ranges, for documents laid end to end."""
    base = np.cumsum(sizes) - sizes
    doc, rows = np.repeat(np.arange(len(sizes)), ranges.value_lengths().fill_null(0).to_numpy()), ranges.flatten()
    step = np.zeros(int(sizes.sum()) + 1, np.int32)
    np.add.at(step, base[doc] + rows.field(0).to_numpy(), 1)
    np.add.at(step, base[doc] + rows.field(1).to_numpy(), -1)
    return np.cumsum(step)[:-1] > 0
