"""Words and stable hashes of whole texts, computed with NumPy over Arrow buffers.

Texts are handled as UTF-8 bytes.  A batch is cut into slices of about one megabyte, so
a task's memory follows its longest text and not the batch.  Hashes depend only on the
bytes, so every worker computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

#: True for bytes that belong to a word: all but the space and tab to carriage return.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Lower case for A-Z, a space for other ASCII than letters and digits.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15


def _powers(factor: int, n: int) -> np.ndarray:
    """Powers 0 to n of a factor modulo 2**64."""
    table = np.full(n + 1, factor, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table, out=table)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHash:
    """Hashes of any ranges of one sequence, equal where the contents are equal."""

    def __init__(self, values: np.ndarray):
        self.inverses = _powers(pow(_BASE, -1, 1 << 64), len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


class Texts:
    """A slice of documents as one byte array; document i spans offsets[i] to offsets[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, table: np.ndarray = WORD_BYTES) -> Words:
        inside = table[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][self.offsets[:-1] < len(inside)]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        return Words(self, np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each document has."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets])


class Words:
    """The words of a slice: byte ranges, and the first word of each document in ``first``."""

    def __init__(self, texts: Texts, start: np.ndarray, end: np.ndarray):
        self.texts, self.start, self.end = texts, start, end
        self.first = np.searchsorted(start, texts.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        return RangeHash(self.texts.data)(self.start, self.end)

    def grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``size`` words inside one document."""
        start = np.flatnonzero(np.arange(len(self.doc)) + size <= self.first[self.doc + 1])
        gram = np.zeros(len(start), np.uint64)
        for k in range(size):
            gram = mix(gram + hashes[start + k])
        return start, gram


def working_names(docs: DataFrame, *used: str) -> list[str]:
    """Column names for ``docs`` under which only the ``used`` ones keep theirs.

    Jobs that add columns rename with ``toDF`` first, so no column of the caller can clash.
    """
    return [c if c in used else f"_other{i}" for i, c in enumerate(docs.columns)]


def extended(schema: StructType, added: str) -> StructType:
    """A schema with the columns of a DDL string appended."""
    return StructType([*schema.fields, *StructType.fromDDL(added).fields])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into slices of about a megabyte of text; null counts as an empty text."""
    text = batch.column(column)
    text = pc.fill_null(text, b"" if pa.types.is_binary(text.type) or pa.types.is_large_binary(text.type) else "").cast(pa.large_binary())
    ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    raw = text.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield batch.slice(at, to - at), Texts(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at])
        at = to
