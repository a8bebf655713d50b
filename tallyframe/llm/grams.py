"""N-gram models of a corpus: counts over all documents, and their log ratios.

``count_grams`` adds up features in a fixed number of buckets.  ``target_ratios`` counts every
distinct word and word pair by itself, however many the corpus has: tasks hand on sorted runs
of n-grams by hash range, and each range is merged on its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.text import Texts, slices

#: Most labelled documents that a model is fitted on; a broadcast of their ids stays below a megabyte.
MAX_LABELLED = 20_000
#: Counts at the raw corpus's rate that each bucket of a target starts from.
PRIOR_COUNTS = 3.0
#: Hash bits that tell n-grams apart; the first RANGE_BITS choose the range that is merged together, 32 are left.
GRAM_BITS = 42
RANGE_BITS = 10
#: N-grams that a task counts at a time.
RUN_GRAMS = 1 << 23
#: An n-gram that the target lacks is stored from this many expected occurrences on, if it is found twice.
#: The ratio of the others hardly differs from 0, and they all count with their mean.
LEAST_EXPECTED = 0.3


def words_and_pairs(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and bucket of every word and of every two neighbouring words."""
    words = texts.words()
    hashes = words.hashes()
    shift = np.uint64(64 - bits)
    start, two = words.grams(hashes, 2)
    return np.concatenate([words.doc, words.doc[start]]), (np.concatenate([hashes, two]) >> shift).astype(np.int64)


def labelled(labels: DataFrame, column: str, where=None) -> DataFrame:
    """(doc_id, class): up to MAX_LABELLED labelled ids, chosen by a hash of the id.

    Ids labelled differently in several rows take the smallest label.
    """
    rows = labels.filter(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    rows = (rows if where is None else rows.filter(where)).groupBy("doc_id").agg(F.min(column).cast("int").alias("class"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)


def with_class(docs: DataFrame, classes: DataFrame, *columns: str) -> DataFrame:
    """The text, or these columns, and the class of all documents; class is null for those without a label."""
    used = columns or ("text",)
    return docs.select(*dict.fromkeys(("doc_id", *used))).join(F.broadcast(classes), "doc_id", "left").select(*used, "class")


def in_target(part: pa.RecordBatch) -> np.ndarray:
    """True for the rows of class 1."""
    return part.column("class").fill_null(-1).to_numpy(zero_copy_only=False) == 1


def count_grams(docs: DataFrame, bits: int, features: Callable = words_and_pairs) -> np.ndarray:
    """Bucket counts of (text, class) rows: row 0 for all documents, rows 1 and 2 for classes 0 and 1.

    ``features`` gives document and bucket of every n-gram of a slice of texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, 1 << bits), np.int64)
        for batch in batches:
            for part, texts in slices(batch):
                doc, bucket = features(texts, bits)
                label = part.column("class").fill_null(-1).to_numpy(zero_copy_only=False)[doc]
                total[0] += np.bincount(bucket, minlength=1 << bits)
                for k in (0, 1):
                    if (mine := label == k).any():
                        total[k + 1] += np.bincount(bucket[mine], minlength=1 << bits)
        used = np.flatnonzero(total[0])
        yield pa.record_batch([pa.array(used), *map(pa.array, total[:, used])], ["bucket", "n", "n0", "n1"])

    counted = docs.mapInArrow(count, "bucket long, n long, n0 long, n1 long")
    table = counted.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()
    total = np.zeros((3, 1 << bits), np.int64)
    for k, name in enumerate(("n", "n0", "n1")):
        total[k, table["bucket"].to_numpy()] = table[name].to_numpy()
    return total


def log_ratio(target: np.ndarray, raw: np.ndarray, sums: tuple[int, int] | None = None) -> np.ndarray:
    """Log ratio of two multinomials per n-gram; ``sums`` are their totals if more n-grams exist than are given.

    The target's share of an n-gram is its raw share times observed over expected counts, both
    raised by PRIOR_COUNTS.  An n-gram that a target of this size would hardly show thus counts
    little against a text, whether the corpus is small or large.  Without target counts the
    ratio is 0 everywhere.
    """
    of_target, of_raw = sums or (target.sum(), raw.sum())
    if not of_target or not of_raw:
        return np.zeros(len(raw))
    expected = of_target * (raw / of_raw)
    return np.log((target + PRIOR_COUNTS) / (expected + PRIOR_COUNTS))


class Ratios(NamedTuple):
    """Log ratios by n-gram: those of bucket b, its leading hash bits, stand from first[b] to first[b + 1].

    An n-gram of a target document that is not stored occurs nowhere else and has the ratio
    ``single``.  One of another document has the ratio ``other``.
    """

    first: np.ndarray
    rest: np.ndarray
    ratio: np.ndarray
    single: float
    other: float

    def of(self, grams: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Ratios of n-grams, of which ``target`` marks those in target documents."""
        bucket = grams >> (GRAM_BITS + 1 - (len(self.first) - 1).bit_length())
        at, end, rest = self.first[bucket], self.first[bucket + 1], grams.astype(np.uint32)
        found = np.where(target, np.float32(self.single), np.float32(self.other))
        left = np.flatnonzero(at < end)
        while len(left):
            hit = self.rest[at[left]] == rest[left]
            found[left[hit]] = self.ratio[at[left[hit]]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


def _packed(values: np.ndarray) -> bytes:
    """32-bit values with their first bytes together, then their second ones, and so on, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted distinct n-grams with their counts, a row per range for target documents and one for others."""

    def run() -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        ranges, start = np.unique(grams >> 32, return_index=True)
        step = np.diff(grams, prepend=0)
        step[start] = grams[start] & 0xFFFFFFFF
        cut = lambda x: pa.array([_packed(part) for part in np.split(x, start[1:])], pa.binary())
        columns = [pa.array(ranges & ((1 << RANGE_BITS) - 1)), pa.array(ranges >> RANGE_BITS == 1), cut(step), cut(n)]
        return pa.record_batch(columns, ["range", "target", "steps", "n"])

    held: list[np.ndarray] = []
    for batch in batches:
        for part, texts in slices(batch):
            doc, gram = words_and_pairs(texts, GRAM_BITS)
            held.append(gram | in_target(part)[doc].astype(np.int64) << GRAM_BITS)
            if sum(map(len, held)) >= RUN_GRAMS:
                yield run()
                held = []
    if sum(map(len, held)):
        yield run()


def _merge(least: float) -> Callable:
    def merge(runs: pa.Table) -> pa.Table:
        held = [np.cumsum(_unpacked(x), dtype=np.uint32) for x in runs["steps"].to_pylist()]
        grams, at = np.unique(np.concatenate(held), return_inverse=True)
        n = np.concatenate([_unpacked(x) for x in runs["n"].to_pylist()]).astype(float)
        raw = np.bincount(at, weights=n)
        target = np.bincount(at, weights=n * np.repeat(runs["target"].to_numpy(), [len(x) for x in held]))
        stored = (raw > 1) & ((target > 0) | (raw >= least))
        rare, times = np.unique(raw[~stored & (target == 0)], return_counts=True)
        row = {"range": runs["range"][0].as_py(), "raw_sum": int(raw.sum()), "target_sum": int(target.sum()), "grams": grams[stored].tobytes()}
        row |= {"raw": raw[stored].astype(np.float32).tobytes(), "target": target[stored].astype(np.float32).tobytes(), "rare": rare.tobytes(), "times": times.astype(float).tobytes()}
        return pa.Table.from_pylist([row], MERGED)

    return merge


MERGED = pa.schema({"range": pa.int64(), "raw_sum": pa.int64(), "target_sum": pa.int64(), **dict.fromkeys(("grams", "raw", "target", "rare", "times"), pa.binary())})


def target_ratios(docs: DataFrame) -> Ratios:
    """Log ratio of every n-gram in (text, class) rows between those of class 1 and all of them."""
    size = F.octet_length("text")
    all_bytes, target_bytes = docs.agg(F.sum(size), F.sum(F.when(F.col("class") == 1, size))).first()
    if not target_bytes:
        return Ratios(np.zeros(2, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.float16), 0.0, 0.0)
    runs = docs.mapInArrow(_runs, "range long, target boolean, steps binary, n binary")
    schema = "range long, raw_sum long, target_sum long, grams binary, raw binary, target binary, rare binary, times binary"
    merged = runs.groupBy("range").applyInArrow(_merge(LEAST_EXPECTED * all_bytes / target_bytes), schema).toArrow().sort_by("range")
    whole = lambda name, kind: np.frombuffer(b"".join(merged[name].to_pylist()), kind)
    sums = sum(merged["target_sum"].to_pylist()), sum(merged["raw_sum"].to_pylist())
    rest, rare = whole("grams", np.uint32), whole("rare", float)
    ratio = log_ratio(whole("target", np.float32), whole("raw", np.float32), sums).astype(np.float16)
    single = float(log_ratio(np.ones(1), np.ones(1), sums)[0])
    often = rare * whole("times", float)
    other = float((log_ratio(np.zeros(len(rare)), rare, sums) * often).sum() / often.sum()) if len(rare) else 0.0
    bits = max(RANGE_BITS, math.ceil(math.log2(len(rest) + 1)) - 2)
    sizes = [len(x) // 4 for x in merged["grams"].to_pylist()]
    bucket = np.repeat(merged["range"].to_numpy() << (bits - RANGE_BITS), sizes) + (rest >> np.uint32(GRAM_BITS - bits))
    first = np.zeros((1 << bits) + 1, np.uint32)
    np.cumsum(np.bincount(bucket, minlength=1 << bits), out=first[1:])
    return Ratios(first, rest, ratio, single, other)
