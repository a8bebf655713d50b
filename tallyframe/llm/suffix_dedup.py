"""Suffix-array deduplication of bytes with prefix-free parsing.

A rolling hash over 32 bytes triggers phrase ends: the smallest hash within reach of a window.
Equal passages are therefore cut into equal phrases wherever they lie.  Phrases, each with
the 400 bytes that follow it, form a dictionary in which every distinct one stands once; the
parse tells where it occurs.  Only the dictionary's suffixes are sorted, by prefix doubling
up to 400 bytes, and a suffix's rank holds for all its occurrences in the corpus.  Suffixes of
equal rank, or of a phrase that occurs again, start repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.repeats import GROUP_RUNS, covered, repeated_ranges, sliding_minimum
from tallyframe.llm.text import RangeHash, Texts, slices

LENGTH = 400
TRIGGER = 32


def suffix_ranks(data: np.ndarray, length: int, left: np.ndarray | None = None) -> np.ndarray:
    """Ranks of all suffixes of a byte array, in the order of their first ``length`` bytes.

    Prefix doubling that sorts only suffixes still tied.  ``left`` may say how many bytes of its
    phrase remain from each place on; where that is less than ``length``, the rank means nothing.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    # The last place stands for everything after the data.
    key = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        key = key << np.uint64(8)
        key[: len(padded) - k] |= padded[k : k + len(key)]
    rank = np.zeros(len(key), np.int64)
    tied = np.arange(len(key))
    depth = 8
    while True:
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        # A rank is the number of smaller suffixes: the old one, and those before it among its ties.
        before = rank[tied]
        head = np.concatenate([[True], before[1:] != before[:-1]])
        at = np.arange(len(tied))
        rank[tied] = before + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(head, at, 0))
        if depth == length:
            return rank[:-1]
        reach = min(depth, length - depth)
        depth += reach
        tied = tied[~(new & np.append(new[1:], True))]
        if left is not None:
            tied = tied[left[tied] >= depth]
        if not len(tied):
            return rank[:-1]
        key = rank[tied].astype(np.uint64) << np.uint64(32) | rank[np.minimum(tied + reach, len(data))].astype(np.uint64)


class ByteUnits:
    length = LENGTH
    #: Few enough for the ranks to stay in the processor's cache, which makes sorting several times faster.
    sort_bytes = 1 << 18

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(texts.offsets)
        count = np.maximum(sizes - LENGTH + 1, 0)
        doc = np.repeat(np.arange(len(sizes)), count)
        if not len(doc):
            return doc, doc, doc, doc
        first = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
        rolling = RangeHash(texts.data)(slice(None, -TRIGGER), slice(TRIGGER, None))
        at = np.arange(len(rolling))
        # The low half holds the place, so the first of equal hashes is taken.
        low = np.uint64((1 << 32) - 1)
        least = sliding_minimum(rolling & ~low | at.astype(np.uint64), LENGTH - TRIGGER + 1)
        place = (least & low).astype(np.int64)[texts.offsets[doc] + first]
        return doc, first, rolling[place], place

    def place(self, texts: Texts, doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return texts.offsets[doc] + first, texts.offsets[doc] + last + 1

    def parts(self, piece: bytes, count: int) -> list[bytes]:
        return [piece[i : i + LENGTH] for i in range(count)]

    def repeats(self, pieces: list[bytes], counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dictionary: dict[bytes, int] = {}
        size = 0
        parse = np.empty(len(pieces), np.int64)
        for i, phrase in enumerate(pieces):
            parse[i] = dictionary.setdefault(phrase, size)
            size += len(phrase) if parse[i] == size else 0
        sizes = np.fromiter(map(len, dictionary), np.int64, len(dictionary))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(size)
        ranks = suffix_ranks(np.frombuffer(b"".join(dictionary), np.uint8), LENGTH, np.append(left, 0))
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        rank = ranks[parse[row] + place]
        hit = np.flatnonzero(np.bincount(rank)[rank] > 1)
        # Neighbouring windows of one phrase join into one range.
        new = np.flatnonzero(np.diff(hit, prepend=-2) + np.diff(row[hit], prepend=-1) != 1)
        return row[hit[new]], place[hit[new]], np.diff(np.append(new, len(hit))) - 1 + LENGTH


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            sizes = np.diff(texts.offsets)
            gone = covered(part.column("ranges"), sizes) | np.repeat(part.column("copied").to_numpy(zero_copy_only=False) & (sizes >= LENGTH), sizes)
            starts = gone & ~np.concatenate([[False], gone[:-1]])
            first = texts.offsets[:-1][sizes > 0]
            starts[first] = gone[first]
            out = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)]
            yield pa.record_batch([part.column("doc_id"), pa.array(sizes), pa.array(texts.count(gone)), pa.array(texts.count(starts)), pa.array(out, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document, as UTF-8 bytes.

    Every byte of a 400-byte string that also starts anywhere else is removed, all of its
    occurrences alike; ``kept`` holds the other bytes, which need not be whole characters.
    Null counts as an empty text.  Repeated rows are copies of each other.
    """
    texts = docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"), "doc_id", "text")
    ranges = repeated_ranges(texts, ByteUnits(), False, group_runs)
    copies = texts.groupBy("key").agg(F.count("*").alias("copies"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    judged = texts.join(copies.join(ranges, "key", "left"), "key")
    rows = judged.select("doc_id", "text", (F.col("copies") > 1).alias("copied"), F.coalesce("ranges", none).alias("ranges"))
    return rows.mapInArrow(_kept, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes that repeated strings take from every document, and a digest of those that stay."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
