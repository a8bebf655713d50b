"""Substring deduplication with prefix-partitioned suffix trees over words.

A corpus has one suffix for each word, and suffixes that agree on 50 words or more hold copies
of one passage.  Suffixes are split into groups by a part of this prefix, its smallest-hash run
of 8 words; a group too large for a task's memory is split by the whole prefix.

Each group's suffix tree is kept as its sorted suffixes and the length that neighbours have in
common.  Two suffixes meet in an internal node as deep as the text they share.  For every suffix
the deepest node that also holds an earlier document gives the longest repeat starting there,
and a repeat that does not lie in that of the word before it is maximal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.repeats import GROUP_RUNS, covered, repeated_ranges, sliding_minimum
from tallyframe.llm.text import Texts, slices

WINDOW = 50
GRAM = 8


def suffix_tree(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and how many values each has in common with the one before it.

    The last value must stand nowhere else.
    """
    ranks = [np.unique(text, return_inverse=True)[1].astype(np.uint64)]
    while True:
        reach, rank = 1 << len(ranks) - 1, ranks[-1]
        pair = (rank + np.uint64(1)) << np.uint64(32)
        pair[:-reach] |= rank[reach:] + np.uint64(1)
        order = np.argsort(pair)
        new = np.diff(pair[order], prepend=np.uint64(0)) != 0
        if new.all():
            break
        name = np.empty_like(rank)
        name[order] = np.cumsum(new) - 1
        ranks.append(name)
    one, other, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(one, other) < len(text))
        same = inside[ranks[k][one[inside]] == ranks[k][other[inside]]]
        for x in (one, other, common[1:]):
            x[same] += 1 << k
    return order, common


def deepest_earlier(order: np.ndarray, common: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """For every suffix, the depth of its deepest node that also holds one of a smaller owner; 0 where less than ``least``.

    The nearest suffix with a smaller owner on either side in sorted order meets it there.
    """
    depth = np.zeros(len(order), np.int64)
    for way in (1, -1):
        # Depth at which each suffix meets the one visited before it.
        meets = common if way == 1 else np.append(common[1:], 0)[::-1]
        suffixes = order[::way]
        deep = meets >= least
        at = np.flatnonzero(deep | np.append(deep[1:], False))
        found = []
        waiting: list[tuple[int, int]] = []
        for mine, node in zip(owner[suffixes[at]].tolist(), meets[at].tolist(), strict=True):
            if node < least:
                waiting.clear()
            while waiting and waiting[-1][0] >= mine:
                node = min(node, waiting.pop()[1])
            found.append(node if waiting else 0)
            waiting.append((mine, node))
        depth[suffixes[at]] = np.maximum(depth[suffixes[at]], found)
    return depth


class WordUnits:
    length = WINDOW
    sort_bytes = 2 << 20

    def windows(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        words = texts.words()
        fits = np.flatnonzero(np.arange(len(words.doc)) + WINDOW <= words.first[words.doc + 1])
        if not len(fits):
            return fits, fits, fits, fits
        hashes = words.hashes()
        grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            grams = grams * np.uint64(0xD6E8FEB86659FD93) + hashes[k : len(grams) + k]
        anchor = sliding_minimum(grams ^ (grams >> np.uint64(32)), WINDOW - GRAM + 1)[fits]
        # Repeats within one document do not matter here, so neither does the gram's place.
        return words.doc[fits], fits - words.first[words.doc[fits]], anchor, np.zeros(len(fits), np.int64)

    def place(self, texts: Texts, doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        return words.start[words.first[doc] + first], words.end[words.first[doc] + last]

    def parts(self, piece: bytes, count: int) -> list[bytes]:
        words = piece.split()
        text = b" ".join(words)
        at = [0]
        for word in words:
            at.append(at[-1] + len(word) + 1)
        return [text[at[i] : at[i + WINDOW] - 1] for i in range(count)]

    def repeats(self, pieces: list[bytes], counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numbers: dict[bytes, int] = {}
        split = [piece.split() for piece in pieces]
        sizes = np.array([len(words) + 1 for words in split])
        # Every piece ends in a mark of its own, so no common text reaches beyond it.
        text = np.array([n for i, words in enumerate(split) for n in (*[numbers.setdefault(w, len(numbers)) for w in words], -1 - i)])
        row = np.repeat(np.arange(len(sizes)), sizes)
        depth = deepest_earlier(*suffix_tree(text), first[row], WINDOW)
        end = np.arange(len(text)) + depth
        # A repeat inside that of the word before it, in the same piece, is not maximal.
        inner = np.concatenate([[False], (row[1:] == row[:-1]) & (depth[:-1] > 0) & (end[:-1] >= end[1:])])
        at = np.flatnonzero((depth > 0) & ~inner)
        return row[at], at - (np.cumsum(sizes) - sizes)[row[at]], depth[at]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("key"), "doc_id", "text")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            words = texts.words()
            gone = covered(part.column("ranges"), words.counts)
            gone |= (part.column("copy").to_numpy(zero_copy_only=False) & (words.counts >= WINDOW))[words.doc]
            removed = np.bincount(words.doc[gone], minlength=len(texts))
            out = []
            for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)):
                mine = texts.data[a:b].tobytes().split()
                if removed[i]:
                    mine = [mine[k] for k in np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]).tolist()]
                out.append(b" ".join(mine))
            yield pa.record_batch([part.column("doc_id"), pa.array(words.counts), pa.array(removed), pa.array(out, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) of every document.

    Words in a 50-word window that also starts in a document with a smaller id are removed;
    ``kept_text`` holds the others, joined by single spaces.  Null and empty texts have no
    words.  Documents without an id neither lose words nor take any; of repeated rows with one
    id none counts as smaller.
    """
    texts = _texts(docs)
    ranges = repeated_ranges(texts.filter("doc_id is not null"), WordUnits(), True, group_runs)
    first = texts.groupBy("key").agg(F.min("doc_id").alias("least"))
    judged = texts.join(first.join(ranges, "key", "left"), "key")
    copy = F.coalesce(F.col("doc_id") > F.col("least"), F.lit(False))
    none = F.array().cast("array<struct<start:int,end:int>>")
    rows = judged.select("doc_id", "text", copy.alias("copy"), F.when(F.col("doc_id").isNotNull(), F.coalesce("ranges", none)).otherwise(none).alias("ranges"))
    return rows.mapInArrow(_kept, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that repeated passages take from every document, and a digest of those that stay."""
    kept = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
