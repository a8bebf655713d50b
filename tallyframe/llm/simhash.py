"""SimHash near-duplicates by anchor-point covering.

A text's fingerprint holds, for each of 64 bits, the majority vote of its word shingles'
hashes.  Two fingerprints that differ in at most 3 bits differ in at most 1 bit of one of
their 32-bit halves.  In each half the codewords of a Hamming code of length 31 (and both
values of the spare bit) serve as anchors: every half lies within 1 bit of one.  A
fingerprint is at home at its nearest anchor and is sent to all anchors within that
radius plus 1, so each close pair meets at an anchor, where exact distances are taken.

Only distinct fingerprints are compared.  Anchors hand on a spanning forest of the links
that they find, never all pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.text import slices, working_names
from tallyframe.operators.graph import components
from tallyframe.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Pairs compared at a time.
PAIR_BLOCK = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes) -> int:
    """Majority bits of the XXH64 hashes of all shingles; 0 for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        votes += np.unpackbits(hashes[at : at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits): the fingerprint of each whole text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                ends = texts.offsets.tolist()
                bits = [fingerprint(texts.data[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.record_batch([part.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, bits long")


def anchors(half: np.ndarray) -> np.ndarray:
    """Anchors of 32-bit values, one row each: the nearest first, then all others within 2 bits.

    Bits 0 to 30 stand at positions 1 to 31 of the code.  The positions of a codeword's set
    bits cancel out under exclusive or; for any other word they give the bit to flip.
    """
    place = np.arange(1, 32, dtype=np.uint32)
    syndrome = np.bitwise_xor.reduce(np.where(half[:, None] >> (place - 1) & 1, place, 0), axis=1).astype(np.uint32)
    flip = lambda at: np.where(at > 0, np.uint32(1) << (np.maximum(at, 1) - 1).astype(np.uint32), 0).astype(np.uint32)
    nearest = half ^ flip(syndrome)
    other = place ^ syndrome[:, None]
    pair = (other > place) & (syndrome[:, None] > 0)
    further = np.where(pair, half[:, None] ^ flip(np.broadcast_to(place, pair.shape)) ^ flip(other), nearest[:, None])
    return np.concatenate([nearest[:, None], nearest[:, None] ^ np.uint32(1 << 31), further], axis=1)


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 8192):
            bits = batch.column("bits").slice(at, 8192).to_numpy()
            for k in (0, 1):
                reached = anchors((bits.view(np.uint64) >> np.uint64(32 * k)).astype(np.uint32)).astype(np.int64)
                used = np.ones(reached.shape, bool)
                used[:, 2:] = reached[:, 2:] != reached[:, :1]
                home = np.zeros(reached.shape, bool)
                home[:, 0] = True
                yield pa.record_batch([pa.array(reached[used] * 2 + k), pa.array(home[used]), pa.array(np.broadcast_to(bits[:, None], used.shape)[used])], ["anchor", "home", "bits"])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect the same values as the links (a, b), one per node."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _compare(max_bits: int):
    def links(anchor: np.ndarray, home: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Close pairs among rows sorted by anchor, at most about PAIR_BLOCK comparisons at a time."""
        start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.append(start, len(anchor)))
        group = np.repeat(np.arange(len(start)), size)
        rows = np.flatnonzero(home & (size[group] > 1))
        ends = np.cumsum(size[group[rows]])
        at = 0
        while at < len(rows):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIR_BLOCK, side="right")))
            mine, n = rows[at:to], size[group[rows[at:to]]]
            other = np.repeat(start[group[mine]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            a, b = np.repeat(bits[mine], n), bits[other]
            close = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
            yield a[close].view(np.int64), b[close].view(np.int64)
            at = to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)]
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy().view(np.uint64)]
                held = [np.concatenate(x) for x in zip(held, new, strict=True)]
            whole = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            for a, b in links(*(x[:whole] for x in held)) if whole else ():
                if len(a):
                    yield pa.record_batch([*map(pa.array, forest(a, b))], ["a", "b"])
            held = [x[whole:] for x in held]

    return run


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits`` (0 to 3)
    differing bits reach; null ids never give the smallest unless a component has no other.
    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    stay and share a component.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves cover at most 3 differing bits")
    marked = materialize(fingerprints(docs))
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least"))
    dealt = distinct.select("bits").mapInArrow(_deal, "anchor long, home boolean, bits long")
    links = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(max_bits), "a long, b long")
    rooted = distinct.join(components(links), distinct["bits"] == F.col("node"), "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(classes, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicates.

    Rows repeated with the same id and text stay once.  Rows without an id stay, as no
    other row can stand for them by id.
    """
    names = working_names(docs, "doc_id", "text")
    rows = docs.toDF(*names)
    stands = F.max(F.col("doc_id") == F.col("component_id"))
    copies = near_duplicates(rows, max_bits).groupBy("doc_id").agg(stands.alias("stands")).filter("not stands")
    return rows.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*names).toDF(*docs.columns)
