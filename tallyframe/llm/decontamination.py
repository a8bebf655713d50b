"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The patterns are all runs of 10 consecutive words of the benchmark items; an item of fewer
words is one pattern.  A search looks at the last two words under a window of pattern
length: a shift table tells how far the window can move on because no pattern has these
two words any later; at shift 0 a bucket keyed by them lists the few patterns that can end
here, and these are compared word by word.  Most of a clean text is skipped nine words at
a time.

Documents are mapped where they lie, without a shuffle.  The benchmark is a query set that
is sent to every task, in blocks of bounded size when it is large.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tallyframe.llm.text import FOLD, extended, slices, working_names

WINDOW = 10
#: Benchmark text sent to the tasks at a time, in bytes.
BLOCK_BYTES = 32 << 20
ADDED = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class Patterns:
    """Word patterns of one length with their shift and bucket tables."""

    def __init__(self, length: int):
        self.length, self.block = length, min(2, length)
        self.items: dict[tuple[bytes, ...], set[str]] = {}
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.bucket: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)

    def add(self, words: tuple[bytes, ...], item: str | None) -> None:
        if words not in self.items:
            self.items[words] = set()
            for end in range(self.block, self.length + 1):
                block = words[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
            self.bucket[words[-self.block :]].append(words)
        if item is not None:
            self.items[words].add(item)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence."""
        end, far, block, shift = self.length, self.length - self.block + 1, self.block, self.shift
        while end <= len(text):
            last = tuple(text[end - block : end])
            if step := shift.get(last, far):
                end += step
                continue
            under = tuple(text[end - self.length : end])
            for pattern in self.bucket[last]:
                if pattern == under:
                    yield end - self.length, pattern
            end += 1


def compile_patterns(items: list[tuple[str | None, str | None]]) -> list[Patterns]:
    found: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of((text or "").encode())
        length = min(WINDOW, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            found.setdefault(length, Patterns(length)).add(tuple(words[at : at + length]), item)
    return list(found.values())


def blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's (item, text) rows in blocks of about BLOCK_BYTES; one block is on the driver at a time."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    for k in range(n):
        yield [tuple(r) for r in (rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k) if n > 1 else rows).collect()]


def _search(patterns: list[Patterns], schema: StructType):
    """Add the hit words and items that a block of patterns finds to those found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                ends = texts.offsets.tolist()
                counts, hits, items = [], part.column("hit").to_pylist(), part.column("items").to_pylist()
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                    words = words_of(texts.data[a:b].tobytes())
                    counts.append(len(words))
                    hit, found = set(hits[i]), set(items[i])
                    for group in patterns:
                        for at, pattern in group.find(words):
                            hit.update(range(at, at + group.length))
                            found |= group.items[pattern]
                    hits[i], items[i] = hit, found
                added = [pa.array(counts, pa.int64()), pa.array(map(list, hits), pa.list_(pa.int32())), pa.array(map(list, items), pa.list_(pa.string()))]
                yield pa.record_batch([*part.drop_columns(["n_words", "hit", "items"]).columns, *added], schema.names)

    return run


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit, n_items, items_sha256 and ``contaminated`` added.

    A word is hit if it lies in any occurrence of a benchmark pattern; n_items counts the
    items with one.  Null and empty texts have no words; benchmark items without words match
    nothing, and those without an id hit words but are not counted.  Repeated rows get equal
    results.  Columns of ``docs`` with the name of an added one are replaced.  A benchmark
    beyond one block is searched block by block over the same rows.
    """
    docs = docs.drop(*ADDED)
    names = working_names(docs, "text")
    rows = docs.toDF(*names)
    schema = extended(rows.schema, "n_words long, hit array<int>, items array<string>")
    found = rows.withColumns({"n_words": F.lit(0).cast("long"), "hit": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for block in blocks(benchmark):
        found = found.mapInArrow(_search(compile_patterns(block), schema), schema)
    hit, ids = F.size("hit").cast("long"), F.array_join(F.array_sort("items"), ",")
    found = found.withColumns({"n_hit": hit, "n_items": F.size("items").cast("long"), "items_sha256": F.sha2(ids, 256), "contaminated": hit > 0})
    return found.select(*names, *ADDED).toDF(*docs.columns, *ADDED)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("text")


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with their own columns only."""
    names = working_names(docs, "text")
    return contamination(docs.toDF(*names), benchmark).filter("not contaminated").select(*names).toDF(*docs.columns)
