"""Quality rules: is a text likelier under trusted writing than under the raw corpus?

Two multinomials over words and word pairs are counted, one over trusted documents
and one over all documents.  A document's score is its log-likelihood ratio divided by its
number of n-grams; documents below a fixed threshold are rejected.  Before that, texts of
fewer than 10 words and texts in which over 20 % of the words lie in repeated 5-word
windows fail.  Scoring is one map over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.grams import GRAM_BITS, Ratios, in_target, labelled, target_ratios, with_class, words_and_pairs
from tallyframe.llm.text import WORD_BYTES, Texts, Words, extended, slices, working_names

#: Mean log ratio per n-gram under which a document is rejected.
THRESHOLD = -0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"
ADDED = (*(m.split()[0] for m in MEASURES.split(", ")), "base_failed", "kept")


def repeated_words(words: Words) -> np.ndarray:
    """Per document, the words lying in a 5-word window found twice or more in that document."""
    start, gram = words.grams(words.hashes(), WINDOW)
    key = gram + words.doc[start].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = start[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(key) else start
    step = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(step, twice, 1)
    np.add.at(step, twice + WINDOW, -1)
    return np.bincount(words.doc[np.cumsum(step)[:-1] > 0], minlength=len(words.texts))


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that equal an earlier line."""
    seen, n = set(), 0
    for line in text.split(b"\n"):
        if line in seen:
            n += bool(line.split())
        seen.add(line)
    return n


def measure(texts: Texts, target: np.ndarray, ratios: Ratios) -> list[np.ndarray]:
    words = texts.words()
    inside = WORD_BYTES[texts.data] & ((texts.data & 0xC0) != 0x80)
    doc, gram = words_and_pairs(texts, GRAM_BITS)
    n = np.bincount(doc, minlength=len(texts))
    lines = [repeated_lines(texts.data[a:b].tobytes()) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
    score = np.bincount(doc, weights=ratios.of(gram, target[doc]), minlength=len(texts)) / np.maximum(n, 1)
    return [words.counts, texts.count(inside), texts.count(_SYMBOLS[texts.data]), np.array(lines), repeated_words(words), score]


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the measures, ``log_ratio``, ``base_failed`` and ``kept`` added.

    ``labels`` (doc_id, quality) names trusted documents by quality 1; the trusted model
    is fitted on at most ``grams.MAX_LABELLED`` labelled ones, the raw model on all documents.
    Null and empty texts have no words and fail.  Repeated rows get equal verdicts.
    Without trusted documents only the base rules apply.  Columns of ``docs`` with the name
    of an added one are replaced.
    """
    docs = docs.drop(*ADDED)
    names = working_names(docs, "doc_id", "text")
    rows = docs.toDF(*names)
    classes = labelled(labels, "quality")
    # A plain tuple: executors need no installed copy of its class.
    ratios = docs.sparkSession.sparkContext.broadcast(tuple(target_ratios(with_class(rows, classes))))
    schema = extended(rows.schema, MEASURES)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Ratios(*ratios.value)
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.record_batch([*part.columns[:-1], *map(pa.array, measure(texts, in_target(part), table))], schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    judged = with_class(rows, classes, *names).mapInArrow(score, schema).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
    return judged.toDF(*docs.columns, *ADDED)


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns only."""
    names = working_names(docs, "doc_id", "text")
    return quality_verdicts(docs.toDF(*names), labels, threshold).filter("kept").select(*names).toDF(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return quality_verdicts(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")).drop("text")
