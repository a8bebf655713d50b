"""Quality classifier: importance resampling of the corpus towards trusted writing.

Two generative models over words and word pairs, one of target documents and one of
the raw corpus, give every document an importance weight: the log ratio of its likelihoods.
Adding Gumbel noise and taking the largest keys samples documents without replacement in
proportion to their weights.  The noise is a hash of the document id, so reruns agree.

The cut is the exact k-th largest key, found by narrowing a histogram; no sort and no
collected rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyframe.llm.grams import GRAM_BITS, Ratios, in_target, labelled, target_ratios, with_class, words_and_pairs
from tallyframe.llm.text import slices
from tallyframe.sources.workspace import materialize

#: Share of the documents to sample.
FRACTION = 0.85
#: Weights are those of a text of this many n-grams, so that length alone decides nothing.
WEIGHT_GRAMS = 100
BINS = 4096


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column without nulls; each round collects at most BINS counts."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        place = F.least(F.floor((F.col(column) - low) / ((high - low) / BINS)), F.lit(BINS - 1))
        bins = rows.filter(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        for _, n, least, most in sorted(bins.agg(F.count("*"), F.min(column), F.max(column)).collect(), reverse=True):
            if n >= k:
                low, high = least, most
                break
            k -= n
    return low


def gumbel(key: str, seed: int) -> Column:
    """Standard Gumbel noise that depends only on the key and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, labels: DataFrame, fraction: float = FRACTION, seed: int = 7) -> DataFrame:
    """(doc_id, n_words, log_weight, sample_key, kept) of every document.

    ``labels`` (doc_id, quality) names target documents by quality 1, of which at most
    ``grams.MAX_LABELLED`` are used; the raw model covers all documents.  ``kept`` marks the
    ceil(fraction * rows) largest keys, and all rows tied with the last of them.  Null and
    empty texts have weight 0.  Repeated rows get equal keys; an empty table gives none.
    """
    classes = labelled(labels, "quality")
    # A plain tuple: executors need no installed copy of its class.
    ratios = docs.sparkSession.sparkContext.broadcast(tuple(target_ratios(with_class(docs, classes))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Ratios(*ratios.value)
        for batch in batches:
            for part, texts in slices(batch):
                doc, gram = words_and_pairs(texts, GRAM_BITS)
                n = np.bincount(doc, minlength=len(texts))
                total = np.bincount(doc, weights=table.of(gram, in_target(part)[doc]), minlength=len(texts))
                yield pa.record_batch([part.column("doc_id"), pa.array((n + 1) // 2), pa.array(WEIGHT_GRAMS * total / np.maximum(n, 1))], ["doc_id", "n_words", "log_weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = with_class(docs, classes, "doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, log_weight double")
    keyed = materialize(weighed.withColumn("sample_key", F.col("log_weight") + gumbel("doc_id", seed)))
    take = math.ceil(fraction * keyed.count())
    cut = kth_largest(keyed, "sample_key", take) if take else math.inf
    return keyed.withColumn("kept", F.col("sample_key") >= cut)


def document_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight, sampling key and choice of every document."""
    return resample(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
