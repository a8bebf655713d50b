"""Toxicity: significant toxic passages by maximum-scoring segment search.

Every word gets the log-odds of toxic against other labelled documents under a Dirichlet
prior from the counts of the whole corpus, less a margin for its uncertainty, so rare words
score nothing.  A word's stem (its first 4 or 5 bytes) is scored the same way, which catches
inflected forms, and the highest of the three counts.  A linear scan finds all maximal-scoring segments of a text.  By
extreme-value theory a segment of score S turns up by chance in a text of n words with the
expectation K n exp(-lambda S); what exceeds chance is summed over a text's segments and
turned into a probability by a logistic curve fitted on labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.grams import count_grams, labelled, with_class
from tallyframe.llm.text import FOLD, RangeHash, Texts, Words, mix, slices

BITS = 18
#: Weight of the corpus distribution in the log-odds, in words.
PRIOR_WORDS = 10_000
#: Standard errors taken off a word's log-odds.
MARGIN = 3.0
#: Score lost per word between toxic words.
DRIFT = 0.02
STEM_BYTES = (4, 5)
#: A passage is significant if chance brings fewer than one like it to twenty texts of this length.
SIGNIFICANT = math.log(20)
FOLDS = 5


class Model(NamedTuple):
    scores: np.ndarray
    decay: float
    chance: float
    weights: np.ndarray


def tokens(texts: Texts) -> tuple[Words, np.ndarray]:
    """Folded words, and a row of buckets for each: of the word and of its two stems."""
    words = Texts(np.frombuffer(FOLD, np.uint8)[texts.data], texts.offsets).words()
    hashed = RangeHash(words.texts.data)
    whole = hashed(words.start, words.end)
    stems = [mix(hashed(words.start, np.minimum(words.end, words.start + n)) + np.uint64(n)) for n in STEM_BYTES]
    return words, (np.stack([whole, *stems], axis=1) >> np.uint64(64 - BITS)).astype(np.int64)


def documents_with(texts: Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket once per document, so that a text repeating a word counts it once."""
    words, buckets = tokens(texts)
    pair = np.unique((words.doc[:, None] << bits | buckets).ravel())
    return pair >> bits, pair & ((1 << bits) - 1)


def segments(scores: np.ndarray, drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of one text, in linear time.

    Only words with a positive score can start or end one, so the scan steps over those.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores - drift)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last one with a lower sum before
    for i in np.flatnonzero(scores > drift).tolist():
        start, left, right, at = i, float(sums[i]), float(sums[i + 1]), len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= left:
                at = found[at][4]
            if at < 0 or found[at][3] >= right:
                break
            start, _, left, _, below = found[at]
            del found[at:]
            at = below
        found.append((start, i + 1, left, right, at))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def word_scores(corpus: np.ndarray, other: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds per bucket less MARGIN standard errors; 0 where toxicity is not established."""
    if not toxic.sum() or not other.sum():
        return np.zeros(len(corpus))
    prior = PRIOR_WORDS * (corpus + 0.5) / (corpus.sum() + 0.5 * len(corpus))
    odds = [np.log((y + prior) / (y.sum() + PRIOR_WORDS - y - prior)) for y in (toxic, other)]
    error = np.sqrt(1 / (toxic + prior) + 1 / (other + prior))
    return np.maximum(odds[0] - odds[1] - MARGIN * error, 0)


def decay_rate(corpus: np.ndarray, scores: np.ndarray) -> float:
    """The positive root of sum p exp(lambda (s - DRIFT)) = 1."""
    used = scores > 0
    p, s = corpus[used] / max(corpus.sum(), 1), scores[used]
    low, high = 0.0, 1.0
    excess = lambda x: (p * np.exp(np.minimum(x * (s - DRIFT), 700))).sum() + (1 - p.sum()) * math.exp(-x * DRIFT) - 1
    if not used.any() or (p * s).sum() >= DRIFT:
        return 1.0
    while excess(high) < 0 and high < 1e3:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


PASSAGES = "array<struct<start:int,end:int,score:double>>"


def _places(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points before these bytes of a text."""
    return np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])[at]


def _evidence(docs: DataFrame, scores: np.ndarray, decay: float, chance: float, kept: str) -> DataFrame:
    """Per document: words, summed and best excess over chance, and the significant passages with theirs."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words, buckets = tokens(texts)
                value = scores[buckets].max(axis=1)
                out = np.zeros((3, len(texts)))
                out[0] = words.counts
                passages: list[list[dict]] = [[] for _ in range(len(texts))]
                for i in np.unique(words.doc[value > DRIFT]).tolist():
                    mine = slice(words.first[i], words.first[i + 1])
                    found = segments(value[mine])
                    excess = [decay * s - math.log(max(chance * int(words.counts[i]), 1e-9)) for _, _, s in found]
                    out[1:, i] = sum(x for x in excess if x > 0), decay * max(s for _, _, s in found)
                    if significant := [(a, b, x) for (a, b, _), x in zip(found, excess, strict=True) if x > SIGNIFICANT]:
                        begin, text = texts.offsets[i], texts.data[texts.offsets[i] : texts.offsets[i + 1]]
                        start = _places(text, words.start[mine][[a for a, _, _ in significant]] - begin)
                        end = _places(text, words.end[mine][[b - 1 for _, b, _ in significant]] - begin)
                        passages[i] = [{"start": a, "end": b, "score": x} for a, b, (_, _, x) in zip(start.tolist(), end.tolist(), significant, strict=True)]
                spans = pa.array(passages, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})))
                yield pa.record_batch([*(part.column(c) for c in names), *map(pa.array, out), spans], [*names, "n", "excess", "best", "passages"])

    names = [x.split()[0] for x in kept.split(", ")]
    return docs.mapInArrow(scan, f"{kept}, n double, excess double, best double, passages {PASSAGES}")


def _inputs(seen) -> np.ndarray:
    return np.stack([np.ones(len(seen)), np.log1p(seen["excess"]), np.log1p(seen["best"])], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most ``grams.MAX_LABELLED`` labelled rows outside the held-out fold, with a prior from all documents."""
    classes = labelled(labels, "toxic", where=~held_out())
    folds = with_class(docs, classes)
    corpus, other, toxic = count_grams(folds, BITS, documents_with)
    scores = word_scores(corpus, other, toxic)
    decay = decay_rate(corpus, scores)
    train = docs.select("doc_id", "text").join(F.broadcast(classes), "doc_id").select("class", "text")
    seen = _evidence(train, scores, decay, 1.0, "class int").drop("passages").toArrow().to_pandas()
    # K from the clean documents: segments found against those expected at the level that a tenth of them reach.
    clean = seen[seen["class"] == 0]
    level = float(clean["best"].quantile(0.9)) if len(clean) else 0.0
    chance = max(float((clean["best"] >= level).sum()) / max(float(clean["n"].sum()) * math.exp(-min(level, 700)), 1e-9), 1e-9) if level > 0 else 1.0
    seen = _evidence(train, scores, decay, chance, "class int").drop("passages").toArrow().to_pandas()
    weights = _logistic(_inputs(seen), seen["class"].to_numpy().astype(float)) if len(seen) else np.array([-3.0, 0.0, 0.0])
    return Model(scores, decay, chance, weights)


def held_out():
    """True for a fifth of the ids, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted, n_segments, passages) of every document.

    ``passages`` lists the significant toxic ones as (start, end, score): code points of the
    text, end exclusive, and how far each exceeds what chance brings; ``n_segments`` is their number.
    Null and empty texts get the score of a text without toxic passages.  Repeated rows
    get equal scores.  Without labels of both classes every text scores alike.
    """
    model = fit(docs, labels)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = _evidence(docs.select("doc_id", "text"), model.scores, model.decay, model.chance, f"doc_id {kind}")
    w = [float(x) for x in model.weights]
    logit = w[0] + w[1] * F.log1p("excess") + w[2] * F.log1p("best")
    score = 1 / (1 + F.exp(-logit))
    return found.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.size("passages").cast("long").alias("n_segments"), "passages")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
