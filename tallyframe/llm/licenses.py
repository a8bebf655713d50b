"""License scans: a trained passage classifier with template comparison.

Neighbouring lines form a paragraph, up to a blank line, and overlapping windows of a few
lengths are taken of its words, so a notice is found wherever it stands and however it is
wrapped.  A multinomial logistic regression over hashed words and word pairs gives every
window a licence family, an unlisted licence or none.  It is trained here, on notices with
words dropped and corpus words around them, against windows of a bounded sample of the
corpus.  The probability from which a window counts as a notice is calibrated on the
paragraphs of all documents.  Paragraphs with licence wording take no part in either, as
they may be notices.  A family is confirmed only if the passage holds most of the word pairs
of one of its templates; other notices are ``unknown`` licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyframe.llm.grams import words_and_pairs
from tallyframe.llm.text import FOLD, Texts, Words, slices

BITS = 16
#: Documents whose paragraphs are trained on.
SAMPLE_DOCUMENTS = 600
#: Share of ordinary paragraphs that may pass for notices before templates are compared.
FALSE_ALARMS = 0.001
#: Share of a template's word pairs that confirms its family.
CONFIRM = 0.75
VARIANTS = 40
#: Ordinary windows of each length to train on, at least about.
ORDINARY_WINDOWS = 4000
#: Words in a window; neighbouring windows overlap by three quarters.
WINDOWS = (4, 8, 16)
#: Steps in which probabilities are counted for the calibration.
LEVELS = 1000
WORDING = re.compile(rb"licen[cstz]|lizenz|copyright|terms of|rights reserved|public domain|permission|redistribut|reproduced")

#: Usual wordings of licence notices by family.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0.", "you may not use this file except in compliance with the License"),
    "bsd": ("Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "public-domain": ("This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0."),
    "reserved": ("All rights reserved.", "No part of this publication may be reproduced without prior written permission."),
}
FAMILIES = tuple(TEMPLATES)
#: Notices of licences without a family of their own.
UNLISTED = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This program is free software; you can redistribute it and/or modify it under the terms of the Artistic License",
    "Licensed under the European Union Public Licence, version 1.2",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0",
    "Distributed under the Boost Software License, Version 1.0.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "This software is provided as-is, without any express or implied warranty, under the zlib license",
    "Use of this source code is governed by a license that can be found in the LICENSE file",
    "Contains public sector information licensed under the Open Government Licence v3.0.",
    "Made available under the Open Database License",
    "Use of this software is subject to the terms of the end user license agreement",
    "Released under the terms of the Common Development and Distribution License",
)
#: Licence wording that is no notice.
MENTIONS = (
    "he lost his driving licence after the accident and had to take the bus",
    "the restaurant applied for a liquor license last year",
    "the court ruled on copyright and the rights of authors in the digital age",
    "in terms of costs the second plan was better",
    "the doctor had no license to practise medicine in the state",
    "the author took some poetic license with the facts",
    "under the terms of the treaty both countries withdrew their troops",
    "the company sold a license to produce the aircraft abroad",
)


BLANK = re.compile(rb"\n[ \t\r]*\n")


def _paragraphs(texts: Texts) -> tuple[Texts, np.ndarray]:
    """The folded paragraphs of a slice, ended by blank lines, as texts of their own, and the document of each."""
    ends = [a + m.end() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True) for m in BLANK.finditer(texts.data[a:b].tobytes())]
    edges = np.union1d(texts.offsets, np.array(ends, np.int64))
    doc = np.searchsorted(texts.offsets, edges[:-1], side="right") - 1
    return Texts(np.frombuffer(FOLD, np.uint8)[texts.data], edges), doc


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the windows of ``size`` words; the last one ends with the paragraph, short ones have one."""
    step = size // 4
    n = np.where(words.counts > 0, 1 + np.ceil(np.maximum(words.counts - size, 0) / step).astype(np.int64), 0)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first, end = np.repeat(words.first[:-1], n), np.repeat(words.first[1:], n)
    start = np.maximum(np.minimum(first + at * step, end - size), first)
    return start, np.minimum(start + size, end)


def _joined(texts: list[bytes]) -> Texts:
    return Texts(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def _classes(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def probabilities(paragraphs: Texts, weights: np.ndarray) -> np.ndarray:
    """Class probabilities of whole texts; scores are sums over n-grams divided by the root of their number."""
    row, bucket = words_and_pairs(paragraphs, BITS)
    n = np.bincount(row, minlength=len(paragraphs))
    score = np.stack([np.bincount(row, weights=w[bucket], minlength=len(paragraphs)) for w in weights[:-1].T], axis=1)
    return _classes(score / np.sqrt(np.maximum(n, 1))[:, None] + weights[-1])


def alarms(paragraphs: Texts, weights: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and first word, end and probability of being a notice of every window."""
    words = paragraphs.words()
    bucket = words_and_pairs(paragraphs, BITS)[1]
    pair = np.zeros(len(words.doc), bool)
    pair[:-1] = words.doc[1:] == words.doc[:-1]
    sums = np.zeros((2, len(words.doc) + 1, weights.shape[1]))
    np.cumsum(weights[bucket[: len(words.doc)]], axis=0, out=sums[0, 1:])
    pairs = np.zeros((len(words.doc), weights.shape[1]))
    pairs[pair] = weights[bucket[len(words.doc) :]]
    np.cumsum(pairs, axis=0, out=sums[1, 1:])
    start, end = (np.concatenate(x) for x in zip(*(windows(words, size) for size in WINDOWS), strict=True))
    score = sums[0, end] - sums[0, start] + sums[1, end - 1] - sums[1, start]
    return words, start, end, 1 - _classes(score / np.sqrt(2 * (end - start) - 1)[:, None] + weights[-1])[:, 0]


def _pairs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(words, words[1:], strict=False)) or {tuple(words)}


TEMPLATE_PAIRS = [(family, _pairs(t.encode().translate(FOLD).split())) for family in FAMILIES for t in TEMPLATES[family]]


def confirmed(words: list[bytes]) -> set[str]:
    """Families of the templates of which the words hold CONFIRM of the word pairs.

    The closest template comes first and uses up its pairs, so that one notice is not taken
    for several similar licences.
    """
    mine, found = _pairs(words), set()
    while True:
        share, _, family, pairs = max(((len(mine & p) / len(p), len(p), f, p) for f, p in TEMPLATE_PAIRS), key=lambda x: x[:2])
        if share < CONFIRM:
            return found
        found.add(family)
        mine = mine - pairs


def train(ordinary: list[bytes], seed: int = 5) -> np.ndarray:
    """Weights fitted on windows over variants of the notices and over ordinary folded paragraphs."""
    rng = np.random.default_rng(seed)
    ordinary = [p.split() for p in ordinary if p.split() and not WORDING.search(p)]
    around = [w for p in ordinary[:500] for w in p] or [b"text"]
    # Runs of corpus words as they stand: pairs that only chance puts together would be learnt as signs of a notice.
    some = lambda n: around[(at := int(rng.integers(0, max(len(around) - n, 0) + 1))) : at + n]
    examples, labels = [], []
    for size in WINDOWS:
        for words in ordinary * max(1, ORDINARY_WINDOWS // max(len(ordinary), 1)):
            at = int(rng.integers(0, max(len(words) - size, 0) + 1))
            examples.append(words[at : at + size])
        for mention in MENTIONS * 5:
            words = [*some(3), *mention.encode().translate(FOLD).split(), *some(3)]
            at = int(rng.integers(0, max(len(words) - size, 0) + 1))
            examples.append(words[at : at + size])
    labels = [0] * len(examples)
    notices = [(k, t) for k, family in enumerate(FAMILIES, 1) for t in TEMPLATES[family]] + [(len(FAMILIES) + 1, t) for t in UNLISTED]
    for k, template in notices:
        words = template.encode().translate(FOLD).split()
        size = next((n for n in WINDOWS if n >= len(words)), WINDOWS[-1])
        for _ in range(VARIANTS):
            kept = [w for w in words if rng.random() > 0.1] or words
            before = int(rng.integers(0, max(size - len(kept), 0) + 1))
            examples.append([*some(before), *kept, *some(max(size - len(kept) - before, 0))][:size])
            labels.append(k)
    texts, truth = _joined([b" ".join(e) + b"\n" for e in examples]), np.array(labels)
    row, bucket = words_and_pairs(texts, BITS)
    used, bucket = np.unique(bucket, return_inverse=True)
    value = 1 / np.sqrt(np.bincount(row, minlength=len(truth)))[row]
    n_classes = len(FAMILIES) + 2
    fitted, bias = np.zeros((n_classes, len(used))), np.zeros(n_classes)
    # Ordinary windows weigh as much as all notices together.
    share = np.where(truth == 0, n_classes / 2, n_classes / 2 / (n_classes - 1)) / np.bincount(truth, minlength=n_classes).clip(1)[truth]
    for _ in range(150):
        score = np.stack([np.bincount(row, weights=w[bucket] * value, minlength=len(truth)) for w in fitted], axis=1)
        error = (np.eye(n_classes)[truth] - _classes(score + bias)) * share[:, None]
        for k in range(n_classes):
            fitted[k] += 8 * np.bincount(bucket, weights=error[row, k] * value, minlength=len(used))
        bias += error.sum(axis=0)
    weights = np.zeros(((1 << BITS) + 1, n_classes), np.float32)
    weights[used], weights[-1] = fitted.T, bias
    return weights


def calibrate(docs: DataFrame, weights: np.ndarray) -> float:
    """The probability that FALSE_ALARMS of all paragraphs without licence wording exceed, at least 0.5."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for _, texts in slices(batch):
                paragraphs, _ = _paragraphs(texts)
                words, start, _, chance = alarms(paragraphs, weights)
                best = np.zeros(len(paragraphs))
                np.maximum.at(best, words.doc[start], chance)
                worded = [m.start() for m in WORDING.finditer(paragraphs.data.tobytes())]
                plain = words.counts > 0
                plain[np.searchsorted(paragraphs.offsets, worded, side="right") - 1] = False
                total += np.bincount(np.ceil(best[plain] * LEVELS).astype(np.int64), minlength=LEVELS + 1)
        yield pa.record_batch([pa.array(np.arange(LEVELS + 1)), pa.array(total)], ["level", "n"])

    counts = docs.select("text").mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(LEVELS + 1, np.int64)
    for level, n in counts:
        total[level] = n
    above = total.sum() - np.cumsum(total)
    return max(0.5, int(np.argmax(above <= FALSE_ALARMS * total.sum())) / LEVELS)


def notices(paragraph: list[bytes], spans: list[tuple[int, int]]) -> list[str]:
    """Families of the notices in a paragraph whose windows ``spans`` raised an alarm, ``unknown`` where none is confirmed.

    Overlapping windows are one passage.  Templates are compared with the passage and as many
    words around it as the longest window has.
    """
    found: list[str] = []
    passages: list[list[int]] = []
    for start, end in sorted(spans):
        if passages and start <= passages[-1][1]:
            passages[-1][1] = max(passages[-1][1], end)
        else:
            passages.append([start, end])
    for start, end in passages:
        words = paragraph[max(start - WINDOWS[-1], 0) : end + WINDOWS[-1]]
        found += confirmed(words) or ["unknown"]
    return found


def licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_notices, families) of every document.

    ``n_notices`` counts licence notices, one for each family in a passage; ``families`` lists
    their distinct families, sorted, with ``unknown`` for notices that no template confirms.
    Null and empty texts have none.  Repeated rows get equal results.
    """
    order = F.xxhash64("doc_id")
    last = docs.select(order.alias("order")).orderBy("order").limit(SAMPLE_DOCUMENTS).agg(F.max("order")).first()[0]
    sample = docs.filter((order <= last) & (F.length("text") > 0)).select("text").limit(SAMPLE_DOCUMENTS)
    weights = train([p.translate(FOLD) for (text,) in sample.collect() for p in BLANK.split(text.encode())])
    threshold = calibrate(docs, weights)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                paragraphs, doc = _paragraphs(texts)
                found: list[list[str]] = [[] for _ in range(len(texts))]
                words, start, end, chance = alarms(paragraphs, weights)
                spans: dict[int, list[tuple[int, int]]] = {}
                for i in np.flatnonzero(chance > threshold).tolist():
                    at = int(words.doc[start[i]])
                    spans.setdefault(at, []).append((int(start[i] - words.first[at]), int(end[i] - words.first[at])))
                for at, mine in spans.items():
                    found[doc[at]] += notices(paragraphs.data[paragraphs.offsets[at] : paragraphs.offsets[at + 1]].tobytes().split(), mine)
                yield pa.record_batch([part.column("doc_id"), pa.array([len(x) for x in found], pa.int64()), pa.array([sorted(set(x)) for x in found], pa.list_(pa.string()))], ["doc_id", "n_notices", "families"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_notices long, families array<string>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
