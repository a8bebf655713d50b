"""Trained and counted models: quality, resampling, toxicity and licences."""

import random
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np

sys.path.insert(0, str(Path(__file__).parent))
from corpus import INSULTS, SCHEMA, prose, rows

from tallyframe.llm import grams, importance_resampling, licenses, quality_rules, toxicity

ODD = [(9001, ""), (9002, None), (None, "some text without an id"), (9003, "word")]


def labelled_corpus(spark, spoil):
    """400 texts of which every fourth is spoilt and labelled 0 for quality and 1 for toxicity."""
    rng = random.Random(11)
    data = [(i, " ".join(spoil(rng, prose(rng, 150)) if i % 4 == 0 else prose(rng, 150))) for i in range(400)]
    docs = spark.createDataFrame(data + ODD, "doc_id long, text string")
    labels = [(i, int(i % 4 > 0), int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (3, None, None)]
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def junk(rng, words):
    return [w + rng.choice(["###", "$$$", "%%%"]) for w in words]


def rude(rng, words):
    for _ in range(6):
        words[rng.randrange(len(words))] = rng.choice(INSULTS) + rng.choice(["", "er", "s"])
    return words


def test_quality_separates_junk(spark):
    found = {r["doc_id"]: r for r in quality_rules.quality_verdicts(*labelled_corpus(spark, junk)).collect()}
    assert all(found[i]["kept"] == (i % 4 > 0) for i in range(400))
    assert not any(found[i]["kept"] for i in (9001, 9002, 9003, None))


def plain_measures(text):
    words = (text or "").split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    lines = (text or "").split("\n")
    copies = sum(bool(line.split()) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), copies, len(repeated)


def test_rare_words_count_little():
    raw = np.array([1_000, 1_000, 2, 0])
    ratio = grams.log_ratio(np.array([300, 0, 0, 0]), raw)
    assert ratio[0] > 0.5 and ratio[1] < -3 and -0.3 < ratio[2] < 0 and ratio[3] == 0
    assert not grams.log_ratio(np.zeros(4), raw).any() and not grams.log_ratio(np.zeros(4), np.zeros(4)).any()


def test_every_distinct_gram_counts_by_itself(spark):
    rng = random.Random(6)
    texts = [[f"w{rng.randrange(10**9)}" if rng.random() < 0.6 else f"c{i % 4 > 0}{rng.randrange(50)}" for _ in range(300)] for i in range(2000)]
    parts = [[*words, *zip(words, words[1:], strict=False)] for words in texts]
    raw, target = Counter(g for p in parts for g in p), Counter(g for i, p in enumerate(parts) if i % 4 for g in p)
    assert len(raw) > 3 << 18
    share = target.total() / raw.total()
    plain = [np.mean([np.log((target[g] + 3) / (share * raw[g] + 3)) for g in p]) for p in parts]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2000)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in quality_rules.quality_verdicts(docs, labels).select("doc_id", "log_ratio").collect()}
    assert np.allclose([found[i]["log_ratio"] for i in range(2000)], plain, atol=1e-3)
    few = labels.filter("doc_id < 100")
    weights = {r["doc_id"]: r["log_weight"] / 100 for r in importance_resampling.resample(docs, few).collect()}
    target = Counter(g for i, p in enumerate(parts[:100]) if i % 4 for g in p)
    share = target.total() / raw.total()
    plain = [np.mean([np.log((target[g] + 3) / (share * raw[g] + 3)) for g in p]) for p in parts]
    assert np.allclose([weights[i] for i in range(2000)], plain, atol=0.02)


def test_measures(spark):
    texts = [r[1] for r in rows()] + ["a b\n\na b\n#*$ <é>| a b\n \n ", "a b c d e " * 3 + "é"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules.quality_verdicts(docs, labels).collect():
        n, *rest = plain_measures(texts[r["doc_id"]])
        assert [r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [n, *rest]
        assert r["base_failed"] == (n < 10 or 100 * rest[-1] > 20 * n) == (not r["kept"])


def test_good_documents_keep_their_columns(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows(), SCHEMA), labels)
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")] and kept.count() > 50
    assert quality_rules.keep_good_documents(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_measures_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = quality_rules.quality_verdicts(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert found.columns == ["doc_id", "text", "source", "score", *quality_rules.ADDED]
    assert all(r["n_words"] == len((r["text"] or "").split()) and r["score"] in (0.5, None) for r in found.collect())


def test_resampling_takes_the_exact_share(spark):
    docs, labels = labelled_corpus(spark, junk)
    found = importance_resampling.resample(docs, labels, 0.5).collect()
    keys = sorted((r["sample_key"] for r in found), reverse=True)
    assert [r["kept"] for r in found] == [r["sample_key"] >= keys[len(found) // 2 - (len(found) % 2 == 0)] for r in found]
    assert not any(r["kept"] for r in found if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 4 == 0)
    assert importance_resampling.resample(docs.limit(0), labels).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(x) for x in [1, 1, 1, 2, 5, 5, -3, 1e9, 0.1, 0.1000001]]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in range(1, len(values) + 1):
        assert importance_resampling.kth_largest(rows, "v", k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled_corpus(spark, rude)
    found = toxicity.toxicity(docs, labels).collect()
    assert len(found) == 404
    mine = [r for r in found if r["doc_id"] is not None]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in mine)
    right = [r["predicted"] == (r["doc_id"] % 4 == 0) for r in mine if r["held_out"] and r["doc_id"] < 400]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    assert not any(r["predicted"] for r in mine if r["doc_id"] > 9000)


def test_toxic_passages_are_where_the_toxic_words_are(spark):
    docs, labels = (spark.createDataFrame(*x) for x in toxic_rows())
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for i, r in found.items():
        assert r["n_segments"] == len(r["passages"])
        for a, b, score in r["passages"]:
            # Passages start and end with words that tell, whatever stands around them.
            words = texts[i][a:b].split()
            assert score > toxicity.SIGNIFICANT and words[0] in INSULTS and words[-1] in INSULTS
            assert (a == 0 or texts[i][a - 1] == " ") and texts[i][b : b + 1] in ("", " ")
    assert all(found[i]["passages"] for i in range(0, 400, 4))


def toxic_rows():
    """Every fourth text holds some insults, made up for the test, after words with accents."""
    rng = random.Random(8)
    texts = [" ".join([*prose(rng, 40), *(INSULTS * 2 if i % 4 == 0 else ()), *prose(rng, 30)]) for i in range(400)]
    return ([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"), ([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")


def test_toxicity_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {r["predicted"] for r in toxicity.toxicity(docs, none).collect()} == {0}
    assert toxicity.toxicity(docs.limit(0), none).count() == 0


def plain_segments(scores):
    """The definition: take the best segment, then go on to its left and right."""
    best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    total, _, a, b = best
    if total <= 1e-12:
        return []
    return plain_segments(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in plain_segments(scores[b:])]


def test_all_maximal_segments():
    rng = random.Random(2)
    for _ in range(200):
        scores = np.array([max(0.0, rng.uniform(-3, 2)) for _ in range(rng.randint(1, 14))])
        assert [(a, b) for a, b, _ in toxicity.segments(scores, 0.7)] == plain_segments((scores - 0.7).tolist())


def test_licences(spark):
    rng = random.Random(4)
    notices = ["Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "All rights reserved.", None, None]
    data = [(i, "\n".join([" ".join(prose(rng, 40)), *filter(None, [notices[i % 5]]), " ".join(prose(rng, 30))])) for i in range(200)]
    found = {r["doc_id"]: r for r in licenses.licenses(spark.createDataFrame(data + ODD, "doc_id long, text string")).collect()}
    names = [["apache"], ["mit"], ["reserved"], [], []]
    assert np.mean([found[i]["families"] == names[i % 5] for i in range(200)]) > 0.98
    assert found[9001]["n_notices"] == found[9002]["n_notices"] == 0
    assert licenses.licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def found_licences(spark, notices, shape):
    """Share of documents by notice in which exactly its family was found; every other document has none."""
    rng = random.Random(9)
    data = [(i, shape(rng, notices[i // 2 % len(notices)][1]) if i % 2 else " ".join(prose(rng, 120))) for i in range(40 * len(notices))]
    found = {r["doc_id"]: r["families"] for r in licenses.licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert np.mean([found[i] == [] for i in range(0, len(data), 2)]) > 0.98
    return {name: np.mean([found[i] == [name] for i in range(1, len(data), 2) if notices[i // 2 % len(notices)][0] == name]) for name, _ in notices}


def test_licences_in_long_lines(spark):
    notices = [(f, t) for f in licenses.FAMILIES for t in licenses.TEMPLATES[f]]
    around = lambda rng, notice: " ".join([*prose(rng, rng.choice([20, 80, 150])), notice, *prose(rng, rng.choice([0, 100]))])
    assert min(found_licences(spark, notices, around).values()) > 0.95


def test_wrapped_licence_headers(spark):
    headers = [
        ("gpl", "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."),
        ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software and associated documentation files"),
        ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"),
        ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at"),
        ("cc-by", "This work is licensed under a Creative Commons\nAttribution 4.0 International License."),
        ("cc-by-nc", "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License."),
        ("cc-by-sa", "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License."),
        ("public-domain", "This is free and unencumbered software released\ninto the public domain."),
        ("reserved", "No part of this publication may be reproduced\nwithout prior written permission."),
    ]
    shape = lambda rng, notice: "\n\n".join([" ".join(prose(rng, 60)), notice, " ".join(prose(rng, 60))])
    assert min(found_licences(spark, headers, shape).values()) > 0.95


def test_unlisted_licences_stay_notices_where_they_are_common(spark):
    notices = [("unknown", "This library is distributed under the terms of the Python Software Foundation License Version 2"), ("unknown", "Licensed under the CeCILL free software licence agreement"), ("apache", licenses.TEMPLATES["apache"][0])]
    shape = lambda rng, notice: "\n".join([" ".join(prose(rng, 60)), notice, " ".join(prose(rng, 60))])
    assert min(found_licences(spark, notices, shape).values()) > 0.95
