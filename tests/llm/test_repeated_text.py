"""Both repeat removals against scans of all windows, whatever the size of a group."""

import hashlib
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, rows

from tallyframe.llm.repeats import sliding_minimum
from tallyframe.llm.substring_dedup import WINDOW, deepest_earlier, remove_repeats, suffix_tree
from tallyframe.llm.suffix_dedup import LENGTH, remove_repeated_bytes, suffix_ranks


def expected_words(data):
    least = {}
    split = [(i, (row[1] or "").split()) for i, row in enumerate(data)]
    for i, words in split:
        for k in range(len(words) - WINDOW + 1):
            if data[i][0] is not None:
                window = tuple(words[k : k + WINDOW])
                least[window] = min(least.get(window, data[i][0]), data[i][0])
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if data[i][0] is not None and least[tuple(words[k : k + WINDOW])] < data[i][0]:
                gone.update(range(k, k + WINDOW))
        out.append((data[i][0], len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return Counter(out)


def expected_bytes(data):
    texts = [(row[1] or "").encode() for row in data]
    seen = Counter(t[k : k + LENGTH] for t in texts for k in range(len(t) - LENGTH + 1))
    out = []
    for row, text in zip(data, texts, strict=True):
        gone = [False] * len(text)
        for k in range(len(text) - LENGTH + 1):
            if seen[text[k : k + LENGTH]] > 1:
                gone[k : k + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((row[0], len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return Counter(out)


@pytest.mark.parametrize("group_runs", [8192, 2])
def test_words(spark, group_runs):
    found = remove_repeats(spark.createDataFrame(rows(), SCHEMA), group_runs).collect()
    assert Counter(map(tuple, found)) == expected_words(rows())


@pytest.mark.parametrize("group_runs", [8192, 2])
def test_bytes(spark, group_runs):
    found = remove_repeated_bytes(spark.createDataFrame(rows(), SCHEMA), group_runs).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in found) == expected_bytes(rows())


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeats(none).count() == remove_repeated_bytes(none).count() == 0


def test_suffix_ranks_order_suffixes():
    data = np.frombuffer(b"abracadabra abracadabra cadabra" * 3, np.uint8)
    for length in (8, 12, 40):
        prefix = [data[i : i + length].tobytes().ljust(length, b"\0") for i in range(len(data))]
        ranks = suffix_ranks(data, length)
        assert sorted(range(len(data)), key=lambda i: (prefix[i], i)) == sorted(range(len(data)), key=lambda i: (ranks[i], i))
        by_rank = defaultdict(set)
        for r, p in zip(ranks, prefix, strict=True):
            by_rank[r].add(p)
        assert all(len(x) == 1 for x in by_rank.values())


def test_suffixes_of_phrases_are_ranked_within_them():
    rng = np.random.default_rng(3)
    length = 20
    phrases = [rng.integers(0, 2, size).astype(np.uint8).tobytes() for size in (25, 60, 19, 21, 40)]
    phrases.append(phrases[1][10:45])
    left = np.concatenate([np.arange(len(p), 0, -1) for p in phrases] + [[0]])
    data = b"".join(phrases)
    whole = np.flatnonzero(left >= length)
    ranks = suffix_ranks(np.frombuffer(data, np.uint8), length, left)[whole].tolist()
    prefix = [data[i : i + length] for i in whole]
    assert len(set(prefix)) < len(prefix)
    order = {p: i for i, p in enumerate(sorted(set(prefix)))}
    assert [sorted(set(ranks)).index(r) for r in ranks] == [order[p] for p in prefix]


def test_deepest_nodes_of_a_suffix_tree():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (30, 1), (80, 2), (200, 3)):
        text = np.append(rng.integers(0, kinds, size), -1)
        owner = rng.integers(0, 4, len(text))
        text[rng.integers(0, len(text), 2)] = [-2, -3]
        text[-1] = -1
        shared = lambda i, j: next(k for k in range(len(text)) if max(i, j) + k >= len(text) or text[i + k] != text[j + k])
        order, common = suffix_tree(text)
        assert [tuple(text[i:]) for i in order] == sorted(tuple(text[i:]) for i in range(len(text)))
        assert common.tolist() == [0, *(shared(i, j) for i, j in zip(order, order[1:]))]
        best = [max([shared(i, j) for j in range(len(text)) if owner[j] < owner[i]], default=0) for i in range(len(text))]
        for least in (1, 3):
            assert deepest_earlier(order, common, owner, least).tolist() == [b if b >= least else 0 for b in best]


def test_sliding_minimum():
    values = np.random.default_rng(0).integers(0, 99, 50)
    for width in (1, 2, 7, 8, 50):
        assert sliding_minimum(values, width).tolist() == [min(values[i : i + width]) for i in range(51 - width)]


def test_digest_of_kept_text(spark):
    kept = remove_repeats(spark.createDataFrame([(1, "a  b\nc")], "doc_id long, text string")).selectExpr("sha2(kept_text, 256)").first()[0]
    assert kept == hashlib.sha256(b"a b c").hexdigest()
