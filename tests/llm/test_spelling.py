"""Spelling groups against a comparison of all words."""

import random
from collections import Counter

from tallyframe.llm.spelling import document_spellings, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences, letters=5, least=3):
    n = {w: k for w, k in Counter(w for w in occurrences if w is not None and len(w) >= letters).items() if k >= least}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    found = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return found


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    # Few letters, so that words have many neighbours, runs of one letter and common starts and ends.
    words = ["".join(rng.choice("aabéc") for _ in range(rng.randint(4, 8))) for _ in range(500)]
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1500]
    occurrences = [w for w in words for _ in range(rng.choice([1, 3, 4, 8, 20]))] + [None, "", "abcd"]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = spelling_variants(spark.createDataFrame([(w,) for w in occurrences], "word string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = expected(occurrences)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


def test_words_of_texts(spark):
    docs = [(1, "Separate SEPARATE separate; separate separate seperate"), (1, "seperate\tseperate"), (2, None), (None, ""), (3, "d'État separate99")]
    got = document_spellings(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == [("separate", None, "separate", 6, 1, None), ("seperate", "separate", "separate", 3, 1, 6)]
    assert document_spellings(spark.createDataFrame([], "doc_id long, text string, word string")).collect() == []
