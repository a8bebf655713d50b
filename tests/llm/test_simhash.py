"""Fingerprints and near-duplicate components against direct computation."""

import random
import re
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import xxhash

sys.path.insert(0, str(Path(__file__).parent))
from corpus import SCHEMA, rows

from tallyframe.llm import simhash
from tallyframe.operators.graph import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    root = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            if (x := todo.pop()) not in root:
                root[x] = start
                todo += near[x]
    return {(x, r) for x, r in root.items() if x != r}


def test_documents(spark):
    data = rows()
    bits = [plain_fingerprint(r[1]) for r in data]
    links = [(i, j) for i in range(len(data)) for j in range(len(data)) if i != j and (bits[i] ^ bits[j]).bit_count() <= 3]
    root = dict(plain_components(links))
    ids = defaultdict(list)
    for i, row in enumerate(data):
        if row[0] is not None:
            ids[root.get(i, i)].append(row[0])
    expected = [(row[0], f"{bits[i]:016x}", min(ids[root.get(i, i)], default=None)) for i, row in enumerate(data)]
    found = simhash.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_every_close_pair_meets_at_an_anchor():
    half = np.random.default_rng(1).integers(0, 1 << 32, 300, dtype=np.uint32)
    reached = simhash.anchors(half)
    assert (np.bitwise_count(reached[:, 0] ^ half) <= 1).all()
    for bit in range(32):
        home = simhash.anchors(half ^ np.uint32(1 << bit))[:, :1]
        assert (reached == home).any(axis=1).all()


def test_links_of_random_fingerprints(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(400):
        x = rng.choice(values)
        for _ in range(rng.randint(1, 4)):
            x ^= 1 << rng.randrange(64)
        values.append(x)
    signed = [x - (1 << 64) if x >> 63 else x for x in set(values)]
    dealt = spark.createDataFrame([(x,) for x in signed], "bits long").mapInArrow(simhash._deal, "anchor long, home boolean, bits long")
    links = dealt.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(simhash._compare(3), "a long, b long")
    expected = plain_components([(a, b) for a in signed for b in signed if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3])
    assert {tuple(r) for r in components(links).collect()} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 300)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == plain_components(links)


def test_one_of_each_stays_with_its_columns(spark):
    data = rows()
    kept = simhash.keep_one_of_each(spark.createDataFrame(data, SCHEMA))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    ids = sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None)
    component = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(data, SCHEMA)).collect()}
    assert ids == sorted({i for i, c in component.items() if i is not None and i == c})
    assert simhash.keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0
