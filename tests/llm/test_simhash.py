"""Fingerprints, their links and components against plain computation, on invented words."""

import random

import numpy as np
import xxhash

from cartwise.llm import simhash
from cartwise.llm.components import components


def plain_print(text):
    ws = (text or "").encode().lower().split()
    if not ws:
        return 0
    hs = [xxhash.xxh64_intdigest(b" ".join(ws[k : k + 4]), 42) for k in range(max(1, len(ws) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hs) > len(hs))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    nodes = list(nodes)
    for k, a in enumerate(nodes):
        for b in nodes[:k]:
            if linked(a, b):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {n: top(n) for n in nodes}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    say = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(n)]
    texts = [None, "", " \n", "One", "one", "two words"]
    for _ in range(25):
        base = say(rng.randrange(5, 300))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    out = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_print(t) for t in texts]
    want = plain_components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert len(out) == len(texts)
    for k in range(len(texts)):
        assert out[k].fingerprint % 2**64 == prints[k]
        assert out[k].component_id == want[k]
    assert len(set(want.values())) < len(texts) - 5


def test_links_join_crowds_and_strangers(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 20)
    rng = random.Random(6)
    values = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    for _ in range(200):  # a crowd of near copies, and chains that lead away from it
        values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    step = centre
    for k in range(12):
        step ^= sum(1 << b for b in range(5 * k % 60, 5 * k % 60 + 4))
        values.add(step)
    values = [v - 2**64 if v >> 63 else v for v in values]
    edges = simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.root for r in components(edges).collect()}
    want = plain_components(sorted(values), lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert {v: found.get(v, v) for v in values} == want


def test_every_plan_covers_the_distance():
    rng = np.random.default_rng(7)
    sample = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for total in (10, 10**5, 10**9, 10**11):
        parts = simhash.plan(sample, total, 4)
        assert sum(t + 1 for _, t in parts) == 5
        assert len({b for own, _ in parts for b in own}) == sum(len(own) for own, _ in parts)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(0, 300) if k != 150], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {k: 0 if k <= 150 else 151 for k in range(301)}


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
