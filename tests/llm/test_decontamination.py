"""Benchmark search against plain comparison, on invented words."""

import pickle
import random
import re

from pyspark.sql import functions as F

from cartwise.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text, items):
    fold = lambda t: WORD.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    ws, hit, found = fold(text), set(), set()
    for name, item in items:
        own = fold(item)
        for k in range(max(1, len(own) - 9) if own else 0):
            p = own[k : k + 10]
            for a in range(len(ws) - len(p) + 1):
                if ws[a : a + len(p)] == p:
                    hit.update(range(a, a + len(p)))
                    found.update([] if name is None else [str(name)])
    return len(ws), len(hit), sorted(found)


def made():
    rng = random.Random(3)
    vocabulary = ["a", "B", "cc", "É", "d7", "ee", "f"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, say(rng.choice([1, 3, 9, 10, 11, 25]) if k % 3 else 14)) for k in range(12)] + [(90, None), (91, ""), (2, say(12)), (None, say(11))]
    items = [(k, t if t is None or len(t.split()) > 4 else t + " zz") for k, t in items]
    texts = [say(rng.randrange(1500)) for _ in range(12)] + [None, "", "...", "zz"]
    for k, t in items[:12]:
        texts.append(say(7) + ", " + t.upper().replace(" ", " -- ") + "! " + say(5))
        texts.append(say(7) + " " + t + t)
    return texts + texts[-3:], items


def check(spark, texts, items):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    out = d.find_items(docs, bench).select("doc_id", "n_words", d.hit_words().alias("n"), "items").collect()
    assert len(out) == len(texts)
    for r in out:
        assert (r.n_words, r.n, r["items"]) == plain(texts[r.doc_id], items)


def test_same_as_plain_comparison(spark):
    check(spark, *made())


def test_several_passes_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(d, "PASS_BYTES", 200)
    check(spark, *made())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert d.find_items(docs, none).select(F.size("items")).first()[0] == 0
    assert d.find_items(docs.where("false"), none).collect() == []


def test_tables_stay_small():
    rng = random.Random(5)
    items = [(str(k), " ".join(f"w{rng.randrange(20_000)}" for _ in range(200)).encode()) for k in range(2_000)]
    size = len(pickle.dumps(d.Patterns(items)))
    assert size < 5 * sum(len(t) for _, t in items)
