"""Cuts against a plain split into tokens, and the way back to the text."""

import hashlib
import os
import random
import re

from cartwise.llm import infilling, jobs
from helpers import data_dir


def plain(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_tokens(spark):
    random.seed(3)
    shared = "".join(random.choices("ab é漢\n𝄞<PSM>", k=6000))
    texts = [
        None, "", "a", "é", "<P>", "x <M> y", "<", "a<S", "word " * 5000, "a" * 300_000, "漢" * 20_000, "aé" * 9_000,
        *(shared[random.randrange(3000) :] + "".join(random.choices("abc d𝄞", k=k)) for k in range(60)),
    ]
    rows = [(k, t, "given") for k, t in enumerate(texts)] + [(None, "no key", ""), (7, texts[7], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, FIM_FORM string").repartition(3)
    out = infilling.rearrange(docs)
    assert [c.lower() for c in out.columns].count("fim_form") == 1
    out = out.withColumn("back", infilling.restore(out.fim_text, out.fim_form))
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.fim_tokens, r["fim_form"], r.fim_prefix_chars, r.fim_middle_chars, r.fim_text) == plain(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert infilling.rearrange(docs.where("false")).count() == 0


def test_chunks_of_a_shared_passage_are_the_same_in_all_texts():
    random.seed(5)
    word = lambda: "".join(random.choices("abcdefgh", k=6))
    passage = " ".join(word() for _ in range(3000)).encode()
    cuts = [set(infilling.chunks(start.encode() + passage)) for start in ("", "something else before it ", "x" * 5000)]
    assert len(cuts[0] & cuts[1] & cuts[2]) > 0.8 * len(cuts[0])


def test_long_texts_are_hashed_piece_by_piece(monkeypatch):
    random.seed(6)
    text = "".join(random.choices("abc d", k=50_000)).encode()
    whole = infilling.chunks(text)
    monkeypatch.setattr(infilling, "PIECE_BYTES", 700)
    assert infilling.chunks(text) == whole
    assert b"".join(whole) == text


def test_digests_of_all_documents(spark):
    for table in ("sf0.001", "odd"):
        path = os.path.join(data_dir(), table)
        texts = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want = [(r.doc_id, *plain(r.doc_id, r.text)[:4], sha(plain(r.doc_id, r.text)[4]), sha(r.text or "")) for r in texts]
        got = jobs.infilling_texts(spark, path)
        assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
