"""The stages on a small corpus made up for the test, and every digest column against a plain computation."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cartwise.llm import jobs, stages
from helpers import data_dir

SCHEMA = "text string, source string, n_chars int, doc_id long, lang string"


def prose(seed, words="the river runs past old mills where people once ground their grain and sold bread to towns nearby".split()):
    return " ".join(random.Random(seed).choices(words, k=120))


def test_one_of_each_group_with_any_columns_and_repeated_ids(spark):
    rows = [
        (prose(1), "a", 1, 5, "en"), (prose(1), "b", 2, 3, "en"), (prose(1), "c", 3, None, "en"),
        # Different texts under one id, and a repeated row.
        (prose(2), "d", 4, 3, "en"), (prose(2), "d", 4, 3, "en"), (prose(3), "e", 5, None, "en"), (None, "f", 6, 9, "en"), ("", "g", 7, 8, "en"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stages.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.source for r in kept.collect()) == ["b", "d", "e", "g"]
    assert stages.one_of_each_group(spark, docs.where("false"), "").count() == 0


def test_the_whole_pipeline(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    passage = "seven tall ships left harbour before dawn with cargo bound for distant island markets"
    # The address is made up for the test.
    own = [prose(k) for k in range(60)]
    own[7] += " write to nina@mail.example today"
    rows = [(t, "s", len(t), k, "en") for k, t in enumerate(own)]
    rows += [(own[4], "s", 0, 104, "en"), (prose(90) + " " + passage + " " + prose(91), "s", 0, 105, "en"), ("12345 67890", "s", 0, 106, "en"), (None, "s", 0, 107, "en")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    got = {r.doc_id: r for r in out.collect()}
    assert sorted(got) == list(range(60))
    assert got[7].text == own[7].replace("nina@mail.example", "[email]")
    assert all(got[k].text == own[k] and len(got[k].piece_ids) > 60 for k in range(60) if k != 7)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_digest_columns(spark, table):
    path = os.path.join(data_dir(), table)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}
    fold = lambda k, n: zlib.crc32(str(k).encode()) % n

    placed = jobs.document_shards(spark, path).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in placed} == {k: (len(t.encode()) + 8, zlib.crc32(t.encode())) for k, t in texts.items()}
    shards = Counter(r.shard for r in placed)
    assert set(shards) == set(range(24)) and max(shards.values()) - min(shards.values()) <= 1

    for r in jobs.document_languages(spark, path).collect():
        assert r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id])) or r.rejected

    for r in jobs.document_quality(spark, path).collect():
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept) and r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))

    for r in jobs.near_duplicate_groups(spark, path).collect():
        assert re.fullmatch("[0-9a-f]{16}", r.fingerprint) and r.component_id <= r.doc_id

    for r in jobs.document_personal_data(spark, path).collect():
        mails = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[r.doc_id])]
        assert r.n_email == len(mails)
        if r.n_ip + r.n_card + r.n_phone == 0:
            spans = ",".join(f"email:{a}:{b}" for a, b in mails)
            assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
            assert r.spans.startswith(spans)

    for r in jobs.benchmark_overlap(spark, path).collect():
        assert r.contaminated == (r.n_hit > 0) and r.n_hit <= r.n_words
        assert r.n_items or r.items_sha256 == hashlib.sha256(b"").hexdigest()
