"""The recurrent model and the counts beside it, on invented sentences."""

import math
import types
import zlib

import numpy as np
from pyspark.sql import functions as F

from cartwise.llm import gru, language_model


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    w = gru.new_weights(3, 4, 5, np.ones(12))
    w = {k: v + rng.normal(0, 0.2, v.shape).astype(np.float32) for k, v in w.items()}
    symbols, offsets = rng.integers(0, 12, 9).astype(np.int32), np.array([0, 5, 9])
    before = {k: v.copy() for k, v in w.items()}
    memory = {k: np.full_like(v, 1e12) for k, v in w.items()}  # so large that steps are proportional to gradients
    gru.train(w, symbols, offsets, memory, rate=1.0, window=50)
    step = 1 / np.sqrt(0.95e12)
    for name in w:
        at = np.unravel_index(np.abs(w[name] - before[name]).argmax(), w[name].shape)
        up, down = ({k: v.copy() for k, v in before.items()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        slope = -(gru.score(up, symbols, offsets).sum() - gru.score(down, symbols, offsets).sum()) / 2e-2 / len(symbols)
        got = (before[name][at] - w[name][at]) / step
        assert abs(got - slope) < 0.05 * abs(slope) + 0.3, name


def test_score_ignores_windows_and_neighbours():
    rng = np.random.default_rng(2)
    w = gru.new_weights(4, 4, 6, np.ones(16))
    w = {k: v + rng.normal(0, 0.3, v.shape).astype(np.float32) for k, v in w.items()}
    sizes = [1, 40, 7, 200, 3, 0, 90]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    symbols = rng.integers(0, 16, offsets[-1]).astype(np.int32)
    whole = gru.score(w, symbols, offsets, most=3, window=16)
    for k, n in enumerate(sizes):
        alone = gru.score(w, symbols[offsets[k] : offsets[k + 1]], np.array([0, n]), window=1000)
        assert abs(alone[0] - whole[k]) < 1e-3 * max(1, n)


def test_probabilities_add_up():
    w = gru.new_weights(2, 3, 4, np.array([5, 1, 0, 3, 2, 9]))
    total = sum(math.exp(gru.score(w, np.array([a, b], np.int32), np.array([0, 2]))[0]) for a in range(6) for b in range(6))
    assert abs(total - 1) < 1e-4


def test_counts_and_base_scores_match_plain_counting(spark):
    texts = ["the cat sat", "The CAT  ran\toff", None, "", "dog house the", "the the the zebra", "a " * 3000, "the cat sat"]
    rows = [(k, t, "src") for k, t in enumerate(texts)] + [(7, "the cat sat", "src")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    out = language_model.score_documents(docs, learn=F.col("doc_id") != 5).collect()
    assert len(out) == len(rows)
    split = {k: (t or "").encode().lower().split() for k, t, _ in rows}
    counts, ends = {}, 0
    for k, _, _ in rows:
        if k != 5:
            ends += 1
            for w in split[k]:
                counts[w] = counts.get(w, 0) + 1
    total, types = sum(counts.values()) + ends, len(counts) + 1
    for r in out:
        c = [counts.get(w, 0) for w in split[r.doc_id]] + [ends]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(c), sum(x > 0 for x in c), total)
        assert abs(r.base_score - sum(math.log10((x + 0.5) / (total + 0.5 * (types + 1))) for x in c)) < 1e-6 * len(c)
        assert r.score < 0


def test_joined_words_count_like_frequent_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k % 7} w{k} common") for k in range(60)], "doc_id long, text string")
    whole = {r.doc_id: r for r in language_model.score_documents(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "HEAD", 3)
    for r in language_model.score_documents(docs, F.lit(True)).collect():
        assert r.n_known == whole[r.doc_id].n_known
        assert abs(r.base_score - whole[r.doc_id].base_score) < 1e-9


def test_nothing_to_read_or_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(empty, F.lit(True)).collect() == []
    out = language_model.score_documents(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in out] == [(3, 0, 0)]


def test_groups_agree_between_spark_and_python(spark):
    found = spark.createDataFrame([(w,) for w in (b"a", b"ab", b"abc", "é".encode())], "word binary")
    for r in found.select("word", (F.crc32(F.substring("word", -2, 2)) % language_model.REST).alias("g")).collect():
        assert r.g == zlib.crc32(bytes(r.word)[-2:]) % language_model.REST


def test_frequent_words_are_the_most_frequent_ones(spark):
    rows = [(b"w%03d" % k, 1 + k // 10) for k in range(300)]
    counts = spark.createDataFrame(rows, "word binary, n long")
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert language_model.frequent_words(counts, 1000) == ranked
    some = language_model.frequent_words(counts, 45)
    assert 20 <= len(some) <= 45
    assert some == ranked[: len(some)]
    assert language_model.frequent_words(counts, 5) == []
    assert language_model.frequent_words(counts.where("false"), 5) == []


def test_the_network_learns_from_every_training_document(spark, monkeypatch):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 500).alias("text"))
    real, read = language_model.fit, []

    def fit(docs, lexicon, tokens):
        weights, learnt_from = real(docs, lexicon, tokens)
        read.append((learnt_from, tokens))
        return weights, learnt_from

    monkeypatch.setattr(language_model, "fit", fit)
    # So that several copies learn, each from its own documents.
    monkeypatch.setattr(language_model, "PER_COPY", 100_000)
    language_model.score_documents(docs, learn=F.col("doc_id") >= 100)
    assert read == [(500 * 1001, 500 * 1001)]


def _side_by_side():
    """In place of log probabilities: how many texts the network reads in one go, as a power of ten."""
    return lambda weights, symbols, offsets: np.full(len(offsets) - 1, -(len(offsets) - 1) * math.log(10))


def test_the_network_reads_all_held_texts_side_by_side(spark, monkeypatch):
    # 12 MB of few, long words in one task.
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat(F.repeat(F.lit("x"), 1000), F.lit(" ")), 1000).alias("text"))
    sizes = []
    for held in (2_000_000, 5_000):
        monkeypatch.setattr(language_model, "HELD_TOKENS", held, raising=False)
        monkeypatch.setattr(language_model, "gru", types.SimpleNamespace(new_weights=gru.new_weights, train=gru.train, F32=gru.F32, score=_side_by_side()))
        rows = language_model.score_documents(docs, F.lit(True)).collect()
        assert sorted(r.doc_id for r in rows) == list(range(12))
        assert {(r.n_tokens, r.n_known) for r in rows} == {(1001, 1001)}
        sizes.append(max(round(-r.score) for r in rows))
    assert sizes[0] == 12
    assert sizes[1] < 12
