"""Counts against a plain count, and rules against labels they have not seen."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cartwise.llm import quality_rules


def plain(text):
    words = [w for w in text.replace("\r", " ").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    hit = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if x.strip()]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit)


def test_counts(spark):
    random.seed(2)
    texts = [None, "", "one", "é 漢字\tx # |\r\n", *(" ".join(random.choices("a b c\n dd éé".split(" "), k=n)) for n in (3, 9, 40, 400))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id int, text string")
    for r in quality_rules.statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text or "")


def test_rules_tell_unseen_documents_apart(spark):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefgh", k=random.randrange(2, 9)))
    rows = []
    for k in range(1200):  # made-up prose; one in six is littered with symbols
        bad = k % 6 == 0
        rows.append((k, " ".join(word() + "#$" * (bad and random.random() < 0.6) for _ in range(60)), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    counted = quality_rules.statistics(docs)
    rules = quality_rules.learn(counted.where("doc_id < 800"), docs.select("doc_id", "quality"))
    judged = counted.where("doc_id >= 800").withColumn("rule", quality_rules.first_rule(rules))
    assert judged.where((F.col("quality") == 1) == F.col("rule").isNull()).count() >= 396
    assert quality_rules.learn(counted, docs.where("false").select("doc_id", "quality")) == []
