"""Character models on two invented languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import language_id


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    say = lambda parts: " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(4, 60)))
    parts = {"xa": ["lo", "mi", "ra", "é", "tu"], "xb": ["sch", "ung", "er", "ö", "ra"]}
    return [(k, say(parts[x]), x) for k, x in enumerate(["xa", "xb"] * 150)]


def test_held_out_documents_and_odd_ones(spark, texts):
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 -- 3!", "xb"), (903, "ЖЩЪ ЪЩЖ " * 30, None), (904, "SCHUNG UNGER UNGSCH", None), (905, "lomi " * 30000, None)]
    docs = spark.createDataFrame(texts + odd + texts[:2], "doc_id long, text string, lang_pred string")
    models = language_id.fit(docs, F.col("doc_id") % 3 != 1, lang="lang_pred")
    rows = language_id.identify(docs.withColumn("given", F.col("lang_pred")), models).collect()
    assert len(rows) == len(texts) + len(odd) + 2
    held = [r for r in rows if r.doc_id < 900 and r.doc_id % 3 == 1]
    assert sum(r.lang_pred == r.given for r in held) >= 0.97 * len(held)
    assert sum(r.lang_rejected for r in held) == 0
    found = {r.doc_id: r for r in rows}
    assert all(found[k].lang_pred == "und" and found[k].lang_score == 0 and found[k].lang_rejected for k in (900, 901, 902))
    assert found[903].lang_rejected and found[903].lang_pred in ("xa", "xb")
    assert (found[904].lang_pred, found[905].lang_pred) == ("xb", "xa")
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_next_characters_add_up(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    models = language_id.fit(docs, F.lit(True))
    keys, logp, contexts, left = models.tables[-1]
    # After "mi", all characters seen there and the weight of the shorter run: no more than certain.
    after = [language_id._runs(np.array([ord(x) for x in " mi" + c], np.uint64), 4)[0] for c in " lmrtéscuöeg"]
    at = np.searchsorted(keys, after)
    seen = np.exp(logp[at[keys[np.minimum(at, len(keys) - 1)] == after]]).sum(0)
    assert (seen <= 1.001).all() and seen[models.languages.index("xa")] > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    out = language_id.identify(docs, language_id.fit(docs, F.lit(True))).collect()
    assert [(r.lang_pred, r.lang_rejected) for r in out] == [("und", True)]
