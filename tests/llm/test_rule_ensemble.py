"""Tree paths against a forest's own description, and scores of documents that were not learnt from."""

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwise.llm import jobs, quality_rules, rule_ensemble
from cartwise.llm.rule_ensemble import FACTS, Ensemble
from helpers import data_dir

FOREST = """RandomForestClassificationModel: numTrees=2
  Tree 0 (weight 1.0):
    If (feature 1 <= 4.5)
     If (feature 0 <= 30.0)
      Predict: 0.0
     Else (feature 0 > 30.0)
      If (feature 1 <= 2.5E-4)
       Predict: 1.0
      Else (feature 1 > 2.5E-4)
       Predict: 0.0
    Else (feature 1 > 4.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 1 <= 4.5)
     Predict: 0.0
    Else (feature 1 > 4.5)
     Predict: 1.0
"""


def test_paths_of_a_forest():
    a, b = FACTS[1], FACTS[0]
    assert set(rule_ensemble.tree_paths(FOREST)) == {
        ((a, "<=", 4.5),),
        ((a, ">", 4.5),),
        ((a, "<=", 4.5), (b, "<=", 30.0)),
        ((a, "<=", 4.5), (b, ">", 30.0)),
        ((a, "<=", 2.5e-4), (b, ">", 30.0)),
        ((a, "<=", 4.5), (a, ">", 2.5e-4), (b, ">", 30.0)),
    }
    assert rule_ensemble.tree_paths("  Tree 0 (weight 1.0):\n    Predict: 1.0\n") == []


def test_score_adds_the_weights_of_rules_that_hold(spark):
    counted = quality_rules.statistics(spark.createDataFrame([(1, "one two"), (2, None), (3, "one"), (4, "a b c ###")], "doc_id int, text string"))
    ensemble = Ensemble(0.5, {(("words", ">", 1.0),): 1.0, (("symbols per word", "<=", 0.1), ("words", "<=", 2.0)): -2.0})
    got = {r.doc_id: r.score for r in counted.select("doc_id", rule_ensemble.score(ensemble).alias("score")).collect()}
    want = {1: 0.5 + 1 - 2, 2: 0.5 - 2, 3: 0.5 - 2, 4: 0.5 + 1}
    assert got == pytest.approx({k: 1 / (1 + math.exp(-x)) for k, x in want.items()})


def test_labels_of_one_kind_and_no_labels(spark):
    counted = quality_rules.statistics(spark.createDataFrame([(1, "one"), (2, "two"), (None, "three"), (3, "")], "doc_id int, text string"))
    labels = lambda rows: spark.createDataFrame(rows, "doc_id int, quality int, words string")
    for rows, good in (([], 0.5), ([(None, 1, ""), (1, None, "")], 0.5), ([(1, 1, ""), (2, 1, "")], 2.5 / 3), ([(1, 0, "")], 0.25)):
        ensemble = rule_ensemble.learn(counted, labels(rows))
        assert ensemble.weights == {}
        assert [r[0] for r in counted.select(rule_ensemble.score(ensemble)).collect()] == pytest.approx([good] * 4)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_held_out_documents(spark, table):
    path = os.path.join(data_dir(), table)
    scores = jobs.document_quality_scores(spark, path).cache()
    docs = spark.read.parquet(f"{path}/documents.parquet")
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scores.count() == docs.count()
    assert scores.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").count() == 0
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    assert scores.where(F.col("held_out") != held).count() == 0
    judged = scores.where("held_out").join(spark.read.parquet(f"{path}/labels.parquet").where("quality is not null"), "doc_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="quality").evaluate(judged) > 0.98
    assert judged.where("predicted = quality").count() > 0.96 * judged.count()
