"""A quality score from an ensemble of rules read off decision trees.

A random forest of shallow trees learns from labelled documents what good and bad ones look like in
their counts. Each path from a root into a tree is a rule: a conjunction of limits. A logistic regression
under a lasso penalty then weighs all rules against each other and leaves most of them out. What remains is a short
list of weighted conditions, which Spark evaluates as an ordinary expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import checkpoint
from cartwise.llm.quality_rules import RATIOS

TREES, DEPTH = 24, 3
#: The greater the penalty, the fewer rules keep a weight.
PENALTY = 0.001

WORDS = "words"
#: What rules may ask about.
FACTS = [WORDS, *RATIOS]

Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class Ensemble:
    """Weighted rules; a text's score is the logistic function of base plus the weights of the rules that it meets."""

    base: float
    weights: dict[Rule, float]


def fact(name: str) -> str:
    """A figure of FACTS as an expression over the counts of a text; a quotient over zero is zero."""
    if name == WORDS:
        return "cast(n_words as double)"
    over, under = RATIOS[name]
    return f"coalesce(try_divide({over}, {under}), 0d)"


def meets(rule: Rule) -> str:
    return " and ".join(f"{fact(name)} {sign} {limit!r}d" for name, sign, limit in rule)


def tree_paths(forest: str) -> list[Rule]:
    """All distinct paths of a forest that Spark describes, each from a root to some node below it."""
    rules: set[Rule] = set()
    path: dict[int, Condition] = {}
    for depth, number, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", forest, re.M):
        path = {d: c for d, c in path.items() if d < len(depth)}
        path[len(depth)] = (FACTS[int(number)], sign, float(limit))
        rules.add(_tightest(path.values()))
    return sorted(rules)


def _tightest(conditions) -> Rule:
    """The same conjunction with one limit a side for each figure."""
    limits: dict[tuple[str, str], float] = {}
    for name, sign, limit in conditions:
        before = limits.get((name, sign), limit)
        limits[name, sign] = min(before, limit) if sign == "<=" else max(before, limit)
    return tuple((name, sign, limit) for (name, sign), limit in sorted(limits.items()))


def learn(counted: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality", seed: int = 7) -> Ensemble:
    """An ensemble from all labelled documents; counted has their counts, labels 1 for good and 0 for bad ones.

    Rows without an id or a label are left out, repeated labels count each. With labels of one kind, or
    none, there are no rules, and all texts get the share of good ones as their score (0.5 without labels).
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), (F.col(quality) > 0).cast("double").alias("good")).where("doc_id is not null and good is not null")
    facts = counted.select(F.col(doc_id).alias("doc_id"), array_to_vector(F.expr(f"array({', '.join(map(fact, FACTS))})")).alias("facts"), "n_words", *{c for pair in RATIOS.values() for c in pair} - {"n_words"})
    rows = checkpoint(facts.join(known, "doc_id").drop("doc_id"))
    good, total = rows.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.count("*")).first()
    constant = math.log((good + 0.5) / (total - good + 0.5))
    if good in (0, total):
        return Ensemble(constant, {})
    forest = RandomForestClassifier(featuresCol="facts", labelCol="good", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed).fit(rows)
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return Ensemble(constant, {})
    # Kept, so that the many passes of the regression don't judge the rules again.
    met = checkpoint(rows.select("good", array_to_vector(F.expr(f"array({', '.join(f'double({meets(r)})' for r in rules)})")).alias("met")))
    fitted = LogisticRegression(featuresCol="met", labelCol="good", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(met)
    return Ensemble(fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w})


def score(ensemble: Ensemble) -> Column:
    """How likely a text is good, from 0 to 1, as an expression over its counts."""
    weighed = [f"if({meets(rule)}, {weight!r}d, 0d)" for rule, weight in ensemble.weights.items()]
    return F.expr(f"1 / (1 + exp(-({' + '.join([f'{ensemble.base!r}d', *weighed])})))")


def describe(ensemble: Ensemble) -> list[str]:
    """The rules in words, those of greatest weight first."""
    ordered = sorted(ensemble.weights.items(), key=lambda r: -abs(r[1]))
    return [f"{weight:+.3f} if {' and '.join(f'{name} {sign} {limit:.4g}' for name, sign, limit in rule)}" for rule, weight in ordered]
