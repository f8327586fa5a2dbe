"""Quality rules learnt as a decision list and applied as Spark conditions.

Every text gets counts of its words, symbols and repetitions. Sequential covering then learns
from labelled documents which of their ratios tell bad text: a rule grows condition by condition
until it covers almost no good document, loses again the last conditions that do not hold
on documents it has not grown from, and what it covers is set aside before the next rule
grows. The result is a list that a person can read and correct, and an ordered conditional
expression for Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import add_columns

WINDOW = 5
#: Rules are learnt from this many labelled documents at most, chosen by a hash of their id.
LABELLED = 20_000
#: The share of the documents a rule grows from; the others judge it.
GROWING = 2 / 3
#: A rule must be right on this share of what it covers, and cover so many bad documents.
SURE, SUPPORT = 0.97, 5
CONDITIONS, RULES = 4, 20

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_distinct_words long, n_capitals long, n_digits long, n_marks long"
)
#: What rules may ask about: quotients of counts.
RATIOS = {
    "mean word length": ("word_chars", "n_words"),
    "symbols per word": ("n_symbols", "n_words"),
    "share of repeated lines": ("n_dup_lines", "n_lines"),
    "share of repeated words": ("n_repeat_words", "n_words"),
    "share of distinct words": ("n_distinct_words", "n_words"),
    "share of capitals": ("n_capitals", "word_chars"),
    "share of digits": ("n_digits", "word_chars"),
    "marks per word": ("n_marks", "n_words"),
    "words per line": ("n_words", "n_lines"),
}

Condition = tuple[str, str, float]

_SPACES = [32, *range(9, 14)]
_KINDS = np.zeros((256, 5), np.int64)
_KINDS[[b for b in range(256) if b & 0xC0 != 0x80 and b not in _SPACES], 0] = 1
for _k, _own in enumerate((b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?"), 1):
    _KINDS[list(_own), _k] = 1


def count(text: bytes) -> tuple[int, ...]:
    """COUNTS of one text. Words are runs of anything but space and the characters 9 to 13."""
    chars, symbols, capitals, digits, marks = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS).tolist()
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    repeated = 0
    if len(words) > WINDOW:
        each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        runs = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            runs = (runs ^ each[k : k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
            runs ^= runs >> np.uint64(32)
        order = np.sort(runs)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            edge = np.zeros(len(words) + 1, np.int64)
            at = np.flatnonzero(np.isin(runs, twice))
            edge[at] += 1
            edge[at + WINDOW] -= 1
            repeated = int((np.cumsum(edge[:-1]) > 0).sum())
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated, len(lines), len(set(words)), capitals, digits, marks


def statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with COUNTS of each text; null and empty texts have zeros. Columns named alike are replaced."""
    return add_columns(docs, text, COUNTS, lambda: lambda texts: [pa.array(x, pa.int64()) for x in zip(*map(count, texts), strict=True)])


def ratio(name: str) -> Column:
    over, under = RATIOS[name]
    return F.coalesce(F.try_divide(over, under), F.lit(0.0))


def _best_condition(x: np.ndarray, bad: np.ndarray) -> tuple[float, int, str, float]:
    """(gain, column, comparison, threshold) that best separates the bad rows, by information gained on them."""
    best = (0.0, -1, "", 0.0)
    before = np.log2(bad.sum() / len(bad))
    for k in range(x.shape[1]):
        order = np.argsort(x[:, k], kind="stable")
        values, hits = x[order, k], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        n = cuts + 1
        for sign, p, size in (("<=", hits[cuts], n), (">", hits[-1] - hits[cuts], len(x) - n)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / np.maximum(size, 1)) - before), 0.0)
            if len(gain) and gain.max() > best[0] + 1e-9:
                at = cuts[gain.argmax()]
                best = (float(gain.max()), k, sign, float((values[at] + values[at + 1]) / 2))
    return best


def _covered(x: np.ndarray, names: list[str], rule: list[Condition]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for name, sign, limit in rule:
        value = x[:, names.index(name)]
        out &= value <= limit if sign == "<=" else value > limit
    return out


def cover(x: np.ndarray, bad: np.ndarray, growing: np.ndarray, names: list[str]) -> list[list[Condition]]:
    """Rules for the bad rows of x, in the order in which they are to be tried."""
    rules: list[list[Condition]] = []
    left = np.ones(len(x), bool)
    while len(rules) < RULES:
        grown, judged = left & growing, left & ~growing
        rule: list[Condition] = []
        inside = grown.copy()
        while len(rule) < CONDITIONS and bad[inside].any() and not bad[inside].all():
            gain, k, sign, limit = _best_condition(x[inside], bad[inside])
            if k < 0:
                break
            rule.append((names[k], sign, limit))
            inside = grown & _covered(x, names, rule)

        def worth(part: list[Condition]) -> float:
            hit = bad[judged & _covered(x, names, part)]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=[])
        hits = bad[left & _covered(x, names, rule)]
        if not rule or hits.sum() < SUPPORT or hits.mean() < SURE or worth(rule) < 2 * SURE - 1:
            break
        rules.append(rule)
        left &= ~_covered(x, names, rule)
    return rules


def learn(counted: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality") -> list[list[Condition]]:
    """Rules from documents with COUNTS and labels (1 good, 0 bad; null labels and ids are left out).

    Without labels of both kinds there are no rules.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(quality).alias("quality")).where("doc_id is not null and quality is not null")
    share = int(min(1.0, LABELLED / max(known.count(), 1)) * 1_000_000)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    ratios = counted.select(F.col(doc_id).alias("doc_id"), F.array(*map(ratio, RATIOS)).alias("ratios"))
    grows = F.pmod(F.xxhash64("doc_id", F.lit("growing")), F.lit(1_000)) < int(GROWING * 1_000)
    rows = ratios.join(known, "doc_id").select("ratios", (F.col("quality") == 0).alias("bad"), grows.alias("grows")).collect()
    if not rows:
        return []
    return cover(np.array([r.ratios for r in rows]), np.array([r.bad for r in rows]), np.array([r.grows for r in rows]), list(RATIOS))


def describe(rule: list[Condition]) -> str:
    return " and ".join(f"{name} {sign} {limit:.4g}" for name, sign, limit in rule)


def first_rule(rules: list[list[Condition]]) -> Column:
    """The first rule that a row with COUNTS meets, in words; null if it meets none."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = F.lit(True)
        for name, sign, limit in rule:
            meets &= ratio(name) <= limit if sign == "<=" else ratio(name) > limit
        out = F.when(meets, F.lit(describe(rule))).otherwise(out)
    return out
