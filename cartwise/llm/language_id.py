"""Language identification by interpolated Kneser-Ney character models.

Every language gets a model of the next character given up to ORDER - 1 before it. The
models share sorted arrays of hashes: one of the character runs seen in any
language, with their log probability in each, and one of the contexts, with the weight
each language leaves to the shorter run. A text gets the language with the lowest cross-entropy
per character. Held-back documents calibrate how sure that is, and beyond which
cross-entropy a text is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import COLUMN_BYTES, add_columns, blocks

ORDER = 4
#: The models are fitted on about this many documents of each language.
SAMPLE = 1000
#: One sampled document in so many calibrates instead of training.
HELD_BACK = 5
DISCOUNT = 0.75
#: Characters that any text may hold; each has an equal share of what no model has seen.
ALPHABET = 1 << 17
#: Texts are rejected above this share of held-back cross-entropies, and so many nats beyond.
QUANTILE, SLACK = 0.995, 1.0
UNKNOWN = "und"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def characters(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case characters of all texts, one after the other, and the text of each.

    ASCII that is no letter becomes a space, runs of spaces become one, and a space stands
    before and after each text.
    """
    lower = [t.decode(errors="replace").lower() for t in texts]
    sizes = np.array([len(t) + 2 for t in lower])
    chars = np.frombuffer("".join(f" {t} " for t in lower).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    chars[(chars < 97) | ((chars > 122) & (chars < 128))] = 32
    of = np.repeat(np.arange(len(texts)), sizes)
    keep = np.ones(len(chars), bool)
    keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32) | (of[1:] != of[:-1])
    return chars[keep].astype(np.uint64), of[keep]


def _runs(chars: np.ndarray, order: int) -> np.ndarray:
    """Hash of the `order` characters that end at each position from order - 1 on."""
    h = np.full(len(chars) - order + 1, order, np.uint64)
    for k in range(order):
        h = (h ^ chars[k : len(chars) - order + 1 + k]) * _MIX
        h ^= h >> np.uint64(31)
    return h


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, length and character run: its hash, its context's, its ending's, its number."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for start, texts in blocks(batch.column(1), COLUMN_BYTES):
            chars, of = characters(texts)
            own = langs[start : start + len(texts)]
            for lang in set(own):
                for order in range(1, ORDER + 1):
                    if len(chars) < order:
                        continue
                    whole = (of[order - 1 :] == of[: len(of) - order + 1]) & (own == lang)[of[order - 1 :]]
                    run = _runs(chars, order)[whole]
                    context = _runs(chars, order - 1)[: len(whole)][whole] if order > 1 else np.zeros_like(run)
                    ending = _runs(chars, order - 1)[1:][whole] if order > 1 else np.zeros_like(run)
                    run, first, n = np.unique(run, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(run), pa.string()), pa.array(np.full(len(run), order, np.int32)),
                         *(pa.array(x.view(np.int64)) for x in (run, context[first], ending[first])), pa.array(n)],
                        names=["lang", "length", "run", "context", "ending", "n"],
                    )


class Models:
    """All languages' models in shared tables; tables[k] is for runs of k + 1 characters."""

    def __init__(self, counts, languages: list[str]):
        """counts: a pandas frame with the columns of _count_runs()."""
        self.languages = languages
        self.tables: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.sharpness, self.limits = 1.0, np.full(len(languages), np.inf)
        n_langs = len(languages)
        lower = np.full((1, n_langs), 1 / ALPHABET)
        lower_keys = np.zeros(1, np.uint64)
        for order in range(1, ORDER + 1):
            rows = counts[counts.length == order]
            run, ending, context = (rows[c].to_numpy(np.int64).view(np.uint64) for c in ("run", "ending", "context"))
            lang = rows.lang.map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
            n = rows.n.to_numpy(float)
            keys, first, at = np.unique(run, return_index=True, return_inverse=True)
            seen = np.zeros((len(keys), n_langs))
            seen[at, lang] = n
            if order < ORDER:  # how many different characters stand before the run, not how often it stands
                longer = counts[counts.length == order + 1]
                where = np.searchsorted(keys, longer.ending.to_numpy(np.int64).view(np.uint64))
                seen[:] = 0
                np.add.at(seen, (where, longer.lang.map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)), 1)
            contexts, of = np.unique(context[first], return_inverse=True)
            total, types = np.zeros((2, len(contexts), n_langs))
            np.add.at(total, of, seen)
            np.add.at(types, of, seen > 0)
            left = np.where(total > 0, DISCOUNT * types / np.maximum(total, 1), 1.0)
            p = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[of]
            p += left[of] * lower[np.searchsorted(lower_keys, ending[first])]
            self.tables.append((keys, np.log(p).astype(np.float32), contexts, np.log(left).astype(np.float32)))
            lower, lower_keys = p, keys

    def cross_entropy(self, texts: list[bytes]) -> np.ndarray:
        """Nats per character of each text in each language."""
        chars, of = characters(texts)
        logp = np.zeros((len(chars), len(self.languages)), np.float32)
        left = np.arange(len(chars))
        for order in range(ORDER, 0, -1):
            keys, values, contexts, weights = self.tables[order - 1]
            # A run that would begin in the text before is cut short.
            fits = left >= order - 1
            fits[fits] = of[left[fits]] == of[left[fits] - order + 1]
            here = left[fits]
            if len(here) and len(keys):
                run = _runs(chars, order)[here - order + 1]
                at = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
                found = keys[at] == run
                logp[here[found]] += values[at[found]]
                miss = here[~found]
                context = _runs(chars, order - 1)[miss - order + 1] if order > 1 else np.zeros(len(miss), np.uint64)
                at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                known = contexts[at] == context
                logp[miss[known]] += weights[at[known]]
                left = np.sort(np.concatenate([left[~fits], miss]))
        logp[left] -= np.log(ALPHABET)
        total = np.add.reduceat(logp, np.searchsorted(of, np.arange(len(texts))), dtype=np.float64)
        return -total / np.bincount(of, minlength=len(texts))[:, None]

    def calibrate(self, entropies: np.ndarray, truth: np.ndarray) -> None:
        """Set sharpness and limits from the cross-entropies of documents of known language."""
        if not len(truth):
            return
        loss = lambda s: -np.log(self._chances(entropies, s)[np.arange(len(truth)), truth] + 1e-12).mean()
        self.sharpness = min(2.0 ** np.arange(-2, 9), key=loss)
        for k in range(len(self.languages)):
            if (truth == k).any():
                self.limits[k] = np.quantile(entropies[truth == k, k], QUANTILE) + SLACK

    @staticmethod
    def _chances(entropies: np.ndarray, sharpness: float) -> np.ndarray:
        x = np.exp(-sharpness * (entropies - entropies.min(1, keepdims=True)))
        return x / x.sum(1, keepdims=True)

    def predict(self, texts: list[bytes]) -> list[pa.Array]:
        """Language, score and rejection of each text."""
        letters = np.array([next(filter(str.isalpha, t.decode(errors="replace")), None) is not None for t in texts])
        if not self.languages:
            letters[:] = False
        lang, score, rejected = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.ones(len(texts), bool)
        if letters.any():
            entropies = self.cross_entropy([t for t, x in zip(texts, letters, strict=True) if x])
            best = entropies.argmin(1)
            rows = np.arange(len(best))
            lang[letters] = np.array(self.languages, object)[best]
            score[letters] = self._chances(entropies, self.sharpness)[rows, best]
            rejected[letters] = entropies[rows, best] > self.limits[best]
        return [pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)]


def fit(docs: DataFrame, learn: Column, lang: str = "lang", text: str = "text", doc_id: str = "doc_id") -> Models:
    """Models of the languages named in docs, from rows where learn is true and lang is not null."""
    known = docs.where(learn).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"), F.col(doc_id).alias("doc_id")).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Models(_no_counts(), [])
    # About SAMPLE documents each, chosen by their id, whatever their order or number.
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, int(min(1.0, SAMPLE / sizes[k]) * 1_000_000))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    sample = known.where(place < share[F.col("lang")])
    back = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(HELD_BACK)) == 0
    counted = sample.where(~back).select("lang", "text").mapInArrow(_count_runs, "lang string, length int, run long, context long, ending long, n long")
    counts = counted.groupBy("lang", "length", "run").agg(F.first("context").alias("context"), F.first("ending").alias("ending"), F.sum("n").alias("n"))
    models = Models(counts.toPandas(), languages)
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1), COLUMN_BYTES):
                found = sent.value.cross_entropy(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(list(found), pa.list_(pa.float64()))], names=["lang", "nats"])

    held = sample.where(back).select("lang", "text").mapInArrow(measure, "lang string, nats array<double>").collect()
    models.calibrate(np.array([r.nats for r in held]), np.array([languages.index(r.lang) for r in held]))
    return models


def _no_counts():
    import pandas as pd

    return pd.DataFrame({c: pd.Series(dtype=t) for c, t in (("lang", object), ("length", int), ("run", "int64"), ("context", "int64"), ("ending", "int64"), ("n", int))})


def identify(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """docs with lang_pred, lang_score (0 to 1) and lang_rejected.

    A null text, or one without a letter, is `und`, scores 0 and is rejected. A text
    that no model expects keeps the least unlikely language, but is rejected. Repeated rows are
    judged alike; columns of docs with the new names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(models)
    return add_columns(docs, text, "lang_pred string, lang_score double, lang_rejected boolean", lambda: sent.value.predict)
