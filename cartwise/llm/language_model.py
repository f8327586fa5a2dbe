"""Log-likelihood of whole documents under a gated recurrent language model.

The corpus is read three times. The first pass counts every word of the training
documents. The second fits the recurrent network (gru.py) on all of them: tasks train
copies of the weights on their own documents and the copies are averaged. The third scores
every document.

The network predicts one of SYMBOLS symbols: the end of a text, a frequent word, or one
of REST groups of other words, by their last two bytes. A word of a group then has its
share (c + 0.5) / (n + 0.5 * (v + 1)) of the group's n counted tokens and v words. Counts
of the HEAD most frequent words travel with the tasks; all others are joined by word, so
no table of the whole vocabulary is held anywhere.
"""

from __future__ import annotations

import io
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm import gru
from cartwise.llm.batches import blocks, checkpoint

CLASSES, WIDTH, HIDDEN = 32, 32, 16
SYMBOLS = CLASSES * WIDTH
#: Groups of words that have no symbol of their own.
REST = 64
#: Words whose counts are sent to every task (some 30 MB there); the others are joined.
HEAD = 200_000
#: Tokens that one copy of the weights learns from before the copies are averaged.
PER_COPY = 1_000_000
#: Distinct words a counting task holds before it passes them on.
HELD_WORDS = 300_000
#: Tokens a scoring task holds before the network reads them. The network takes as many steps as the
#: longest text has tokens, however many texts it reads side by side.
HELD_TOKENS = 2_000_000

#: Words are separated by space and the control characters 9 to 13; A-Z fold to a-z.
#: Both are what bytes.lower() and bytes.split() do.


def words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"]
        )

    for batch in batches:
        for _, texts in blocks(batch.column(0)):
            for text in texts:
                seen.update(words(text))
            if len(seen) > HELD_WORDS:
                yield out()
                seen.clear()
    yield out()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word binary, n long): tokens of every distinct word of the texts."""
    return docs.select(text).mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = HEAD) -> list[tuple[bytes, int]]:
    """The words counted most often, at most `most`, the most frequent first.

    Words of about equal counts are all in or all out, so that only words of the result
    leave their tasks.
    """
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), key=lambda r: -r.level):
        held += r.words
        if held > most:
            break
        least = r.level
    if least is None:
        return []
    return sorted(((bytes(r.word), r.n) for r in counts.where(level >= least).collect()), key=lambda w: (-w[1], w[0]))


class Lexicon:
    """The frequent words: their symbols and counts; and the totals behind the estimates."""

    def __init__(self, head: list[tuple[bytes, int]], groups: dict[int, tuple[int, int]], ends: int, tokens: int, types: int):
        own = SYMBOLS - REST - 1
        self.index = {w: k for k, (w, _) in enumerate(head)}
        self.symbol = np.array([k + 1 if k < own else rest_symbol(w) for k, (w, _) in enumerate(head)], np.int32)
        self.log_count = np.log10(np.array([c for _, c in head], float) + 0.5)
        self.tokens, self.types, self.ends = tokens, types, ends
        self.log_total = np.log10(tokens + 0.5 * (types + 1))
        self.log_end = np.log10(ends + 0.5)
        # Of each group: all words but those with a symbol.
        n, v = np.zeros(SYMBOLS), np.zeros(SYMBOLS)
        for g, (a, b) in groups.items():
            n[SYMBOLS - REST + g], v[SYMBOLS - REST + g] = a, b
        for w, c in head[:own]:
            n[rest_symbol(w)] -= c
            v[rest_symbol(w)] -= 1
        self.counts = n.copy()
        self.counts[0] = ends
        for k, (_, c) in enumerate(head[:own]):
            self.counts[k + 1] = c
        self.log_group = np.where(np.arange(SYMBOLS) >= SYMBOLS - REST, np.log10(n + 0.5 * (v + 1)), 0.0)

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token among the frequent words (-1: none) and its symbol."""
        at = np.fromiter(map(self.index.get, tokens, repeat(-1)), np.int64, len(tokens))
        symbols = self.symbol[at] if len(self.symbol) else np.zeros(len(at), np.int32)
        other = np.flatnonzero(at < 0)
        symbols[other] = np.fromiter((rest_symbol(tokens[k]) for k in other.tolist()), np.int32, len(other))
        return at, symbols


def rest_symbol(word: bytes) -> int:
    return SYMBOLS - REST + zlib.crc32(word[-2:]) % REST


def _with_ends(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of documents of so many words, with the end (0) put after each; and where each begins."""
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    out = np.zeros(offsets[-1], np.int32)
    hole = np.ones(len(out), bool)
    hole[offsets[1:] - 1] = False
    out[hole] = symbols
    return out, offsets


def _pack(weights: dict) -> bytes:
    file = io.BytesIO()
    np.savez(file, **weights)
    return file.getvalue()


def _unpack(packed: bytes) -> dict:
    return dict(np.load(io.BytesIO(packed)))


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of weights from many: their mean by the tokens they learnt from."""
    total, n = {}, 0
    for batch in batches:
        for packed, size in zip(batch.column(0), batch.column(1), strict=True):
            n += size.as_py()
            for k, v in _unpack(packed.as_py()).items():
                total[k] = total.get(k, 0) + v.astype(float) * size.as_py()
    if n:
        mean = _pack({k: (v / n).astype(gru.F32) for k, v in total.items()})
        yield pa.RecordBatch.from_arrays([pa.array([mean], pa.binary()), pa.array([n], pa.int64())], names=["weights", "n"])


def fit(docs: DataFrame, lexicon, tokens: int) -> tuple[dict, int]:
    """Weights of the network, learnt from docs (doc_id, text), which hold about `tokens` tokens, and the number it read.

    A first copy learns alone from about PER_COPY tokens; then one copy for every
    PER_COPY tokens goes on from there, each with its own documents.
    """
    spark = docs.sparkSession
    weights = gru.new_weights(CLASSES, WIDTH, HIDDEN, lexicon.value.counts)
    learnt_from = 0
    first = min(1.0, PER_COPY / max(tokens, 1))
    unit = F.pmod(F.xxhash64("doc_id", F.lit("order of learning")), F.lit(1_000_000)) / 1_000_000
    for low, high in ((0.0, first), (first, 1.0)):
        if low >= high:
            break
        copies = max(1, round(tokens * (high - low) / PER_COPY))
        sent = spark.sparkContext.broadcast(_pack(weights))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            own, memory, n = _unpack(sent.value), {}, 0
            for batch in batches:
                for _, texts in blocks(batch.column(0)):
                    split = [words(t) for t in texts]
                    _, symbols = lexicon.value.look_up(list(chain.from_iterable(split)))
                    symbols, offsets = _with_ends(symbols, np.array([len(t) for t in split]))
                    gru.train(own, symbols, offsets, memory)
                    n += len(symbols)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([_pack(own)], pa.binary()), pa.array([n], pa.int64())], names=["weights", "n"])

        chosen = docs.where((unit >= low) & (unit < high)).repartition(copies, "doc_id").select("text")
        learnt = chosen.mapInArrow(learn, "weights binary, n long")
        # The copies meet in about as many tasks as each of those then has rows.
        some = max(1, round(copies**0.5))
        rows = learnt.repartition(some).mapInArrow(_average, "weights binary, n long").collect()
        if rows:
            merged = list(_average(iter([pa.RecordBatch.from_pylist([r.asDict() for r in rows])])))
            weights = _unpack(merged[0].column(0)[0].as_py())
            learnt_from += sum(r.n for r in rows)
        sent.unpersist()
    return weights, learnt_from


def score_documents(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's log10 probability under the model and under plain word counts.

    learn says which rows the model may learn from (null: not). Returns one row for each
    row of docs: doc_id, n_tokens (words and the end), n_known (those counted in
    training), train_tokens, base_score (by counts alone) and score (by the model).

    A null text is an empty one, which still has its end. With nothing to learn from,
    every symbol is equally likely. Repeated rows are scored each; other columns of docs
    are not looked at.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    training = docs.where("learn")
    counts = checkpoint(word_counts(training))
    # Grouped as rest_symbol() groups.
    group = F.crc32(F.substring("word", -2, 2)) % REST
    groups = {r.g: (r.n, r.v) for r in counts.groupBy(group.alias("g")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    head = frequent_words(counts)
    ends = training.count()
    tokens = sum(n for n, _ in groups.values()) + ends
    types = sum(v for _, v in groups.values()) + (ends > 0)
    lexicon = spark.sparkContext.broadcast(Lexicon(head, groups, ends, tokens, types))
    weights = spark.sparkContext.broadcast(fit(training, lexicon, tokens)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        lex, network = lexicon.value, weights.value
        held, tokens_held = [], 0

        def out() -> pa.RecordBatch:
            """The documents held, a row for each."""
            ids, symbols, lengths, known, counted, within = zip(*held, strict=True)
            lengths = np.concatenate(lengths)
            model = gru.score(network, *_with_ends(np.concatenate(symbols), lengths)) / np.log(10)
            rows = row - len(lengths) + np.arange(len(lengths))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(rows),
                    # No word holds a space: these keys match none, and are dealt evenly.
                    pa.array([b" %d" % r for r in rows], pa.binary()),
                    pa.nulls(len(rows), pa.int64()),
                    pa.concat_arrays(ids),
                    pa.array(lengths + 1),
                    pa.array(np.concatenate(known).astype(np.int64) + (lex.ends > 0)),
                    pa.array(np.concatenate(counted) + lex.log_end - (lengths + 1) * lex.log_total),
                    pa.array(model + np.concatenate(within)),
                ],
                names=names,
            )

        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                split = [words(t) for t in texts]
                lengths = np.array([len(t) for t in split])
                flat = list(chain.from_iterable(split))
                del split
                at, symbols = lex.look_up(flat)
                of = np.repeat(np.arange(len(texts)), lengths)
                known = at >= 0
                by_text = lambda x, of=of, n=len(texts): np.bincount(of, weights=x, minlength=n)
                logs = np.where(known, lex.log_count[at], 0.0) if len(lex.log_count) else np.zeros(len(at))
                # Words with a symbol of their own have no share to take within a group.
                within = np.where(symbols >= SYMBOLS - REST, logs, 0.0) - lex.log_group[symbols]
                # A copy of the ids, as a slice would hold on to the whole batch.
                ids = batch.column(0).take(pa.array(np.arange(start, start + len(texts))))
                held.append((ids, symbols, lengths, by_text(known), by_text(logs), by_text(within)))
                rare = np.flatnonzero(~known)
                if len(rare):
                    table = pa.table({"row": row + of[rare], "word": pa.array([flat[k] for k in rare], pa.binary())})
                    table = table.group_by(["row", "word"]).aggregate([([], "count_all")]).combine_chunks()
                    for b in table.to_batches():
                        n = len(b)
                        yield pa.RecordBatch.from_arrays(
                            [b["row"], b["word"], b["count_all"], pa.nulls(n, batch.schema.types[0]), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()), pa.nulls(n, pa.float64())],
                            names=names,
                        )
                row += len(texts)
                tokens_held += len(flat) + len(texts)
                del flat
                if tokens_held >= HELD_TOKENS:
                    yield out()
                    held, tokens_held = [], 0
        if held:
            yield out()

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "word", "times", "doc_id", "n_tokens", "n_known", "base_score", "score"]
    parts = docs.select("doc_id", "text").mapInArrow(
        run, f"row long, word binary, times long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    rare = F.coalesce(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5), F.lit(0.0))
    return (
        parts.join(counts, "word", "left")
        .select("row", "doc_id", "n_tokens", F.coalesce("n_known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0)).alias("n_known"),
                (F.coalesce("base_score", F.lit(0.0)) + rare).alias("base_score"), (F.coalesce("score", F.lit(0.0)) + rare).alias("score"))
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
             F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
