"""Passages of benchmark items inside documents, by Wu-Manber search over words.

A pattern is every run of WINDOW consecutive words of an item, or the whole item if it
is shorter. For patterns of one length, the search looks at the last BLOCK words of a
window: a table says how far the window may move before that block can end a pattern,
so most positions are never looked at. Where the move is zero, a table of pattern endings
names the patterns to compare word by word. All documents of a batch are searched together,
cut into lanes that move independently.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import add_columns, checkpoint

WINDOW, BLOCK, LANE = 10, 3, 512
#: Bytes of benchmark text searched for in one pass over the documents; more takes more passes.
PASS_BYTES = 16 << 20
TABLE_BITS = 20

#: Letters and digits and all bytes beyond ASCII make words; A-Z fold to a-z; the rest separates.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

FOUND = "n_words long, hit_spans array<struct<start:int,end:int>>, items array<string>"


def words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def _mixed(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` words from each start on."""
    h = np.zeros(len(starts), np.uint64)
    for k in range(size):
        h = (h ^ words[starts + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def _hash(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Table index of the `size` words from each start on."""
    return (_mixed(words, starts, size) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


class _Equal:
    """Search tables for patterns of one length, which are places in the words of all items.

    items holds the item of each start. Patterns of the same words become one with several items.
    """

    def __init__(self, words: np.ndarray, size: int, starts: np.ndarray, items: np.ndarray):
        order = np.argsort(_mixed(words, starts, size), kind="stable")
        starts, self.items = starts[order], items[order]
        new = np.ones(len(starts), bool)
        new[1:] = False
        for k in range(size):
            new[1:] |= words[starts[1:] + k] != words[starts[:-1] + k]
        self.owned = np.append(np.flatnonzero(new), len(starts)).astype(np.int32)
        starts = starts[new]
        self.words, self.size, self.block = words, size, min(BLOCK, size)
        self.shift = np.full(1 << TABLE_BITS, size - self.block + 1, np.int16)
        for end in range(self.block, size + 1):  # the last blocks come last, as they allow the least
            last = _hash(words, starts + end - self.block, self.block)
            self.shift[last] = size - end
        self.order = np.argsort(last, kind="stable").astype(np.int32)
        self.starts, self.ending = starts, last[self.order]

    def owners(self, pattern: int) -> list[int]:
        return self.items[self.owned[pattern] : self.owned[pattern + 1]].tolist()

    def find(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, pattern) of every occurrence in a stream of word numbers."""
        back = 1 - self.block
        at = np.arange(self.size - 1, len(stream), LANE)
        stop = np.minimum(at + LANE, len(stream))
        ends = []
        while len(at):
            move = self.shift[_hash(stream, at + back, self.block)]
            ends.append(at[move == 0])
            at = at + np.maximum(move, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        h = _hash(stream, ends + back, self.block)
        low, high = np.searchsorted(self.ending, h), np.searchsorted(self.ending, h, "right")
        times = high - low
        which = np.repeat(low - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum()) if len(times) else low
        starts, which = np.repeat(ends, times) - self.size + 1, self.order[which]
        same = np.ones(len(starts), bool)
        for k in range(self.size):  # column by column, so that few rows are held
            same[same] = stream[starts[same] + k] == self.words[self.starts[which[same]] + k]
        return starts[same], which[same]


class Patterns:
    """The search tables for all items of one pass, made once and sent to the tasks."""

    def __init__(self, items: list[tuple[str | None, bytes]]):
        self.number: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        numbered = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words(text)], np.int32) for _, text in items]
        lengths = np.array([len(own) for own in numbered], np.int64)
        begin = np.cumsum(lengths) - lengths
        stream = np.concatenate([*numbered, np.zeros(0, np.int32)])
        self.tables = []
        for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)).tolist():
            some = np.flatnonzero(lengths >= WINDOW if size == WINDOW else lengths == size)
            times = lengths[some] - size + 1
            first = np.repeat(begin[some] - (np.cumsum(times) - times), times)
            starts = (first + np.arange(times.sum())).astype(np.int32)
            self.tables.append(_Equal(stream, size, starts, np.repeat(some, times).astype(np.int32)))

    def search(self, texts: list[bytes]) -> list[pa.Array]:
        """Columns of FOUND for a block of texts."""
        split = [words(t) for t in texts]
        lengths = np.array([len(t) for t in split], np.int64)
        # A word of no item is 0; so is the gap between two texts, which nothing can match.
        gap = [b""]
        flat = list(chain.from_iterable(chain(t, gap) for t in split))
        stream = np.fromiter(map(self.number.get, flat, repeat(0)), np.int32, len(flat))
        begin = np.concatenate([[0], np.cumsum(lengths + 1)])
        edge = np.zeros(len(stream) + 1, np.int32)
        found: dict[int, set[str]] = defaultdict(set)
        for table in self.tables:
            starts, which = table.find(stream)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + table.size, -1)
            for doc, p in set(zip((np.searchsorted(begin, starts, "right") - 1).tolist(), which.tolist(), strict=True)):
                found[doc].update(name for k in table.owners(p) if (name := self.names[k]) is not None)
        hit = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
        turn = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        spans: list[list[dict]] = [[] for _ in texts]
        for (a, b), doc in zip(turn.tolist(), (np.searchsorted(begin, turn[:, 0], "right") - 1).tolist(), strict=True):
            spans[doc].append({"start": a - int(begin[doc]), "end": b - int(begin[doc])})
        return [
            pa.array(lengths),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            pa.array([sorted(found.get(k, ())) for k in range(len(texts))], pa.list_(pa.string())),
        ]


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """docs with n_words, hit_spans (word ranges, end exclusive) and items (ids, sorted as strings).

    hit_spans are the words inside any occurrence of a pattern; items are those with an
    occurring pattern. Null and empty texts have no words and match nothing, items without an id
    count in hit_spans alone, and rows of docs are kept one for one. Columns of docs with the
    names of new ones are replaced. A benchmark of more than PASS_BYTES is searched for
    in several passes, each of which sends the tables for that much text to the tasks.
    """
    spark = docs.sparkSession
    named = benchmark.select(F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(size // PASS_BYTES) + 1
    for k in range(passes):
        part = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k)
        sent = spark.sparkContext.broadcast(Patterns([(r.id, r.text.encode()) for r in part.collect()]))
        if k == 0:
            docs = add_columns(docs, text, FOUND, lambda sent=sent: sent.value.search)
            continue
        docs = docs.withColumnsRenamed({"hit_spans": "hit_spans before", "items": "items before"})
        docs = add_columns(docs, text, FOUND, lambda sent=sent: sent.value.search)
        docs = docs.withColumns({
            "hit_spans": F.concat("hit_spans before", "hit_spans"),
            "items": F.array_sort(F.array_union("items before", "items")),
        }).drop("hit_spans before", "items before")
        docs = checkpoint(docs)
    return docs


def hit_words(spans: str = "hit_spans") -> Column:
    """Number of words in the ranges, counted once where ranges of several passes overlap."""
    ranges = F.array_sort(spans)
    step = lambda s, r: F.struct(
        (s["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], s["to"]))).cast("long").alias("n"),
        F.greatest(s["to"], r["end"]).alias("to"),
    )
    return F.aggregate(ranges, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")), step, lambda s: s["n"])
