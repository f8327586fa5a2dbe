"""Near-duplicates by 64-bit SimHash fingerprints and a generalised pigeonhole search.

Fingerprints that differ in at most `distance` bits are linked. The bits are dealt into
parts, correlated ones together, and part i gets a threshold t[i] such that
sum(t[i] + 1) = distance + 1: two linked fingerprints then differ in at most t[i] bits of
some part i. How many parts and which thresholds is chosen by dynamic programming over
the comparisons that a sample of the fingerprints lets expect; the choice
changes the cost, never the result. A part is probed through its value with t[i] bits masked,
for every choice of those bits; fingerprints that meet there are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import add_columns, checkpoint
from cartwise.llm.components import components

BITS = 64
#: About so many fingerprints serve to plan the parts and thresholds.
SAMPLE = 2048
#: What making, sending and sorting one probe costs, in comparisons.
PROBE_COST = 100
#: Fingerprints of one probe value compared in one group; more are split into pairs of cells.
CELL = 4096

#: For each value of a byte, its bits from the lowest.
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """Bits set in over half the XXH64 values (seed 42) of the runs of `shingle` words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    if len(words) <= shingle:
        spans = [(0, len(joined))]
    else:
        spans = zip((ends - sizes)[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    of = xxhash.xxh64_intdigest
    hashes = np.array([of(joined[a:b], 42) for a, b in spans], np.uint64)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """docs with the fingerprint of each text as a long; null and empty texts have 0."""

    def make():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, text, "fingerprint long", make)


def plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each part to probe, for `total` fingerprints like those of the sample."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred**2).mean(0)) + 1e-9
    tied = np.abs(centred.T @ centred / max(len(bits), 1)) / scale[:, None] / scale
    best: tuple[float, list] = (np.inf, [])
    for parts in range(1, distance + 2):
        left, groups = set(range(BITS)), []
        for k in range(parts):
            size = -(-len(left) // (parts - k))
            own = [max(left, key=lambda b: tied[b, sorted(left)].sum())]
            left.discard(own[0])
            while len(own) < size:
                own.append(max(left, key=lambda b: tied[b, own].sum()))
                left.discard(own[-1])
            groups.append(sorted(own))
        # least[s]: the lowest cost of the parts so far whose thresholds + 1 sum to s.
        least: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for own in groups:
            x = bits[:, own]
            apart = np.rint(x.sum(1)[:, None] + x.sum(1) - 2 * x @ x.T).astype(int)[np.triu_indices(len(x), 1)]
            seen = np.bincount(apart, minlength=len(own) + 1) / max(len(apart), 1)
            # As likely as chance at least, where the sample is too small to show any.
            share = np.maximum(seen, [comb(len(own), d) / 2.0 ** len(own) for d in range(len(own) + 1)])
            step: dict[int, tuple[float, list]] = {}
            for s, (cost, chosen) in least.items():
                for t in range(-1, distance + 1 - s):
                    probes = total * comb(len(own), t) if t >= 0 else 0
                    pairs = total**2 / 2 * sum(share[d] * comb(len(own) - d, t - d) for d in range(min(t, len(own)) + 1))
                    new = cost + probes * PROBE_COST + pairs
                    if new < step.get(s + t + 1, (np.inf,))[0]:
                        step[s + t + 1] = (new, chosen + [(own, t)] * (t >= 0))
            least = step
        if distance + 1 in least and least[distance + 1][0] < best[0]:
            best = least[distance + 1]
    return best[1]


def _masks(parts: list[tuple[list[int], int]]) -> list[int]:
    """For every part and every choice of its bits to leave out, the mask of the others, as signed longs."""
    out = []
    for own, threshold in parts:
        for hidden in combinations(own, min(threshold, len(own))):
            mask = sum(1 << b for b in own if b not in hidden)
            out.append(mask - (1 << 64) if mask >> 63 else mask)
    return out


def _sweep(values: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """(value, smallest value connected to it) for those of distinct values that are linked to any.

    Each value reached is compared with those not yet reached, so that a crowd of near
    copies costs little more than one pass.
    """
    rest = np.sort(values)
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        front = [root]
        reached = []
        while front and len(rest):
            near = np.bitwise_count(rest ^ front.pop()) <= distance
            new = rest[near]
            if len(new):
                rest = rest[~near]
                front.extend(new)
                reached.extend(new)
        for v in reached:
            yield v, root


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, out = None, [], []

        def close() -> None:
            values = np.concatenate(held)
            if len(values) == 2:
                if np.bitwise_count(values[0] ^ values[1]) <= distance:
                    out.append(values[::-1])
            elif len(values) > 2:
                out.extend(_sweep(values, distance))

        def edges() -> pa.RecordBatch:
            both = np.array(out, np.uint64).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, k]) for k in (0, 1)], names=["a", "b"])

        # Rows come sorted by their group: it may span batches.
        for batch in batches:
            group = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)  # bits of a negative number count otherwise
            starts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                if b > a:
                    if held and group[a] != key:
                        close()
                        held = []
                    key = group[a]
                    held.append(values[a:b])
            if out:
                yield edges()
                out = []
        if held:
            close()
        if out:
            yield edges()

    return run


def links(distinct: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) that connect all of the distinct fingerprints within `distance` bits of each other.

    They span the same components as all such pairs, but number fewer than the
    fingerprints met at each probe.
    """
    total = distinct.count()
    if total < 2:
        return distinct.where("false").select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    drawn = F.pmod(F.xxhash64("fingerprint"), F.lit(total)) < SAMPLE
    sample = sorted(r.fingerprint for r in distinct.where(drawn).collect())
    masks = _masks(plan(np.array(sample, np.int64).view(np.uint64), total, distance))
    probes = distinct.select("fingerprint", F.posexplode(F.array([F.lit(m) for m in masks])).alias("probe", "mask"))
    # Groups are told apart by a hash: should two share one, more is compared and nothing missed.
    probes = probes.select("fingerprint", F.xxhash64("probe", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("met"))
    crowds = probes.groupBy("met").count().where(F.col("count") > CELL).select("met", F.ceil(F.col("count") / CELL).alias("cells"))
    cell = F.pmod(F.xxhash64("fingerprint", F.lit("cell")), F.col("cells"))
    split = (
        probes.join(crowds, "met", "left")
        .select("fingerprint", "met", F.explode(F.when(F.col("cells").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))).alias("other"), cell.alias("own"))
        .select(F.when(F.col("other").isNull(), F.col("met")).otherwise(F.xxhash64("met", F.least("own", "other"), F.greatest("own", "other"))).alias("met"), "fingerprint")
    )
    return split.repartition("met").sortWithinPartitions("met").mapInArrow(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint long, component_id) for every row of docs.

    component_id is the smallest id that links of at most `distance` bits reach, the
    row's own included. Null and empty texts have fingerprint 0 and link like any
    other. A null id takes part but names no component unless no other id is there.
    """
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = checkpoint(fingerprints(slim, "text", shingle).drop("text"))
    first = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    tied = components(links(first.select("fingerprint"), distance))
    roots = first.join(tied.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    names = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
