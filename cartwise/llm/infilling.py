"""Fill-in-the-middle: texts cut in three, with the middle moved to the end.

A text is cut between tokens: runs of letters A-Z, and single other characters. To find the n-th token
without going through every text character by character, texts are cut into chunks where a rolling hash of
their last bytes says so, which puts the cuts of a shared passage in the same places in all texts. What a chunk
holds is counted once and remembered by its content. A letter run over a chunk border counts once,
as the counts say on which letters a chunk begins and ends. Sums over chunks then lead to the one
chunk in which a cut lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}
#: Chunks have so many bytes at least and at most; a cut follows one byte in MEAN_BYTES.
LEAST_BYTES, MEAN_BYTES, MOST_BYTES = 64, 512, 4096
#: So many chunks are remembered in each Python worker, 128 MB at most.
REMEMBERED = 32_768
#: Texts are hashed in pieces of this size.
PIECE_BYTES = 1 << 20

_WINDOW = 32
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)
_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_KINDS = bytes(97 if b in _LETTERS else 32 for b in range(256))
_CONTINUED = bytes(range(0x80, 0xC0))


def _candidates(text: bytes) -> Iterator[int]:
    """Ends of characters where the hash of the last 32 bytes says to cut."""
    for start in range(0, len(text), PIECE_BYTES):
        before = min(start, _WINDOW)
        codes = np.frombuffer(text, np.uint8, min(PIECE_BYTES + before, len(text) - start + before), start - before)
        rolled = _GEAR[codes]
        for k in (1, 2, 4, 8, 16):
            # Sums over twice as many bytes from two sums over k.
            rolled[k:] += rolled[:-k] << np.uint32(k)
        ends = np.flatnonzero(rolled[before:] < np.uint32(2**32 // MEAN_BYTES)) + start + 1
        yield from ends.tolist()


def chunks(text: bytes) -> list[bytes]:
    """The text in pieces whose borders depend on nearby bytes alone, never inside a character."""
    out, start = [], 0

    def cut(end: int) -> int:
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        out.append(text[start:end])
        return end

    for end in _candidates(text):
        while end - start > MOST_BYTES:
            start = cut(start + MOST_BYTES)
        if end - start >= LEAST_BYTES:
            start = cut(end)
    while start < len(text):
        start = cut(start + MOST_BYTES)
    return out


@lru_cache(REMEMBERED)
def summary(chunk: bytes) -> tuple[int, int, bool, bool]:
    """Tokens and characters of a chunk, and whether it begins and ends with a letter."""
    kinds = chunk.translate(_KINDS, _CONTINUED)
    return kinds.count(b" ") + len(kinds.split()), len(kinds), kinds[:1] == b"a", kinds[-1:] == b"a"


def _start(chunk: bytes, token: int) -> int:
    """The characters before a token of the chunk."""
    kinds = np.frombuffer(chunk.translate(_KINDS, _CONTINUED), np.uint8)
    begins = kinds == 32
    begins[1:] |= begins[:-1]
    begins[0] = True
    return int(np.flatnonzero(begins)[token])


def places(text: bytes, draws: list[int]) -> tuple[int, list[int]]:
    """Tokens of a text, and the characters before the cut that each draw chooses among the n + 1 cuts."""
    parts = chunks(text)
    counts = [summary(p) for p in parts]
    joined = [False, *(a[3] and b[2] for a, b in zip(counts, counts[1:], strict=False))]
    begun = list(accumulate((c[0] - j for c, j in zip(counts, joined, strict=False)), initial=0))
    chars = list(accumulate((c[1] for c in counts), initial=0))

    def place(cut: int) -> int:
        if cut == begun[-1]:
            return chars[-1]
        k = int(np.searchsorted(begun, cut, "right")) - 1
        return chars[k] + _start(parts[k], cut - begun[k] + joined[k])

    return begun[-1], [place(d % (begun[-1] + 1)) for d in draws]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = []
    for text, *draws in zip(texts.cast(pa.binary()), first.to_pylist(), second.to_pylist(), strict=True):
        n, found = places(text.as_py(), draws)
        rows.append((n, *sorted(found)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3, ["n", "first", "second"])


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four whole numbers below 2**32 that the key and the seed determine; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain_pct: int = 10, suffix_first_pct: int = 20) -> DataFrame:
    """docs with fim_tokens, fim_form, fim_prefix_chars, fim_middle_chars and fim_text; columns named so are replaced.

    Forms are psm (prefix, suffix, middle), spm (suffix, prefix, middle) and plain, the text as it is. The key alone draws
    cuts and form, so repeated rows come out alike. Plain are plain_pct % of the texts, empty and null ones (as an
    empty text), and those that hold one of MARKS; they have null characters. Of the others
    suffix_first_pct % are spm.
    """
    first, second, form, order = draws(F.col(key), seed)
    whole = F.coalesce(text, F.lit(""))
    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= F.contains(whole, F.lit(mark))
    plain = (whole == "") | marked | (form % 100 >= 100 - plain_pct)
    cut = docs.withColumns({
        "cuts of the text": _cuts(whole, first, second),
        "fim_form": F.when(plain, "plain").when(order % 100 < suffix_first_pct, "spm").otherwise("psm"),
    })
    rearranged = F.col("fim_form") != "plain"
    at = lambda name: F.col("cuts of the text")[name]
    piece = lambda start, chars: F.substr(whole, (start + 1).cast("int"), chars.cast("int"))
    prefix = F.concat(F.lit(MARKS["prefix"]), piece(F.lit(0), at("first")))
    suffix = F.concat(F.lit(MARKS["suffix"]), piece(at("second"), F.char_length(whole) - at("second")))
    middle = F.concat(F.lit(MARKS["middle"]), piece(at("first"), at("second") - at("first")))
    return cut.withColumns({
        "fim_tokens": at("n"),
        "fim_prefix_chars": F.when(rearranged, at("first")),
        "fim_middle_chars": F.when(rearranged, at("second") - at("first")),
        "fim_text": F.when(F.col("fim_form") == "psm", F.concat(prefix, suffix, middle)).when(rearranged, F.concat(suffix, prefix, middle)).otherwise(whole),
    }).drop("cuts of the text")


def restore(text: Column, form: Column) -> Column:
    """The text that rearrange() was given, from what it made of it."""
    after = lambda mark: F.substring_index(text, MARKS[mark], -1)
    between = lambda mark, next_mark: F.substring_index(after(mark), MARKS[next_mark], 1)
    psm = F.concat(between("prefix", "suffix"), after("middle"), between("suffix", "middle"))
    spm = F.concat(between("prefix", "middle"), after("middle"), between("suffix", "prefix"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)
