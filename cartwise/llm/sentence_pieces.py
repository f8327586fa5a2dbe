"""SentencePiece encoding and decoding by weighted finite-state transducers.

A model file is compiled into two transducers. The normaliser rewrites characters and
marks spaces; the piece transducer reads characters and writes piece ids, or the bytes of a
character that no piece has. Composed with a text, it gives a lattice of all its
segmentations, and the path of least total weight is the encoding.

In a unigram model a piece weighs its negative log probability. A byte-pair model has no such
weights, but a rule: pieces a and b may stand side by side only if merging the
characters of ab gives back a and b. Each state of that transducer remembers the last
piece, steps that break the rule weigh infinitely much, and exactly one path is left.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import add_columns

SPACE = "▁"
#: Numbers that the model file format gives to kinds of pieces and of models.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, PAIRS = 1, 2
#: An unknown character weighs so much more than the rarest piece.
UNKNOWN_WEIGHT = 10.0
#: Chunks of text whose encoding a task remembers, and their length at most; a full memory starts anew.
REMEMBERED, LONGEST = 250_000, 64
#: Pairs of pieces known to keep or break the rule.
PAIRS_REMEMBERED = 250_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, message[at : at + size]
        at += size


def character_rules(packed: bytes) -> dict[str, str]:
    """What a normaliser's packed character map replaces, and by what.

    The map is a double-array trie over UTF-8 bytes, whose leaves point into a list of
    null-terminated replacements.
    """
    if not packed:
        return {}
    size = struct.unpack_from("<I", packed)[0]
    units = np.frombuffer(packed, "<u4", size // 4, 4).tolist()
    targets = packed[4 + size :]
    below = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
    rules = {}
    walk = [(below(units[0]), b"")]
    while walk:
        base, read = walk.pop()
        for byte in range(1, 256):
            at = base ^ byte
            if at >= len(units) or units[at] & 0x800000FF != byte:
                continue
            source, child = read + bytes([byte]), at ^ below(units[at])
            if units[at] >> 8 & 1:
                start = units[child] & 0x7FFFFFFF
                rules[source.decode(errors="replace")] = targets[start : targets.index(0, start)].decode()
            walk.append((child, source))
    return rules


class Transducers:
    """A compiled model."""

    def __init__(self, model: bytes, remembered: int = REMEMBERED):
        self.remembered = remembered
        self.pieces: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.output: list[bytes] = []
        scores, self.unknown = [], 0
        kind, rules, prefix, trim = UNIGRAM, b"", 1, 1
        for field, value in _fields(model):
            if field == 1:
                own = dict(_fields(value))
                text, what, name = own[1].decode(), own.get(3, 1), len(scores)
                scores.append(struct.unpack("<f", own[2])[0] if 2 in own else 0.0)
                written = b"" if what == CONTROL else text.replace(SPACE, " ").encode()
                if what == USER_DEFINED:
                    raise ValueError(f"user-defined piece {text!r}: such models are not supported")
                if what == BYTE:
                    self.bytes[int(text, 16) if text[0] != "<" else int(text[3:5], 16)] = name
                    written = bytes([int(text[3:5], 16)])
                elif what == UNKNOWN:
                    self.unknown, written = name, " ⁇ ".encode()
                elif what != CONTROL:
                    self.pieces[text] = name
                self.output.append(written)
            elif field == 2:
                kind = dict(_fields(value)).get(3, UNIGRAM)
            elif field == 3:
                own = dict(_fields(value))
                rules, prefix, trim = own.get(2, b""), own.get(3, 1), own.get(4, 1)
        if kind not in (UNIGRAM, PAIRS):
            raise ValueError("only unigram and byte-pair models are supported")
        self.by_pairs, self.prefix, self.trim = kind == PAIRS, bool(prefix), bool(trim)
        self.rules = character_rules(rules)
        self.rewrite = re.compile("|".join(map(re.escape, sorted(self.rules, key=len, reverse=True)))) if self.rules else None
        self.scores, self.text = scores, {v: k for k, v in self.pieces.items()}
        # What may follow the characters read so far: the piece they then make, or -1, and what may follow those.
        self.begun: dict[str, list] = {}
        for p, name in self.pieces.items():
            after = self.begun
            for character in p:
                step = after.setdefault(character, [-1, {}])
                after = step[1]
            step[0] = name
        self.longest = max(map(len, self.pieces), default=0)
        # Characters that each piece reads; the last is for -1, an unknown character.
        self.lengths = [len(self.text.get(k, "")) for k in range(len(scores))] + [1]
        self.unknown_weight = UNKNOWN_WEIGHT - min((scores[k] for k in self.pieces.values()), default=0.0)
        # Where no piece holds a space after another character, words are encoded one by one.
        apart = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s:.+)").findall
        self.known: dict[str, bytes] = {}
        self.side_by_side: dict[int, bool] = {}
        self.histories: dict[int, tuple | None] = {}

    def normalise(self, text: str) -> str:
        if self.rewrite:
            text = self.rewrite.sub(lambda m: self.rules[m[0]], text)
        if self.trim:
            text = re.sub(" +", " ", text).strip(" ")
        return (" " * self.prefix + text).replace(" ", SPACE) if text else ""

    def _history(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds a piece: the score of each merge, and the first and last part before each.

        The pair with the best score is merged first, the leftmost of equals. None if the
        merges end in several parts.
        """
        if piece not in self.histories:
            parts = list(self.text[piece])
            scores, firsts, lasts = [], [parts[0]], [parts[-1]]
            while len(parts) > 1:
                score, at = max(((self.scores[k], -i) for i in range(len(parts) - 1) if (k := self.pieces.get(parts[i] + parts[i + 1])) is not None), default=(0.0, 1))
                if at == 1:
                    break
                parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
                scores.append(score)
                firsts.append(parts[0])
                lasts.append(parts[-1])
            self.histories[piece] = (scores + [-inf], firsts, lasts) if len(parts) == 1 else None
        return self.histories[piece]

    def _may_follow(self, before: int, piece: int) -> bool:
        """The rule of byte-pair models; before is -1 at the beginning and after unknown characters."""
        right = self._history(piece)
        if before < 0 or right is None:
            return right is not None
        # Both pieces are built as if alone until a pair across their border scores best.
        (left_scores, _, lasts), (right_scores, firsts, _) = self._history(before), right
        i = j = 0
        while True:
            a, b = left_scores[i], right_scores[j]
            across = self.pieces.get(lasts[i] + firsts[j])
            if across is not None and self.scores[across] > a and self.scores[across] >= b:
                return False
            if a == b == -inf:
                return True
            if a >= b:
                i += 1
            else:
                j += 1

    def _read(self, chunk: str, at: int) -> list[int]:
        """Pieces that begin at a position, the shortest first."""
        found = []
        after = self.begun
        for character in chunk[at : at + self.longest]:
            step = after.get(character)
            if step is None:
                break
            piece, after = step
            if piece >= 0:
                found.append(piece)
        return found

    def shortest_path(self, chunk: str) -> list[int]:
        """Piece ids on the lightest path through the lattice of a normalised chunk."""
        steps = self._only_path(chunk) if self.by_pairs else self._lightest(chunk)
        path, at = [], 0
        for piece in steps:
            if piece >= 0:
                path.append(piece)
                at += len(self.text[piece])
                continue
            if self.bytes:
                path.extend(self.bytes[b] for b in chunk[at].encode())
            elif not path or path[-1] != self.unknown:
                path.append(self.unknown)
            at += 1
        return path

    def _only_path(self, chunk: str) -> list[int]:
        """The one path without an infinite weight, tried from the longest pieces on; -1: an unknown character.

        Which steps may follow depends on the position and the last piece alone, so a pair
        of them that led nowhere is not tried again.
        """
        size, count, lengths, known = len(chunk), len(self.scores), self.lengths, self.side_by_side
        before, at, options = -1, 0, self._read(chunk, 0) or [-1]
        path, dead = [], set()
        while at < size:
            while options:
                piece = options.pop()
                end = at + lengths[piece]
                if dead and (end, piece) in dead:
                    continue
                if piece >= 0:
                    pair = before * count + piece
                    allowed = known.get(pair)
                    if allowed is None:
                        allowed = known[pair] = self._may_follow(before, piece)
                    if not allowed:
                        continue
                path.append((before, at, options))
                before, at = piece, end
                options = (self._read(chunk, end) or [-1]) if end < size else []
                break
            else:
                dead.add((at, before))
                before, at, options = path.pop()
        if len(known) > PAIRS_REMEMBERED:
            known.clear()
        return [step[0] for step in path[1:]] + [before] if path else []

    def _lightest(self, chunk: str) -> list[int]:
        """The path of least total weight; -1: an unknown character."""
        weight, last = [0.0] + [inf] * len(chunk), [-1] * (len(chunk) + 1)
        for at in range(len(chunk)):
            pieces = self._read(chunk, at)
            for piece in pieces if pieces and len(self.text[pieces[0]]) == 1 else [-1, *pieces]:
                end = at + (len(self.text[piece]) if piece >= 0 else 1)
                new = weight[at] + (-self.scores[piece] if piece >= 0 else self.unknown_weight)
                if new < weight[end]:
                    weight[end], last[end] = new, piece
        path, at = [], len(chunk)
        while at:
            path.append(last[at])
            at -= len(self.text[last[at]]) if last[at] >= 0 else 1
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        out = []
        known = self.known
        for chunk in self.chunks(self.normalise(text)):
            ids = known.get(chunk)
            if ids is None:
                ids = np.array(self.shortest_path(chunk), "<i4").tobytes()
                if len(chunk) <= LONGEST:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[chunk] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), "<i4")

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.output[k] for k in ids]).decode(errors="replace")
        return text[1:] if self.prefix and text[:1] == " " else text

    def encode_block(self, texts: list[bytes]) -> list[pa.Array]:
        found = [self.encode(t.decode(errors="replace")) for t in texts]
        ends = np.cumsum([0, *map(len, found)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load(path: str, remembered: int = REMEMBERED) -> Transducers:
    """The compiled transducers of a .model file, read where the application runs.

    remembered is the number of chunks whose encoding each Python worker keeps: 250,000 take some 100 MB.
    """
    return Transducers(Path(path).read_bytes(), remembered)


def encode(docs: DataFrame, model: Transducers, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """docs with the piece ids of each text (array<int>); null and empty texts have none.

    Rows stay one for one, and repeated rows get equal ids. A column named as the new
    one is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, f"`{into}` array<int>", lambda: sent.value.encode_block)


def decode(docs: DataFrame, model: Transducers, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """docs with the text of each list of piece ids; null and empty lists give an empty text.

    Gives back any text that the normaliser leaves as it is, unless it holds the character that
    marks spaces, which becomes a space.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([sent.value.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in column], pa.string())

    return docs.withColumn(into, text_of(ids))
