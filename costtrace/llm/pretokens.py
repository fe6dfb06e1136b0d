"""Byte-level BPE pre-tokens of whole batches, and their ids.

A byte-level tokenizer first splits a text by a fixed pattern and then merges
bytes inside each piece.  Pieces repeat a lot, so they are found for a whole
batch at once with arrays, and each distinct piece is merged only once.
"""

from __future__ import annotations

import base64
import hashlib
import json
from array import array
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from costtrace.llm.textarrays import RollingHash, text_bytes

#: The split pattern of the vocabularies: contractions, letters, numbers, other marks, white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OTHER, LETTER, NUMBER, SPACE = range(4)


@cache
def character_kinds() -> np.ndarray:
    """Kind of every code point: letter, number, white space or other."""
    kinds = np.zeros(0x110000, np.uint8)
    for begin in range(0, len(kinds), 4096):
        if 0xD800 <= begin < 0xE000:  # surrogates are no characters
            continue
        some = "".join(map(chr, range(begin, begin + 4096)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, some):
                kinds[begin + m.start(): begin + m.end()] = kind
    return kinds


class Pieces:
    """Where the split pattern's matches lie in a batch of texts, with a hash of each."""

    def __init__(self, column: pa.Array):
        self.raw, self.bounds = text_bytes(column)
        lead = (self.raw & 0xC0) != 0x80
        code = np.frombuffer(self.raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.append(np.flatnonzero(lead), len(self.raw))  # byte of each character
        kind = character_kinds()[code]
        n = len(code)
        edge = np.zeros(n + 1, bool)  # texts start here
        edge[np.searchsorted(at, self.bounds)] = True
        cut = edge.copy()
        if n:
            cut[1:-1] |= kind[1:] != kind[:-1]
            # The last white space before a word goes its own way: a blank joins the word.
            space, runs_on = kind == SPACE, np.append(~edge[1:-1] & (kind[1:] != SPACE), False)
            last = np.flatnonzero(space & runs_on)
            cut[last] = True
            cut[last[code[last] == 32] + 1] = False
            # An apostrophe that is a piece by itself takes s, t, re, ve, m, ll or d along.
            quote = np.flatnonzero((code[:-1] == 39) & (kind[1:] == LETTER) & ~edge[1:-1] & cut[:-2] & cut[1:-1])
            a = code[quote + 1]
            two = quote + 2 < n
            b = np.where(two & ~edge[np.minimum(quote + 2, n)], code[np.minimum(quote + 2, n - 1)], 0)
            one = np.isin(a, [ord(c) for c in "stmd"])
            pair = ((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))
            cut[quote[one | pair] + 1] = False
            cut[quote[one] + 2] = True
            cut[quote[pair] + 3] = True
        cut[n] = True
        start = np.flatnonzero(cut)
        self.start, self.end = at[start[:-1]], at[start[1:]]
        self.first = np.searchsorted(self.start, self.bounds)
        self.hash = RollingHash(self.raw).of(self.start, self.end)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, an occurrence, and for each piece its place among them)."""
        return np.unique(self.hash, return_index=True, return_inverse=True)


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, read once by the caller and sent to the tasks."""

    name: str
    ranks: dict[bytes, int]

    def encoder(self) -> PieceEncoder:
        """This Python process's encoder; tasks that follow each other share it."""
        if self.name not in _encoders:
            _encoders[self.name] = PieceEncoder(self.ranks)
        return _encoders[self.name]


_encoders: dict[str, PieceEncoder] = {}


def read_ranks(path: str) -> Vocabulary:
    """A .tiktoken file: one base64 token and its id a line."""
    with open(path, "rb") as file:
        lines = file.read()
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
    return Vocabulary(hashlib.sha256(lines).hexdigest(), ranks)


def read_tokenizer(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer.json whose ids follow the order of its merges.

    Special tokens have no ranks: their strings in a text are ordinary text.
    """
    with open(path, "rb") as file:
        content = file.read()
    parsed = json.loads(content)
    special = {t["content"] for t in parsed["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(b): b for b in plain}
    shown |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocab = parsed["model"]["vocab"]
    merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)]
              for m in parsed["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids don't follow the merges, so they can't serve as ranks")
    ranks = {bytes(shown[c] for c in token): i for token, i in vocab.items() if token not in special}
    return Vocabulary(hashlib.sha256(content).hexdigest(), ranks)


class PieceEncoder:
    """Ids of pieces; those met before come from a table of bounded size."""

    def __init__(self, ranks: dict[bytes, int], most: int = 400_000):
        self.coding = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[int, bytes] = {}
        self.most = most

    def encode(self, piece: bytes) -> bytes:
        """Ids of one piece as 32-bit integers."""
        return array("I", self.coding.encode_ordinary(piece.decode())).tobytes()

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts end to end, where each text's start, plus the end)."""
        pieces = Pieces(column)
        value, sample, place = pieces.distinct()
        if len(self.known) > self.most:
            self.known.clear()
        known, data = self.known, pieces.raw.tobytes()
        ids = [known.get(h) for h in value.tolist()]
        new = np.array([i for i, x in enumerate(ids) if x is None], np.int64)
        for i, h, start, end in zip(new.tolist(), value[new].tolist(), pieces.start[sample[new]].tolist(),
                                    pieces.end[sample[new]].tolist()):
            ids[i] = known[h] = self.encode(data[start:end])
        return assemble(ids, place, pieces.first)


def assemble(ids: list[bytes], place: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the ids of each piece at its place; `first` is each text's first piece, plus their count."""
    length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    begin = np.cumsum(length) - length
    count = length[place]
    ends = np.concatenate(([0], np.cumsum(count)))
    take = np.repeat(begin[place] - ends[:-1], count) + np.arange(ends[-1])
    return flat[take], ends[first]
