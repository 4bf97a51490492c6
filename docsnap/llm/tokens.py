"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary and merges come from a ``tokenizers`` JSON file.  Each worker
remembers the ids of the chunks between single spaces that it has met, since a
corpus repeats most of its words; only new words are merged.

New short words are merged side by side in one contiguous array of parts and
one of ranks, where a word's row has the rank of each pair of neighbours.  Each
step scans every row for its least rank, deletes the boundary inside that pair
and refreshes the ranks to its left and right.  Words longer than ``SHORT``
bytes use a heap instead of scanning.
"""

from __future__ import annotations

import gc
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import sha256

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space after other white space belongs to a longer run, which is split whole.
RUN = regex.compile(r"\s ")
SHORT = 64
# Characters of text that are looked up together.
TOGETHER = 400_000
# Chunks in a generation of those that a worker remembers.
REMEMBERED = 700_000
NEVER = 1 << 30


def byte_letters() -> dict[int, str]:
    """The visible letter that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Recent:
    """A dictionary that forgets entries not used for long: when it is full its
    entries become the older generation, from which used ones are taken back."""

    def __init__(self) -> None:
        self.young: dict[str, str] = {}
        self.old: dict[str, str] = {}

    def get(self, key: str) -> str | None:
        if (value := self.young.get(key)) is None and (value := self.old.get(key)) is not None:
            self.young[key] = value
        return value

    def update(self, more: dict[str, str]) -> None:
        if len(self.young) > REMEMBERED:
            self.old, self.young = self.young, {}
        self.young.update(more)


@dataclass
class Encoder:
    """A tokenizer: the ids of single bytes, the mergeable pairs in order (as
    sorted keys with their ranks), the id that each merge gives, the bytes of
    all ids in a row with their starts, and special strings."""

    single: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    spoken: np.ndarray
    starts: np.ndarray
    names: list[str]
    special: dict[str, int]
    chunks: Recent = field(default_factory=Recent)
    long: dict[int, int] | None = None

    @classmethod
    def from_json(cls, text: str) -> Encoder:
        spec = json.loads(text)
        vocab = spec["model"]["vocab"]
        letters = byte_letters()
        back = {letter: b for b, letter in letters.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges], np.int64)
        order = np.argsort(pairs)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spoken = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            spoken[i] = token.encode() if token in special else bytes(map(back.__getitem__, token))
        for token, i in special.items():
            spoken[i] = token.encode()
        return cls(np.array([vocab[letters[b]] for b in range(256)]), pairs[order], order,
                   np.array([vocab[a + b] for a, b in merges]), np.frombuffer(b"".join(spoken), np.uint8),
                   np.cumsum([0, *map(len, spoken)]), [*map(str, range(len(spoken)))], special)

    def encode(self, texts: list[str]) -> Iterator[str]:
        """The ids of each text in decimal, joined by commas."""
        group, size = [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size > TOGETHER:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def decode(self, ids: str) -> str:
        """The text of comma-joined ids; bytes that are not UTF-8 are replaced."""
        if not ids:
            return ""
        tokens = np.fromstring(ids, np.int64, sep=",")
        starts, sizes = self.starts[tokens], self.starts[tokens + 1] - self.starts[tokens]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.spoken[places].tobytes().decode("utf-8", "replace")

    def _group(self, texts: list[str]) -> Iterator[str]:
        cut = [[self._cut(part) for part in self._parts(text)] for text in texts]
        # The few chunks of a group fit a processor's cache, unlike all known ones.
        chunks: set[str] = set()
        for parts in cut:
            for _, rest in parts:
                chunks.update(rest)
        heads = {w for parts in cut for head, _ in parts if isinstance(head, list) for w in head}
        ids_of = self._look_up(chunks)
        first = self._learn(list(heads))
        for parts in cut:
            ids: list[str] = []
            for head, rest in parts:
                ids += [str(head)] if isinstance(head, int) else map(first.__getitem__, head)
                ids += map(ids_of.__getitem__, rest)
            yield ",".join(ids)

    def _look_up(self, chunks: set[str]) -> dict[str, str]:
        """The ids of each chunk, which a space precedes."""
        young, mixed, new = self.chunks.young.get, {}, set()
        found = {chunk: ids for chunk in chunks if (ids := young(chunk)) is not None}
        for chunk in chunks - found.keys():
            if (ids := self.chunks.get(chunk)) is not None:
                found[chunk] = ids
            elif chunk.isalpha():
                new.add(" " + chunk)
            else:
                mixed[chunk] = WORDS.findall(" " + chunk)
        pieces = {w: self.chunks.get(w[1:]) if w[0] == " " else None for words in mixed.values() for w in words}
        new.update(w for w, ids in pieces.items() if ids is None)
        learned = self._learn(list(new))
        fresh = {w[1:]: ids for w, ids in learned.items() if w[0] == " "}
        pieces.update((w, learned[w]) for w, ids in pieces.items() if ids is None)
        fresh.update((chunk, ",".join([pieces[w] for w in words])) for chunk, words in mixed.items())
        self.chunks.update(fresh)
        found.update(fresh)
        return found

    def _parts(self, text: str) -> list[str | int]:
        """The text between special strings, and the ids of those strings."""
        if not any(s in text for s in self.special):
            return [text]
        either = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        return [self.special[p] if i % 2 else p for i, p in enumerate(regex.split(f"({either})", text))]

    def _cut(self, part: str | int) -> tuple[list[str] | int, list[str]]:
        """The words of the first chunk, and the chunks that follow a space.  A
        single space always starts a word, so the text can be cut there."""
        if isinstance(part, int):
            return part, []
        if RUN.search(part):
            return WORDS.findall(part), []
        first, *rest = part.split(" ")
        return WORDS.findall(first), rest

    def _learn(self, words: list[str]) -> dict[str, str]:
        """The ids of words, merged anew."""
        ids: dict[str, str] = {}
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.array([len(c) for c in coded], np.int64)
        low = 0
        for high in (4, 8, 12, 16, 24, 32, SHORT):  # words of like length share an array
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            if len(rows):
                flat = np.frombuffer(b"".join([coded[i].ljust(high, b"\0") for i in rows]), np.uint8)
                parts = np.where(np.arange(high) < sizes[rows, None], self.single[flat.reshape(-1, high)], -1)
                self._scan([words[i] for i in rows], parts, ids)
        for i in np.flatnonzero(sizes > SHORT):
            ids[words[i]] = ",".join(map(str, self._heap(self.single[list(coded[i])].tolist())))
        return ids

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right  # negative, and so unknown, beside a missing part
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NEVER)

    def _scan(self, words: list[str], parts: np.ndarray, found: dict[str, str]) -> None:
        """Merge words side by side; all that still change lose one part a step."""
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        names, names_of = np.arange(len(words)), self.names
        while len(names):
            row = np.arange(len(names))
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(names), np.int64)
            least = ranks[row, at] if ranks.shape[1] else np.full(len(names), NEVER)
            done = least == NEVER
            for i, ids in zip(names[done].tolist(), parts[done].tolist(), strict=True):
                found[words[i]] = ",".join([names_of[p] for p in ids if p >= 0])
            names, parts, ranks, at, least = (x[~done] for x in (names, parts, ranks, at, least))
            row, width = np.arange(len(names)), parts.shape[1] - 1
            parts[row, at] = self.merged[least]
            parts = parts[np.arange(width + 1) != at[:, None] + 1].reshape(len(names), width)
            ranks = ranks[np.arange(width) != at[:, None]].reshape(len(names), width - 1) if width else ranks
            right = at < width - 1
            ranks[row[right], at[right]] = self._rank(parts[row[right], at[right]], parts[row[right], at[right] + 1])
            left = at > 0
            ranks[row[left], at[left] - 1] = self._rank(parts[row[left], at[left] - 1], parts[row[left], at[left]])

    def _heap(self, parts: list[int]) -> list[int]:
        """The same merges for a long word, in n log n steps."""
        size = len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        rank_of = dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True)) if self.long is None else self.long
        self.long = rank_of

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                pair = parts[at], parts[after[at]]
                if (rank := rank_of.get(pair[0] << 32 | pair[1])) is not None:
                    heapq.heappush(heap, (rank, at, *pair))

        for at in range(size - 1):
            offer(at)
        while heap:
            rank, at, left, right = heapq.heappop(heap)
            if parts[at] != left or after[at] >= size or parts[after[at]] != right:
                continue
            gone = after[at]
            parts[at], parts[gone], after[at] = int(self.merged[rank]), -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            offer(at)
            offer(before[at])
        return [p for p in parts if p >= 0]


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles: encoding makes none, and the
    search would go through all remembered chunks again and again."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


@lru_cache(maxsize=2)
def _encoder(text: str) -> Encoder:
    return Encoder.from_json(text)


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer; by default ``byte_bpe_50k.json`` in the
    folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_ids(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` with the column ``ids``: the token ids of ``text`` in decimal,
    joined by commas.  Null and empty texts have the empty string."""
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("string")
    def encoded(texts):
        import pandas as pd

        with no_cycle_search():
            return pd.Series(list(_encoder(model.value).encode(texts)), dtype=object)

    return docs.withColumn("ids", encoded(F.coalesce("text", F.lit(""))))


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every text and decode it again.  Returns, for each row of
    ``docs``: doc_id, n_tokens, ids_sha256 (of the comma-joined ids) and
    decoded_sha256 (of the decoded text).  Null texts count as empty ones."""
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts):
        import pandas as pd

        encoder, rows = _encoder(model.value), []
        with no_cycle_search():
            for ids in encoder.encode(texts):
                decoded = encoder.decode(ids)
                rows.append((ids.count(",") + 1 if ids else 0, sha256(ids.encode()).hexdigest(),
                             sha256(decoded.encode("utf-8")).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("t")).select("doc_id", "t.*")
