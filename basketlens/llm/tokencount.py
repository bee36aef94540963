"""Token counts of a byte-pair vocabulary by a finite-state transducer.

The merge rules compile into a deterministic transducer over bytes. Its state holds the
places where the next token may begin, each with the token before it; a transition emits
the change in the number of tokens. States are made when first reached.

A text is cut into chunks at any character. Each chunk becomes a state map: the tokens
between its first and last sure boundary (a character before white space), and the open ends
on both sides, whose tokens depend on the neighbours. Maps compose associatively, so a
prefix scan over a text's chunks, in any grouping, gives its count.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
MEMORY = 1_000_000  # states and distinct pieces that one worker remembers

# How byte-level vocabularies of this kind part a text before merging. Letters and numbers that
# Unicode gained after version 16 count as such here; tokenizer libraries may lag behind.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BOUNDARY = regex.compile(r"\S(?=\s)")
SPACES = frozenset(filter(regex.compile(r"\s").match, map(chr, range(0x3001))))  # what \s matches; str.isspace() takes in more


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeTransducer:
    """Counts the tokens of one piece of text, byte by byte."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {bytes([b]): -1 for b in range(256)}
        self.parts: dict[bytes, tuple[bytes, bytes]] = {}
        self.merge: dict[tuple[bytes, bytes], int] = {}
        for rank, (left, right) in enumerate(merges):
            self.merge[left, right] = rank
            self.rank[left + right], self.parts[left + right] = rank, (left, right)
        self.prefixes = {token[:i] for token in self.rank for i in range(1, len(token))}
        self.joined: dict[tuple[bytes, bytes], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.steps: dict[tuple, dict[int, tuple]] = {}
        self.start = self._state(((b"", None, 0),))

    def _state(self, key: tuple) -> tuple:
        """A state is its open places and its known transitions."""
        return key, self.steps.setdefault(key, {})

    def stands(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens stay apart: undo their merges, latest first, and look for an earlier one across the seam."""
        if (known := self.joined.get((left, right))) is not None:
            return known
        a, b, limit, answer = left, right, len(self.merge), True
        while True:
            if self.merge.get((a, b), limit) < limit:
                answer = False
                break
            last_a, last_b = self.rank[a], self.rank[b]
            if last_a < 0 and last_b < 0:
                break
            if last_a > last_b:
                limit, a = last_a, self.parts[a][1]
            else:
                limit, b = last_b + 1, self.parts[b][0]
        self.joined[left, right] = answer
        return answer

    def _step(self, key: tuple, byte: int) -> tuple:
        """Of the tokens that end here exactly one follows its neighbour by the rules."""
        live, last, change = [], b"", 0
        for begun, before, lag in key:
            grown = begun + bytes([byte])
            if grown in self.rank and not last and (before is None or self.stands(before, grown)):
                last, change = grown, 1 - lag
            if grown in self.prefixes:
                live.append((grown, before, lag))
        live = [(grown, before, lag + change) for grown, before, lag in live]
        return (*self._state((*live, (b"", last, 0))), change)

    def count(self, piece: bytes) -> int:
        (key, steps), total = self.start, 0
        for byte in piece:
            if (step := steps.get(byte)) is None:
                step = steps[byte] = self._step(key, byte)
            key, steps, change = step
            total += change
        return total


@dataclass
class StateMap:
    """What a chunk does to any state: ``inner`` tokens between its open ends; None if it has no sure boundary."""

    head: str
    inner: int | None = None
    tail: str = ""


class TokenCounter(dict):
    """Token counts of whole texts; as a dict, of the pieces seen so far."""

    def __init__(self, definition: str):
        super().__init__()
        model = json.loads(definition)
        letters = _byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.transducer = MergeTransducer([tuple(bytes(letters[c] for c in part) for part in pair) for pair in pairs])
        whole = [regex.escape(t["content"]) for t in model.get("added_tokens") or []]
        self.whole = regex.compile("|".join(whole)) if whole else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        if len(self.transducer.steps) >= MEMORY:
            self.transducer.forget()
        self[piece] = count = self.transducer.count(piece.encode())
        return count

    def between(self, text: str) -> int:
        """Tokens of a text from one sure boundary to another."""
        if self.whole and self.whole.search(text):
            return sum(map(self.between, self.whole.split(text))) + len(self.whole.findall(text))
        return sum(map(self.__getitem__, PIECES.findall(text)))

    def chunk(self, text: str) -> StateMap:
        first = BOUNDARY.search(text)
        if first is None:
            return StateMap(text)
        last = len(text) - 1
        while not (text[last] in SPACES and text[last - 1] not in SPACES):
            last -= 1
        return StateMap(text[:first.end()], self.between(text[first.end():last]), text[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        if a.inner is None and b.inner is None:
            return self._seam(a.head, b.head)
        if a.inner is None:
            return StateMap(a.head + b.head, b.inner, b.tail)
        if b.inner is None:
            return StateMap(a.head, a.inner, a.tail + b.head)
        return StateMap(a.head, a.inner + self.between(a.tail + b.head) + b.inner, b.tail)

    def _seam(self, a: str, b: str) -> StateMap:
        """Two chunks without a boundary inside may have one where they meet."""
        return StateMap(a, 0, b) if b[:1] in SPACES and a and a[-1] not in SPACES else StateMap(a + b)

    def count(self, text: str) -> int:
        maps = [self.chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)] or [StateMap("")]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.between(maps[0].head) + (maps[0].inner or 0) + self.between(maps[0].tail)


@lru_cache(maxsize=1)
def counter_for(definition: str) -> TokenCounter:
    """One counter per worker, so that later tasks know the states of earlier ones."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit for every document row.

    ``definition`` is the text of a tokenizer file with byte-level merges. NULL texts
    count as empty. Special strings within texts are one token each. Rows without an id keep their row.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(definition)
        for batch in batches:
            counts = pa.array([counter.count(text.as_py()) for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
