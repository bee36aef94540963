"""Finding benchmark passages in documents, with edits.

An item of n characters may differ by up to n / 16 edits. Cut into one piece more than
that, at least one piece survives any such edits unchanged (pigeonhole). An automaton
finds exact pieces in one pass over each text, and Myers' bit-parallel distance confirms
the neighbourhood of each hit. Short items must stand unchanged between word borders.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

CHARS_PER_EDIT = 16
EXACT_BELOW = 24  # characters; with an edit, a shorter item would say something else
# Thai, Lao, Burmese, Khmer, Chinese and Japanese letters: these scripts set no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
BLOCK_CHARS = 4_000_000  # characters of items that one pass holds in memory, some 60 bytes each


def plain(text: str | None) -> str:
    """Lower case, with one blank for each run of white space."""
    return " ".join((text or "").lower().split())


def _in_word(char: str) -> bool:
    """Letters, marks, digits and underscores of scripts that part words by blanks."""
    return (char == "_" or unicodedata.category(char)[0] in "LMN") and not UNSPACED.match(char)


def between_borders(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither starts nor ends within a word."""
    return not any(0 < at < len(text) and _in_word(text[at - 1]) and _in_word(text[at]) for at in (start, end))


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text`` (Myers, one column per character)."""
    length = len(pattern)
    where: dict[str, int] = {}
    for i, char in enumerate(pattern):
        where[char] = where.get(char, 0) | 1 << i
    full, last = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best = score
    for char in text:
        equal = where.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


class PassageFinder:
    """Searches texts for any of the given items within their edit budgets."""

    def __init__(self, items: list[str]):
        self.items = items
        self.budgets = [len(text) // CHARS_PER_EDIT if len(text) >= EXACT_BELOW else 0 for text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (text, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((i, a))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item number to least distance, for every item that the text holds."""
        if not self.items:
            return {}
        found: dict[int, int] = {}
        spans: dict[int, list[list[int]]] = {}
        for end, (size, owners) in self.automaton.iter(text):
            for item, offset in owners:
                budget = self.budgets[item]
                if not budget:
                    if item not in found and between_borders(text, end + 1 - size, end + 1):
                        found[item] = 0
                    continue
                low = max(0, end + 1 - size - offset - budget)
                high = low + len(self.items[item]) + 2 * budget
                known = spans.setdefault(item, [])
                if known and low <= known[-1][1] and low >= known[-1][0]:
                    known[-1][1] = max(high, known[-1][1])
                else:
                    known.append([low, high])
        for item, windows in spans.items():
            distance = min(0 if self.items[item] in text[a:b] else edit_distance(self.items[item], text[a:b]) for a, b in windows)
            if distance <= self.budgets[item]:
                found[item] = distance
        return found


@lru_cache(maxsize=1)
def finder_for(items: tuple[str, ...]) -> PassageFinder:
    """One finder per worker, which later tasks of the same pass use again."""
    return PassageFinder(list(items))


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, a bounded number of characters at a time."""
    items = benchmark.filter(F.length("text") > 0).select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        rows = sorted((r for r in ((r.item_id, plain(r.text)) for r in rows) if r[1]), key=lambda r: (r[0] is None, r))
        if rows:
            yield [r[0] for r in rows], [r[1] for r in rows]


def _searched(items: list[str], emit: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = finder_for(tuple(items))
        for batch in batches:
            yield emit(batch, [finder.find(plain(text.as_py())) for text in batch["text"]])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, distance, item_chars for each document row and item that it holds.

    Distances are in characters of the plain form (lower case, one blank between
    words). NULL texts hold nothing; only empty items are not looked for. Rows and items
    without an id are searched like all others.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, distance int, item_chars int"
    leaks = docs.sparkSession.createDataFrame([], schema)
    for ids, items in _item_blocks(benchmark):
        def rows(batch, found, ids=ids, items=items):
            hits = [(i, item, distance) for i, one in enumerate(found) for item, distance in one.items()]
            return pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array([h[0] for h in hits], pa.int64())),
                 pa.array([ids[h[1]] for h in hits], to_arrow_type(item_kind)),
                 pa.array([h[2] for h in hits], pa.int32()), pa.array([len(items[h[1]]) for h in hits], pa.int32())],
                names=["doc_id", "item_id", "distance", "item_chars"])
        leaks = leaks.union(docs.select("doc_id", "text").mapInArrow(_searched(items, rows), schema))
    return leaks


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for _, items in _item_blocks(benchmark):
        docs = docs.mapInArrow(_searched(items, lambda batch, found: batch.filter(pa.array(np.array([not f for f in found], bool)))), docs.schema)
    return docs
