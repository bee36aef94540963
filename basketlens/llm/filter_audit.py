"""How quality filters interact: what each one removes in every order of applying them.

Every document gets a failure mask, one bit per filter. The documents of a part (source)
shrink to at most 2^n mask counts, from which a decision diagram is built: one level per
filter, a pass and a fail branch at each node, and the counts at the ends. Exchanging two
neighbouring levels gives the diagram of another order, so a walk through all orders by
such swaps builds only one diagram. In each order the path of passes is the run of the
filters: at every step the fail branch holds what this filter removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import let, words_of

FILTERS = "ABCDE"  # few words, few different words, many capitals, symbols, copied text
REPORT = ("part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")
COUNTED = ("documents", "good", "toxic")


def text_failures(text: Column) -> Column:
    """Bits 0 to 3: the filters that look at one text alone; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = let(words_of(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    bit = lambda failed, place: F.when(failed, 1 << place).otherwise(0)
    return let(words, lambda w: bit(w["all"] < 200, 0) + bit(100 * w["distinct"] < 50 * w["all"], 1)
               + bit(100 * capitals > 2 * F.length(text), 2) + bit(text.rlike(r"[#$%&*|]"), 3))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, documents, good, toxic: at most 32 rows for each part.

    A text fails the last filter if a smaller doc_id holds the same text anywhere in the
    table; a NULL id counts as the largest, and rows with equal ids don't fail each other.
    Only the first id of each text is looked up again, so a text with any number of copies
    never gathers in one task. NULL sources are the part "".
    """
    marks = (labels.where("doc_id is not null").groupBy("doc_id")
             .agg(F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
                       F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("content"))
    none = F.lit(0).cast("long")
    rows = (rows.join(marks, "doc_id", "left").groupBy("doc_id", "content", "part", "mask")
            .agg(F.count("*").alias("documents"), F.sum(F.coalesce("good", none)).alias("good"), F.sum(F.coalesce("toxic", none)).alias("toxic")))
    holders = rows.groupBy("content", "part", "mask").agg(
        *[F.sum(c).alias(c) for c in COUNTED],
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *[F.col(c).alias(f"first_{c}") for c in COUNTED])).alias("least"))
    holders = holders.select("*", "least.*").drop("least")
    first = holders.groupBy("content").agg(F.min(F.struct("unnamed", "doc_id")).alias("first"))
    first = first.select(F.col("content").alias("same"), F.col("first.doc_id").alias("first_id"))
    originals = holders.join(first, (F.col("content") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    copied = 1 << FILTERS.index("E")
    passed = originals.select("part", "mask", *[F.col(f"first_{c}").alias(c) for c in COUNTED])
    # What isn't an original is a copy: all rows count as copies, and originals are taken off again.
    moved = passed.select("part", (F.col("mask") + copied).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTED])
    everything = holders.select("part", (F.col("mask") + copied).alias("mask"), *COUNTED)
    return (everything.unionByName(passed).unionByName(moved).groupBy("part", "mask")
            .agg(*[F.sum(c).alias(c) for c in COUNTED]).where("documents > 0"))


class FailureDiagram:
    """A decision diagram over failure masks whose ends hold counts.

    ``levels`` names the filter of each level. A node is a number: ``branches`` has its pass
    and its fail branch, ``counts`` the sums over all documents below it. Equal nodes are one.
    """

    def __init__(self, filters: str, counts: dict[int, tuple[int, ...]]):
        self.branches: list[tuple[int, int] | None] = []
        self.counts: list[tuple[int, ...]] = []
        self.known: dict[tuple, int] = {}
        row = [self._add(("end", counts.get(mask, (0,) * len(COUNTED))), None, counts.get(mask, (0,) * len(COUNTED)))
               for mask in range(1 << len(filters))]
        while len(row) > 1:  # the last filter has the highest bit and the lowest level
            half = len(row) // 2
            row = [self._node(a, b) for a, b in zip(row[:half], row[half:])]
        self.root, self.levels = row[0], list(filters)

    def _add(self, key: tuple, branches: tuple[int, int] | None, counts: tuple[int, ...]) -> int:
        if key not in self.known:
            self.known[key] = len(self.branches)
            self.branches.append(branches)
            self.counts.append(counts)
        return self.known[key]

    def _node(self, passed: int, failed: int) -> int:
        both = tuple(a + b for a, b in zip(self.counts[passed], self.counts[failed]))
        return self._add((passed, failed), (passed, failed), both)

    def swap(self, level: int) -> None:
        """Exchange a level with the next one: nodes above are renewed, those below stay."""
        def renewed(node: int, above: int) -> int:
            passed, failed = self.branches[node]
            if above:
                return self._node(renewed(passed, above - 1), renewed(failed, above - 1))
            (both_pass, second_fails), (first_fails, both_fail) = self.branches[passed], self.branches[failed]
            return self._node(self._node(both_pass, first_fails), self._node(second_fails, both_fail))
        self.root = renewed(self.root, level)
        self.levels[level], self.levels[level + 1] = self.levels[level + 1], self.levels[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Filter, counts kept and counts removed along the path of passes."""
        node = self.root
        for name in self.levels:
            node, failed = self.branches[node]
            yield name, self.counts[node], self.counts[failed]


def swaps_through_all_orders(n: int) -> Iterator[int]:
    """Places of neighbouring swaps that lead through all n! orders, each met once."""
    if n < 2:
        return
    inner, down = swaps_through_all_orders(n - 1), True
    while True:
        yield from (range(n - 2, -1, -1) if down else range(n - 1))
        if (place := next(inner, None)) is None:
            return
        yield place + down
        down = not down


def audit_part(part: str, counts: dict[int, tuple[int, ...]], filters: str = FILTERS) -> pd.DataFrame:
    """One row per order and step for one part; counts maps masks to (documents, good, toxic)."""
    diagram = FailureDiagram(filters, counts)
    failing = {f: sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    rows, shares, swaps = [], dict.fromkeys(filters, 0), swaps_through_all_orders(len(filters))
    for _ in range(factorial(len(filters))):
        order = "".join(diagram.levels)
        for step, (name, kept, removed) in enumerate(diagram.steps(), 1):
            shares[name] += removed[0]
            rows.append((part, order, step, name, kept[0], removed[0], failing[name] - removed[0], alone[name], removed[1], removed[2]))
        if (place := next(swaps, None)) is not None:
            diagram.swap(place)
    table = pd.DataFrame(rows, columns=[field.split()[0] for field in REPORT.split(", ")][:-1])
    return table.assign(shapley=table["filter"].map(shares))


def _audited(rows: pd.DataFrame) -> pd.DataFrame:
    counts = {r.mask: (r.documents, r.good, r.toxic) for r in rows.itertuples()}
    return audit_part(rows["part"].iloc[0], counts)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter keeps, removes and repeats, per part, order of filters and step.

    ``redundant`` counts documents that fail the filter but are gone already, ``unique_fails``
    those that fail nothing else, ``good_lost`` and ``toxic_lost`` labelled ones among the
    removed, and ``shapley`` what the filter removes over all orders together. An empty
    table gives no rows. Labels that are NULL or belong to no document count nowhere.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_audited, REPORT)
