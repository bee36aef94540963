"""Mixing sources to target weights by balanced sampling.

A source's target over its size is the number of copies each of its documents should
get on average. The whole part is given to every document; the fraction becomes an
inclusion probability, which the cube method turns into 0 or 1: probabilities move in the
null space of the balancing constraints (sum of words, number of documents), so that both
totals stay fixed until at most two are undecided, which a small landing step settles.

The documents of a source are dealt by a hash of their id into some thousand cells, and a
cell is taken or left as a whole. So the decisions are a small table however many documents
there are, and the texts stay where they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import join_keys, stored

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096  # per source
EPS = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """source, source_size, target: weights shared out with a cap per source.

    Sources sorted by name (NULL last) weigh 1, 2, 3, 1, ... A source never gets more than
    ``MAX_COPIES`` times its size; what is over goes to the others by weight. With sources
    in order of cap over weight, the capped ones come first, so running sums find the level.
    """
    totals = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    totals = totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), place % len(WEIGHTS)))
    totals = totals.withColumn("cap", F.col("source_size") * float(MAX_COPIES))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    totals = totals.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return totals.select("source", "source_size", F.least(
        "cap", F.coalesce(F.max("level").over(everything) * F.col("weight"), F.col("cap"))).alias("target"))


def cube_flight(size: np.ndarray, documents: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Decide all but at most two chances while sum(chance * size) and sum(chance * documents) stay fixed.

    Three undecided cells leave one direction in which both sums are constant; the
    walk goes either way, with odds that keep every expectation, until one is 0 or 1.
    The draws come from a fixed seed, so equal input gives equal output.
    """
    rng = np.random.default_rng(len(size))
    draws = rng.random(len(size) + 1).tolist()
    words, docs, out = (x.astype(float).tolist() for x in (size, documents, chance))
    open_ = []
    for i, p in enumerate(out):
        if p < EPS or p > 1 - EPS:
            out[i] = float(round(p))
            continue
        open_.append(i)
        if len(open_) < 3:
            continue
        a, b, c = open_
        way = (words[b] * docs[c] - words[c] * docs[b], words[c] * docs[a] - words[a] * docs[c], words[a] * docs[b] - words[b] * docs[a])
        if not any(way):  # equal words per document
            way = (docs[b], -docs[a], 0.0)
        up = min((1 - out[j]) / w if w > 0 else -out[j] / w for j, w in zip(open_, way) if w)
        down = min(out[j] / w if w > 0 else (out[j] - 1) / w for j, w in zip(open_, way) if w)
        step = up if draws[i] * (up + down) < down else -down
        for j, w in zip(open_, way):
            out[j] = min(1.0, max(0.0, out[j] + step * w))
            if out[j] < EPS or out[j] > 1 - EPS:
                out[j] = float(round(out[j]))
        open_ = [j for j in open_ if 0 < out[j] < 1]
    return np.array(out)


def land(size: np.ndarray, chance: np.ndarray, flown: np.ndarray) -> np.ndarray:
    """Settle what the flight left open: round it, then make up for the words this moved.

    From the largest cell to the smallest, one changes sides where that brings the words
    nearer to their expected sum, so a large open cell costs a few others, not the target.
    """
    taken = flown >= 0.5
    missing = float((size * chance).sum() - size[taken].sum())
    for i in np.argsort(-size, kind="stable"):
        change = -float(size[i]) if taken[i] else float(size[i])
        if EPS < chance[i] < 1 - EPS and abs(missing - change) < abs(missing):
            taken[i], missing = not taken[i], missing - change
    return taken


def _fly(cells: pd.DataFrame) -> pd.DataFrame:
    cells = cells.sort_values("cell", ignore_index=True)
    size, chance = cells["size"].to_numpy(), cells["chance"].to_numpy()
    taken = land(size, chance, cube_flight(size, cells["documents"].to_numpy(), chance))
    return cells[["source", "cell"]].assign(copies=(cells["whole"] + taken).astype("int32"))


def _cell(doc_id: Column, text: Column) -> Column:
    """A document's cell by the text form of its id, or by its text where it has none."""
    return F.pmod(F.coalesce(F.when(doc_id.isNotNull(), F.xxhash64(doc_id.cast("string"))), F.xxhash64(text)), F.lit(CELLS))


def draw_copies(sizes: DataFrame) -> DataFrame:
    """source, cell, copies, source_size, target for rows of (source, cell, size).

    The same documents give the same copies, in any order.
    """
    cells = stored(sizes.groupBy("source", "cell").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), "mix-cells")
    targets = stored(source_targets(cells), "source-targets")
    mean = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (cells.join(targets, cells["source"].eqNullSafe(targets["source"]))
            .select(cells["source"], "cell", "size", "documents", F.floor(mean + EPS).alias("whole"),
                    F.greatest(mean - F.floor(mean + EPS), F.lit(0.0)).alias("chance")))
    drawn = rows.groupBy("source").applyInPandas(_fly, "source string, cell long, copies int")
    targets = targets.withColumnRenamed("source", "own")
    return stored(drawn.join(targets, F.col("source").eqNullSafe(F.col("own"))).drop("own"), "mix-copies")


def _with_copies(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """Join rows that have ``source`` and ``cell`` with the decision of their cell."""
    copies = copies.withColumnsRenamed({"source": "own_source", "cell": "own_cell"})
    return join_keys(rows, copies, F.col("source").eqNullSafe(F.col("own_source")) & (F.col("cell") == F.col("own_cell")))


def mix_sources(docs: DataFrame) -> DataFrame:
    """doc_id, size, source_size, target, copies, taken for every document row.

    Rows with equal ids share their number of copies. Documents without words
    count as size 0. An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _cell(F.col("doc_id"), F.col("text")).alias("cell")), "document-sizes")
    return _with_copies(sized, draw_copies(sized)).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each is repeated."""
    place = [F.col("source"), _cell(F.col("doc_id"), F.col("text")).alias("cell")]
    copies = draw_copies(docs.select(*place, word_count(F.col("text")).alias("size"))).filter("copies > 0")
    others = [c for c in docs.columns if c != "copies"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), *place)
    return _with_copies(rows, copies.select("source", "cell", "copies")).select(*[F.col(f"row.`{c}`") for c in others], "copies")
