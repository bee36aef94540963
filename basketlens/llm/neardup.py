"""Near-duplicate documents by HyperMinHash sketches and exact checks.

1. Each text becomes its set of five-word windows and a sketch of 128 registers. A
   register keeps the leading zeros of a minimum hash and ten bits after them.
2. Four registers make a band. Documents that share a band are candidates: a pair at 75%
   similarity shares none of the 32 bands with a chance of five in a million.
3. Each candidate is compared with the least document that it shares a band with. Sketches
   estimate the similarity, corrected for registers that agree by accident; what may reach
   the bound is confirmed on the full sets. This joins a large family of near copies
   without comparing all its members with each other.
4. Only bands that still hold documents of several classes can hide a link. Their documents
   are compared block by block, but never two blocks of one class.

Texts with equal sets are one node throughout, so copies cost nothing after step 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import join_keys, stored
from basketlens.llm.graph import components
from basketlens.llm.hashing import mixed, shingle_sets

SIMILAR_PERCENT = 75
REGISTERS, PER_BAND = 128, 4
MANTISSA = 1024
BLOCK_DOCS = 1000  # documents of one block; a task compares two blocks at most
_RNG = np.random.default_rng(20_240_502)
FLIPS = _RNG.integers(1, 2**63, REGISTERS, dtype=np.uint64)
FACTORS = _RNG.integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_KEYS = _RNG.integers(1, 2**63, REGISTERS // PER_BAND, dtype=np.uint64)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; the sets must not be empty."""
    if not sets:
        return np.zeros((0, REGISTERS), np.uint64)
    values, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.stack([np.minimum.reduceat((values ^ f) * m, starts) for f, m in zip(FLIPS, FACTORS)], axis=1)
    fraction, exponent = np.frexp(least.astype(np.float64))
    return (exponent * MANTISSA + (fraction * 2 - 1) * MANTISSA).astype(np.uint64) & np.uint64(0xFFFF)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One hash per band of each sketch; different bands never share a key."""
    bands = registers.reshape(len(registers), -1, PER_BAND)
    packed = sum(bands[:, :, i] << np.uint64(16 * i) for i in range(PER_BAND))
    return mixed(packed ^ BAND_KEYS)


def similar_by_sketch(registers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pairs whose corrected estimate is within six standard errors of the bound, or above."""
    registers, bound = registers.astype(np.uint16), SIMILAR_PERCENT / 100
    agree = np.stack([(registers == row).mean(axis=1) for row in registers])
    total = sizes[:, None] + sizes[None, :]
    accident = 0.7213 / MANTISSA * sizes[:, None] * sizes[None, :] / total**2
    estimate = (agree - accident) / (1 - accident)
    return ((estimate >= bound - 6 * np.sqrt(bound * (1 - bound) / REGISTERS))
            & (np.minimum(sizes[:, None], sizes[None, :]) >= bound * np.maximum(sizes[:, None], sizes[None, :])))


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of membership matrices over slices of the values."""
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = seen > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column, width = row[order], column[order], 4096
    out = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (low, low + width))
        member = np.zeros((len(sets), min(width, int(shared.sum()) - low)), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        out += member @ member.T
    return out


def linked_labels(texts: list[str]) -> np.ndarray:
    """For each text the first text of its component, links confirmed on the full sets."""
    sets = shingle_sets(pa.array(texts, pa.string()))
    sizes, label = np.array([len(s) for s in sets], dtype=np.float64), np.arange(len(sets))
    maybe = similar_by_sketch(sketch(sets), sizes)
    np.fill_diagonal(maybe, False)
    some = np.flatnonzero(maybe.any(axis=1))
    if not len(some):
        return label
    both = common_counts([sets[i] for i in some])
    union = sizes[some][:, None] + sizes[some][None, :] - both
    link = 100 * both >= SIMILAR_PERCENT * union
    np.fill_diagonal(link, True)
    own = some.copy()
    while True:
        least = np.where(link, own[None, :], len(sets)).min(axis=1)
        if (least == own).all():
            break
        own = least
    label[some] = own
    return label


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            sets = shingle_sets(part["text"])
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = dict(zip(full, band_keys(sketch([sets[i] for i in full])).view(np.int64)))
            key = lambda salt: pa.array([int(mixed(s ^ np.uint64(salt)).sum().view(np.int64)) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array([len(s) for s in sets], pa.int64()), key(1), key(2),
                 pa.array([keys.get(i) for i in range(len(sets))], pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"])


def _confirm(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node").sort_values("node")
    nodes = rows["node"].to_numpy()
    return pd.DataFrame({"u": nodes, "v": nodes[linked_labels(rows["text"].tolist())]}).query("u != v")


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_key", F.md5(F.coalesce("text", F.lit(""))))


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """band, node, v for bands with several nodes; v is the least of them."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("node").alias("v"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return bands.join(heads, "band").select("band", "node", "v")


def _with_heads(shared: DataFrame) -> DataFrame:
    """node, head, part: each node's least candidate, whose followers are dealt to parts of bounded size."""
    heads = shared.groupBy("node").agg(F.min("v").alias("head"))
    parts = heads.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts"))
    return heads.join(parts, "head").select("node", "head", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"))


def _open_bands(shared: DataFrame, placed: DataFrame, classes: DataFrame) -> DataFrame:
    """node, v, class of the bands whose nodes are in several classes and were not all compared with each other."""
    known = placed.join(classes.withColumnRenamed("root", "class"), "node", "left").withColumn("class", F.coalesce("class", "node"))
    rows = shared.join(known, "node")
    cell, follows = F.struct("head", "part"), F.col("node") != F.col("v")
    bands = rows.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.min("v").alias("v"),
        F.min(F.when(follows, cell)).alias("first"), F.max(F.when(follows, cell)).alias("last"),
        F.max(F.when(~follows, cell)).alias("own"))
    together = (F.col("first") == F.col("last")) & ((F.col("first.head") == F.col("v")) | (F.col("first") == F.col("own")))
    return rows.join(bands.filter((F.col("low") != F.col("high")) & ~together).select("band"), "band", "left_semi").select("node", "v", "class")


def _block_pairs(rows: DataFrame) -> DataFrame:
    """node, head, part: the nodes of open bands, once for each pair of blocks to compare.

    A class of BLOCK_DOCS nodes or more has blocks of its own, which are compared with all
    blocks but those of the same class. Smaller classes share blocks.
    """
    groups = components(rows.select(F.col("node").alias("u"), "v")).withColumnRenamed("root", "head")
    members = groups.join(rows.select("node", "class").distinct(), "node")
    sizes = members.groupBy("head", "class").agg((F.count("*") >= BLOCK_DOCS).alias("large"))
    members = (members.join(sizes, ["head", "class"])
               .select("node", "head", F.when(F.col("large"), F.col("class")).otherwise(-1).alias("owner")))
    blocks = members.groupBy("head", "owner").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    placed = members.join(blocks, ["head", "owner"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).drop("blocks")
    blocks = blocks.select("head", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "owner")
    one, two = [blocks.select("head", F.struct("owner", "block").alias(name)) for name in ("one", "two")]
    pairs = one.join(two, "head").filter("one < two and one.owner != two.owner or one <= two and two.owner = -1")
    pairs = stored(pairs.withColumn("part", F.monotonically_increasing_id()), "block-pairs")
    sides = pairs.select("head", "part", F.explode(F.array_distinct(F.array("one", "two"))).alias("side")).select("head", "part", "side.*")
    return placed.join(sides, ["head", "owner", "block"]).select("node", "head", "part")


def _links(docs: DataFrame, nodes: DataFrame, cells: DataFrame) -> DataFrame:
    """u, v: confirmed links among the nodes of each cell (head, part)."""
    members = stored(cells.join(nodes.select("node", "text_key", F.col("least_id").alias("id")), "node"), "members")
    texts = join_keys(docs, members, (docs["text_key"] == members["text_key"]) & docs["doc_id"].eqNullSafe(members["id"]))
    return stored(texts.select("head", "part", "node", "text").groupBy("head", "part").applyInPandas(_confirm, "u long, v long"), "links")


def _classes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node, root for every node that has a link."""
    shared = stored(_shared_bands(nodes), "shared-bands")
    placed = stored(_with_heads(shared), "heads")
    centres = placed.select(F.col("head").alias("node"), "head", "part").distinct()
    links = _links(docs, nodes, placed.union(centres).distinct())
    classes = components(links)
    rest = stored(_open_bands(shared, placed, classes), "open-bands")
    if rest.isEmpty():
        return classes
    return components(links.union(_links(docs, nodes, _block_pairs(rest))))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id.

    ``component_id`` is the least doc_id reachable over links. Documents without words
    are linked with nothing. NULL ids take part in links but never name a component
    that has another id. Repeated rows each keep their row.
    """
    small = _keyed(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = stored(small.mapInArrow(_sketch_batches, f"doc_id {kind}, text_key string, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    nodes = (rows.filter("n_shingles > 0").groupBy("set_a", "set_b")
             .agg(F.min("doc_id").alias("least_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "bands")).alias("one")))
    nodes = stored(nodes.select("set_a", "set_b", "least_id", "one.text_key", "one.bands",
                                F.monotonically_increasing_id().alias("node")), "distinct-sets")
    named = nodes.join(_classes(small, nodes), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = named.join(names, "root").select("set_a", "set_b", "component_id")
    return rows.drop("bands").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "set_a", "set_b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every document row."""
    return duplicate_classes(docs).select("doc_id", "n_shingles", "component_id",
                                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the least doc_id, with all its columns."""
    classes = duplicate_classes(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("one")
    alone = classes.filter("n_shingles = 0").select("doc_id", "text_key")
    kept = (classes.filter("n_shingles > 0").groupBy(F.coalesce("component_id", "set_a")).agg(first)
            .select("one.doc_id", "one.text_key").union(alone))
    kept = stored(kept.groupBy(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")).agg(F.count("*").alias("times")), "kept-documents")
    repeated = classes.groupBy(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text")).count().filter("count > 1").drop("count")
    repeated = stored(repeated, "repeated-rows")
    rows = _keyed(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text"))
    match = (rows["text_key"] == F.col("kept_text")) & rows["doc_id"].eqNullSafe(F.col("kept_id"))
    kept_rows = join_keys(rows, kept, match, "left_semi")
    if repeated.isEmpty():
        return kept_rows.select("row.*")
    once = join_keys(kept_rows, repeated, match, "left_anti")
    again = join_keys(kept_rows, repeated, match, "left_semi").groupBy("doc_id", "text_key").agg(F.any_value("row").alias("row"))
    return once.select("row.*").unionByName(again.select("row.*"))
