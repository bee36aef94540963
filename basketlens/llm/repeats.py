"""Exact removal of long byte strings that occur more than once in a corpus.

Every 400-byte string is filed under the least of the hashes of its 64-byte pieces, so
equal strings always meet under the same hash, wherever they stand. A run of
neighbouring strings mostly shares one such hash: about one in 170 positions starts a run.
Runs whose hash occurs once hold no repeated string and are done. The bytes of the others
go to buckets by hash, each small enough for one task's memory, which sorts its
strings and reports those found twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import join_keys, stored
from basketlens.llm.hashing import BASE, mixed, text_bytes

LENGTH = 400
PIECE = 64
SLICE = 1 << 19  # bytes hashed at once
PLACE = np.uint64((1 << 20) - 1)  # low bits that hold a place within a slice
BUCKET_BYTES = 4_000_000
HOT_RUNS = 20_000  # runs of one hash that one bucket takes
BYTE_VALUES = np.random.default_rng(20_240_503).integers(1, 2**63, 256, dtype=np.uint64)
POWERS = np.cumprod(np.full(SLICE + LENGTH + 1, BASE, dtype=np.uint64), dtype=np.uint64)
BACK = np.cumprod(np.full(SLICE + LENGTH + 1, np.uint64(pow(int(BASE), -1, 2**64)), dtype=np.uint64), dtype=np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each place."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * BACK[:len(data) - length + 1])


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by running minima within blocks."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(onward[:count], so_far[width - 1:width - 1 + count])


def _slices(data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a batch to hash together; a longer text is cut with an overlap."""
    low, total = 0, len(data)
    while low < total:
        high = min(total, low + SLICE)
        if high < total:
            whole = starts[np.searchsorted(starts, high, "right") - 1]
            if whole > low:
                yield low, int(whole)
                low = int(whole)
                continue
            end = int(starts[np.searchsorted(starts, low, "right")])
            if end > high:
                yield low, high
                low = high - LENGTH + 1
                continue
            high = end
        yield low, high
        low = high


def string_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts filed under one piece: hash, first and last start within the batch."""
    keys, firsts, lasts = [], [], []
    for low, high in _slices(data, starts):
        if high - low < LENGTH:
            continue
        pieces = string_hashes(data[low:high], PIECE)
        least = least_of_next((pieces & ~PLACE) | np.arange(len(pieces), dtype=np.uint64), LENGTH - PIECE + 1)
        cut = np.ones(len(least) + 1, bool)
        cut[1:-1] = least[1:] != least[:-1]
        inner = starts[(starts > low) & (starts < high)] - low
        cut[inner[inner < len(least)]] = True
        crossing = np.maximum(inner - LENGTH + 1, 0)
        cut[crossing[crossing < len(least)]] = True
        first = np.flatnonzero(cut)
        last = first[1:] - 1
        first = first[:-1]
        text = np.searchsorted(starts, first + low, "right")
        within = first + low + LENGTH <= starts[text]
        keys.append((least[first] >> np.uint64(20))[within])
        firsts.append((first + low)[within])
        lasts.append((last + low)[within])
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(keys, np.uint64), join(firsts, np.int64), join(lasts, np.int64)


def _runs_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("key", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
    for batch in batches:
        data, starts = text_bytes(batch["text"])
        keys, first, last = string_runs(data, starts)
        text = np.searchsorted(starts, first, "right") - 1
        order = np.searchsorted(text, np.arange(len(batch) + 1))
        runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (keys, first - starts[text], last - starts[text])], fields=list(item))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_key"], pa.array(np.diff(starts)), pa.ListArray.from_arrays(pa.array(order, pa.int32()), runs)],
            names=["doc_id", "text_key", "n_bytes", "runs"])


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open run, from its first string's start to its last string's end."""
    for batch in batches:
        for text, number, runs in zip(batch["text"], batch["text_no"], batch["runs"]):
            data, runs = text.as_py().encode(), runs.values
            first, last = runs.field("first").to_numpy(), runs.field("last").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), number.as_py())), runs.field("key"), runs.field("hot"), runs.field("first"),
                 pa.array([data[a:b + LENGTH] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                names=["text_no", "key", "hot", "first", "data"])


def _string_rows(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and start of every string in these runs."""
    data, starts = text_bytes(pa.array(rows["data"], pa.large_binary()))
    hashes, places = [], []
    for low, high in _slices(data, starts):
        found = string_hashes(data[low:high], LENGTH)
        place = np.arange(low, low + len(found))
        inside = place + LENGTH <= starts[np.searchsorted(starts, place, "right")] if len(found) else np.zeros(0, bool)
        hashes.append(found[inside])
        places.append(place[inside])
    place = np.concatenate(places)
    run = np.searchsorted(starts, place, "right") - 1
    return np.concatenate(hashes), rows["text_no"].to_numpy()[run], rows["first"].to_numpy()[run] + place - starts[run]


def _spans(text: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """Neighbouring repeated strings of a text as one span of bytes."""
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    cut = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] > start[:-1] + 1)]) if len(text) else np.zeros(0, int)
    ends = np.r_[cut[1:], len(text)][:len(cut)] - 1
    return pd.DataFrame({"text_no": text[cut], "start": start[cut], "end": start[ends] + LENGTH})


def _repeated_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    hashes, text, start = _string_rows(rows.drop_duplicates(["text_no", "first"]))
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    twice = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    return _spans(text[twice], start[twice])


def _strings_of_hot_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        hashes, text, start = _string_rows(rows)
        yield pd.DataFrame({"string": hashes.view(np.int64), "text_no": text, "start": start})


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, counts, digests = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, at, out, gone, count = text.as_py().encode(), 0, hashlib.sha256(), 0, 0
            for span in spans.as_py():
                if span["start"] > at or not count:
                    out.update(data[at:span["start"]])
                    count += 1
                    gone += span["end"] - span["start"]
                elif span["end"] > at:
                    gone += span["end"] - at
                at = max(at, span["end"])
            out.update(data[at:])
            removed.append(gone), counts.append(count), digests.append(out.hexdigest())
        yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
                                         names=["text_key", "n_removed", "n_spans", "kept_sha256"])


def _open_runs(texts: DataFrame) -> DataFrame:
    """For each text the runs whose hash occurs again, marked hot where one bucket can't hold them."""
    runs = texts.select("text_no", F.explode("runs").alias("run")).select("text_no", "run.*")
    # Stored first, so that the runs of a very common passage can be shared out over several tasks.
    again = stored(runs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "common-pieces")
    found = runs.join(again, "key").groupBy("text_no").agg(F.collect_list(
        F.struct("key", (F.col("n") > HOT_RUNS).alias("hot"), "first", "last")).alias("runs"))
    return found.join(texts.drop("runs"), "text_no")


def repeated_spans(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """text_no, start, end of byte spans covered by repeated strings.

    Open runs grow with the texts, so the texts always meet them by a shuffle, once.
    """
    open_ = stored(_open_runs(texts), "open-runs")
    wanted = docs.join(open_.withColumnRenamed("text_key", "own_key").hint("merge"),
                       (F.col("text_key") == F.col("own_key")) & F.col("doc_id").eqNullSafe(F.col("least_id")))
    kind = "text_no long, key long, hot boolean, first long, data binary"
    contexts = stored(wanted.select("text", "text_no", "runs").mapInArrow(_context_batches, kind), "run-bytes")
    total = contexts.agg(F.sum(F.length("data"))).first()[0] or 0
    result = "text_no long, start long, end long"
    cool = (contexts.filter("not hot").groupBy(F.pmod("key", F.lit(total // BUCKET_BYTES + 1)).alias("bucket"))
            .applyInPandas(_repeated_in_bucket, result))
    strings = contexts.filter("hot").dropDuplicates(["text_no", "first"]).mapInPandas(_strings_of_hot_runs, "string long, text_no long, start long")
    twice = strings.groupBy("string").count().filter("count > 1")
    hot = strings.join(twice, "string").select("text_no", "start", (F.col("start") + LENGTH).alias("end"))
    return cool.union(hot)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 for every document row.

    Equal texts are handled once: a text of 400 bytes or more that has a copy goes whole.
    NULL texts count as empty; NULL ids and repeated rows each keep their row.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.sha2("text", 256))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sized = stored(rows.mapInArrow(_runs_of_batch, f"doc_id {kind}, text_key string, n_bytes long, runs array<struct<key:long,first:long,last:long>>"), "string-runs")
    texts = (sized.filter(f"n_bytes >= {LENGTH}").groupBy("text_key")
             .agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.any_value("runs").alias("runs")))
    texts = stored(texts.withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")
    spans = repeated_spans(rows, texts).groupBy("text_no").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    single = texts.filter("copies = 1").select("text_no", F.col("text_key").alias("own_key"))
    spans = stored(single.join(spans, "text_no").drop("text_no"), "repeated-spans")
    cut = join_keys(rows, spans, F.col("text_key") == F.col("own_key"), entries=1 + F.size("spans")).select("text_key", "text", "spans").mapInArrow(
        _cut_batches, "text_key string, n_removed long, n_spans long, kept_sha256 string")
    copied = texts.filter("copies > 1").select(
        "text_key", F.lit(None).cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept_sha256"))
    changed = cut.union(copied)
    none = F.lit(0).cast("long")
    return (sized.drop("runs").join(changed, "text_key", "left")
            .select("doc_id", "n_bytes",
                    F.when(F.col("n_spans").isNull(), none).otherwise(F.coalesce("n_removed", "n_bytes")).alias("n_removed"),
                    F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("kept_sha256", "text_key").alias("kept_sha256")))
