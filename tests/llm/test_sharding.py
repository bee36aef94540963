"""Shards follow their weights, and a new shard only takes rows in."""

import zlib

import pytest
from pyspark.sql import functions as F

from basketlens.llm.sharding import assign_shards, rendezvous_shard, write_shards


def test_every_row_has_a_shard_and_a_slot(docs):
    rows = assign_shards(docs).collect()
    known = sorted(((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect()), key=repr)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=repr) == known
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 0 <= shard < 24
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    assert assign_shards(docs.limit(0)).count() == 0
    again = assign_shards(docs.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_weights_and_growth(spark):
    keys = spark.range(60_000)
    shard = lambda weights: rendezvous_shard(F.col("id"), weights)
    moved = keys.select(shard([1.0, 2.0, 3.0]).alias("old"), shard([1.0, 2.0, 3.0, 2.0]).alias("new"), rendezvous_shard(F.col("id").cast("int"), [1.0, 2.0, 3.0]).alias("narrow"))
    rows = moved.groupBy("old", "new", "narrow").count().collect()
    assert all(r.new in (r.old, 3) and r.narrow == r.old for r in rows)
    share = lambda column, value: sum(r["count"] for r in rows if r[column] == value) / 60_000
    assert [share("old", i) for i in range(3)] == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.01)
    assert share("new", 3) == pytest.approx(2 / 8, abs=0.01)


def test_written_shards_hold_every_document(docs, scratch, spark):
    write_shards(docs, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == docs.count() and back.drop("shard").columns == docs.columns
    expected = {(r.doc_id, r.shard) for r in assign_shards(docs).collect()}
    assert {(r.doc_id, r.shard) for r in back.select("doc_id", "shard").collect()} == expected
