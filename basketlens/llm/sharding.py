"""Sharding by rendezvous hashing.

Every record key draws a number for each shard, scaled by the shard's weight, and the
highest draw wins. Key, shard number and weight alone decide, so a rerun, another row order
or other records change nothing; when a shard is added, records only move into it.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import let, stored

SHARDS = 24
SLICES = 1024  # parts of a shard that are numbered apart


def _draw(key: Column, shard: int, weight: float) -> Column:
    """Exponential waiting time of a shard, negated: with chance in proportion to its weight it is the highest."""
    chance = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
    return F.struct((F.log(chance) / weight).alias("draw"), F.lit(-shard).alias("minus_shard"))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a key among shards 0, 1, ... with these weights (all above 0).

    The key counts in its text form, so the same number gives the same shard whatever its
    type. Equal draws go to the lower shard.
    """
    return -let(key.cast("string"), lambda k: F.array_max(F.array(*[_draw(k, i, w) for i, w in enumerate(weights)])))["minus_shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, added_weight: float = 1.0) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot, grown_shard for every document row.

    ``slot`` numbers the documents of a shard from 0 without gaps, in an order that depends on
    the documents alone; ``grown_shard`` is the shard after one more of ``added_weight`` joins.
    NULL texts have no bytes. Documents without an id use the checksum of their text as key.
    Repeated rows share a shard and have slots of their own. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), "text_crc32"))
    rows = stored(rows.select("*", rendezvous_shard(key, weights).alias("shard"),
                              rendezvous_shard(key, [*weights, added_weight]).alias("grown_shard"),
                              F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLICES)).alias("slice")), "sharded-rows")
    # Slices are numbered by themselves and start where the slices before them end.
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "slice").count().select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")) - 1
    return (rows.withColumn("within", within).join(starts, ["shard", "slice"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("start") + F.col("within")).alias("slot"), "grown_shard"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float] = (1.0,) * SHARDS) -> None:
    """Write the documents, with all their columns, into one folder ``shard=<number>`` for each shard.

    Documents without an id are placed by the checksum of their text, as in :func:`assign_shards`.
    A column named ``shard`` gives way to the new one.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.crc32(F.coalesce("text", F.lit("")).cast("binary"))))
    docs.withColumn("shard", rendezvous_shard(key, weights)).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
