"""Point-in-interval joins on IPv4 addresses, planned as equi-joins.

Spark has no range join: a bare ``BETWEEN`` condition plans as a nested-loop or
cartesian join, comparing every purchase with every block.  Here every interval is
cut at fixed bucket borders (``address >> shift``, /16 networks by default) and the
join runs on the bucket id with the ``BETWEEN`` test as a residual condition, so it
plans as a hash join and each point meets only the intervals of its own bucket.

For CIDR blocks the block table is first *resolved* into disjoint elementary
intervals: the block boundaries cut the address space into pieces on which the set
of covering blocks is constant.  Because CIDR blocks are nested or disjoint, the
blocks holding a point are exactly the blocks ``(point & mask(len), len)`` for the
prefix lengths 0-30, which turns the resolution itself into plain equi-joins.  Each
piece lies inside one bucket and carries either

* the payload of its best block (narrowest first, then a caller-given order), so a
  lookup returns **exactly one row per purchase** with no per-purchase grouping, or
* one row per covering block, for "every matching block counts" semantics.

The interval side is broadcast only after its rows and bytes are checked against a
limit.  Beyond it each distinct address is looked up once, whatever the number of its
purchases, and the purchases then join the answers on the address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.ipv4 import FULL_MASK, block_size, cidr_network_number, cidr_prefix_length
from basketlens.session import materialize

DEFAULT_SHIFT = 16
BROADCAST_ROWS_CONF = "basketlens.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES_CONF = "basketlens.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
BUCKET = "_bucket"


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` is within the broadcast limits for rows and bytes.

    Looks at no more than the limit + 1 rows; text counts with its length, other values with eight bytes.
    """
    spark = df.sparkSession
    limit = broadcast_row_limit(spark) if max_rows is None else max_rows
    widths = [F.coalesce(F.octet_length(f.name), F.lit(0)) if f.dataType.simpleString() == "string" else F.lit(8)
              for f in df.schema.fields]
    width = sum(widths[1:], widths[0]).cast("long")
    rows, size = df.select(width.alias("width")).limit(limit + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return rows <= limit and (size or 0) <= int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def bucket_of(point: Column, shift: int = DEFAULT_SHIFT) -> Column:
    return F.shiftright(point, shift)


def explode_buckets(ranges: DataFrame, lo: str, hi: str, shift: int = DEFAULT_SHIFT) -> DataFrame:
    """One row per (range, bucket it touches).  Ranges with NULL bounds or lo > hi are dropped."""
    valid = ranges.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (F.col(lo) <= F.col(hi)))
    return valid.withColumn(BUCKET, F.explode(F.sequence(bucket_of(F.col(lo), shift),
                                                          bucket_of(F.col(hi), shift))))


def _broadcast_join(points: DataFrame, buckets: DataFrame, point: str, lo: str, hi: str,
                    how: str, shift: int) -> DataFrame:
    on = (bucket_of(F.col(point), shift) == F.col(BUCKET)) & F.col(point).between(F.col(lo), F.col(hi))
    return points.join(F.broadcast(buckets), on, how).drop(BUCKET)


def _with_answers(points: DataFrame, answers: DataFrame, point: str, how: str) -> DataFrame:
    """Give each row the answers found for its point (column ``_asked``).

    Rows without a point match nothing; they get a key per scan task, since equal keys
    would bring them all into one task.
    """
    key = F.coalesce(F.col(point), -1 - F.spark_partition_id())
    return (points.withColumn("_key", key).join(answers, F.col("_key") == F.col("_asked"), how)
            .drop("_key", "_asked"))


def range_join(points: DataFrame, ranges: DataFrame, point: str, lo: str, hi: str,
               how: str = "inner", shift: int = DEFAULT_SHIFT,
               broadcast: bool | None = None) -> DataFrame:
    """All matches: one row per (point row, range row) with ``lo <= point <= hi``.

    Works for any intervals, overlapping or not.  A point has exactly one bucket, so
    a pair is never produced twice.  Column names of the two sides must not clash.
    """
    buckets = explode_buckets(ranges, lo, hi, shift)
    if fits_broadcast(buckets) if broadcast is None else broadcast:
        return _broadcast_join(points, buckets, point, lo, hi, how, shift)
    asked = points.select(F.col(point).alias("_asked")).distinct()
    on = (bucket_of(F.col("_asked"), shift) == F.col(BUCKET)) & F.col("_asked").between(F.col(lo), F.col(hi))
    return _with_answers(points, asked.join(buckets, on).drop(BUCKET), point, how)


def versioned(point: Column, version: Column) -> Column:
    """Addresses of different versions of a block table as numbers that never meet (version from 0)."""
    return F.shiftleft(version.cast("long"), 32) + point


def usable_blocks(networks: DataFrame, network: str = "network", version: str | None = None) -> DataFrame:
    """Blocks that hold usable hosts, with ``_net``, ``_plen`` and usable bounds ``_lo``/``_hi``.

    Malformed blocks and /31, /32 (which have no usable host) are left out. With a column
    ``version`` the table holds several block tables, kept apart as by :func:`versioned`.
    """
    n = F.col(network)
    plen = cidr_prefix_length(n)
    net = cidr_network_number(n) if version is None else versioned(cidr_network_number(n), F.col(version))
    return (networks.withColumn("_plen", plen).withColumn("_net", net)
            .where(F.col("_plen") <= 30)
            .withColumn("_lo", F.col("_net") + 1)
            .withColumn("_hi", F.col("_net") + block_size(F.col("_plen")) - 2))


def _pieces(blocks: DataFrame, shift: int) -> tuple[DataFrame, DataFrame]:
    """Elementary pieces of the address space and the blocks covering each piece.

    Returns ``(pieces, covers)``: ``pieces`` has ``range_start``, ``range_end`` and
    one row per bucket the piece touches (covered or not); ``covers`` has one row
    per (piece start, covering block row) with all block columns.
    """
    # Piece borders: each usable range's start and its end + 1.
    starts = (blocks.select(F.explode(F.array(F.col("_lo"), F.col("_hi") + 1)).alias("range_start"))
              .distinct()
              .withColumn("_sb", bucket_of(F.col("range_start"), shift)))
    # The next border: inside the same bucket from a window per bucket (at most
    # 2^shift + 1 rows each), otherwise the first border of the next non-empty
    # bucket, found over one row per bucket (at most 2^(32 - shift) rows per version).
    in_bucket = F.lead("range_start").over(Window.partitionBy("_sb").orderBy("range_start"))
    firsts = starts.groupBy("_sb").agg(F.min("range_start").alias("_first"))
    following = firsts.select("_sb", F.lead("_first").over(
        Window.partitionBy(F.shiftright("_sb", 32 - shift)).orderBy("_sb")).alias("_next_bucket_first"))
    pieces = (starts.withColumn("_next", in_bucket).join(following, "_sb")
              .withColumn("range_end", F.coalesce(F.col("_next"), F.col("_next_bucket_first"), F.col("range_start").bitwiseOR(FULL_MASK) + 1) - 1)
              .select("range_start", "range_end"))
    # Blocks holding a piece start: probe (start & mask(len), len) for each prefix
    # length present in the table (at most 31 values).
    lengths = sorted(r[0] for r in blocks.select("_plen").distinct().collect())
    probes = (starts.select("range_start", F.explode(F.array(*[F.lit(n) for n in lengths] or [F.lit(0)]))
                            .alias("_probe_len"))
              .withColumn("_probe_net", F.col("range_start").bitwiseAND(-block_size(F.col("_probe_len")))))
    covers = (probes.join(blocks, (F.col("_probe_len") == F.col("_plen")) & (F.col("_probe_net") == F.col("_net")))
              .where(F.col("range_start").between(F.col("_lo"), F.col("_hi")))
              .drop("_probe_len", "_probe_net"))
    return pieces, covers


def moved_ranges(blocks: DataFrame, payload: str, network: str = "network", version: str = "version",
                 is_new: str = "is_new", shift: int = DEFAULT_SHIFT) -> DataFrame:
    """Address ranges whose narrowest block has another payload in the new block table than in the old one.

    ``blocks`` holds an old and a new table (``is_new``) for each ``version`` (a whole number).
    Whole blocks count, from network to broadcast address; equal blocks are ordered by payload.
    Malformed blocks and those without payload are left out. Output: ``version``, ``old`` and
    ``new`` payload (NULL where no block holds the range) and ``addresses``, one row per piece.
    """
    plen = cidr_prefix_length(network)
    whole = (blocks.where(plen.isNotNull() & F.col(payload).isNotNull())
             .groupBy(versioned(cidr_network_number(network), F.col(version)).alias("_net"), plen.alias("_plen"), F.col(is_new).alias("_new"))
             .agg(F.min(payload).alias("_payload"))
             .withColumns({"_lo": F.col("_net"), "_hi": F.col("_net") + block_size(F.col("_plen")) - 1}))
    pieces, covers = _pieces(materialize(whole), shift)
    narrowest = F.struct(-F.col("_plen"), F.col("_payload").alias("payload"))
    owners = (covers.groupBy("range_start")
              .agg(F.min(F.when(~F.col("_new"), narrowest)).alias("_before"), F.min(F.when(F.col("_new"), narrowest)).alias("_after"))
              .select("range_start", F.col("_before.payload").alias("old"), F.col("_after.payload").alias("new"))
              .where(~F.col("old").eqNullSafe(F.col("new"))))
    return pieces.join(owners, "range_start").select(F.shiftright("range_start", 32).alias("version"), "old", "new",
                                                     (F.col("range_end") - F.col("range_start") + 1).alias("addresses"))


def _bucketed(pieces: DataFrame, shift: int) -> DataFrame:
    """One row per (piece, bucket it touches), keeping the piece's own bounds."""
    return pieces.withColumn(BUCKET, F.explode(F.sequence(bucket_of(F.col("range_start"), shift),
                                                          bucket_of(F.col("range_end"), shift))))


def best_block_intervals(blocks: DataFrame, payload: Sequence[str], order: Sequence[Column] = (),
                         network: str = "network", shift: int = DEFAULT_SHIFT, version: str | None = None) -> DataFrame:
    """Disjoint intervals, each with the payload of the narrowest block holding it.

    Blocks of equal width are ordered by ``order`` (ascending; put ``isnull(c)``
    first for NULL-last) and then by the payload itself, so the choice never
    depends on row order.  Output: ``_bucket``, ``range_start``, ``range_end`` and
    the payload columns, one row per bucket an interval touches; addresses outside
    every block have no interval.  The result is checkpointed.  With ``version``, points are
    looked up as :func:`versioned` numbers.
    """
    b = usable_blocks(blocks, network, version)
    pieces, covers = _pieces(b, shift)
    rank_key = F.struct(*([(-F.col("_plen")).alias("_w")] + [c.alias(f"_o{i}") for i, c in enumerate(order)]
                          + [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)]))
    best = (covers.groupBy("range_start")
            .agg(F.min_by(F.struct(*[F.col(c) for c in payload]), rank_key).alias("_best")))
    owned = (pieces.join(best, "range_start")
             .select("range_start", "range_end", *[F.col(f"_best.{c}").alias(c) for c in payload]))
    return materialize(_bucketed(owned, shift).select(BUCKET, "range_start", "range_end", *payload))


def covering_block_intervals(blocks: DataFrame, payload: Sequence[str], network: str = "network",
                             shift: int = DEFAULT_SHIFT) -> tuple[DataFrame, DataFrame]:
    """Disjoint covered intervals and, per interval, every block row holding it.

    Returns ``(intervals, covers)``: ``intervals`` has ``_bucket``, ``range_start``,
    ``range_end`` (one row per bucket an interval touches); ``covers`` has ``range_start`` plus the payload columns, one row
    per covering block row (repeated block rows stay repeated).
    """
    b = usable_blocks(blocks, network)
    pieces, covers = _pieces(b, shift)
    covers = materialize(covers.select("range_start", *payload))
    covered = pieces.join(covers.select("range_start").distinct(), "range_start")
    intervals = materialize(_bucketed(covered, shift).select(BUCKET, "range_start", "range_end"))
    return intervals, covers


def _holding_intervals(points: DataFrame, intervals: DataFrame, point: str, shift: int) -> DataFrame:
    """Each distinct point (``_asked``) with the one disjoint interval that holds it.

    Points and interval starts of a bucket are put in one order: the last start up to a
    point belongs to the only interval that can hold it.  A bucket has at most 2^shift
    different points and as many starts, so no task grows with the purchases or with the
    number of blocks in one network.
    """
    payload = F.struct(*[F.col(c) for c in intervals.columns if c != BUCKET])
    starts = intervals.select(F.col(BUCKET), F.greatest("range_start", F.shiftleft(BUCKET, shift)).alias("_asked"),
                              payload.alias("_interval"), F.lit(False).alias("_is_point"))
    asked = (points.select(F.col(point).alias("_asked")).where(F.col("_asked").isNotNull()).distinct()
             .select(bucket_of(F.col("_asked"), shift).alias(BUCKET), "_asked",
                     F.lit(None).cast(starts.schema["_interval"].dataType).alias("_interval"),
                     F.lit(True).alias("_is_point")))
    in_order = (Window.partitionBy(BUCKET).orderBy("_asked", "_is_point")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (starts.unionByName(asked)
            .withColumn("_interval", F.last("_interval", ignorenulls=True).over(in_order))
            .where(F.col("_is_point") & (F.col("_asked") <= F.col("_interval.range_end")))
            .select("_asked", "_interval.*"))


def lookup_interval(facts: DataFrame, intervals: DataFrame, point: str,
                    shift: int = DEFAULT_SHIFT, broadcast: bool | None = None,
                    keep_bounds: bool = False) -> DataFrame:
    """Left join every fact row to the disjoint interval holding its point.

    Exactly one output row per input row: intervals never overlap, and a row whose
    point is NULL or outside every interval gets NULL payload columns.
    """
    if fits_broadcast(intervals) if broadcast is None else broadcast:
        out = _broadcast_join(facts, intervals, point, "range_start", "range_end", "left", shift)
    else:
        out = _with_answers(facts, _holding_intervals(facts, intervals, point, shift), point, "left")
    return out if keep_bounds else out.drop("range_start", "range_end")
