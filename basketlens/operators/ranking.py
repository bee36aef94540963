"""Top-k and per-group ranking.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps its own k best rows and only those
travel.  Per-group ranks use window functions partitioned by the group; a filter on
the rank plans as a ``WindowGroupLimit`` that trims each partition before the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.session import materialize


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def top_k(df: DataFrame, by: Sequence[Column], k: int = 10, tie_break: Sequence[str] = ()) -> DataFrame:
    """The k first rows by ``by``; ties at the cut-off broken by ``tie_break`` ascending, NULLs last."""
    return df.orderBy(*by, *[F.col(c).asc_nulls_last() for c in tie_break]).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], by: Sequence[Column], method: str = "rank",
                name: str = "rank") -> DataFrame:
    """Add a per-group rank: ``rank`` (gaps after ties), ``dense_rank`` or ``row_number``."""
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    return df.withColumn(name, fn().over(Window.partitionBy(*_cols(group)).orderBy(*by)))


def rank_per_group(df: DataFrame, group: Sequence[str], by: Sequence[Column], n: int = 3,
                   method: str = "rank", exact: bool = False, name: str = "rank") -> DataFrame:
    """Rows at rank ``n`` (``exact=True``) or at ranks 1..n, ties included."""
    ranked = rank_within(df, group, by, method, name)
    keep = F.col(name) == n if exact else F.col(name) <= n
    return ranked.where(keep)


def number_rows(df: DataFrame, order: Sequence[Column], running: str | None = None) -> DataFrame:
    """Number all rows from 1 by ``order``, without bringing them into one task.

    Rows are dealt into sorted ranges; each range starts where the ranges before it end.
    ``order`` must tell all rows apart. Adds ``row_num`` and, for a ``running`` column,
    ``running_total`` up to each row and ``total`` over all rows; NULLs add nothing.
    """
    spot = F.monotonically_increasing_id()  # number of the range, then 33 bits for the place within
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_spot", spot))
    placed = placed.withColumn("_range", F.shiftright("_spot", 33))
    amount = F.coalesce(F.col(running), F.lit(0)) if running else F.lit(0)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_before"), F.sum("_amount").over(Window.partitionBy()).alias("total"))
    within = F.col("_spot").bitwiseAND((1 << 33) - 1)
    numbered = placed.join(F.broadcast(starts), "_range").withColumn("row_num", F.col("_first") + within + 1)
    if running:
        so_far = F.sum(amount).over(Window.partitionBy("_range").orderBy("_spot").rowsBetween(Window.unboundedPreceding, 0))
        numbered = numbered.withColumn("running_total", F.col("_before") + so_far)
    return numbered.select(*df.columns, "row_num", *(["running_total", "total"] if running else []))
