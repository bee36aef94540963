"""Reports over any run of days from small stored daily summaries.

A summary holds, for one day and category, the purchases, the exact cents and a sketch of
the buyer addresses. Counts and cents add up over days; sketches merge, so that a buyer of
several days counts once. The purchases themselves are read only when a day is loaded.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.money import cents, money_from_cents
from basketlens.sources.tables import as_date

SUMMARIES = "product_category string, purchases bigint, spending_cents bigint, buyers binary, day date"
SKETCH_BITS = 14  # 2^14 registers: a standard error below 1%


def store_daily_summaries(purchases: DataFrame, path: str, days: Iterable | None = None) -> None:
    """Summarise purchases by the day of their time; a day that is stored already is replaced, others stay.

    With ``days`` only these are loaded. Purchases without a time belong to no day.
    """
    dated = purchases.withColumn("day", F.to_date("purchase_date")).where(F.col("day").isNotNull())
    if days is not None:
        dated = dated.where(F.col("day").isin([as_date(d) for d in days]))
    address = F.col("ip_address")
    summaries = dated.groupBy("product_category", "day").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(cents("price")).alias("spending_cents"),
        F.hll_sketch_agg(F.when(address != "", address), F.lit(SKETCH_BITS)).alias("buyers"))
    summaries = summaries.select("product_category", "purchases", "spending_cents", "buyers", "day")
    if days is not None:  # a row of no purchases, so that a day which lost all of them is replaced too
        loaded = purchases.sparkSession.createDataFrame([(None, 0, None, None, as_date(d)) for d in days], SUMMARIES)
        summaries = summaries.unionByName(loaded)
    (summaries.hint("rebalance", "day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def trailing_report(spark: SparkSession, path: str, first=None, last=None, length: int = 7) -> DataFrame:
    """For each last day from ``first`` to ``last`` the ``length`` days up to it, per category.

    Both default to the days stored. A category appears where it has a purchase in these days.
    """
    stored = spark.read.schema(SUMMARIES).parquet(path).where("purchases > 0")
    bounds = stored.agg(F.min("day").alias("low"), F.max("day").alias("high")).first()
    first, last = as_date(first or bounds.low), as_date(last or bounds.high)
    day = F.col("day")
    ends = F.explode(F.sequence(F.greatest(day, F.lit(first)), F.least(F.date_add(day, length - 1), F.lit(last))))
    in_reach = stored.where((day <= F.lit(last)) & (day > F.date_sub(F.lit(first), length)))
    return (in_reach.withColumn("last_day", ends).groupBy("last_day", "product_category")
            .agg(F.sum("purchases").alias("purchases"), money_from_cents(F.sum("spending_cents")).alias("spending"),
                 F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers_estimate")))
