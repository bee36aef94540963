"""Approximate, sampled and statistical analyses of the purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.ipv4 import is_ipv4
from basketlens.functions.money import cents, exact_sum, money_from_cents
from basketlens.session import materialize

CAT, NAME = "product_category", "product_name"


def approx_price_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 price per category from one pass of Greenwald-Khanna sketches.

    ``accuracy`` bounds the rank error to ``n / accuracy``; every returned value is a
    price that occurs in the category.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (purchases.where(F.col("price").isNotNull()).groupBy(CAT).agg(q.alias("_q"))
            .select(CAT, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def heavy_hitter_products(purchases: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of the named purchases, with their counts.

    Counting runs as a partial (map-side) aggregation, so each task ships one row per
    product it saw; the total is a second small aggregate over the same scan.
    """
    named = purchases.where(F.col(NAME).isNotNull()).select(NAME)
    counts = named.groupBy(NAME).agg(F.count(F.lit(1)).alias("n"))
    total = named.count()
    return (counts.where(F.col("n") >= F.lit(support * total))
            .select(NAME, F.col("n").cast("double").alias("count_estimate")))


def stratified_sample(df: DataFrame, by: str, fraction: float | dict, seed: int = 17) -> DataFrame:
    """Keep each row independently with its stratum's probability; rows are unchanged.

    ``fraction`` is one probability for every stratum (NULL included) or a mapping
    from stratum value to probability (missing strata keep nothing).  The draw is a
    seeded uniform per row, evaluated where the rows are, with no shuffle.
    """
    if isinstance(fraction, dict):
        pairs = [x for k, v in fraction.items() if k is not None for x in (F.lit(k), F.lit(float(v)))]
        lookup = F.create_map(*pairs)[F.col(by)] if pairs else F.lit(None)
        null_fraction = fraction.get(None)
        p = F.when(F.col(by).isNull(), F.lit(null_fraction)).otherwise(lookup)
        p = F.coalesce(p.cast("double"), F.lit(0.0))
    else:
        p = F.lit(float(fraction))
    return df.where(F.rand(seed) < p)


def buyer_sessions(purchases: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each valid buyer address, split where purchases are more than
    ``gap_minutes`` apart.

    Sessions are first built per address and day, so that a busy address is spread over as
    many tasks as it has days.  Those that touch across midnight are then joined; at that
    point an address has at most one row per gap length of time.  A gap of exactly
    ``gap_minutes`` keeps a session open, so the window gap is one microsecond longer.
    """
    valid = purchases.where(is_ipv4("ip_address") & F.col("purchase_date").isNotNull())
    gap = f"{gap_minutes} minutes 1 microsecond"
    parts = (valid.groupBy("ip_address", F.to_date("purchase_date").alias("_day"), F.session_window("purchase_date", gap).alias("_s"))
             .agg(F.min("purchase_date").alias("start"), F.max("purchase_date").alias("end"),
                  F.count(F.lit(1)).alias("n"), F.sum(cents("price")).alias("cents")))
    in_time = Window.partitionBy("ip_address").orderBy("start")
    apart = F.col("start") > F.lag("end").over(in_time) + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (parts.withColumn("session", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_time))
            .groupBy("ip_address", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 F.sum("n").alias("purchases"), money_from_cents(F.sum("cents")).alias("spending"))
            .drop("session"))


def category_mix_by_country(purchases: DataFrame, networks: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's share of its spending per category, as (country, category, share).

    Purchases without a category count under the empty name.
    """
    from basketlens.plans.geo import country_category_spending
    per = (country_category_spending(purchases, networks, countries)
           .where((F.col("country_name") != "") & F.col("spending").isNotNull())
           .groupBy(F.col("country_name").alias("country"), F.coalesce(F.col(CAT), F.lit("")).alias(CAT))
           .agg(F.sum("spending").alias("spending")))
    total = F.sum("spending").over(Window.partitionBy("country"))
    return per.select("country", CAT, F.coalesce(F.try_divide("spending", total), F.lit(0.0)).alias("share"))


def _top_category(mix: DataFrame) -> DataFrame:
    first = F.row_number().over(Window.partitionBy("country").orderBy(F.col("share").desc(), CAT))
    return (mix.withColumn("_r", first).where(F.col("_r") == 1)
            .select("country", F.col(CAT).alias("top_category"), F.col("share").alias("top_share")))


def cluster_countries_by_category_mix(purchases: DataFrame, networks: DataFrame, countries: DataFrame,
                                      k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster buyer countries by their category spending shares with k-means.

    Each country becomes a sparse vector of category shares (categories indexed by
    Spark), and Spark ML's k-means groups them.  Output: country, cluster, the
    country's top category and its share.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    mix = materialize(category_mix_by_country(purchases, networks, countries))  # read several times below
    if mix.select("country").distinct().count() < 2:  # k-means needs two
        clustered = mix.select("country", F.lit(0).alias("cluster")).distinct()
        return clustered.join(_top_category(mix), "country")
    indexed = StringIndexer(inputCol=CAT, outputCol="_ci").fit(mix).transform(mix)
    width = int(indexed.agg(F.max("_ci")).first()[0] or 0) + 1
    dense = (indexed.groupBy("country")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.col("_ci").cast("int"), F.col("share")))).alias("_m")))
    vectors = dense.select("country", array_to_vector(F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))).alias("features"))
    n = vectors.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors).select("country", "cluster")
    return clustered.join(_top_category(mix), "country")


def forecast_daily_category_purchases(purchases: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Next ``horizon_days`` daily purchase counts per category from a least-squares trend.

    Every category is fitted over all days of the table, days without purchases counting
    as 0, and extended past the table's last day, so forecasts of all categories cover the
    same days.  Forecasts are floored at zero.
    """
    dated = purchases.where(F.col("purchase_date").isNotNull())
    daily = materialize(dated.groupBy(CAT, F.to_date("purchase_date").alias("day"))
                        .agg(F.count(F.lit(1)).alias("purchases")))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    all_days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    blank = daily.select(CAT).distinct().select(CAT, F.explode(all_days).alias("day"), F.lit(0).cast("long").alias("purchases"))
    filled = daily.unionByName(blank).groupBy(CAT, "day").agg(F.sum("purchases").alias("purchases"))
    x = F.datediff("day", F.lit(last).cast("date")).cast("double")
    y = F.col("purchases").cast("double")
    fit = (filled.groupBy(CAT)
           .agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                F.avg("purchases").alias("mean_daily"),
                F.count_if(F.col("purchases") > 0).alias("observed_days")))
    ahead = fit.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("_ahead"), F.col("mean_daily"))
    return ahead.select(CAT, F.date_add(F.lit(last).cast("date"), F.col("_ahead")).alias("forecast_day"),
                        F.greatest(trend, F.lit(0.0)).alias("forecast_purchases"), "observed_days")
