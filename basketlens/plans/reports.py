"""Purchase reports by category, product, day and hour.

Every function takes the purchase table as a DataFrame and returns one.  Counts
include repeated rows, since two equal rows are two purchases; spending is summed
exactly over cents (see :mod:`basketlens.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.functions.ipv4 import ipv4_to_number
from basketlens.functions.money import cents, exact_avg, exact_sum, money_from_cents
from basketlens.operators.ranking import number_rows, rank_per_group, rank_within, top_k

BASKET_PART = 1000  # products of one buyer that a task pairs with all products of that buyer

CAT, NAME = "product_category", "product_name"


def category_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Rows and rows naming a product, per category (NULL category is a group)."""
    return purchases.groupBy(CAT).agg(F.count(F.lit(1)).alias("purchases"),
                                      F.count(NAME).alias("named_purchases"))


def category_product_counts(purchases: DataFrame) -> DataFrame:
    """Rows per (category, product) exactly as stored, NULLs as values."""
    return purchases.groupBy(CAT, NAME).agg(F.count(F.lit(1)).alias("purchases_count"))


def spending_by_category(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(CAT).agg(F.count(F.lit(1)).alias("purchases"),
                                      exact_sum("price").alias("spending"))


def spending_by_product(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(CAT, NAME).agg(F.count(F.lit(1)).alias("purchases"),
                                            exact_sum("price").alias("spending"),
                                            exact_avg("price").alias("avg_price"))


def category_product_count_lists(purchases: DataFrame) -> DataFrame:
    """Per category one text ``name:count,name:count,...`` sorted by name (code points)."""
    counts = (purchases.where(F.col(NAME).isNotNull())
              .groupBy(CAT, NAME).agg(F.count(F.lit(1)).alias("n")))
    items = F.array_sort(F.collect_list(F.struct(F.col(NAME), F.col("n"))))
    text = F.transform(items, lambda x: F.concat(x[NAME], F.lit(":"), x["n"].cast("string")))
    return (counts.groupBy(CAT)
            .agg(F.count(F.lit(1)).alias("products"), F.array_join(text, ",").alias("product_counts")))


def unpack_product_count_lists(lists: DataFrame) -> DataFrame:
    """Turn ``name:count,name:count,...`` texts back into one row per product.

    An item ends at the first colon that is followed by digits and then a comma or the end
    of the text, so names may hold colons and commas themselves.
    """
    item = F.lit(r"(?s)(.*?):([0-9]{1,18})(?:,|\z)")
    text = F.col("product_counts")
    items = F.arrays_zip(F.regexp_extract_all(text, item, F.lit(1)).alias("name"),
                         F.regexp_extract_all(text, item, F.lit(2)).alias("count"))
    return (lists.select(CAT, F.explode(items).alias("item"))
            .select(CAT, F.col("item.name").alias(NAME), F.col("item.count").cast("long").alias("purchases_count")))


def weekly_product_trends(purchases: DataFrame) -> DataFrame:
    """Each product's purchases and share of all purchases per week (from Monday), next to the week before.

    A product is listed in the weeks in which it was bought and in the week after each, up to the last week.
    """
    week = F.date_sub(F.next_day(F.to_date("purchase_date"), "Mon"), 7)
    counts = (purchases.where(F.col(NAME).isNotNull() & F.col("purchase_date").isNotNull())
              .groupBy(NAME, week.alias("week_start")).agg(F.count(F.lit(1)).alias("purchases")))
    weeks = counts.groupBy("week_start").agg(F.sum("purchases").alias("total"))
    last = weeks.agg(F.max("week_start")).first()[0]
    none = F.lit(0).cast("long")
    both = (counts.withColumn("previous_purchases", none)
            .unionByName(counts.select(NAME, F.date_add("week_start", 7).alias("week_start"),
                                       none.alias("purchases"), F.col("purchases").alias("previous_purchases")))
            .where(F.col("week_start") <= F.lit(last))
            .groupBy(NAME, "week_start").agg(F.sum("purchases").alias("purchases"),
                                             F.sum("previous_purchases").alias("previous_purchases")))
    before = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.col("total").alias("previous_total"))
    return (both.join(weeks, "week_start", "left").join(before, "week_start", "left")
            .select(NAME, "week_start", "purchases", "previous_purchases",
                    (F.col("purchases") / F.col("total")).alias("share"),
                    (F.col("previous_purchases") / F.col("previous_total")).alias("previous_share")))


def category_ranking(purchases: DataFrame) -> DataFrame:
    """Number categories 1..n by purchases, descending; equal counts in category order.

    The window runs over the aggregated categories (one row each), not over purchases.
    """
    counts = purchases.groupBy(CAT).agg(F.count(F.lit(1)).alias("purchases"))
    w = Window.orderBy(F.col("purchases").desc(), F.col(CAT).asc_nulls_last())
    return counts.withColumn("row_num", F.row_number().over(w))


def top_categories_by_purchases(purchases: DataFrame, k: int = 10, named_only: bool = False) -> DataFrame:
    """The k categories with most rows (or most rows naming a product)."""
    counted = F.count(NAME) if named_only else F.count(F.lit(1))
    counts = purchases.groupBy(CAT).agg(counted.alias("purchases_by_category"))
    return top_k(counts, [F.col("purchases_by_category").desc()], k, tie_break=[CAT])


def top_categories_by_spending(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest exact spending; all-NULL spending ranks last."""
    sums = purchases.groupBy(CAT).agg(F.sum(cents("price")).alias("_cents"))
    best = top_k(sums, [F.col("_cents").desc_nulls_last()], k, tie_break=[CAT])
    return best.select(CAT, money_from_cents(F.col("_cents")).alias("total_spending"))


def product_counts(purchases: DataFrame, skip_null_names: bool = True, count_names: bool = False) -> DataFrame:
    df = purchases.where(F.col(NAME).isNotNull()) if skip_null_names else purchases
    counted = F.count(NAME) if count_names else F.count(F.lit(1))
    return df.groupBy(CAT, NAME).agg(counted.alias("purchases_count"))


def product_ranks_in_category(purchases: DataFrame) -> DataFrame:
    counts = product_counts(purchases)
    by = [F.col("purchases_count").desc()]
    ranked = rank_within(counts, [CAT], by, "rank", "rank")
    return rank_within(ranked, [CAT], by, "dense_rank", "dense_rank")


def top_products_per_category(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Products at ranks 1..n by purchase count in each category, ties included."""
    return rank_per_group(product_counts(purchases), [CAT], [F.col("purchases_count").desc()], n)


def products_at_rank(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Products at exactly rank n (gaps after ties) by count of named rows; NULL names form a group."""
    counts = product_counts(purchases, skip_null_names=False, count_names=True)
    return rank_per_group(counts, [CAT], [F.col("purchases_count").desc()], n, exact=True)


def products_at_rank_by_spending(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Products at exactly rank n by exact spending; an all-NULL group ranks last."""
    sums = purchases.groupBy(CAT, NAME).agg(F.sum(cents("price")).alias("_cents"))
    ranked = rank_per_group(sums, [CAT], [F.col("_cents").desc_nulls_last()], n, exact=True)
    return ranked.select(CAT, NAME, money_from_cents(F.col("_cents")).alias("total_spending"))


def products_at_text_dense_rank(purchases: DataFrame, n: int = 3) -> DataFrame:
    """Products at dense rank n when counts are compared as decimal text ('9' > '10')."""
    counts = (product_counts(purchases)
              .select(CAT, F.col(NAME).alias("product"),
                      F.col("purchases_count").cast("string").alias("purchases_count")))
    return rank_per_group(counts, [CAT], [F.col("purchases_count").desc()], n,
                          method="dense_rank", exact=True)


def daily_purchase_summary(purchases: DataFrame) -> DataFrame:
    dated = purchases.where(F.col("purchase_date").isNotNull())
    buyer = F.when(F.col("ip_address") != "", F.col("ip_address"))
    return (dated.groupBy(F.to_date("purchase_date").alias("purchase_day"))
            .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("spending"),
                 F.countDistinct(NAME).alias("products"), F.countDistinct(buyer).alias("buyers")))


def daily_category_counts(purchases: DataFrame) -> DataFrame:
    """Per (day, category): purchases, spending and the day's share of the category."""
    dated = purchases.where(F.col("purchase_date").isNotNull())
    per_day = (dated.groupBy(F.to_date("purchase_date").alias("purchase_day"), CAT)
               .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("spending")))
    # The window runs over (day, category) aggregates: days x categories rows.
    total = F.sum("purchases").over(Window.partitionBy(CAT))
    return per_day.withColumn("share", F.col("purchases") / total)


def hourly_purchase_profile(purchases: DataFrame) -> DataFrame:
    dated = purchases.where(F.col("purchase_date").isNotNull())
    return (dated.groupBy(F.hour("purchase_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("spending"),
                 exact_avg("price").alias("avg_price")))


def price_band_histogram(purchases: DataFrame, width: int = 10) -> DataFrame:
    """Prices per ``width``-unit band (band_start = price rounded down to a multiple of width)."""
    band = (F.floor(cents("price") / (width * 100)) * width).cast("int")
    return (purchases.where(F.col("price").isNotNull())
            .groupBy(CAT, band.alias("band_start")).agg(F.count(F.lit(1)).alias("purchases")))


def price_stats_by_category(purchases: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of prices per category.

    Mean and variance come from exact integer sums of cents and squared cents, so
    the result does not depend on the order rows are added in.
    """
    c = cents("price")
    sums = (purchases.where(F.col("price").isNotNull()).groupBy(CAT)
            .agg(F.count(F.lit(1)).alias("priced"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.sum(c).alias("_s1"),
                 F.sum((c * c).cast("decimal(38,0)")).alias("_s2")))
    n = F.col("priced").cast("decimal(38,0)")
    s1 = F.col("_s1").cast("decimal(38,0)")
    numerator = (n * F.col("_s2") - s1 * s1).cast("double")
    variance = F.when(F.col("priced") > 1,
                      numerator / (F.col("priced").cast("double") * (F.col("priced") - 1).cast("double"))
                      / F.lit(10000.0))
    return sums.select(CAT, "priced", "min_price", "max_price",
                       (F.col("_s1") / F.lit(100.0) / F.col("priced")).alias("mean_price"),
                       F.sqrt(variance).alias("stddev_price"))


def top_buyer_addresses(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The k addresses (as stored, non-empty) with the highest exact spending."""
    buyers = purchases.where(F.col("ip_address").isNotNull() & (F.col("ip_address") != ""))
    sums = buyers.groupBy("ip_address").agg(F.count(F.lit(1)).alias("purchases"),
                                            F.sum(cents("price")).alias("_cents"))
    best = top_k(sums, [F.col("_cents").desc_nulls_last()], k, tie_break=["ip_address"])
    return best.select("ip_address", "purchases", money_from_cents(F.col("_cents")).alias("spending"))


def products_bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products that the same addresses bought, with their lift.

    A lift above 1 means that more buyers share the pair than chance would have it. Baskets
    hold each product once, so the join grows with the products of a buyer, not the purchases.
    An address shared by very many buyers has a large basket: its pairs are dealt to several
    tasks by their first product.
    """
    baskets = (purchases.select(ipv4_to_number("ip_address").alias("buyer"), NAME)
               .where(F.col("buyer").isNotNull() & F.col(NAME).isNotNull()).distinct())
    buyers = baskets.groupBy(NAME).agg(F.count("*").alias("buyers"))
    everyone = baskets.select(F.count_distinct("buyer")).scalar()
    size = F.count("*").over(Window.partitionBy("buyer"))
    sized = baskets.withColumn("parts", F.ceil(size / BASKET_PART))
    a = sized.select("buyer", F.pmod(F.xxhash64(NAME), F.col("parts")).alias("part"), F.col(NAME).alias("product_a"))
    b = sized.select("buyer", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col(NAME).alias("product_b"))
    pairs = (a.join(b, ["buyer", "part"]).where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("buyers")))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col(NAME).alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    lift = F.col("buyers").cast("double") * everyone / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return pairs.select("product_a", "product_b", "buyers", "buyers_a", "buyers_b", lift.alias("lift"))


def daily_spending_anomalies(purchases: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Category-days whose count is more than ``threshold`` sample deviations from the mean.

    Mean and deviation of each category's daily counts come from exact integer sums.
    """
    dated = purchases.where(F.col("purchase_date").isNotNull())
    per_day = (dated.groupBy(CAT, F.to_date("purchase_date").alias("purchase_day"))
               .agg(F.count(F.lit(1)).alias("purchases")))
    w = Window.partitionBy(CAT)
    n = F.count(F.lit(1)).over(w)
    s1 = F.sum("purchases").over(w)
    s2 = F.sum(F.col("purchases").cast("decimal(38,0)") * F.col("purchases")).over(w)
    stats = (per_day.withColumn("_n", n).withColumn("_s1", s1).withColumn("_s2", s2)
             .withColumn("mean", F.col("_s1") / F.col("_n")))
    num = (F.col("_n").cast("decimal(38,0)") * F.col("_s2")
           - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")).cast("double")
    sd = F.when(F.col("_n") > 1, F.sqrt(num / (F.col("_n").cast("double") * (F.col("_n") - 1).cast("double"))))
    z = (F.col("purchases") - F.col("mean")) / F.col("_sd")
    return (stats.withColumn("_sd", sd).where((F.col("_sd") > 0) & (F.abs(z) > threshold))
            .select("purchase_day", CAT, "purchases", "mean", z.alias("z")))


def buyer_spending_ranking(purchases: DataFrame) -> DataFrame:
    """All buyer addresses numbered by spending, with the share that the best ones hold together.

    Equal spending goes by address; addresses without any price come last. The numbering
    runs over sorted ranges of addresses side by side, so it holds for any number of buyers.
    """
    address = F.col("ip_address")
    totals = (purchases.where(address != "").groupBy("ip_address")
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum(cents("price")).alias("_cents")))
    ranked = number_rows(totals, [F.col("_cents").desc_nulls_last(), address.asc()], running="_cents")
    return ranked.select("ip_address", "purchases", money_from_cents(F.col("_cents")).alias("spending"), "row_num",
                         F.try_divide("running_total", "total").alias("cumulative_share"))
