"""Data-quality reports on the purchase table: mis-filed rows, conflicting
categories, spelling variants and repeated rows.  They report and never remove;
:func:`standardise_products` mends spellings and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.operators.ranges import fits_broadcast
from basketlens.session import materialize

CAT, NAME = "product_category", "product_name"


def partition_day(df: DataFrame) -> F.Column:
    return F.make_date("year", "month", "day")


def partition_date_mismatches(purchases: DataFrame) -> DataFrame:
    """Rows whose purchase day differs from the stated partition day, with the offset in days."""
    stated = partition_day(purchases)
    actual = F.to_date("purchase_date")
    return (purchases.where(F.col("purchase_date").isNotNull() & (actual != stated))
            .select(NAME, "price", "purchase_date", "ip_address", stated.alias("partition_day"),
                    F.datediff(actual, stated).alias("days_off")))


def purchase_partition_inventory(purchases: DataFrame) -> DataFrame:
    """Rows per stated day partition and how many of them are dated on another day."""
    elsewhere = F.col("purchase_date").isNotNull() & (F.to_date("purchase_date") != partition_day(purchases))
    return (purchases.groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(elsewhere, 1)).alias("dated_elsewhere")))


def product_category_conflicts(purchases: DataFrame) -> DataFrame:
    """(product, category) row counts for products sold under two or more categories."""
    pairs = (purchases.where(F.col(NAME).isNotNull() & F.col(CAT).isNotNull())
             .groupBy(NAME, CAT).agg(F.count(F.lit(1)).alias("purchases")))
    # The window runs over the (product, category) aggregates of one product.
    categories = F.count(F.lit(1)).over(Window.partitionBy(NAME))
    return pairs.withColumn("categories", categories).where(F.col("categories") >= 2)


def normal_product_name(name: F.Column) -> F.Column:
    """Lower-cased (Unicode rules) with leading and trailing white space removed."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def product_name_variants(purchases: DataFrame) -> DataFrame:
    """Stored spellings that share their normal form with another distinct spelling."""
    spellings = (purchases.where(F.col(NAME).isNotNull()).groupBy(NAME)
                 .agg(F.count(F.lit(1)).alias("purchases"))
                 .withColumn("normal_name", normal_product_name(F.col(NAME))))
    count = F.count(F.lit(1)).over(Window.partitionBy("normal_name"))
    return (spellings.withColumn("spellings", count).where(F.col("spellings") >= 2)
            .select("normal_name", NAME, "purchases", "spellings"))


def standard_products(purchases: DataFrame) -> DataFrame:
    """``spelling`` (as stored), with the ``standard_name`` and ``standard_category`` of its product.

    Both are the product's most frequent ones, ties going to the smaller text. Blank names have no row.
    """
    counts = (purchases.groupBy(NAME, CAT).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("product", normal_product_name(F.col(NAME))).where(F.col("product") != ""))

    def most_frequent(column: str) -> DataFrame:
        totals = counts.where(F.col(column).isNotNull()).groupBy("product", column).agg(F.sum("n").alias("n"))
        return totals.groupBy("product").agg(F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias(f"standard_{column}"))

    chosen = most_frequent(NAME).join(most_frequent(CAT), "product", "left")
    return (counts.select("product", F.col(NAME).alias("spelling")).distinct().join(chosen, "product")
            .select("spelling", F.col(f"standard_{NAME}").alias("standard_name"), F.col(f"standard_{CAT}").alias("standard_category")))


def standardise_products(purchases: DataFrame) -> DataFrame:
    """Every purchase row, with one spelling and one category per product.

    Names are one product if they agree without white space at either end and in lower case.
    Rows with a blank name or none stay as they are; a category stays NULL only where the
    product has none at all.
    """
    products = materialize(standard_products(purchases))
    # Rows without a name get a key per scan task, since equal keys would bring them all into one task.
    nameless = F.when(F.col(NAME).isNull(), F.spark_partition_id()).otherwise(-1)
    keyed = purchases.withColumn("_nameless", nameless)
    products = products.withColumn("_known", F.lit(-1))
    on = (F.coalesce(F.col(NAME), F.lit("")) == F.col("spelling")) & (F.col("_nameless") == F.col("_known"))
    joined = keyed.join(F.broadcast(products) if fits_broadcast(products) else products, on, "left")
    new = {NAME: F.coalesce("standard_name", NAME), CAT: F.coalesce("standard_category", CAT)}
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in purchases.columns])


def repeated_purchase_rows(purchases: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once (NULLs equal), with their multiplicity."""
    cols = purchases.columns
    return (purchases.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


WHOLE, DECIMAL = r"^-?[0-9]+\z", r"^-?[0-9]+(\.[0-9]+)?\z"


def profile_text_table(table: DataFrame, name: str) -> DataFrame:
    """Position, name, type and counts of each column of a table read as text.

    The type comes from the values that are not empty: bigint if all are whole numbers of 64
    bits, double if all are decimal numbers, string otherwise or without a value.
    """
    values = F.posexplode(F.array(*[F.col(f"`{c}`") for c in table.columns])).alias("at", "value")
    value = F.col("value")
    counted = (table.select(values).where(value != "").groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("at").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"),
                                  F.bool_and(value.rlike(WHOLE) & value.try_cast("bigint").isNotNull()).alias("whole"),
                                  F.bool_and(value.rlike(DECIMAL)).alias("decimal")))
    columns = table.sparkSession.createDataFrame([(i, c) for i, c in enumerate(table.columns)], "at int, column_name string")
    none = F.lit(0).cast("long")
    return columns.join(counted, "at", "left").select(
        F.lit(name).alias("table_name"), (F.col("at") + 1).alias("position"), "column_name",
        F.when(F.col("whole"), "bigint").when(F.col("decimal"), "double").otherwise("string").alias("column_type"),
        F.coalesce("filled", none).alias("filled"), F.coalesce("distinct_values", none).alias("distinct_values"))
