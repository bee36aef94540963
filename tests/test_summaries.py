"""Reports from daily summaries, numbering over many ranges, and loads that open new files only."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.ranking import number_rows
from basketlens.plans import summaries, tables
from basketlens.sources.tables import read_purchases
from tests.conftest import data_root


def exact_week(purchases):
    """The same report counted over the purchases themselves."""
    day = F.to_date("purchase_date")
    last = purchases.agg(F.max(day)).first()[0]
    ends = F.explode(F.sequence(day, F.least(F.date_add(day, 6), F.lit(last))))
    return purchases.where(day.isNotNull()).withColumn("last_day", ends).groupBy("last_day", "product_category").agg(
        F.count("*"), F.sum(F.round(F.col("price") * 100).cast("long")) / 100, F.count_distinct(F.when(F.col("ip_address") != "", F.col("ip_address"))))


def test_week_report_equals_a_full_scan(spark, scratch):
    purchases = read_purchases(spark, os.path.join(data_root(), "odd"))
    summaries.store_daily_summaries(purchases, f"{scratch}/days")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.trailing_report(spark, f"{scratch}/days").collect()}
    exact = {tuple(r)[:2]: tuple(r)[2:] for r in exact_week(purchases).collect()}
    assert found.keys() == exact.keys()
    assert all(found[key][:2] == exact[key][:2] and found[key][2] == pytest.approx(exact[key][2], rel=0.05) for key in exact)


def test_a_reloaded_day_replaces_its_own_summaries(spark, scratch):
    at = lambda day, name: (name, dt.datetime(2025, 3, day, 12), 1.0, "1.0.0.1")
    table = lambda *rows: spark.createDataFrame(rows, "product_category string, purchase_date timestamp_ntz, price double, ip_address string")
    summaries.store_daily_summaries(table(at(1, "a"), at(2, "a"), at(3, "b")), scratch)
    summaries.store_daily_summaries(table(at(2, "c"), at(1, "x")), scratch, ["2025-03-02", "2025-03-03"])
    one_day = summaries.trailing_report(spark, scratch, length=1)
    assert {(r.last_day.day, r.product_category) for r in one_day.collect()} == {(1, "a"), (2, "c")}
    week = summaries.trailing_report(spark, scratch, "2025-03-05", "2025-03-08").collect()
    assert sorted((r.last_day.day, r.product_category) for r in week) == [(5, "a"), (5, "c"), (6, "a"), (6, "c"), (7, "a"), (7, "c"), (8, "c")]


def test_rows_are_numbered_across_ranges(spark):
    rows = spark.range(0, 5000, 1, 7).select(F.expr("(id * 7919) % 5000").alias("key"), F.expr("if(id % 3 = 0, null, 1)").alias("amount"))
    numbered = number_rows(rows, [F.col("key").desc()], running="amount")
    so_far = 0
    for place, r in enumerate(numbered.orderBy("row_num").collect(), 1):
        so_far += r.amount or 0
        assert (r.row_num, r.key, r.running_total) == (place, 5000 - place, so_far)
    assert number_rows(rows.limit(0), [F.col("key")]).count() == 0


def test_a_load_opens_new_files_only(spark, scratch):
    tables.start_daily_table(spark.createDataFrame([], schemas.PURCHASES), f"{scratch}/table")
    folder = f"{scratch}/landed/year=2025/month=3/day=4"
    os.makedirs(folder)
    line = "lamp,2.00,2025-03-04 10:00:00,home,1.0.0.2\n"
    for name in "ab":
        with open(f"{folder}/{name}.txt", "w") as file:
            file.write(line)
        assert tables.append_landed_files(spark, f"{scratch}/landed", f"{scratch}/table").count() == 1 + (name == "b")
        with open(f"{folder}/{name}.txt", "w") as file:
            file.write("changed after its load\n")  # never read again
    assert {r.price for r in tables.read_daily_table(spark, f"{scratch}/table").collect()} == {2.0}
