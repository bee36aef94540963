"""Estimates stay within their stated error of the exact values."""

import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from basketlens import jobs
from tests.conftest import data_root


def _folder() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_price_quantiles_are_prices_near_their_position(spark):
    prices = defaultdict(list)
    for category, price in spark.read.parquet(f"{_folder()}/purchase_events.parquet").where("price is not null").select("product_category", "price").collect():
        prices[category].append(price)
    got = jobs.approx_price_quantiles_by_category(spark, _folder()).collect()
    assert {r.product_category for r in got} == set(prices) and len(got) == len(prices)
    for row in got:
        exact = sorted(prices[row.product_category])
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            slack = 0.01 * len(exact) + 1  # positions are whole numbers
            assert value in exact
            assert bisect_left(exact, value) - slack <= share * len(exact) <= bisect_right(exact, value) + slack


def test_buyers_per_country_are_within_five_percent(spark):
    named = jobs.purchases_with_country(spark, _folder()).where("country is not null and country <> ''")
    exact = dict(named.groupBy("country").agg(F.count_distinct("ip_address")).collect())
    got = dict(jobs.approx_distinct_buyers_per_country(spark, _folder()).collect())
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())


def test_top_products_hold_a_hundredth_of_all_named_purchases(spark):
    names = [r[0] for r in spark.read.parquet(f"{_folder()}/purchase_events.parquet").select("product_name").collect()]
    counts = Counter(n for n in names if n is not None)
    expected = {name for name, n in counts.items() if n >= 0.01 * sum(counts.values())}
    assert {r.product_name for r in jobs.approx_top_products(spark, _folder()).collect()} == expected
