"""Address lookups beyond the broadcast limit give the same rows as within it."""

import random

import pytest

from basketlens.operators.ranges import BROADCAST_BYTES_CONF, BROADCAST_ROWS_CONF, fits_broadcast
from basketlens.plans import geo
from tests.conftest import canonical


@pytest.fixture
def shop(spark):
    """One address with most purchases, one /16 full of small blocks, and odd addresses."""
    rnd = random.Random(3)
    countries = spark.createDataFrame(
        [(i, f"Land {i}", "AA", "Continent", i % 2) for i in range(1, 6)],
        "geoname_id long, country_name string, continent_code string, continent_name string, is_in_european_union int")
    dense = [(f"10.7.{i}.{j}/30", rnd.randrange(1, 6), None, 0, 0) for i in range(40) for j in range(0, 256, 8)]
    blocks = dense + [("10.0.0.0/8", 5, 4, 0, 1), ("10.7.0.0/16", None, 2, 1, 0), ("20.0.0.0/12", 1, 1, 0, 0), ("bad", 1, 1, 0, 0)]
    networks = spark.createDataFrame(blocks, "network string, geoname_id long, registered_country_geoname_id long, "
                                             "is_anonymous_proxy int, is_satellite_provider int")
    rows = [("lamp", 1.25, "home", "10.7.3.9")] * 500
    rows += [(rnd.choice("abc"), rnd.randrange(900) / 100, rnd.choice(["x", None]), f"10.7.{rnd.randrange(60)}.{rnd.randrange(256)}")
             for _ in range(400)]
    rows += [("a", 1.0, "x", ip) for ip in (None, "", "1.2.3", "20.15.255.254", "20.16.0.1", "10.255.0.1")]
    purchases = spark.createDataFrame(rows, "product_name string, price double, product_category string, ip_address string")
    return purchases, networks, countries


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set(BROADCAST_ROWS_CONF, "2")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)


REPORTS = [geo.purchases_with_country, geo.spending_by_country, geo.country_category_spending, geo.continent_spending,
           geo.union_member_spending, geo.registered_country_spending, geo.top_products_per_country,
           geo.top_countries_by_spending, geo.top_countries_every_block,
           lambda p, n, c: geo.purchase_block_matches(p, n), lambda p, n, c: geo.network_purchase_totals(p, n),
           lambda p, n, c: geo.proxy_satellite_purchases(p, n)]


def test_reports_agree_on_both_sides_of_the_limit(spark, shop):
    for report in REPORTS:
        small = canonical(report(*shop).collect())
        spark.conf.set(BROADCAST_ROWS_CONF, "2")
        try:
            large = canonical(report(*shop).collect())
        finally:
            spark.conf.unset(BROADCAST_ROWS_CONF)
        assert small and small == large


def test_reports_share_one_interval_table(spark, shop):
    purchases, networks, countries = shop
    shared = geo.block_intervals(networks)
    for report in (geo.continent_spending, geo.country_category_spending, geo.union_member_spending):
        assert canonical(report(*shop, intervals=shared).collect()) == canonical(report(*shop).collect())


def test_wide_rows_count_against_the_limit(spark):
    df = spark.createDataFrame([("x" * 1000,), (None,)], "text string")
    assert fits_broadcast(df)
    spark.conf.set(BROADCAST_BYTES_CONF, "999")
    try:
        assert not fits_broadcast(df)
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)


def test_density_lists_every_usable_block(spark):
    networks = spark.createDataFrame([("1.0.0.0/30",), ("1.0.0.0/30",), ("2.0.0.0/29",), ("3.0.0.0/31",), ("bad",)], "network string")
    purchases = spark.createDataFrame([("1.0.0.1", 1.0)] * 4 + [("1.0.0.3", 1.0), (None, 1.0)], "ip_address string, price double")
    got = canonical(geo.network_purchase_density(purchases, networks).collect())
    assert got == canonical([("1.0.0.0/30", 2, 4, 2.0, 4.0), ("2.0.0.0/29", 6, 0, 0.0, 0.0)])
    idle = geo.network_purchase_density(purchases.where("false"), networks).collect()
    assert {r.times_average for r in idle} == {None} and len(idle) == 2
