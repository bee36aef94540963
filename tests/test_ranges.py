"""The bucketed range join and block resolution against brute force."""

import random

from pyspark.sql import functions as F

from basketlens.operators.ranges import best_block_intervals, lookup_interval, range_join
from basketlens.plans import geo


def test_range_join_equals_brute_force(spark):
    rnd = random.Random(5)
    ranges = []
    for i in range(300):
        lo = rnd.randrange(0, 1 << 32)
        hi = min((1 << 32) - 1, lo + rnd.choice([0, 5, 300, 70000, 5_000_000, 300_000_000]))
        ranges.append((i, lo, hi))
    ranges.append((999, 10, 5))  # inverted: matches nothing
    points = [(j, rnd.randrange(0, 1 << 32)) for j in range(2000)] + [(5000 + k, r[1]) for k, r in enumerate(ranges[:50])]
    r_df = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    p_df = spark.createDataFrame(points, "pid long, ip long")
    expected = sorted((pid, rid) for pid, ip in points for rid, lo, hi in ranges if lo <= ip <= hi)
    for broadcast in (True, False):
        got = sorted(tuple(r) for r in range_join(p_df, r_df, "ip", "lo", "hi", broadcast=broadcast)
                     .select("pid", "rid").collect())
        assert got == expected


def _fixture(spark):
    countries = spark.createDataFrame(
        [(1, "Northland"), (2, "Isles, Outer"), (3, None)], "geoname_id long, country_name string")
    networks = spark.createDataFrame(
        [("1.0.0.0/24", 1), ("1.0.0.128/25", 2), ("200.0.0.0/8", 2), ("5.0.0.0/24", 3), ("6.0.0.0/24", None),
         ("7.0.0.1/32", 1)], "network string, geoname_id long")
    purchases = spark.createDataFrame(
        [("1.0.0.5", 1.0), ("1.0.0.200", 2.0), ("1.0.0.0", 4.0), ("1.0.0.255", 8.0), ("200.1.2.3", 16.0),
         ("5.0.0.9", 32.0), ("6.0.0.9", 64.0), ("7.0.0.1", 128.0), ("9.9.9.9", 256.0), ("1.0.0.5", 1.0)],
        "ip_address string, price double")
    return purchases, networks, countries


def test_every_block_and_best_block_spending(spark):
    purchases, networks, countries = _fixture(spark)
    every = {r[0]: r[1] for r in geo.spending_per_matching_block(purchases, networks, countries).collect()}
    assert every == {None: 3200, "Isles, Outer": 1800, "Northland": 400}
    best = {r.country: r.spending for r in geo.spending_by_country(purchases, networks, countries).collect()}
    assert best == {"Isles, Outer": 18.0, "Northland": 2.0}


def test_lookup_keeps_every_purchase_row(spark):
    purchases, networks, countries = _fixture(spark)
    for broadcast in (True, False):
        out = geo.purchases_with_country(purchases, networks, countries, broadcast=broadcast)
        assert out.count() == purchases.count()


def test_narrowest_block_wins_then_order(spark):
    blocks = spark.createDataFrame([("10.0.0.0/8", "b"), ("10.0.0.0/16", "z"), ("10.0.0.0/16", "a"),
                                    ("10.1.0.0/16", "c")], "network string, name string")
    intervals = best_block_intervals(blocks, ["name"], [F.col("name")])
    pts = spark.createDataFrame([(167772161,), (167837697,), (168034305,), (184549375,)], "ip long")
    got = sorted(tuple(r) for r in lookup_interval(pts, intervals, "ip").collect())
    # 10.0.0.1 -> a (two /16 rows tie, smaller name), 10.1.0.1 -> c, 10.4.0.1 -> b, 10.255.255.255 -> none
    assert got == sorted([(167772161, "a"), (167837697, "c"), (168034305, "b"), (184549375, None)])


def test_merged_ranges_cover_exactly_the_blocks(spark):
    networks = spark.createDataFrame(
        [("10.0.0.0/8", 1), ("10.1.0.0/16", 2), ("10.1.0.0/24", 1), ("11.0.0.0/8", 1), ("12.0.0.0/31", 3),
         ("bad", 4), ("13.0.0.0/8", None)], "network string, geoname_id long")
    got = sorted(tuple(r) for r in geo.merged_location_ranges(networks).collect())
    ten, eleven = 10 << 24, 11 << 24
    assert got == sorted([
        (ten, ten + (1 << 16) + 255, 1),
        (ten + (1 << 16) + 256, ten + (2 << 16) - 1, 2),
        (ten + (2 << 16), eleven + (1 << 24) - 1, 1),
        (12 << 24, (12 << 24) + 1, 3),
    ])
