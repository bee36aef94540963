"""One spelling and one category per product, and address moves between block tables, on small rows."""

import datetime as dt

from basketlens import schemas
from basketlens.operators.ranges import BROADCAST_ROWS_CONF
from basketlens.plans import geo, quality
from tests.conftest import canonical


def _purchases(spark, pairs):
    return spark.createDataFrame([(n, 1.0, None, c, None, 2025, 3, i) for i, (n, c) in enumerate(pairs)], schemas.PURCHASES)


PAIRS = [("Tea", "hot"), ("Tea", None), ("tea ", "cold"), (" TEA", "cold"), ("Öl", "b"), ("öl", "a"), ("pan", None),
         ("", "x"), ("  ", "y"), (None, "z"), (None, None), ("Tea", "hot")]
CLEAN = [("Tea", "cold"), ("Tea", "cold"), ("Tea", "cold"), ("Tea", "cold"), ("Öl", "a"), ("Öl", "a"), ("pan", None),
         ("", "x"), ("  ", "y"), (None, "z"), (None, None), ("Tea", "cold")]


def test_products_get_their_most_frequent_spelling_and_category(spark):
    pairs = PAIRS + [("tea", "cold")]
    expected = CLEAN + [("Tea", "cold")]
    limit = spark.conf.get(BROADCAST_ROWS_CONF, "2000000")
    for rows in (limit, "1"):  # with and without a broadcast
        spark.conf.set(BROADCAST_ROWS_CONF, rows)
        try:
            once = quality.standardise_products(_purchases(spark, pairs))
            assert [(r.product_name, r.product_category) for r in once.orderBy("day").collect()] == expected
            assert canonical(quality.standardise_products(once).collect()) == canonical(once.collect())
        finally:
            spark.conf.set(BROADCAST_ROWS_CONF, limit)


def test_addresses_that_move_between_deliveries(spark):
    first, second, third = (dt.date(2025, 3, d) for d in (1, 8, 20))
    rows = [("10.0.0.0/24", 1, first), ("10.0.0.0/24", 1, first), ("255.255.255.0/24", 9, first), ("0.0.0.0/30", 4, first),
            # The same block in halves, one narrower block inside it, and the last block is gone.
            ("10.0.0.0/25", 1, second), ("10.0.0.128/25", 1, second), ("10.0.0.7/32", 2, second), ("0.0.0.0/30", 4, second),
            ("10.0.0.0/24", None, second), ("10.0.0.0/33", 5, second), ("network", None, second),
            # Of two equal blocks the smaller location counts; one block covers everything.
            ("0.0.0.0/0", 4, third), ("10.0.0.0/24", 3, third), ("10.0.0.9/24", 1, third)]
    releases = spark.createDataFrame(rows, "network string, geoname_id bigint, release_date date")
    got = geo.network_release_changes(releases).collect()
    assert canonical(got) == canonical([
        (second, 1, 2, 1), (second, 9, None, 256), (third, 2, 1, 1), (third, None, 4, 2**32 - 256 - 4)])
