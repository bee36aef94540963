"""The daily load, exact purchase files, and reports built from small hand-worked tables."""

import datetime as dt
import os

from basketlens import schemas
from basketlens.plans import analytics, reports, tables
from basketlens.sources.tables import read_purchases_csv, write_purchases_csv
from tests.conftest import canonical

NOON = dt.datetime(2025, 3, 4, 12, 0, 0, 123456)


def _landed(folder: str, day: str, name: str, *lines: str) -> None:
    os.makedirs(f"{folder}/{day}", exist_ok=True)
    with open(f"{folder}/{day}/{name}.txt", "w") as out:
        out.write("".join(line + "\n" for line in lines))


def test_a_file_is_added_once_and_old_rows_stay(spark, scratch):
    old = spark.createDataFrame([("lamp", 1.0, NOON, "home", "1.0.0.1", 2025, 3, 4)], schemas.PURCHASES)
    landed, table = f"{scratch}/landed", f"{scratch}/table"
    tables.start_daily_table(old, table)
    line = "lamp,2.00,2025-03-04 10:00:00,home,1.0.0.2"
    fourth, fifth = "year=2025/month=3/day=4", "year=2025/month=3/day=5"
    _landed(landed, fourth, "a", line, line)
    _landed(landed, fifth, "b", "mug,3.00,2025-03-05 10:00:00,home,1.0.0.2")
    _landed(landed, "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__/day=__HIVE_DEFAULT_PARTITION__", "c", "noise")
    assert tables.append_landed_files(spark, landed, table, ["2025-03-04"]).count() == 3
    assert tables.append_landed_files(spark, landed, table, ["2025-03-04"]).count() == 3
    _landed(landed, fourth, "d", line)
    rows = tables.append_landed_files(spark, landed, table)
    assert rows.columns == schemas.PURCHASES.names
    assert sorted((r.price, r.day) for r in rows.collect()) == [(1.0, 4), (2.0, 4), (2.0, 4), (2.0, 4), (3.0, 5)]


def test_purchase_files_give_every_value_back(spark, scratch):
    names = [None, "", " both ends ", "a,b", 'say "hi"', "two\nlines", "back\\slash", "\\N", "\\c", "\\\\n", "end\\", "Tür", "x\r"]
    rows = [(n, 0.1 + 0.2, NOON, n, n, 2025, 3, 4) for n in names] + [("n", None, None, None, None, 2025, 3, 5)] * 2
    write_purchases_csv(spark.createDataFrame(rows, schemas.PURCHASES), f"{scratch}/csv")
    assert canonical(read_purchases_csv(spark, f"{scratch}/csv").collect()) == canonical(rows)


def test_both_folder_layouts_are_read(spark, scratch):
    line = "lantern,42.50,2019-04-04 10:15:00,Outdoors,1.0.0.5"
    _landed(f"{scratch}/kv", "year=2019/month=4/day=4", "a", line, "short,x")
    _landed(f"{scratch}/ymd", "2019/04/04", "a", line, "short,x")
    want = [("lantern", 42.5, dt.datetime(2019, 4, 4, 10, 15), "Outdoors", "1.0.0.5", 2019, 4, 4),
            ("short", None, None, None, None, 2019, 4, 4)]
    assert canonical(read_purchases_csv(spark, f"{scratch}/kv").collect()) == canonical(want)
    assert canonical(read_purchases_csv(spark, f"{scratch}/ymd", "ymd").collect()) == canonical(want)
    assert read_purchases_csv(spark, f"{scratch}/kv", days=["2019-04-05"]).count() == 0


def test_count_lists_unpack_to_the_counts(spark):
    names = ["mug", "a:b", "a,b", "x:1", "", "two\nlines", "b:"]
    rows = [(c, n) for i, n in enumerate(names) for c in ["home", None] for _ in range(i + 1)] + [("home", None)]
    purchases = spark.createDataFrame(rows, "product_category string, product_name string")
    got = reports.unpack_product_count_lists(reports.category_product_count_lists(purchases))
    assert canonical(got.collect()) == canonical([(c, n, i + 1) for i, n in enumerate(names) for c in ["home", None]])


def test_weekly_trends_compare_with_the_week_before(spark):
    days = {"mug": [3, 9, 10], "pan": [3], "jar": [24]}  # March 2025; the 3rd is a Monday
    purchases = spark.createDataFrame([(n, dt.datetime(2025, 3, d)) for n, ds in days.items() for d in ds] + [(None, NOON), ("mug", None)],
                                      "product_name string, purchase_date timestamp_ntz")
    week = lambda d: dt.date(2025, 3, d)
    assert canonical(reports.weekly_product_trends(purchases).collect()) == canonical([
        ("mug", week(3), 2, 0, 2 / 3, None), ("pan", week(3), 1, 0, 1 / 3, None),
        ("mug", week(10), 1, 2, 1.0, 2 / 3), ("pan", week(10), 0, 1, 0.0, 1 / 3),
        ("mug", week(17), 0, 1, None, 1.0), ("jar", week(24), 1, 0, 1.0, None)])


def test_forecast_counts_missing_days_and_ends_together(spark):
    bought = {"rising": [1, 2, 3, 4], "gone": [4, 0, 0, 0]}  # purchases on each of four days
    rows = [(c, dt.datetime(2025, 3, 1 + i)) for c, per_day in bought.items() for i, n in enumerate(per_day) for _ in range(n)]
    purchases = spark.createDataFrame(rows, "product_category string, purchase_date timestamp_ntz")
    got = {(r.product_category, r.forecast_day.day): round(r.forecast_purchases, 6)
           for r in analytics.forecast_daily_category_purchases(purchases, 2).collect()}
    assert got == {("rising", 5): 5.0, ("rising", 6): 6.0, ("gone", 5): 0.0, ("gone", 6): 0.0}


def test_countries_with_the_same_mix_share_a_cluster(spark):
    networks = spark.createDataFrame([(f"{i}.0.0.0/8", i, None, 0, 0) for i in range(1, 5)],
                                     "network string, geoname_id long, registered_country_geoname_id long, is_anonymous_proxy int, is_satellite_provider int")
    countries = spark.createDataFrame([(i, f"Land {i}") for i in range(1, 5)], "geoname_id long, country_name string")
    rows = [(f"{i}.0.0.1", 9.0, "tea" if i < 3 else "") for i in range(1, 5)] + [(f"{i}.0.0.1", 1.0, None) for i in range(1, 5)]
    purchases = spark.createDataFrame(rows, "ip_address string, price double, product_category string")
    got = {r.country: (r.cluster, r.top_category, round(r.top_share, 6))
           for r in analytics.cluster_countries_by_category_mix(purchases, networks, countries, k=2).collect()}
    assert got["Land 1"] == got["Land 2"] and got["Land 3"] == got["Land 4"] and got["Land 1"][0] != got["Land 3"][0]
    assert got["Land 1"][1:] == ("tea", 0.9) and got["Land 3"][1:] == ("", 1.0)
