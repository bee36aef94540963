"""Ranking variants on the tie fixture: rank, dense rank, text dense rank and top 3."""

from basketlens.plans import reports

COUNTS = {"A": {"a": 100, "b": 10, "c": 9, "d": 2}, "B": {"e": 5, "f": 5, "g": 3, "h": 1},
          "C": {"i": 5, "j": 4, "k": 4, "l": 1}, "D": {"m": 2, "n": 1}}


def _purchases(spark, null_name_in_d=False):
    rows = [(name, 1.0, None, cat, "1.2.3.4", 2025, 3, 4)
            for cat, per in COUNTS.items() for name, n in per.items() for _ in range(n)]
    if null_name_in_d:
        rows.append((None, 1.0, None, "D", "1.2.3.4", 2025, 3, 4))
    return spark.createDataFrame(rows, "product_name string, price double, purchase_date timestamp_ntz, "
                                       "product_category string, ip_address string, year int, month int, day int")


def _by_cat(rows, name_col):
    out = {}
    for r in rows:
        out.setdefault(r["product_category"], set()).add(r[name_col])
    return out


def test_rank_three_with_gaps(spark):
    got = _by_cat(reports.products_at_rank(_purchases(spark), 3).collect(), "product_name")
    assert got == {"A": {"c"}, "B": {"g"}}


def test_dense_rank_three_numeric(spark):
    ranked = reports.product_ranks_in_category(_purchases(spark)).where("dense_rank = 3").collect()
    assert _by_cat(ranked, "product_name") == {"A": {"c"}, "B": {"h"}, "C": {"l"}}


def test_dense_rank_three_on_text_counts(spark):
    got = _by_cat(reports.products_at_text_dense_rank(_purchases(spark), 3).collect(), "product")
    assert got == {"A": {"a"}, "B": {"h"}, "C": {"l"}}


def test_top_three_includes_ties(spark):
    got = _by_cat(reports.top_products_per_category(_purchases(spark), 3).collect(), "product_name")
    assert got == {"A": {"a", "b", "c"}, "B": {"e", "f", "g"}, "C": {"i", "j", "k"}, "D": {"m", "n"}}


def test_row_count_versus_named_count(spark):
    df = _purchases(spark, null_name_in_d=True)
    rows = {r.product_category: r.purchases_by_category
            for r in reports.top_categories_by_purchases(df).collect()}
    named = {r.product_category: r.purchases_by_category
             for r in reports.top_categories_by_purchases(df, named_only=True).collect()}
    assert rows["D"] == 4 and named["D"] == 3


def test_stratified_sample_is_a_sub_multiset_within_bounds(spark):
    import math
    import os

    from basketlens.plans.analytics import stratified_sample
    from tests.conftest import data_root
    df = spark.read.parquet(os.path.join(data_root(), "sf0.01", "purchase_events.parquet"))
    sample = stratified_sample(df, "product_category", 0.01)
    assert sample.exceptAll(df).count() == 0
    totals = {r[0]: r[1] for r in df.groupBy("product_category").count().collect()}
    kept = {r[0]: r[1] for r in sample.groupBy("product_category").count().collect()}
    for cat, c in totals.items():
        assert abs(kept.get(cat, 0) - 0.01 * c) <= 4 * math.sqrt(0.01 * c) + 2
    only_null = stratified_sample(df, "product_category", {None: 1.0})
    assert only_null.count() == df.where("product_category IS NULL").count()
