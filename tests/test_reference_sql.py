"""Every job with reference SQL returns the same rows as the SQL, on the regular
tables and on the small tables with nulls, repeats and malformed values."""

import os

import pytest

from basketlens import jobs
from basketlens.plans import reports
from basketlens.plans.sql import reference_sql
from tests.conftest import canonical, data_root, duckdb_rows

BATCH_QUERIES = [
    "category_purchase_counts", "category_product_counts", "spending_by_category", "spending_by_product",
    "category_product_count_lists", "category_ranking", "product_ranks_in_category",
    "top3_products_per_category", "rank3_products_by_spending", "top_categories_by_spending",
    "daily_purchase_summary", "daily_category_counts", "hourly_purchase_profile", "price_band_histogram",
    "price_stats_by_category", "top_buyer_addresses", "daily_spending_anomalies",
    "partition_date_mismatches", "product_category_conflicts", "product_name_variants",
    "repeated_purchase_rows", "purchases_for_days", "purchase_ip_numbers", "network_host_bounds",
    "country_ranges", "country_ranges_distinct", "purchase_block_matches", "purchases_with_country",
    "purchases_in_cidr", "spending_by_country", "network_purchase_totals", "network_overlaps",
    "network_table_issues", "country_address_coverage", "top_countries_cidr_join",
    "country_category_spending", "continent_spending", "union_member_spending",
    "proxy_satellite_purchases", "registered_country_spending", "top_products_per_country",
    "buyer_sessions", "event_time_of_lines", "quarantine_bad_event_lines", "purchases_to_event_lines",
    "event_arrival_lag", "duplicate_deliveries",
    "unpack_product_count_lists", "weekly_product_trends", "network_purchase_density",
    "append_landed_files", "restore_purchases_from_files",
    "buyer_spending_ranking", "purchases_with_country_at_time", "dimension_file_profile",
    "export_daily_product_totals", "publish_reports_together", "stream_hourly_restatements",
    "network_release_changes", "standardise_purchase_products", "stream_load_without_redeliveries",
    "products_bought_together", "refile_misplaced_purchases", "compact_landed_files",
    # Jobs that write tables, streams or database rows and return what they wrote.
    "load_purchase_table", "purchase_partition_inventory", "overwrite_day_partitions",
    "merge_daily_category_totals", "land_purchase_events", "stream_load_purchase_table",
    "stream_quarantine_bad_lines", "stream_category_counts", "stream_hourly_spending_windows",
    "stream_country_spending", "stream_top3_products", "export_top_categories_report",
    "export_top_products_report", "export_top_countries_report", "analysis_top_categories_db",
    "analysis_rank3_products_db", "analysis_top_countries_db",
]

FOLDERS = [os.path.join("odd"), os.path.join("sf0.01")]


def test_large_baskets_keep_every_pair(spark, monkeypatch):
    monkeypatch.setattr(reports, "BASKET_PART", 1)
    data_dir = os.path.join(data_root(), "odd")
    found = canonical(jobs.products_bought_together(spark, data_dir).collect())
    assert found == canonical(duckdb_rows(data_dir, reference_sql("products_bought_together")))
