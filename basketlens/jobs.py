"""Ready-to-run jobs over a data folder holding the four project tables.

Each job takes a session and a folder with ``purchase_events``, ``event_lines``,
``ip_networks`` and ``geo_countries`` (Parquet) and returns a DataFrame.  Jobs that
write (tables, streams, databases) put their output under a fresh folder in the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.ipv4 import register_sql_functions
from basketlens.plans import analytics, events, geo, quality, reports
from basketlens.schemas import PURCHASES
from basketlens.sources.tables import (day_range, purchases_for_days as _for_days, read_countries,
                                       read_event_lines, read_networks, read_purchases, read_table)

DEFAULT_DAYS = ("2025-03-04", "2025-03-10")
DEFAULT_CIDR = "57.203.0.0/16"


def _p(spark, data_dir):
    return read_purchases(spark, data_dir)


def _geo(spark, data_dir):
    return read_purchases(spark, data_dir), read_networks(spark, data_dir), read_countries(spark, data_dir)


# Category and product reports ------------------------------------------------------

def category_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_purchase_counts(_p(spark, data_dir))


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_product_counts(_p(spark, data_dir))


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spending_by_category(_p(spark, data_dir))


def spending_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spending_by_product(_p(spark, data_dir))


def category_product_count_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_product_count_lists(_p(spark, data_dir))


def unpack_product_count_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unpack_product_count_lists(category_product_count_lists(spark, data_dir))


def weekly_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_product_trends(_p(spark, data_dir))


def buyer_spending_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyer_spending_ranking(_p(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_ranking(_p(spark, data_dir))


def product_ranks_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_ranks_in_category(_p(spark, data_dir))


def top3_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_per_category(_p(spark, data_dir), 3)


def rank3_products_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_at_rank_by_spending(_p(spark, data_dir), 3)


def top_categories_by_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_categories_by_spending(_p(spark, data_dir), 10)


def daily_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_purchase_summary(_p(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_category_counts(_p(spark, data_dir))


def hourly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_purchase_profile(_p(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_band_histogram(_p(spark, data_dir))


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_stats_by_category(_p(spark, data_dir))


def top_buyer_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_buyer_addresses(_p(spark, data_dir))


def daily_spending_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_spending_anomalies(_p(spark, data_dir))


# Data quality -------------------------------------------------------------------------

def partition_date_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.partition_date_mismatches(_p(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_category_conflicts(_p(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.product_name_variants(_p(spark, data_dir))


def repeated_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_purchase_rows(_p(spark, data_dir))


def purchases_for_days(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    chosen = days if days is not None else day_range(*DEFAULT_DAYS)
    return _for_days(_p(spark, data_dir), chosen)


# Addresses and geography --------------------------------------------------------------

def purchase_ip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address numbers through the SQL functions, as a SQL user would call them."""
    register_sql_functions(spark)
    _p(spark, data_dir).select("ip_address").createOrReplaceTempView("purchase_addresses")
    return spark.sql("SELECT ip_address, ipv4_to_number(ip_address) AS ip_unsigned, "
                     "convert_ip(ip_address) AS ip_signed FROM purchase_addresses")


def network_host_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    register_sql_functions(spark)
    read_networks(spark, data_dir).select("network").createOrReplaceTempView("network_blocks")
    return spark.sql("SELECT network, first_host, last_host, number_to_ipv4(first_host) AS first_text, "
                     "number_to_ipv4(last_host) AS last_text FROM (SELECT network, "
                     "cidr_first_host(network) AS first_host, cidr_last_host(network) AS last_host "
                     "FROM network_blocks)")


def country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.country_ranges(read_networks(spark, data_dir), read_countries(spark, data_dir))


def country_ranges_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.country_ranges_distinct(read_networks(spark, data_dir), read_countries(spark, data_dir))


def purchase_block_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.purchase_block_matches(_p(spark, data_dir), read_networks(spark, data_dir))


def purchases_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.purchases_with_country(*_geo(spark, data_dir))


def purchases_with_country_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.purchases_with_country_at_time(_p(spark, data_dir), read_table(spark, data_dir, "ip_network_releases"),
                                              read_countries(spark, data_dir))


def network_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.network_release_changes(read_table(spark, data_dir, "ip_network_releases"))


def purchases_in_cidr(spark: SparkSession, data_dir: str, cidr: str = DEFAULT_CIDR) -> DataFrame:
    from basketlens.functions.ipv4 import ip_in_cidr
    return _p(spark, data_dir).where(ip_in_cidr(F.col("ip_address"), F.lit(cidr)))


def spending_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.spending_by_country(*_geo(spark, data_dir))


def approx_distinct_buyers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.approx_distinct_buyers_per_country(*_geo(spark, data_dir))


def merged_country_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.merged_location_ranges(read_networks(spark, data_dir))


def network_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.network_purchase_totals(_p(spark, data_dir), read_networks(spark, data_dir))


def network_purchase_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.network_purchase_density(_p(spark, data_dir), read_networks(spark, data_dir))


def network_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.network_overlaps(read_networks(spark, data_dir))


def network_table_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.network_table_issues(read_networks(spark, data_dir), read_countries(spark, data_dir))


def country_address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.country_address_coverage(read_networks(spark, data_dir), read_countries(spark, data_dir))


def top_countries_cidr_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_countries_every_block(*_geo(spark, data_dir), name="country_name", value="total_spending")


def country_category_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.country_category_spending(*_geo(spark, data_dir))


def continent_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.continent_spending(*_geo(spark, data_dir))


def union_member_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.union_member_spending(*_geo(spark, data_dir))


def proxy_satellite_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.proxy_satellite_purchases(_p(spark, data_dir), read_networks(spark, data_dir))


def registered_country_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.registered_country_spending(*_geo(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.top_products_per_country(*_geo(spark, data_dir))


# Event lines --------------------------------------------------------------------------

def event_time_of_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_time_of_lines(read_event_lines(spark, data_dir))


def quarantine_bad_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route event lines: good ones into a purchase table, bad ones with a reason into a
    quarantine table, which is returned."""
    work = _work(spark, "quarantine_bad_event_lines")
    return events.route_event_lines(read_event_lines(spark, data_dir), work)


def purchases_to_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.purchases_to_event_lines(_p(spark, data_dir))


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_arrival_lag(read_event_lines(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.duplicate_deliveries(read_event_lines(spark, data_dir))


def infer_event_line_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.infer_event_line_schema(read_event_lines(spark, data_dir))


# Approximate and statistical analyses ------------------------------------------------

def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles(_p(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.heavy_hitter_products(_p(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_bought_together(_p(spark, data_dir))


def sample_purchases_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.stratified_sample(_p(spark, data_dir), "product_category", 0.01)


def buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.buyer_sessions(_p(spark, data_dir))


def cluster_countries_by_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cluster_countries_by_category_mix(*_geo(spark, data_dir))


def forecast_daily_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.forecast_daily_category_purchases(_p(spark, data_dir))


def analysis_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten countries by spending, each purchase in at most one named country."""
    return geo.top_countries_by_spending(*_geo(spark, data_dir))


# Tables, streams and exports ----------------------------------------------------------
# These jobs write; their output goes to a fresh folder under the shared checkpoint
# folder (``spark.checkpoint.dir``) and is read back.

def _work(spark: SparkSession, purpose: str) -> str:
    from basketlens.session import new_work_dir
    return new_work_dir(spark, purpose)


def _table_name(prefix: str, work: str) -> str:
    return f"{prefix}_{work.rstrip('/').rsplit('/', 1)[-1][:12]}"


def _lines_stream(spark: SparkSession, data_dir: str):
    from basketlens.sources.tables import table_path
    from basketlens.streaming.sources import read_event_stream
    return read_event_stream(spark, table_path(data_dir, "event_lines"), max_files_per_trigger=64)


def load_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event lines in day folders, declare them as a table and load typed rows."""
    from basketlens.plans import tables
    work = _work(spark, "load_purchase_table")
    tables.land_lines(read_event_lines(spark, data_dir), f"{work}/landed")
    return tables.load_purchase_table(spark, f"{work}/landed", _table_name("landed_lines", work))


def append_landed_files(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Land the event lines and add their files to the purchase table, whose rows stay."""
    from basketlens.plans import tables
    work = _work(spark, "append_landed_files")
    tables.start_daily_table(_p(spark, data_dir), f"{work}/purchases")
    tables.land_lines(read_event_lines(spark, data_dir), f"{work}/landed")
    return tables.append_landed_files(spark, f"{work}/landed", f"{work}/purchases", days)


def restore_purchases_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the purchase table as comma-delimited files by day and read it back from them."""
    from basketlens.sources.tables import read_purchases_csv, write_purchases_csv
    work = _work(spark, "restore_purchases_from_files")
    write_purchases_csv(_p(spark, data_dir), f"{work}/purchases")
    return read_purchases_csv(spark, f"{work}/purchases")


def purchase_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the day folders of the purchase table, then count rows per partition."""
    from basketlens.plans import tables
    work = _work(spark, "purchase_partition_inventory")
    table = tables.register_purchase_table(spark, _p(spark, data_dir), f"{work}/purchases",
                                           _table_name("purchases", work))
    return quality.purchase_partition_inventory(table)


def overwrite_day_partitions(spark: SparkSession, data_dir: str, days=("2025-03-05", "2025-03-06")) -> DataFrame:
    from basketlens.plans import tables
    work = _work(spark, "overwrite_day_partitions")
    name = _table_name("purchases", work)
    tables.register_purchase_table(spark, _p(spark, data_dir), f"{work}/purchases", name)
    return tables.overwrite_day_partitions(spark, name, read_event_lines(spark, data_dir), days)


def refile_misplaced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the purchase table: each purchase moves to the day of its time."""
    from basketlens.plans import upkeep
    work = _work(spark, "refile_misplaced_purchases")
    upkeep.put_days(_p(spark, data_dir).hint("rebalance", "year", "month", "day"), work)
    return upkeep.refile_misplaced_purchases(spark, work)


def standardise_purchase_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the purchase table anew, by day, with one spelling and one category per product."""
    from basketlens.sources.tables import write_partitioned
    work = _work(spark, "standardise_purchase_products")
    write_partitioned(quality.standardise_products(_p(spark, data_dir)), work)
    return spark.read.schema(PURCHASES).parquet(work)


def compact_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the event lines in files of 700 lines, then merge them into few large ones."""
    from basketlens.plans import upkeep
    from basketlens.streaming.jobs import with_event_day
    work = _work(spark, "compact_landed_files")
    landed = with_event_day(read_event_lines(spark, data_dir)).hint("rebalance", "year", "month", "day")
    upkeep.put_days(landed, work, "text", max_records_per_file=700)
    return upkeep.compact_landed_files(spark, work)


def reports_from_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: land raw lines, load the purchase table, save the three reports."""
    from basketlens.plans import exports, tables
    work = _work(spark, "reports_from_event_lines")
    tables.land_lines(read_event_lines(spark, data_dir), f"{work}/landed")
    loaded = tables.load_purchase_table(spark, f"{work}/landed", _table_name("landed_lines", work))
    return exports.reports_from_loaded_rows(loaded, read_networks(spark, data_dir), read_countries(spark, data_dir), work)


def trailing_week_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the purchases by day, then report the seven days up to each day from the summaries alone."""
    from basketlens.plans import summaries
    work = _work(spark, "trailing_week_category_report")
    summaries.store_daily_summaries(_p(spark, data_dir), f"{work}/summaries")
    return summaries.trailing_report(spark, f"{work}/summaries")


def dimension_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both dimension tables as text with a header line and profile what the files hold."""
    from basketlens.sources.tables import read_headed_text, replace_table
    work = _work(spark, "dimension_file_profile")
    parts = []
    for name in ("ip_networks", "geo_countries"):
        replace_table(read_table(spark, data_dir, name), f"{work}/{name}")
        parts.append(quality.profile_text_table(read_headed_text(spark, f"{work}/{name}"), name))
    return parts[0].unionByName(parts[1])


def refresh_geo_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.plans import tables
    return tables.refresh_dimensions(spark, read_networks(spark, data_dir), read_countries(spark, data_dir),
                                     _work(spark, "refresh_geo_dimensions"))


def merge_daily_category_totals(spark: SparkSession, data_dir: str, batches: int = 10) -> DataFrame:
    from basketlens.plans import tables
    lines = read_event_lines(spark, data_dir)
    return tables.merge_daily_category_totals(spark, lines, _work(spark, "merge_daily_category_totals"),
                                              tables.seq_batches(lines, batches))


def land_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.sources.tables import read_text_lines
    from basketlens.streaming import jobs as sj
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "land_purchase_events")
    run_available(sj.start_landing(_lines_stream(spark, data_dir), f"{work}/landed", f"{work}/checkpoint"))
    return read_text_lines(spark, f"{work}/landed")


def stream_load_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_load_purchase_table")
    run_available(sj.start_purchase_table(_lines_stream(spark, data_dir), f"{work}/purchases", f"{work}/checkpoint"))
    return spark.read.schema(PURCHASES).parquet(f"{work}/purchases")


def stream_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_quarantine_bad_lines")
    for q in sj.start_quarantine(_lines_stream(spark, data_dir), f"{work}/purchases", f"{work}/quarantine",
                                 f"{work}/checkpoint"):
        run_available(q)
    return spark.read.schema("seq bigint, value string, reason string").parquet(f"{work}/quarantine")


def _snapshot_job(spark, data_dir, purpose, start, schema, *args):
    from basketlens.streaming.sinks import read_latest_snapshot, run_available
    work = _work(spark, purpose)
    run_available(start(_lines_stream(spark, data_dir), *args, f"{work}/out", f"{work}/checkpoint"))
    return read_latest_snapshot(spark, f"{work}/out", schema)


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    return _snapshot_job(spark, data_dir, "stream_category_counts", sj.start_category_counts,
                         "product_category string, purchases bigint, spending double")


def stream_hourly_spending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly spending per category, where each micro-batch stores only the hours it changed."""
    from basketlens.streaming import jobs as sj
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_hourly_spending_windows")
    run_available(sj.start_hourly_windows(_lines_stream(spark, data_dir), f"{work}/windows", f"{work}/checkpoint"))
    return sj.read_hourly_windows(spark, f"{work}/windows")


def stream_country_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    intervals = geo.country_intervals(read_networks(spark, data_dir), read_countries(spark, data_dir))
    return _snapshot_job(spark, data_dir, "stream_country_spending", sj.start_country_spending,
                         "country string, purchases bigint, spending double", intervals)


def stream_top3_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    return _snapshot_job(spark, data_dir, "stream_top3_products", sj.start_top_products,
                         "product_category string, product_name string, purchases_count bigint, rank int")


def stream_approx_daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.streaming import jobs as sj
    return _snapshot_job(spark, data_dir, "stream_approx_daily_buyers", sj.start_daily_buyers,
                         "event_day date, buyers_estimate double")


def _replay(spark: SparkSession, data_dir: str, work: str, max_lines: int | None = None):
    """The event lines as a stream in seq order, and where its micro-batches are cut."""
    from basketlens.streaming import replay
    lines = read_event_lines(spark, data_dir)
    cuts = replay.replay_cuts(lines, max_lines)
    replay.write_replay(lines, cuts, f"{work}/replay")
    return replay.read_replay(spark, f"{work}/replay"), cuts


def stream_replay_in_seq_order(spark: SparkSession, data_dir: str, max_lines: int | None = None) -> DataFrame:
    """Replay the event lines in seq order, ``max_lines`` at a time, and tell which micro-batch brought each."""
    from basketlens.streaming import replay
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_replay_in_seq_order")
    lines, _ = _replay(spark, data_dir, work, max_lines)
    run_available(replay.start_replay_log(lines, f"{work}/log", f"{work}/checkpoint"))
    return replay.read_replay_log(spark, f"{work}/log")


def stream_load_without_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event lines in order of arrival; a line repeated within ten seconds counts once."""
    from basketlens.streaming import redeliveries
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_load_without_redeliveries")
    lines, _ = _replay(spark, data_dir, work)
    run_available(redeliveries.start_table_without_redeliveries(lines, f"{work}/purchases", f"{work}/checkpoint"))
    return redeliveries.read_table_without_redeliveries(spark, f"{work}/purchases")


def stream_late_event_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows under a three-day lateness limit, with the number of events dropped as too late."""
    from basketlens.streaming import jobs as sj, replay
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_late_event_drops")
    lines, cuts = _replay(spark, data_dir, work)
    run_available(sj.start_late_drop_windows(lines, f"{work}/windows", f"{work}/checkpoint"))
    dropped = replay.count_late_events(read_event_lines(spark, data_dir), cuts)
    return sj.read_late_drop_windows(spark, f"{work}/windows").withColumn("late_events_dropped", F.lit(dropped).cast("long"))


def stream_hourly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each hour's totals changed from one day of arrival to the next."""
    from basketlens.streaming import jobs as sj
    from basketlens.streaming.sinks import run_available
    work = _work(spark, "stream_hourly_restatements")
    lines, _ = _replay(spark, data_dir, work)
    run_available(sj.start_restatements(lines, f"{work}/changes", f"{work}/checkpoint"))
    return sj.read_restatements(spark, f"{work}/changes")


def _database(spark: SparkSession, name: str = "reports"):
    """An embedded, in-memory database inside this Spark process (no server)."""
    from basketlens.plans.exports import Database
    return Database(f"jdbc:derby:memory:{name};create=true",
                    {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}, text_type="CLOB")


def export_top_categories_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.plans import exports
    work = _work(spark, "export_top_categories_report")
    report = exports.top_categories_report(_p(spark, data_dir))
    return exports.export_report(spark, report, "top_10_categories_by_purchases", f"{work}/report", _database(spark))


def export_top_products_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.plans import exports
    work = _work(spark, "export_top_products_report")
    report = exports.top_products_report(_p(spark, data_dir))
    return exports.export_report(spark, report, "top_products_for_each_category", f"{work}/report", _database(spark))


def export_top_countries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.plans import exports
    work = _work(spark, "export_top_countries_report")
    report = exports.top_countries_report(*_geo(spark, data_dir))
    return exports.export_report(spark, report, "top_countries_by_spending", f"{work}/report", _database(spark))


def _analysis(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    from basketlens.plans import exports
    report = exports.analysis_reports(*_geo(spark, data_dir))[table]()
    db = _database(spark)
    exports.write_analysis(report, table, db)
    return spark.read.jdbc(db.url, table, properties=db.properties)


def analysis_top_categories_db(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir, "categories_top_from_spark")


def analysis_rank3_products_db(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir, "top_products_for_each_category_from_spark")


def analysis_top_countries_db(spark: SparkSession, data_dir: str) -> DataFrame:
    return _analysis(spark, data_dir, "top_countries_from_spark")


def export_daily_product_totals(spark: SparkSession, data_dir: str, attempts: int = 2) -> DataFrame:
    """Append the product totals of every day to a new database; later attempts add nothing."""
    from basketlens.plans import exports
    purchases = _p(spark, data_dir)
    db = _database(spark, _table_name("daily_totals", _work(spark, "export_daily_product_totals")))
    exports.ensure_target(spark, db, "daily_product_totals")
    days = purchases.select("year", "month", "day").distinct().collect()  # calendar days
    for _ in range(attempts):
        for day in days:
            exports.export_day_totals(purchases, tuple(day), db)
    return spark.read.jdbc(db.url, "daily_product_totals", properties=db.properties)


def publish_reports_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three analysis tables of the database in one step and return their rows."""
    from basketlens.plans import exports
    db = _database(spark)
    exports.publish_reports({table: report() for table, report in exports.analysis_reports(*_geo(spark, data_dir)).items()}, db)
    return exports.as_one_report(lambda table: spark.read.jdbc(db.url, table, properties=db.properties))


def upsert_report_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three report tables twice; the second run replaces rows by key, so the
    stored row counts equal one run's.  Returns the rows stored per table."""
    from basketlens.plans import exports
    purchases, networks, countries = _geo(spark, data_dir)
    db = _database(spark)
    made = {"top_10_categories_by_purchases": exports.top_categories_report(purchases),
            "top_products_for_each_category": exports.top_products_report(purchases),
            "top_countries_by_spending": exports.top_countries_report(purchases, networks, countries)}
    work = _work(spark, "upsert_report_exports")
    rows = []
    for table, report in made.items():
        report.write.parquet(f"{work}/{table}")
        report = spark.read.schema(report.schema).parquet(f"{work}/{table}")
        for _ in range(2):
            exports.upsert_report(spark, report, table, db)
        stored = spark.read.jdbc(db.url, table, properties=db.properties).count()
        rows.append((table, report.count(), stored))
    return spark.createDataFrame(rows, "table_name string, report_rows bigint, stored_rows bigint")


def run_purchase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    from basketlens.cli import run_purchase_analysis as run
    purchases, networks, countries = _geo(spark, data_dir)
    return run(spark, purchases, networks, countries, _database(spark), day_range(*DEFAULT_DAYS))
