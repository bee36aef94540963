"""Landing layouts, partition replacement, the batched merge and dimension round trips."""

import os

from pyspark.sql import functions as F

from basketlens.functions.eventlines import parse_event_lines
from basketlens.plans import events, tables
from basketlens.sources.tables import purchases_for_days, read_event_lines, read_text_lines
from tests.conftest import canonical, data_root


def test_both_folder_layouts_give_the_same_rows(spark, scratch):
    lines = read_event_lines(spark, os.path.join(data_root(), "odd")).where(F.col("seq") < 3000)
    kv = os.path.join(scratch, "kv")
    tables.land_lines(lines, kv)
    # The same files under plain Y/m/d folders, as an ingest agent writes them.
    ymd = os.path.join(scratch, "ymd")
    for row in spark.read.option("lineSep", "\n").text(kv).select("_metadata.file_path").distinct().collect():
        src = row[0].replace("file:", "")
        parts = dict(p.split("=") for p in src.split("/") if "=" in p)
        if parts.get("year") == "__HIVE_DEFAULT_PARTITION__":
            continue
        dest = os.path.join(ymd, parts["year"], parts["month"].zfill(2), parts["day"].zfill(2))
        os.makedirs(dest, exist_ok=True)
        with open(src, "rb") as fin, open(os.path.join(dest, os.path.basename(src)), "wb") as fout:
            fout.write(fin.read())
    a = read_text_lines(spark, kv).where(F.col("year").isNotNull())
    b = read_text_lines(spark, ymd, layout="ymd")
    assert canonical(a.collect()) == canonical(b.collect())


def test_load_keeps_null_day_rows(spark, scratch):
    lines = read_event_lines(spark, os.path.join(data_root(), "odd"))
    tables.land_lines(lines, os.path.join(scratch, "landed"))
    loaded = tables.load_purchase_table(spark, os.path.join(scratch, "landed"), "landed_lines_test")
    assert loaded.count() == lines.count()
    assert loaded.where(F.col("day").isNull()).count() == parse_event_lines(lines).where(F.col("day").isNull()).count()


def test_partition_filter_reaches_the_scan(spark):
    df = spark.read.parquet(os.path.join(data_root(), "sf0.001", "purchase_events.parquet"))
    chosen = purchases_for_days(df, ["2025-03-04"])
    plan = spark._jvm.PythonSQLUtils.explainString(chosen._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and "EqualTo(day,4)" in pushed[0] and "EqualTo(month,3)" in pushed[0]


def test_merge_is_batching_independent_and_rerun_safe(spark, scratch):
    lines = read_event_lines(spark, os.path.join(data_root(), "odd"))
    state = os.path.join(scratch, "state")
    ranges = tables.seq_batches(lines, 4)
    # Two batches, then a run that repeats one of them, then all of them.
    tables.merge_daily_category_totals(spark, lines, state, ranges[:2])
    tables.merge_daily_category_totals(spark, lines, state, ranges[:3] + ranges[1:2])
    final = tables.merge_daily_category_totals(spark, lines, state, ranges)
    one_pass = events.finish_totals(events.merge_totals(None, events.daily_category_line_totals(lines)))
    assert canonical(final.collect()) == canonical(one_pass.collect())


def test_dimension_refresh_keeps_names_with_commas(spark, scratch):
    from basketlens import schemas
    from basketlens.sources.tables import read_dimension_csv
    countries = spark.read.parquet(os.path.join(data_root(), "odd", "geo_countries.parquet"))
    networks = spark.read.parquet(os.path.join(data_root(), "odd", "ip_networks.parquet"))
    counts = {r.table_name: r.row_count for r in tables.refresh_dimensions(spark, networks, countries, scratch).collect()}
    assert counts == {"ip_networks": networks.count(), "geo_countries": countries.count()}
    back = read_dimension_csv(spark, os.path.join(scratch, "geo_countries"), schemas.COUNTRIES)
    names = {r[0] for r in back.select("country_name").collect()}
    assert any(n and "," in n for n in names)
    assert canonical(back.select("geoname_id", "country_name").where("country_name <> ''").collect()) == \
        canonical(countries.select("geoname_id", "country_name").where("country_name <> ''").collect())
