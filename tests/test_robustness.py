"""Results that must not depend on text details, batch cuts or single bad rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.plans import analytics, events, tables
from basketlens.sources.tables import read_dimension_csv, replace_table, save_report

START = dt.datetime(2025, 3, 1, 10)


def event_lines(spark, times, first=0, body="item,1.50,{},toys,1.0.0.5"):
    """Made-up event lines, one per time."""
    return spark.createDataFrame([(first + i, START + dt.timedelta(seconds=first + i), body.format(t)) for i, t in enumerate(times)],
                                 "seq long, received_at timestamp_ntz, value string")


def test_saved_text_comes_back_as_written(spark, scratch):
    texts = [" blank before", "blank after ", "", None, 'a,"b"', "\\N?"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    saved = save_report(table, spark, "exact_text_report", f"{scratch}/report")
    assert [r.text for r in saved.orderBy("id").collect()] == texts
    replace_table(table, f"{scratch}/dimension")
    assert [r.text for r in read_dimension_csv(spark, f"{scratch}/dimension", table.schema).orderBy("id").collect()] == texts


def test_merge_does_not_depend_on_batches(spark, scratch):
    lines = event_lines(spark, [f"2025-03-0{1 + i % 3} 10:00:00" for i in range(60)])
    once = events.finish_totals(events.daily_category_line_totals(lines))
    state = f"{scratch}/merge"
    for batches in (2, 3):
        merged = tables.merge_daily_category_totals(spark, lines, state, tables.seq_batches(lines, batches))
        assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, once.collect()))
    grown = lines.union(event_lines(spark, ["2025-03-01 11:00:00"] * 7, first=60))
    merged = tables.merge_daily_category_totals(spark, grown, state, tables.seq_batches(grown, 4))
    assert merged.agg(F.sum("purchases")).first()[0] == 67


def test_a_bad_first_line_hides_no_field(spark):
    lines = event_lines(spark, ["no event"], body="{}").union(event_lines(spark, ["2025-03-01 10:00:00"] * 9 + ["2025-19-39 29:00:00"], first=1))
    found = [tuple(r) for r in events.infer_event_line_schema(lines).orderBy("position").collect()]
    assert found == [(1, "product_name", "string", 1.0), (2, "price", "double", 1.0), (3, "purchase_date", "timestamp", 0.9),
                     (4, "product_category", "string", 1.0), (5, "ip_address", "string", 1.0)]


def test_lines_are_routed_to_two_tables(spark, scratch):
    lines = event_lines(spark, ["2025-03-01 10:00:00"] * 4 + ["never"])
    bad = events.route_event_lines(lines, f"{scratch}/routed")
    good = spark.read.schema(schemas.PURCHASES).parquet(f"{scratch}/routed/rejected=false")
    assert bad.count() == 1 and [(r.price, r.day) for r in good.collect()] == [(1.5, 1)] * 4


def test_long_delays_of_many_lines_do_not_overflow(spark):
    # Each made-up line is 290 centuries late; two such delays exceed a bigint of microseconds.
    lines = event_lines(spark, ["0001-01-01 00:00:00"] * 200).withColumn("received_at", F.lit(dt.datetime(9999, 1, 1)).cast("timestamp_ntz"))
    row = events.event_arrival_lag(lines).first()
    assert row.lines == 200 and row.mean_lag_hours == pytest.approx(row.max_lag_hours)


def test_sessions_join_across_midnight(spark):
    times = ["2025-03-01 23:40:00", "2025-03-02 00:10:00", "2025-03-02 00:40:00", "2025-03-02 01:10:01"]
    rows = spark.createDataFrame([("1.0.0.5", 1.25, dt.datetime.fromisoformat(t)) for t in times],
                                 "ip_address string, price double, purchase_date timestamp_ntz")
    found = analytics.buyer_sessions(rows).orderBy("session_start").collect()
    assert [(r.purchases, r.spending) for r in found] == [(3, 3.75), (1, 1.25)]
