"""Work done for each event line: how often it is searched and read."""

import datetime as dt

from pyspark.sql import functions as F

from basketlens.functions.eventlines import event_time, parse_event_lines
from basketlens.plans import tables


def filters(df):
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "extended").split("== Physical Plan ==")[0]
    return [line for line in plan.split("== Optimized Logical Plan ==")[1].splitlines() if "Filter" in line]


def made_up_lines(spark, count=60):
    row = F.expr("concat('item,1.50,2025-03-', if(id % 3 = 0, '04', '05'), ' 10:00:00,toys,1.0.0.5')")
    return spark.range(count).select(F.col("id").alias("seq"), F.lit(dt.datetime(2025, 3, 6)).cast("timestamp_ntz").alias("received_at"), row.alias("value"))


def test_a_filter_on_the_event_time_searches_a_line_once(spark, scratch):
    made_up_lines(spark).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    found = "".join(filters(lines.where(event_time("value") > F.lit(dt.datetime(2025, 3, 5)).cast("timestamp_ntz"))))
    assert found.count("regexp_extract(") == 1


def test_a_filter_on_the_purchase_time_splits_a_line_once(spark, scratch):
    made_up_lines(spark).write.parquet(f"{scratch}/lines")
    parsed = parse_event_lines(spark.read.parquet(f"{scratch}/lines")).where(F.col("purchase_date").isNotNull())
    assert "".join(filters(parsed)).count("split(") == 1


def counting(lines):
    """The lines, and a counter of how many of them were read."""
    read = lines.sparkSession.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value
    return lines.withColumn("value", F.udf(seen, "string").asNondeterministic()("value")), read


def test_only_lines_of_the_chosen_days_are_parsed(spark, scratch, monkeypatch):
    parsed = []
    monkeypatch.setattr(tables, "parse_event_lines", lambda lines: parsed.append(lines.count()) or parse_event_lines(lines))
    purchases = parse_event_lines(made_up_lines(spark))
    tables.register_purchase_table(spark, purchases, f"{scratch}/purchases", "purchases_of_chosen_days")
    table = tables.overwrite_day_partitions(spark, "purchases_of_chosen_days", made_up_lines(spark, 30), ["2025-03-04"])
    assert parsed == [10] and sorted((r.day, r["count"]) for r in table.groupBy("day").count().collect()) == [(4, 10), (5, 40)]
