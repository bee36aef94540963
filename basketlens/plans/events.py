"""Batch jobs over the raw event lines: stamping, quarantine, loading and lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.eventlines import (PRICE_PATTERN, epoch_millis, event_time,
                                             parse_event_lines, parse_event_timestamp,
                                             reject_reason, strip_carriage_return, to_event_line)
from basketlens.functions.money import cents, money_from_cents
from basketlens.sources.tables import DAY_COLUMNS, write_partitioned


def event_time_of_lines(lines: DataFrame) -> DataFrame:
    """Each line with the event time written in its body; the body is unchanged."""
    t = event_time("value")
    return lines.select("seq", "value", t.alias("event_time"), epoch_millis(t).alias("event_millis"))


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Lines (carriage return dropped) with ``reason``: NULL for a well-formed purchase."""
    staged = lines.select("seq", strip_carriage_return("value").alias("value"))
    split = staged.select("seq", "value", F.split("value", ",", -1).alias("_fields"))
    return split.select("seq", "value", reject_reason("value", F.col("_fields")).alias("reason"))


def quarantine_bad_event_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not well-formed purchases, with the first failing check."""
    return with_reject_reason(lines).where(F.col("reason").isNotNull())


QUARANTINE = "seq bigint, value string, reason string"


def route_event_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write well-formed lines as typed purchases in day folders below ``rejected=false`` and all
    others, with the first failing check, below ``rejected=true``; return the rejected ones.

    Both tables come from one write, so that every line is read, split and checked once.
    """
    checked = parse_event_lines(lines, keep=["seq", "value"], reason=True)
    rejected = F.col("reason").isNotNull()
    routed = checked.withColumns({"rejected": rejected, "seq": F.when(rejected, F.col("seq")),
                                  "value": F.when(rejected, strip_carriage_return("value"))})
    write_partitioned(routed, root, partition_cols=["rejected", *DAY_COLUMNS])
    rows = lines.sparkSession.read.schema(f"{QUARANTINE}, rejected boolean").parquet(root)
    return rows.where("rejected").select("seq", "value", "reason")


def purchases_to_event_lines(purchases: DataFrame) -> DataFrame:
    return purchases.select(to_event_line().alias("line"))


def event_arrival_lag(lines: DataFrame) -> DataFrame:
    """Per arrival day: lines, untimed lines and the spread of delay in hours."""
    t = event_time("value")
    lag_micros = F.timestamp_diff("MICROSECOND", t, F.col("received_at"))
    return (lines.select(F.to_date("received_at").alias("arrival_day"), t.alias("_t"),
                         lag_micros.alias("_lag"))
            .groupBy("arrival_day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("_t").isNull(), 1)).alias("untimed"),
                 (F.min("_lag") / F.lit(3.6e9)).alias("min_lag_hours"),
                 (F.max("_lag") / F.lit(3.6e9)).alias("max_lag_hours"),
                 (F.avg("_lag") / F.lit(3.6e9)).alias("mean_lag_hours")))


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Non-empty bodies delivered under two or more seq values."""
    spread = F.timestamp_diff("MICROSECOND", F.min("received_at"), F.max("received_at")) / F.lit(1e6)
    return (lines.where(F.col("value") != "").groupBy("value")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"), spread.alias("spread_seconds"))
            .where(F.col("deliveries") >= 2))


def daily_category_line_totals(lines: DataFrame) -> DataFrame:
    """Per (day, category as stored): lines and exact cents, over lines with five or more
    fields, a real time in field 3 and a numeric price.  Used by the merge job."""
    body = strip_carriage_return("value")
    fields = F.split(body, ",", -1)
    price = F.try_element_at(fields, F.lit(2))
    ts = parse_event_timestamp(F.try_element_at(fields, F.lit(3)))
    usable = (F.size(fields) >= 5) & ts.isNotNull() & F.coalesce(price.rlike(PRICE_PATTERN), F.lit(False))
    return (lines.where(usable)
            .select(F.to_date(ts).alias("day"), F.try_element_at(fields, F.lit(4)).alias("product_category"),
                    cents(price.try_cast("double")).alias("_cents"))
            .groupBy("day", "product_category")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("_cents").alias("spending_cents")))


def merge_totals(summary: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's per-key totals into a summary with the same columns."""
    both = batch if summary is None else summary.unionByName(batch)
    return (both.groupBy("day", "product_category")
            .agg(F.sum("purchases").alias("purchases"), F.sum("spending_cents").alias("spending_cents")))


def finish_totals(summary: DataFrame) -> DataFrame:
    return summary.select("day", "product_category", "purchases",
                          money_from_cents(F.col("spending_cents")).alias("spending"))


def infer_event_line_schema(lines: DataFrame) -> DataFrame:
    """The type that most values of each event field have, and the share of values that fit it.

    Every line counts alike, so neither a bad first line nor a few impossible values decide.
    A field is whole number, number or time where at least half of its non-empty values
    are, in this order, and text otherwise.
    """
    names = schemas.EVENT_FIELDS.names
    fields = F.split(strip_carriage_return("value"), ",", -1)
    values = (lines.where(F.size(fields) > 1)
              .select(F.posexplode(F.slice(fields, 1, len(names))).alias("place", "text")).where(F.col("text") != ""))
    fits = {"bigint": F.col("text").try_cast("bigint"), "double": F.col("text").try_cast("double"),
            "timestamp": parse_event_timestamp(F.col("text"))}
    counted = values.groupBy("place").agg(F.count("*").alias("n"), *[F.count(v).alias(k) for k, v in fits.items()])
    counted = lines.sparkSession.createDataFrame(list(enumerate(names)), "place int, field string").join(counted, "place", "left")
    kind = F.coalesce(*[F.when(2 * F.col(k) >= F.col("n"), F.lit(k)) for k in fits], F.lit("string"))
    held = F.coalesce(*[F.when(kind == k, F.col(k) / F.col("n")) for k in fits], F.lit(1.0))
    return counted.select((F.col("place") + 1).alias("position"), "field", kind.alias("inferred_type"), held.alias("share_fitting"))
