"""Parsing and writing purchase event lines.

A well-formed line is five comma-separated fields with no quoting::

    product_name,price,purchase_date,product_category,ip_address

with the price written with two decimals and the time as ``yyyy-MM-dd HH:mm:ss``.
Lines are split on every comma; a price written with a thousands separator
therefore shifts the later fields.  The *event time* of a line is the first
``,yyyy-MM-dd HH:mm:ss,`` substring (commas included) when it is a real date-time;
it decides the day folder a line lands in, whatever the other fields hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.ipv4 import is_ipv4

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_STAMP = r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})"
STAMP_PATTERN = rf"^{_STAMP}\z"
EMBEDDED_STAMP_PATTERN = r",([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
STRICT_PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
FIELD_NAMES = ["product_name", "price", "purchase_date", "product_category", "ip_address"]
# Checks of a well-formed line, in the order they are applied.
REJECT_REASONS = ["empty", "field_count", "product", "price", "time", "category", "address"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(value: Column | str) -> Column:
    """Drop one trailing carriage return, which is line framing rather than data."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def parse_event_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a TIMESTAMP_NTZ; NULL unless a real date-time.

    The text is named only once: Spark moves filters on the result down to the scan and
    evaluates ``text`` there as often as it is named.
    """
    return F.regexp_extract(_col(text), STAMP_PATTERN, 0).try_cast("timestamp_ntz")


def event_time(value: Column | str) -> Column:
    """The event time written in a line: its first ``,yyyy-MM-dd HH:mm:ss,`` substring."""
    return F.regexp_extract(_col(value), EMBEDDED_STAMP_PATTERN, 1).try_cast("timestamp_ntz")


def epoch_millis(ts: Column | str) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 of a zone-less timestamp, read as UTC."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, _col(ts))


def _field(fields: Column, i: int) -> Column:
    return F.nullif(F.try_element_at(fields, F.lit(i)), F.lit(""))


def parse_event_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
                      reason: bool = False) -> DataFrame:
    """Typed purchase rows from raw lines, one row per line, malformed lines included.

    Missing and empty fields are NULL; fields after the fifth are ignored; a price
    that is not a decimal number and a time that is not a real date-time are NULL.
    ``year``/``month``/``day`` come from the line's event time (NULL when it has
    none), so a line with shifted fields still lands on its day.  Each line is split
    and searched once; the typed columns are cut from those results, and so is the
    ``reason`` why a line is no well-formed purchase, if asked for.
    """
    staged = lines.select(*[F.col(c) for c in (keep or [])],
                          F.split(strip_carriage_return(value), ",", -1).alias("_fields"),
                          event_time(value).alias("_stamp"))
    fields = F.col("_fields")
    price_text = _field(fields, 2)
    stamp = F.col("_stamp")
    return staged.select(
        *[F.col(c) for c in (keep or [])],
        _field(fields, 1).alias("product_name"),
        F.when(price_text.rlike(PRICE_PATTERN), price_text.try_cast("double")).alias("price"),
        parse_event_timestamp(F.try_element_at(fields, F.lit(3))).alias("purchase_date"),
        _field(fields, 4).alias("product_category"),
        _field(fields, 5).alias("ip_address"),
        F.year(stamp).alias("year"),
        F.month(stamp).alias("month"),
        F.dayofmonth(stamp).alias("day"),
        *([reject_reason(value, fields).alias("reason")] if reason else []),
    )


def reject_reason(value: Column | str, fields: Column | None = None) -> Column:
    """Why a line is not a well-formed purchase, or NULL when it is.

    The checks run in the order of :data:`REJECT_REASONS` and the first failing one
    is reported.  ``fields`` may pass the line already split on commas (after the
    carriage return is dropped), so a staged projection splits each line once.
    """
    body = strip_carriage_return(value) if fields is None else None
    parts = F.split(body, ",", -1) if fields is None else fields

    def field(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit(""))

    empty = (body == "") if body is not None else ((F.size(parts) == 1) & (field(1) == ""))
    return (F.when(empty, "empty")
            .when(F.size(parts) != 5, "field_count")
            .when(field(1) == "", "product")
            .when(~field(2).rlike(STRICT_PRICE_PATTERN), "price")
            .when(parse_event_timestamp(field(3)).isNull(), "time")
            .when(field(4) == "", "category")
            .when(~is_ipv4(field(5)), "address"))


def to_event_line(*, name="product_name", price="price", ts="purchase_date",
                  category="product_category", address="ip_address") -> Column:
    """The event line of a purchase row: price with two decimals and no separator,
    time as ``yyyy-MM-dd HH:mm:ss``, NULL fields written as empty strings."""
    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    return F.concat_ws(
        ",",
        text(F.col(name)),
        text(F.col(price).try_cast("decimal(20,2)").cast("string")),
        text(F.date_format(F.col(ts), EVENT_TIME_FORMAT)),
        text(F.col(category)),
        text(F.col(address)),
    )
