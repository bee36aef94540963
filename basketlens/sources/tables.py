"""Reading and writing the purchase, event-line and geo tables.

Columnar tables are read with ``spark.read.parquet`` so that column pruning and
filters reach the scan.  Text layouts are supported as the ingest pipeline writes
them: headerless purchase CSV under ``year=/month=/day=`` folders (or ``Y/m/d``
folders), and dimension CSV with a header line and quoted names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas

TABLES = ("purchase_events", "event_lines", "ip_networks", "geo_countries")
DAY_COLUMNS = ["year", "month", "day"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_events")


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_lines")


def read_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_networks")


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geo_countries")


def as_date(day) -> dt.date | None:
    return day if day is None or isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_range(first, last) -> list[dt.date]:
    """All calendar days from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def day_filter(days: Iterable) -> Column:
    """A predicate on the ``year``/``month``/``day`` columns selecting the given days.

    Written as a disjunction of equalities, it prunes partition folders and is
    pushed to the Parquet reader as row-group filters.
    """
    terms = [(F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
             for d in sorted({as_date(x) for x in days})]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def purchases_for_days(purchases: DataFrame, days: Iterable) -> DataFrame:
    """Rows stored under the chosen day partitions; the purchase time plays no part."""
    return purchases.where(day_filter(days))


# Marks for what would break a comma-delimited line; every mark starts with a backslash.
NULL_MARK = "\\N"
LINE_MARKS = {",": "\\c", "\n": "\\n"}


def _to_field(name: str) -> Column:
    text = F.replace(F.col(name).cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, mark in LINE_MARKS.items():
        text = F.replace(text, F.lit(char), F.lit(mark))
    return F.coalesce(text, F.lit(NULL_MARK))


def _from_field(field: Column) -> Column:
    def plain(part: Column) -> Column:
        for char, mark in LINE_MARKS.items():
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part
    # Doubled backslashes are cut out first, so that what follows them isn't taken for a mark.
    text = F.array_join(F.transform(F.split(field, r"\\\\", -1), plain), "\\")
    return F.when(field != NULL_MARK, text)


def write_purchases_csv(purchases: DataFrame, path: str) -> None:
    """Save purchases as comma-delimited lines without a header, in ``year=/month=/day=`` folders.

    Every value can be read back exactly; a row is always one line, so large files stay splittable.
    """
    value = F.concat_ws(",", *[_to_field(c) for c in schemas.EVENT_FIELDS.names])
    write_partitioned(purchases.select(value.alias("value"), "year", "month", "day"), path, fmt="text")


def read_purchases_csv(spark: SparkSession, path: str, layout: str = "key_value",
                       days: Iterable | None = None) -> DataFrame:
    """Comma-delimited purchase lines without a header, with declared names and types.

    Day folders are ``year=/month=/day=`` (``layout="key_value"``) or plain ``Y/m/d``
    (``"ymd"``).  Missing or unreadable fields are NULL.
    """
    lines = read_text_lines(spark, path, layout)
    fields = F.split("value", ",", -1)
    df = lines.select(*[_from_field(F.get(fields, i)).try_cast(f.dataType).alias(f.name)
                        for i, f in enumerate(schemas.EVENT_FIELDS.fields)], "year", "month", "day")
    return purchases_for_days(df, days) if days is not None else df


def read_text_lines(spark: SparkSession, path: str, layout: str = "key_value") -> DataFrame:
    """Raw landed lines with their day: ``value``, ``year``, ``month``, ``day``.

    Lines are split on ``\\n`` only, so a carriage return inside a line is kept.
    """
    reader = spark.read.option("lineSep", "\n")
    if layout == "key_value":
        df = reader.option("basePath", path).text(path)
        none = F.lit(None).cast("int")  # no day folder, and so no line either
        return df.select("value", *[(F.col(c).cast("int") if c in df.columns else none).alias(c) for c in DAY_COLUMNS])
    df = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "[!._]*").text(path)
    p = F.col("_metadata.file_path")
    return df.select("value",
                     F.regexp_extract(p, r"/([0-9]{4})/[0-9]{1,2}/[0-9]{1,2}/[^/]*$", 1).try_cast("int").alias("year"),
                     F.regexp_extract(p, r"/[0-9]{4}/([0-9]{1,2})/[0-9]{1,2}/[^/]*$", 1).try_cast("int").alias("month"),
                     F.regexp_extract(p, r"/[0-9]{4}/[0-9]{1,2}/([0-9]{1,2})/[^/]*$", 1).try_cast("int").alias("day"))


def listed_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``year``, ``month`` and ``day`` of every file in day folders; no file is opened."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "[!._]*").load(path)
    if DAY_COLUMNS[0] not in listed.columns:  # no day folder yet
        return spark.createDataFrame([], "file string, year int, month int, day int")
    return listed.select(F.col("path").alias("file"), *[F.col(c).cast("string").try_cast("int").alias(c) for c in DAY_COLUMNS])


# Text files that give every value back as written: blanks at either end stay, and NULL
# has a mark of its own, apart from the empty string.
EXACT_TEXT = {"quote": '"', "escape": '"', "nullValue": "\\N",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_dimension_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Dimension CSV with one header line; quoted fields (names holding commas) are honoured."""
    return spark.read.schema(schema).options(header="true", mode="PERMISSIVE", **EXACT_TEXT).csv(path)


def read_headed_text(spark: SparkSession, path: str) -> DataFrame:
    """A comma-delimited table as text columns named by its header line; quoted values may hold line breaks."""
    return spark.read.options(header="true", multiLine="true", **EXACT_TEXT).csv(path)


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                      partition_cols: Sequence[str] = ("year", "month", "day")) -> None:
    """Write a table in ``year=/month=/day=`` folders.

    A rebalance hint clusters rows by the partition columns, so each task writes
    few day folders, while adaptive execution splits a hot day over several tasks
    and merges small ones.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode(mode).format(fmt).partitionBy(*partition_cols).save(path))


def register_table(spark: SparkSession, table: str, location: str, schema_ddl: str,
                   fmt: str = "parquet", partition_cols: Sequence[str] = ("year", "month", "day"),
                   options: dict[str, str] | None = None) -> DataFrame:
    """Declare an external partitioned table over existing folders and discover its partitions."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema_ddl}) USING {fmt} "
              f"{'OPTIONS (' + opts + ') ' if opts else ''}"
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'")
    # A freshly declared table lists no partitions until they are registered.
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def replace_partitions(spark: SparkSession, table: str, new_rows: DataFrame, days: Iterable) -> None:
    """Replace the chosen day partitions of a catalog table and leave all others untouched.

    Days with new rows are rewritten by a dynamic-partition ``INSERT OVERWRITE``; a
    chosen day without new rows is dropped, so it ends up empty as well.
    """
    chosen = sorted({as_date(d) for d in days})
    rows = new_rows.where(day_filter(chosen))
    view = f"_replace_{abs(hash(table))}"
    rows.createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT {cols} FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    present = {(r[0], r[1], r[2]) for r in rows.select("year", "month", "day").distinct().collect()}
    for d in chosen:
        if (d.year, d.month, d.day) not in present:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (year={d.year}, month={d.month}, day={d.day})")


def replace_table(df: DataFrame, path: str, fmt: str = "csv", header: bool = True) -> None:
    """Replace a table's files whole with the given rows (names with commas are quoted)."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(header=str(header).lower(), **EXACT_TEXT)
    writer.save(path)


def save_report(df: DataFrame, spark: SparkSession, table: str, location: str) -> DataFrame:
    """Materialise a report as a comma-delimited text table in the catalog."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").format("csv").options(sep=",", path=location, **EXACT_TEXT).saveAsTable(table)
    return spark.table(table)
