"""Table maintenance jobs: landing and loading event lines, partition inventory and
replacement, dimension refresh, and the batched upsert of daily totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.eventlines import event_time, parse_event_lines
from basketlens.plans import events
from basketlens.sources.tables import (as_date, day_filter, listed_files, read_dimension_csv, read_text_lines, register_table,
                                       replace_partitions, replace_table, write_partitioned)
from basketlens.streaming.jobs import with_event_day

PURCHASES_DDL = ("product_name STRING, price DOUBLE, purchase_date TIMESTAMP_NTZ, product_category STRING, "
                 "ip_address STRING, year INT, month INT, day INT")


def land_lines(lines: DataFrame, out: str, max_records_per_file: int = 0) -> None:
    """Batch landing: every raw line, unchanged, in ``year=/month=/day=`` text folders by event day.

    Files are as large as their tasks make them unless ``max_records_per_file`` is set.
    """
    (with_event_day(lines).hint("rebalance", "year", "month", "day").write.mode("overwrite")
     .option("maxRecordsPerFile", str(max_records_per_file)).partitionBy("year", "month", "day").text(out))


def typed_from_landed(landed: DataFrame) -> DataFrame:
    """Typed purchases from landed lines, keeping the landing day of each folder."""
    # parse_event_lines derives its own day columns; the folder's day wins.
    renamed = landed.select("value", F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("day").alias("_d"))
    typed = parse_event_lines(renamed, keep=["_y", "_m", "_d"])
    return typed.select(*schemas.EVENT_FIELDS.names, F.col("_y").alias("year"), F.col("_m").alias("month"), F.col("_d").alias("day"))


def load_purchase_table(spark: SparkSession, landed_path: str, table: str, layout: str = "key_value") -> DataFrame:
    """Declare the landed text folders as a partitioned table, register every day
    folder, and return the typed purchase rows (source files stay in place)."""
    if layout == "key_value":
        register_table(spark, table, landed_path, "value STRING, year INT, month INT, day INT", fmt="text",
                       options={"lineSep": "\n"})
        landed = spark.table(table)
    else:
        landed = read_text_lines(spark, landed_path, layout="ymd")
    return typed_from_landed(landed)


def register_purchase_table(spark: SparkSession, purchases: DataFrame, location: str, table: str) -> DataFrame:
    """Write purchases in day folders and declare them as a partitioned catalog table."""
    write_partitioned(purchases, location)
    return register_table(spark, table, location, PURCHASES_DDL)


def overwrite_day_partitions(spark: SparkSession, table: str, lines: DataFrame, days: Iterable) -> DataFrame:
    """Reload the chosen days of a purchase table from event lines; other days stay as they are.

    Only the lines of these days are parsed.
    """
    chosen = [as_date(day) for day in days]
    replace_partitions(spark, table, parse_event_lines(lines.where(F.to_date(event_time("value")).isin(chosen))), chosen)
    spark.catalog.refreshTable(table)
    return spark.table(table)


DAILY_LOADS = "file string, load int"


def _store_load(rows: DataFrame, files: DataFrame, table: str, number: int) -> None:
    """Write one load's rows by day, then list its files; only a listed load belongs to the table."""
    write_partitioned(rows, f"{table}/rows/load={number}")
    files.select("file", F.lit(number).alias("load")).coalesce(1).write.mode("append").parquet(f"{table}/loaded_files")


def _loaded_files(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(DAILY_LOADS).parquet(f"{table}/loaded_files")


def start_daily_table(purchases: DataFrame, table: str) -> None:
    """Begin a purchase table in a new folder with the rows that exist already."""
    first = purchases.sparkSession.createDataFrame([(None,)], "file string")
    _store_load(purchases.select(*schemas.PURCHASES.names), first, table, 0)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the finished loads."""
    loads = _loaded_files(spark, table).select("load").distinct().collect()  # one row per load
    return (spark.read.schema(schemas.PURCHASES).option("basePath", f"{table}/rows")
            .parquet(*[f"{table}/rows/load={r.load}" for r in loads]).select(*schemas.PURCHASES.names))


def append_landed_files(spark: SparkSession, landed: str, table: str, days: Iterable | None = None) -> DataFrame:
    """The daily load: add newly landed text files to their days, keeping the rows already there.

    The folder listing is compared with the files loaded before, and only new files are read.
    Files are known by their path, so loading one again adds nothing, while another file
    with equal lines adds all of them.  Lines without an event time belong to no day and are
    left out.  The landed files stay in place.  A load that stops midway isn't listed; the
    next one writes it anew.
    """
    known = _loaded_files(spark, table)
    found = listed_files(spark, landed).where(F.col("year").isNotNull() if days is None else day_filter(days))
    new = found.join(known.where(F.col("file").isNotNull()), "file", "left_anti")
    paths = [r.file for r in new.select("file").collect()]  # the files of one load, which Spark's reader lists as well
    if paths:
        lines = spark.read.schema("value string, year int, month int, day int").options(lineSep="\n", basePath=landed).text(paths)
        number = known.agg(F.max("load")).first()[0] + 1
        _store_load(typed_from_landed(lines), spark.createDataFrame([(p,) for p in paths], "file string"), table, number)
    return read_daily_table(spark, table)


def refresh_dimensions(spark: SparkSession, networks: DataFrame, countries: DataFrame, root: str) -> DataFrame:
    """Replace both dimension tables whole (CSV with a header and quoted names) and
    report the rows each holds after the write, read back from the files."""
    counts = []
    for name, df, schema in (("ip_networks", networks, schemas.NETWORKS),
                             ("geo_countries", countries, schemas.COUNTRIES)):
        path = f"{root.rstrip('/')}/{name}"
        replace_table(df, path, fmt="csv")
        counts.append((name, read_dimension_csv(spark, path, schema).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def seq_batches(lines: DataFrame, batches: int = 10) -> list[tuple[int, int]]:
    """``batches`` equal seq ranges covering the lines (from one min/max aggregate)."""
    lo, hi = lines.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    width = max(1, -(-(hi - lo + 1) // batches))
    return [(s, min(hi, s + width - 1)) for s in range(lo, hi + 1, width)]


def uncovered(wanted: tuple[int, int], done: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts of a seq range that no processed range covers."""
    low, high = wanted
    parts = []
    for a, b in sorted(done):
        if a > low and low <= high:
            parts.append((low, min(high, a - 1)))
        low = max(low, b + 1)
    return parts + ([(low, high)] if low <= high else [])


def merge_daily_category_totals(spark: SparkSession, lines: DataFrame, state: str,
                                ranges: list[tuple[int, int]]) -> DataFrame:
    """Merge per-(day, category) totals of each seq range into a summary table.

    The summary lives in versioned folders ``summary/v=<n>``; a ledger records the
    processed ranges.  Only the part of a range that the ledger does not cover is
    processed, so batches may be rerun or cut differently, and each version is derived only from the previous one
    and its batch, so a crash mid-write is repaired by rerunning.
    """
    ledger_path = f"{state}/ledger"
    jvm = spark._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(ledger_path)
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    done: dict[tuple[int, int], int] = {}
    if fs.exists(fs_path):
        # The ledger holds one row per processed batch.
        done = {(r.seq_from, r.seq_to): r.version for r in spark.read.parquet(ledger_path).collect()}
    version = max(done.values(), default=0)
    for lo, hi in [part for wanted in ranges for part in uncovered(wanted, list(done))]:
        batch = events.daily_category_line_totals(lines.where(F.col("seq").between(lo, hi)))
        previous = spark.read.parquet(f"{state}/summary/v={version}") if version else None
        merged = events.merge_totals(previous, batch)
        version += 1
        merged.write.mode("overwrite").parquet(f"{state}/summary/v={version}")
        spark.createDataFrame([(lo, hi, version)], "seq_from long, seq_to long, version int") \
            .write.mode("append").parquet(ledger_path)
        done[(lo, hi)] = version
    if not version:
        return spark.createDataFrame([], "day date, product_category string, purchases bigint, spending double")
    return events.finish_totals(spark.read.parquet(f"{state}/summary/v={version}"))
