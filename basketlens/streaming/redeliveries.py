"""Loading a stream whose sender may deliver a line twice.

A line is a redelivery if an equal one arrived shortly before it. Equal lines after a longer
pause are purchases of their own. To judge the first lines of a micro-batch, the lines of the
last seconds before it are remembered, and nothing older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.functions.eventlines import parse_event_lines
from basketlens.sources.tables import DAY_COLUMNS

ARRIVALS = "seq bigint, value string, arrived bigint"
SECOND = 1_000_000  # arrival times are compared in microseconds


def arrivals(lines: DataFrame) -> DataFrame:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return lines.select("seq", "value", F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")).alias("arrived"))


def first_deliveries(new: DataFrame, remembered: DataFrame, pause_seconds: int = 10) -> DataFrame:
    """The rows of ``new`` but those that follow an equal line within the pause; both inputs are :func:`arrivals`.

    Time is cut into slots as long as the pause, so the equal line before a redelivery stands in
    the same slot or the one before. Every line is put into its own slot and, to be seen from
    there, into the next: even a line that never stops coming is spread over many tasks.
    """
    pause = pause_seconds * SECOND
    seen = new.withColumn("_new", F.lit(True)).unionByName(remembered.withColumn("_new", F.lit(False)))
    placed = (seen.withColumn("_ahead", F.explode(F.array(F.lit(0), F.lit(1))))
              .withColumn("_slot", F.floor(F.col("arrived") / max(pause, 1)) + F.col("_ahead")))
    before = F.lag("arrived").over(Window.partitionBy("value", "_slot").orderBy("arrived", "seq"))
    return (placed.withColumn("_before", before)
            .where(F.col("_new") & (F.col("_ahead") == 0) & (F.col("_before").isNull() | (F.col("arrived") - F.col("_before") > pause)))
            .select(*new.columns))


def start_table_without_redeliveries(lines: DataFrame, out: str, checkpoint: str, pause_seconds: int = 10,
                                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Load lines into a purchase table in day folders, without redeliveries.

    Micro-batches must follow each other in order of arrival; within one, any order will do.
    A micro-batch that is repeated after a failure replaces its own rows. The lines to remember
    are kept in two folders that take turns, so a repeated micro-batch finds what it found before.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = arrivals(batch).persist()
        turns = [f"{checkpoint}/remembered/turn={(batch_id + i) % 2}" for i in (0, 1)]
        remembered = spark.read.schema(ARRIVALS).parquet(turns[1]) if batch_id else spark.createDataFrame([], ARRIVALS)
        rows = parse_event_lines(first_deliveries(new, remembered, pause_seconds), keep=["seq"])
        (rows.hint("rebalance", *DAY_COLUMNS).withColumn("batch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*DAY_COLUMNS, "batch").parquet(out))
        seen = new.unionByName(remembered)
        newest = seen.agg(F.max("arrived")).first()[0]
        seen.where(F.col("arrived") >= F.lit(newest) - pause_seconds * SECOND).write.mode("overwrite").parquet(turns[0])
        new.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "30 seconds")
    return writer.start()


def read_table_without_redeliveries(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(T.StructType([T.StructField("seq", T.LongType()), *schemas.PURCHASES.fields])).parquet(out).drop("batch")
