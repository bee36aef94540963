"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import new_work_dir

# Runs of white space that part words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use it many times inside ``body``.

    Inside higher-order functions a plain column expression is evaluated again for
    each element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, parted by white space; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone, so that no other letter changes or grows."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage and freezes generated row ids: a lost executor makes Spark
    re-read files instead of computing the rows anew. The file sizes also let Spark
    choose a broadcast join only where the table is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Ids, hashes and list entries that may be broadcast: under 200 MB once hashed.
BROADCAST_ENTRIES = 2_000_000


def join_keys(big: DataFrame, keys: DataFrame, on: Column | list[str], how: str = "inner",
              entries: Column | None = None) -> DataFrame:
    """Join a table of texts with a stored table of keys.

    Up to ``BROADCAST_ENTRIES`` keys are broadcast, so that the texts stay where they are;
    a larger table is joined by a shuffle, with the same result. Where keys carry lists,
    ``entries`` says how much each row counts.
    """
    held = keys.agg(F.sum(F.lit(1) if entries is None else entries)).first()[0] or 0
    return big.join(F.broadcast(keys) if held <= BROADCAST_ENTRIES else keys, on, how)
