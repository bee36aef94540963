"""Secret scanning that tells live credentials from widely copied examples.

Patterns find candidate spans. For each value the owners (``source``) of the distinct
texts that hold it are counted over the whole corpus: a value that many owners carry, each
in another text, is an example from some manual, any other looks live, however often its
text was copied. Every span stays and says which of the two it is.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import join_keys, let, stored
from basketlens.operators.ranking import rank_per_group

# Firm patterns: name, expression, group that holds the value, its least length.
FIRM = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Loose patterns: private key blocks, signed web tokens, prefixed service tokens, passwords within addresses.
LOOSE = (
    ("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
    ("service", r"\b(?:gh[pousr]_|xox[abpr]-|sk-|sk_live_|glpat-)[A-Za-z0-9_-]{16,}", 0, 1),
    ("address", r"\b[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,64}:[^\s:/@]{6,128}@", 0, 1),
)
KINDS = [name for name, *_ in FIRM + LOOSE]
MASK = {True: "[SECRET]", False: "[EXAMPLE]"}


def _pattern_spans(text: Column, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one pattern: the pieces between the matches tell where each match starts."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:bigint>>")

    def located(m: Column) -> Column:
        state = F.aggregate(
            F.arrays_zip(m["gaps"].alias("gap"), m["hits"].alias("hit"), m["values"].alias("value")),
            F.struct(F.lit(0).alias("at"), none.alias("found")),
            lambda a, x: let(a["at"] + x["gap"], lambda start: F.struct(
                (start + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
                F.when(F.length(x["value"]) >= least, F.concat(a["found"], F.array(F.struct(
                    start.alias("start"), F.lit(order).alias("kind"), (start + F.length(x["hit"])).alias("end"),
                    F.xxhash64(x["value"]).alias("value"))))).otherwise(a["found"]).alias("found"))))
        return state["found"]

    matches = F.struct(F.transform(F.split(text, pattern), lambda gap: F.length(gap)).alias("gaps"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
                       F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))
    return F.when(text.rlike(pattern), let(matches, located)).otherwise(none)


def secret_spans(text: Column) -> Column:
    """Sorted spans (start, kind, end, value hash) of all patterns, in code points; NULL text has none."""
    text = F.coalesce(text, F.lit(""))
    found = [_pattern_spans(text, i, p, g, n) for i, (_, p, g, n) in enumerate(FIRM + LOOSE)]
    return F.sort_array(F.concat(*found))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _apart(pairs: Column, wanted: int) -> Column:
    """Whether ``wanted`` of the (owner, text_key) pairs can be chosen so that no owner and no text comes twice."""
    none = F.array(F.array().cast("array<struct<owner:string,text_key:binary>>"))
    fits = lambda chosen, p: ~F.exists(chosen, lambda c: (c["owner"] == p["owner"]) | (c["text_key"] == p["text_key"]))
    choices = F.aggregate(pairs, none, lambda so_far, p: F.concat(so_far, F.transform(
        F.filter(so_far, lambda chosen: (F.size(chosen) < wanted) & fits(chosen, p)), lambda chosen: F.concat(chosen, F.array(p)))))
    return F.exists(choices, lambda chosen: F.size(chosen) >= wanted)


def example_texts(docs: DataFrame, example_owners: int = 3) -> DataFrame:
    """text_key and ``examples``: value hashes in this text that at least ``example_owners`` owners carry, each in another text.

    All owners of a text count, but a text stands for one of them at a time, so that copies
    of one text make no example; a NULL source is one owner. Texts without such a value have no row.

    To find n such owners, n owners of each text and n texts of each owner are enough, and among
    more than n * (n - 1) of these pairs there always are some. So no task gets all rows of a
    value that a third of all documents hold. ``example_owners`` should be a small number.
    """
    n = example_owners
    found = docs.select(text_key(F.col("text")).alias("text_key"), F.coalesce("source", F.lit("")).alias("owner"),
                        F.array_distinct(F.transform(secret_spans(F.col("text")), lambda s: s["value"])).alias("values"))
    owned = found.filter(F.size("values") > 0).groupBy("text_key", "owner").agg(F.any_value("values").alias("values"))
    texts = stored(rank_per_group(owned, ["text_key"], [F.col("owner")], n, "row_number"), "secret-values")
    pairs = texts.select("text_key", "owner", F.explode("values").alias("value"))
    pairs = rank_per_group(pairs, ["value", "owner"], [F.col("text_key")], n, "row_number")
    pairs = rank_per_group(pairs, ["value"], [F.col("owner"), F.col("text_key")], n * (n - 1) + 1, "row_number")
    examples = stored(pairs.groupBy("value").agg(F.collect_list(F.struct("owner", "text_key")).alias("pairs"))
                      .filter(_apart(F.col("pairs"), n)).select("value"), "example-values")
    values = texts.filter("rank = 1").select("text_key", F.explode("values").alias("value"))
    return stored(join_keys(values, examples, ["value"]).groupBy("text_key").agg(F.collect_set("value").alias("examples")), "example-texts")


def judged_spans(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns of ``keep``) and ``spans`` of (start, kind, end, live) for every row of ``docs``.

    The texts stay where they are as long as those that hold examples are few enough to be sent around.
    """
    known = example_texts(docs).withColumnRenamed("text_key", "own_key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), text_key(F.col("text")).alias("text_key"),
                       secret_spans(F.col("text")).alias("found"))
    rows = join_keys(rows, known, F.col("text_key") == F.col("own_key"), "left", entries=1 + F.size("examples"))
    judged = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        (~F.coalesce(F.array_contains("examples", s["value"]), F.lit(False))).alias("live")))
    return rows.select("row", judged.alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: counts per firm kind, digest of the firm spans, all spans, live ones."""
    rows = judged_spans(docs, ["doc_id"])
    count = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind)
    firm = F.filter("spans", lambda s: s["kind"] < len(FIRM))
    return rows.select(
        "row.doc_id", *[of_kind(i).alias(f"n_{name}") for i, (name, *_) in enumerate(FIRM)],
        F.sha2(spans_text(firm), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"))


def _redacted(text: Column, spans: Column) -> Column:
    """Cut the spans out, each run of overlapping ones replaced by one mask."""
    state = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
                a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                F.when(s["live"], MASK[True]).otherwise(MASK[False]))).alias("out")))
    return let(state, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with every secret in ``text`` replaced by a mask."""
    clean = F.when(F.size("spans") == 0, F.col("row.text")).otherwise(_redacted(F.col("row.text"), F.col("spans")))
    return judged_spans(docs, docs.columns).select(F.col("row").withField("text", clean).alias("row")).select("row.*")
