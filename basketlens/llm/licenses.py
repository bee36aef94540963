"""License scanning by diagonal voting.

Templates are short phrases and standard license notices. Every pair of neighbouring words
of every text is joined with the templates' pairs; a match votes for the diagonal
(place in the text minus place in the template). A whole copy of a template has all its
votes on one diagonal. Where words were added or dropped they lie on neighbouring ones; then
the matches are checked in order, and each place of the template counts once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import let, lower_ascii, stored

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that name a license wherever their words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Sentences that license notices open with; a text that holds most of one gets its label.
NOTICES = {
    "apache": "licensed under the apache license version 2 0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-named": "released under the mit license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "cc": "this work is licensed under a creative commons license",
}
# Names that make a notice after "under", "under the" or "under a", or as a license identifier; they must stand whole.
SHORT_NAMES = {
    "apache": ("apache license 2", "apache license v2", "apache license version 2", "apache 2", "apache v2"),
    "mit": ("mit license",),
    "bsd": ("bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"),
    "mpl": ("mozilla public license", "mpl 2", "mpl v2"),
    "cc": ("creative commons",),
}
LEADS = ("under", "under the", "under a", "spdx license identifier")
# Words that a notice must hold, where other licenses share most of its wording.
NAMES = {"mpl": "mozilla public", "cc": "creative commons"}
MIN_SHARE = 0.75  # of a notice's word pairs
NEAR = 3  # words added or dropped between two matches of one copy


def short_notices() -> dict[str, list[str]]:
    """The short wordings of each label."""
    notices = {label: [f"{lead} {name}" for lead in LEADS for name in names] for label, names in SHORT_NAMES.items()}
    notices["mit"].append("spdx license identifier mit")
    return notices


def _template_pairs(spark) -> DataFrame:
    """One row per word pair of each template; a few hundred rows, whatever the corpus.

    ``whole`` templates must stand word by word. The pair of a license's name weighs as much
    as all pairs together, so that no other pairs make up for it; ``extra`` is what it adds.
    """
    templates = [(label, True, True, text) for label, text in PHRASES.items()]
    templates += [(label, False, True, text) for label, texts in short_notices().items() for text in texts]
    templates += [(name.removesuffix("-named"), False, False, text) for name, text in NOTICES.items()]
    rows = []
    for template, (label, base, whole, text) in enumerate(templates):
        words = re.split(BREAKS, text)
        pairs, name = len(words) - 1, None if whole else NAMES.get(label)
        for i, pair in enumerate(zip(words, words[1:])):
            rows.append((template, label, base, whole, i, pairs, pairs if " ".join(pair) == name else 1, pairs - 1 if name else 0, *pair))
    table = spark.createDataFrame(rows, "template int, label string, base boolean, whole boolean, place int, pairs int, weight int, extra int, one string, two string")
    return table.withColumn("pair", F.xxhash64("one", "two"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def _best_copy(matches: Column, pairs: Column) -> Column:
    """Greatest weight of matches (at, place, weight) that follow each other in text and template alike."""
    none = F.array().cast("array<struct<at:int,place:int,weight:int>>")

    def step(state: Column, match: Column) -> Column:
        def follows(before: Column) -> Column:
            moved = (match["at"] - match["place"]) - (before["at"] - before["place"])
            return (before["at"] < match["at"]) & (before["place"] < match["place"]) & (F.abs(moved) <= NEAR)

        before = F.array_max(F.transform(F.filter(state["recent"], follows), lambda m: m["weight"]))
        return let(match["weight"] + F.coalesce(before, F.lit(0)), lambda weight: F.struct(
            F.concat(F.filter(state["recent"], lambda m: m["at"] >= match["at"] - pairs - NEAR),
                     F.array(F.struct(match["at"].alias("at"), match["place"].alias("place"), weight.alias("weight")))).alias("recent"),
            F.greatest(state["best"], weight).alias("best")))

    return F.aggregate(F.sort_array(matches), F.struct(none.alias("recent"), F.lit(0).alias("best")), step)["best"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score per document row.

    ``score`` is the largest share of a template found. NULL texts have no words; NULL ids
    and repeated rows each keep their row.
    """
    templates = F.broadcast(_template_pairs(docs.sparkSession).drop("one", "two"))
    pairs = let(_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b)).alias("pairs")))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), pairs.alias("p"))
    # One row without a match keeps each document in the result.
    hits = (rows.select("doc_id", "row_id", "p.n_words", F.posexplode_outer("p.pairs").alias("at", "pair"))
            .join(templates, "pair", "left").filter("label is not null or coalesce(at, 0) = 0").drop("pair"))
    hits = stored(hits, "license-hits")

    matches = hits.filter("label is not null")
    whole = (matches.filter("whole").groupBy("row_id", "template", "label", "base", "pairs", (F.col("at") - F.col("place")).alias("start"))
             .agg(F.count("*").alias("votes")).filter("votes = pairs")
             .select("row_id", "label", "base", F.lit(1.0).alias("share"), F.col("start").cast("long").alias("start")))
    # A notice may lack some of its words. Only texts that hold enough of them anywhere are checked in order.
    notices = (matches.filter("not whole").groupBy("row_id", "template", "label", "base", "pairs", "extra")
               .agg(F.collect_list(F.struct("at", "place", "weight")).alias("matches"))
               .filter(F.size(F.array_distinct("matches.place")) >= MIN_SHARE * F.col("pairs"))
               .withColumn("share", (_best_copy(F.col("matches"), F.col("pairs")) - F.col("extra")) / F.col("pairs"))
               .filter(F.col("share") >= MIN_SHARE)
               .select("row_id", "label", "base", "share", F.lit(None).cast("long").alias("start")))
    copies = whole.unionByName(notices)
    joined = lambda label: F.array_join(F.sort_array(F.collect_set(label)), ",")
    base = lambda value: F.when(F.col("base"), value)
    found = copies.groupBy("row_id").agg(
        F.count(base(F.lit(1))).alias("n_base"), F.min(base(F.col("start"))).alias("first_word"), F.max(base(F.col("start"))).alias("last_word"),
        joined(base(F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    every = hits.groupBy("row_id").agg(F.any_value("doc_id").alias("doc_id"), F.any_value("n_words").alias("n_words"))
    return every.join(found, "row_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
