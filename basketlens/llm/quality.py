"""Quality rules whose cutoffs carry a statistical guarantee.

Each rule is a share in per mille that grows with junk (symbols, repeated lines,
repeated word windows, capitals). Labelled documents decide where a rule may reject:
for each stratum (language), rule and cutoff, an exact binomial test asks whether the
share of good documents rejected is below its part of ``max_false_rejection``, which the rules
share: even if they reject different documents, a stratum loses no more. The tests share one
error probability (Bonferroni), so all chosen cutoffs hold together.

Everything is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.common import join_keys, let, stored, words_of

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
RULES = ("symbols", "dup_lines", "repeats", "capitals")
STEPS = 100  # cutoffs tried per rule: 1%, 2%, ... 100%


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at these sorted positions."""
    steps = F.transform(positions, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)


def _repeated_positions(grams: Column) -> Column:
    """Sorted positions of windows found twice or more: equal windows are neighbours once sorted."""
    pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    return let(pairs, lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, i: F.coalesce(F.get(s, i + 1)["g"] == x["g"], F.lit(False))
                 | F.coalesce(F.when(i > 0, F.get(s, i - 1)["g"]) == x["g"], F.lit(False))),
        lambda x: x["i"])))


def _paired(left: Column, right: Column, shift: int) -> Column:
    """Hash each element with the one ``shift`` places on; the last ``shift`` results mean nothing."""
    return F.zip_with(left, F.slice(right, shift + 1, F.size(right)), lambda x, y: F.xxhash64(x, y))


def window_hashes(hashes: Column) -> Column:
    """A hash for each window of five word hashes: two words, then four, then five."""
    return let(_paired(hashes, hashes, 1), lambda two: F.slice(
        _paired(_paired(two, two, 2), hashes, WINDOW - 1), 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))))


def repeated_words(words: Column) -> Column:
    """Words inside a five-word window that occurs at least twice in the text."""
    grams = let(F.transform(words, lambda w: F.xxhash64(w)), window_hashes)
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long"))
               .otherwise(let(_repeated_positions(g), _covered)))


def quality_features(text: Column) -> Column:
    """Struct of counts over one whole text; a NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(counted.alias("w"), by_line.alias("l")), lambda s: F.struct(
        s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        s["l"]["n_lines"].alias("n_lines"), s["l"]["n_dup_lines"].alias("n_dup_lines"),
        s["w"]["n_repeat_words"].alias("n_repeat_words")))


def base_failed(f: Column) -> Column:
    """Too short, or more than a fifth of the words repeat."""
    return (f["n_words"] < MIN_WORDS) | (100 * f["n_repeat_words"] > MAX_REPEAT_PERCENT * f["n_words"])


def rule_levels(f: Column) -> Column:
    """Each rule's value in whole percent, in the order of ``RULES``."""
    share = lambda part, whole: F.least(F.lit(STEPS), F.coalesce(F.floor(F.try_divide(part * 100, whole)), F.lit(0))).cast("int")
    return F.array(share(f["n_symbols"], f["word_chars"]), share(f["n_dup_lines"], f["n_lines"]),
                   share(f["n_repeat_words"], f["n_words"]), share(f["n_capitals"], f["word_chars"]))


def _log_factorial(x: Column) -> Column:
    """Stirling's series, eight steps up, where it is exact to 12 digits."""
    z = x + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    for step in range(1, 9):
        series = series - F.log(x + float(step))
    return series


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) of n draws with chance p, for k below the mean; 1 at or above it.

    Adds the terms from k downwards by their ratios. Terms further than 60 standard
    deviations away are below the smallest double.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                + k * math.log(p) + (n - k) * math.log1p(-p))
    depth = F.least(k, F.ceil(60 * F.sqrt(n * p)) + 60).cast("long")
    sums = F.aggregate(
        F.sequence(F.lit(0).cast("long"), depth),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda a, i: F.struct((a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"),
                              (a["total"] + a["term"]).alias("total")))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(top * sums["total"])


def choose_cutoffs(levels: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01,
                   error: float = 0.05, min_bad_per_good: int = 9) -> DataFrame:
    """One row per stratum with an array of cutoffs (NULL: the rule never rejects).

    ``levels`` has doc_id, stratum, levels; ``labels`` has doc_id, quality (1: good).
    A cutoff must pass the binomial test and the labelled rows it rejects must be bad
    at least ``min_bad_per_good`` times as often as good; the lowest such cutoff wins.
    Documents with NULL levels, and labels that are NULL or belong to no document are ignored.
    """
    judged = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = (levels.join(judged, "doc_id")
              .select("stratum", "quality", F.posexplode_outer("levels").alias("rule", "level"))
              .filter("level is not null")
              .groupBy("stratum", "rule", "level")
              .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("quality") == 1, 0).otherwise(1)).alias("bad")))
    counts = stored(counts, "quality-histogram")  # at most 101 rows per stratum and rule
    tests = max(1, counts.select("stratum").distinct().count()) * len(RULES) * STEPS
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("level"))
    passing = (counts.withColumn("all_good", F.sum("good").over(rule).cast("double"))
               .withColumn("good_out", F.sum("good").over(above).cast("double"))
               .withColumn("bad_out", F.sum("bad").over(above))
               .filter((F.col("level") > 0) & (F.col("bad_out") > min_bad_per_good * F.col("good_out")))
               .filter(binomial_cdf(F.col("good_out"), F.col("all_good"), max_false_rejection / len(RULES)) <= error / tests))
    cutoffs = [F.min(F.when(F.col("rule") == i, F.col("level"))) for i in range(len(RULES))]
    return stored(passing.groupBy("stratum").agg(F.array(*cutoffs).alias("cutoffs")), "quality-cutoffs")


def _broken_rule(levels: Column, cutoffs: Column) -> Column:
    return F.coalesce(F.exists(F.arrays_zip(levels.alias("level"), cutoffs.alias("cutoff")),
                               lambda x: F.coalesce(x["level"] >= x["cutoff"], F.lit(False))), F.lit(False))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    Repeated rows and NULL ids each keep their row; NULL and empty texts fail.
    """
    counted = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"),
                                 quality_features(F.col("text")).alias("f")), "quality-features")
    levels = counted.withColumn("levels", rule_levels(F.col("f")))
    cutoffs = choose_cutoffs(levels.filter(~base_failed(F.col("f"))), labels)
    return (levels.join(cutoffs, "stratum", "left")
            .withColumn("base_failed", base_failed(F.col("f")))
            .select("doc_id", "f.*", "base_failed",
                    (~F.col("base_failed") & ~_broken_rule(F.col("levels"), F.col("cutoffs"))).alias("kept")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, whatever their names.

    Each text's counts stay inside one expression, since a filter over a computed column
    would compute it again for every use.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col("doc_id"), F.coalesce("lang", F.lit("")).alias("stratum"), "text")
    labelled = stored(labels.filter("doc_id is not null").select("doc_id").distinct(), "labelled-ids")
    levels = let(quality_features(F.col("text")), lambda f: F.when(~base_failed(f), rule_levels(f)))
    cutoffs = choose_cutoffs(join_keys(rows.drop("row"), labelled, ["doc_id"], "left_semi")
                             .select("doc_id", "stratum", levels.alias("levels")), labels)
    passes = let(quality_features(F.col("text")), lambda f: ~base_failed(f) & ~_broken_rule(rule_levels(f), F.col("cutoffs")))
    return rows.join(cutoffs, "stratum", "left").filter(passes).select("row.*")
