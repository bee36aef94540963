"""Each operator against a plain version of the same rule, on small odd tables."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from basketlens.llm import decontaminate, licenses, mixing, neardup, quality, repeats, secret_scan, tokencount, toxicity

SPACE = r"[^\x20\x09-\x0d]+"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def by_text(docs, rule):
    return sorted(((r.doc_id, *rule(r.text or "")) for r in docs.collect()), key=repr)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(vocabulary())
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    counted = tokencount.count_tokens(docs, open(vocabulary()).read())
    assert rows(counted, "doc_id", "n_bytes", "n_tokens") == by_text(docs, lambda t: (len(t.encode()), count(t)))


def test_separators_that_are_no_white_space(spark):
    library, texts = Tokenizer.from_file(vocabulary()), ["\x1c\n", "a\x1f\t", "a \x1d b\x1e", "\x1c" * 5 + " x"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counted = rows(tokencount.count_tokens(table, open(vocabulary()).read()), "doc_id", "n_tokens")
    assert counted == [(i, len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(texts)]


def test_chunks_compose_to_the_whole_count(monkeypatch):
    library, counter = Tokenizer.from_file(vocabulary()), tokencount.TokenCounter(open(vocabulary()).read())
    monkeypatch.setattr(tokencount, "CHUNK_CHARS", 5)
    parts = ["a", "ing", " ", "  ", "\n", "'s", "'", "é", "中", "12", "!", "<|endoftext|>", "the", "\x1c", "\x1f", "\x85", "\u3000"]
    dice = random.Random(3)
    for _ in range(2000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 25)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_mix_meets_targets_and_keeps_rows(docs, spark):
    mixed = mixing.mix_sources(docs).toPandas()
    assert len(mixed) == docs.count()
    assert (mixed.taken <= 3 * mixed["size"]).all() and (mixed.taken >= 0).all()
    table = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', int(id % 40)) as text", "concat('s', id % 3) as source")
    first, again = mixing.mix_sources(table).toPandas(), mixing.mix_sources(table).toPandas()
    assert first.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    totals = first.assign(s=first.doc_id % 3).groupby("s").agg({"taken": "sum", "target": "first"})
    assert ((totals.taken - totals.target).abs() <= 80).all()
    assert totals.target.tolist() == pytest.approx([first["size"].sum() * w / 6 for w in (1, 2, 3)])


def test_capped_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 900), (None, 90)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30, None: 270, "b": 700})


def test_flight_keeps_both_totals():
    import numpy as np
    size, chance = np.arange(1, 1001), np.full(1000, 0.3)
    documents = size % 7 + 1
    flown = mixing.cube_flight(size, documents, chance)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    for balanced in (size, documents):
        assert (flown * balanced).sum() == pytest.approx((chance * balanced).sum())
    assert abs(size[mixing.land(size, chance, flown)].sum() - (chance * size).sum()) <= 1
    assert not mixing.land(size, 0 * chance, 0 * chance).any()


def test_license_phrases_are_all_found(spark):
    texts = ["All rights reserved. all RIGHTS reserved", "cc-by and CC BY 4.0", "GNU General Public License", "general public", None, "",
             "Licensed under the Apache License, Version 2.0", "rights reserved all"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert rows(found, "doc_id", "n_base", "first_word", "last_word", "base_labels", "labels") == [
        (0, 2, 0, 3, "reserved", "reserved"), (1, 2, 0, 3, "cc-by", "cc-by"), (2, 1, 1, 1, "gpl", "gpl"), (3, 0, None, None, "", ""),
        (4, 0, None, None, "", ""), (5, 0, None, None, "", ""), (6, 0, None, None, "", "apache"), (7, 0, None, None, "", "")]


def license_names(spark, texts):
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return [label for _, label in rows(found, "doc_id", "labels")]


def test_license_notices_are_checked_in_order(spark):
    other = ["released under the GPL under the terms of", "under the table under the chair under the bed",
             "the MIT license was released under the", licenses.NOTICES["mpl"].replace("mozilla", "other")]
    assert license_names(spark, other) == [""] * len(other)
    # Words added, dropped or put between.
    edited = ["released under the terms of the MIT license", licenses.NOTICES["bsd"].replace("binary forms", "binary or other forms"),
              licenses.NOTICES["mit"].replace("hereby ", ""), licenses.NOTICES["mpl"].replace("code ", "")]
    assert license_names(spark, edited) == ["mit", "bsd", "mit", "mpl"]


def test_short_license_notices(spark):
    texts = ["Licensed under the Apache License 2.0", "Licensed under the Apache License, v2.0", "under Apache-2.0", "SPDX-License-Identifier: MIT",
             "Code is under the 3-clause BSD license", "Distributed under a BSD 3-Clause license", "under the MPL 2.0",
             "under the Apache helicopter license 2", "under the license of Apache 2", "under the MIT dome"]
    assert license_names(spark, texts) == ["apache", "apache", "apache", "mit", "bsd", "bsd", "mpl", "", "", ""]


def quality_rule(text):
    words = re.findall(SPACE, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen, lines = Counter(windows), [line for line in text.split("\n") if re.search(SPACE, line)]
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts(docs, labels):
    judged = quality.judge_quality(docs, labels)
    assert rows(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == by_text(docs, quality_rule)
    assert quality.keep_good_documents(docs, labels).columns == docs.columns


def test_binomial_bound_is_exact(spark):
    from math import comb
    from pyspark.sql import functions as F
    cases = [(k, n) for n in (1, 10, 500) for k in (0, 1, 4) if k <= n]
    got = spark.createDataFrame([(float(k), float(n)) for k, n in cases], "k double, n double").select(quality.binomial_cdf(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), (value,) in zip(cases, got):
        exact = sum(comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(k + 1))
        assert value == pytest.approx(exact if k < n * 0.02 else 1)


def test_cutoffs_reject_junk_and_spare_good(spark):
    levels = spark.range(8000).selectExpr("id as doc_id", "'en' as stratum", "array(if(id % 8 = 0, 40, int(id % 3)), 0, 0, 0) as levels")
    marks = spark.range(8000).selectExpr("id as doc_id", "if(id % 8 = 0, 0, 1) as quality")
    cutoffs = quality.choose_cutoffs(levels, marks).collect()
    assert [r.cutoffs for r in cutoffs] == [[40, None, None, None]]


def test_rules_together_stay_under_the_bound(spark):
    # Each rule would reject other good documents: 0.8% of them at a cutoff of 40, none at 60.
    levels = spark.range(60_000).selectExpr("id as doc_id", "'en' as stratum", """transform(sequence(0, 3), i ->
        if(id % 10 = i, 60, if(id % 10 > 3 and int(id / 10) % 125 = i, 40, 0))) as levels""")
    marks = spark.range(60_000).selectExpr("id as doc_id", "int(id % 10 > 3) as quality")
    cutoffs = quality.choose_cutoffs(levels, marks).first().cutoffs
    rejected = levels.join(marks, "doc_id").filter("quality = 1").collect()
    assert cutoffs == [60] * 4
    assert sum(any(level >= cutoff for level, cutoff in zip(r.levels, cutoffs)) for r in rejected) <= 0.01 * len(rejected)


def test_verdict_follows_the_counts(docs, labels):
    for r in quality.judge_quality(docs, labels).collect():
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)  # four labels prove no cutoff


def test_edit_distance_and_leaks(spark):
    item = "the quick brown fox jumps over the lazy dog near the river bank"
    texts = [None, "", f"before {item} after", "x " + item.replace("quick", "quack").upper(), "the quick brown fox sleeps all day long under a tree"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, "short")], "item_id long, text string")
    assert rows(decontaminate.find_leaks(docs, bench), "doc_id", "item_id", "distance") == [(2, 7, 0), (3, 7, 1)]
    assert rows(decontaminate.without_leaks(docs, bench), "doc_id") == [(0,), (1,), (4,)]
    narrow = bench.withColumn("item_id", bench["item_id"].cast("int"))
    assert rows(decontaminate.find_leaks(docs, narrow), "item_id") == [(7,), (7,)]


def test_short_items_are_found_at_word_borders(spark):
    # Made-up questions and texts.
    texts = ["So: WHO wrote  Emma? Nobody.", "who wrote emmas", "who wrote emma", "xwho wrote emma", "who wrote anna",
             "他问今天天气怎么样然后走了", "今天天气怎么", "नमस्ते", "नमस्"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Emma"), (2, "今天天气怎么样"), (3, "नमस"), (4, " \n")], "item_id long, text string")
    assert rows(decontaminate.find_leaks(docs, bench), "doc_id", "item_id", "distance") == [(0, 1, 0), (2, 1, 0), (5, 2, 0)]
    assert rows(decontaminate.without_leaks(docs, bench), "doc_id") == [(1,), (3,), (4,), (6,), (7,), (8,)]


def classes_by_brute_force(table):
    texts = [(r.doc_id, re.findall(SPACE, (r.text or "").lower())) for r in table.collect()]
    sets = [(d, {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()) for d, w in texts]
    links = [(a, b) for a, x in sets for b, y in sets if x and 100 * len(x & y) >= 75 * len(x | y)]
    least, before = {d: d for d, _ in sets}, None
    while before != least:
        before = dict(least)
        for a, b in links:
            least[a] = min(least[a], least[b])
    return sorted(((d, len(s), least[d]) for d, s in sets), key=repr)


def test_near_duplicates_equal_brute_force(docs, spark):
    dice = random.Random(5)
    base = [f"t{i}" for i in range(120)]
    made = [(100 + i, " ".join(w if dice.random() > i / 900 else "new" + str(dice.random()) for w in base)) for i in range(60)]
    table = docs.select("doc_id", "text").filter("doc_id is not null").union(spark.createDataFrame(made, "doc_id long, text string"))
    assert rows(neardup.near_duplicates(table), "doc_id", "n_shingles", "component_id") == classes_by_brute_force(table)


def test_large_families_compared_in_small_blocks(spark, monkeypatch):
    """Chains of slowly changing texts, families around them and texts that are only half alike."""
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 6)
    dice, made = random.Random(8), []
    for family in range(4):
        words = [f"f{family // 2}w{i}" for i in range(150)]
        for i in range(family * 20, family * 20 + 45):
            if i % 3 == 0:
                words[dice.randrange(150)] = f"new{family}x{i}"
            copy = list(words)
            for _ in range(dice.choice([0, 1, 2, 9])):
                copy[dice.randrange(150)] = f"own{family}x{len(made)}"
            made.append(" ".join(copy))
    dice.shuffle(made)
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    expected = classes_by_brute_force(table)
    assert 5 < len({c for _, _, c in expected}) < 100
    blocks, pairs = neardup._block_pairs, []
    monkeypatch.setattr(neardup, "_block_pairs", lambda rows: pairs.append(blocks(rows)) or pairs[0])
    assert rows(neardup.near_duplicates(table), "doc_id", "n_shingles", "component_id") == expected
    assert pairs[0].groupBy("head", "part").count().count() > 3


def test_one_document_of_each_class_stays(docs):
    kept = neardup.one_per_class(docs)
    assert kept.columns == docs.columns
    assert rows(kept, "doc_id") == [(1,), (10,), (11,), (4,), (5,), (6,), (7,), (9,), (None,)]


def test_secret_spans(spark):
    # Made-up credentials.
    texts = ["é token = \"0123456789abcdef01234567\" end", "secret=token: abcdef", "AKIA" + "A1" * 8, "api_key: short", None, "",
             "see ghp_abcdefghijklmnopqrstuv"]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    assert rows(secret_scan.scan_secrets(docs), "doc_id", "spans") == [
        (0, "assign:2:35,hex:11:35"), (1, ""), (2, "access:0:20"), (3, ""), (4, ""), (5, ""), (6, "service:4:30")]
    clean = dict(rows(secret_scan.redact_secrets(docs), "doc_id", "text"))
    assert clean[0] == 'é [SECRET]" end' and clean[2] == "[SECRET]" and clean[3] == texts[3] and clean[4] is None


def test_widely_copied_values_are_examples(spark):
    # A made-up token that five owners carry in texts of their own and one that a single owner carries.
    docs = spark.createDataFrame([(i, f"page {i} ghp_aaaaaaaaaaaaaaaaaaaaaa", f"s{i}") for i in range(5)] + [(9, "ghp_bbbbbbbbbbbbbbbbbbbbbb", "s0")],
                                 "doc_id long, text string, source string")
    found = secret_scan.scan_secrets(docs)
    assert [r for r in rows(found, "doc_id", "n_live") if r[1]] == [(9, 1)]
    assert rows(found, "doc_id", "spans") == [(i, "service:7:33") for i in range(5)] + [(9, "service:0:26")]
    assert rows(secret_scan.redact_secrets(docs), "doc_id", "text") == [(i, f"page {i} [EXAMPLE]") for i in range(5)] + [(9, "[SECRET]")]


def test_copies_of_one_text_do_not_make_an_example(spark):
    # A made-up token in one text that four owners hold.
    docs = spark.createDataFrame([(i, "key ghp_cccccccccccccccccccccc", f"s{i}") for i in range(4)], "doc_id long, text string, source string")
    assert rows(secret_scan.scan_secrets(docs), "doc_id", "spans", "n_live") == [(i, "service:4:30", 1) for i in range(4)]
    assert rows(secret_scan.redact_secrets(docs), "text") == [("key [SECRET]",)] * 4


def test_every_owner_of_a_shared_text_counts(spark):
    # Made-up tokens: three owners can each show another text with the first, but not with the second.
    held = [("a", "s0 s1"), ("b", "s0"), ("c", "s2"), ("d", "s0 s1 s2 s3"), ("e", "s0"), ("f", "s0")]
    docs = spark.createDataFrame([(f"{text} ghp_{('x' if text < 'd' else 'y') * 20}", owner) for text, owners in held for owner in owners.split()],
                                 "text string, source string")
    assert set(rows(secret_scan.redact_secrets(docs), "text")) == {
        ("a [EXAMPLE]",), ("b [EXAMPLE]",), ("c [EXAMPLE]",), ("d [SECRET]",), ("e [SECRET]",), ("f [SECRET]",)}


def repeat_rule(texts):
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for text in texts:
        gone = {i + k for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1 for k in range(400)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        yield len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("hot", [20_000, 1])
def test_repeats_equal_brute_force(docs, spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_RUNS", hot)
    passage = " ".join(f"p{i}" for i in range(140))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(20, "x" + passage + "y"), (21, passage + passage), (22, "z" * 900), (23, passage[:399])], "doc_id long, text string"))
    data = table.collect()
    expected = sorted(((r.doc_id, *rule) for r, rule in zip(data, repeat_rule([(r.text or "").encode() for r in data]))), key=repr)
    assert rows(repeats.remove_repeats(table), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_toxicity_finds_held_out_rows(spark):
    # Made-up words stand for insults.
    table = spark.range(2000).selectExpr("id as doc_id", "concat('plain talk w', id % 50, if(id % 4 = 0, concat(' grumbly', id % 3, ' snark'), ''), ' end') as text")
    marks = table.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic")
    scored = toxicity.score_toxicity(table, marks).filter("held_out").toPandas()
    assert len(scored) > 200 and ((scored.doc_id % 4 == 0) == (scored.predicted == 1)).mean() > 0.99


def test_empty_tables_give_empty_results(docs, labels, spark):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (mixing.mix_sources(none), mixing.mixed_documents(none), licenses.scan_licenses(none), quality.judge_quality(none, labels),
                   quality.keep_good_documents(none, labels), decontaminate.find_leaks(none, bench), neardup.near_duplicates(none),
                   neardup.one_per_class(none), secret_scan.scan_secrets(none), secret_scan.redact_secrets(none),
                   repeats.remove_repeats(none), toxicity.score_toxicity(none, labels)):
        assert result.count() == 0


def test_scores_and_licenses_take_odd_rows(docs, labels):
    for result in (toxicity.score_toxicity(docs, labels), licenses.scan_licenses(docs), secret_scan.redact_secrets(docs)):
        assert result.count() == docs.count()
    assert mixing.mixed_documents(docs).count() > 0
