"""Ready-made jobs over a folder of corpus tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import (decontaminate, filter_audit, licenses, mixing, neardup, quality, repeats, secret_scan, sharding,
                            tokencount, toxicity)
from basketlens.llm.common import read_table


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, give or take a few edits."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"))


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document and whether they look live."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of each document by a byte-level vocabulary file (default: byte_bpe_50k.json in TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return tokencount.count_tokens(read_table(spark, data_dir, "documents"), file.read())


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without long repeated strings."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove in every order of applying them, per source."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document, its place there, and where it goes when a shard is added."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))
