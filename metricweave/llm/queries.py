"""Jobs over a folder of corpus tables: documents, labels, benchmark (each a parquet dataset)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    centroid_clustering,
    decontamination,
    importance_resampling,
    line_dedup,
    mixture,
    near_duplicates,
    personal_data,
    pseudo_likelihood,
    quality_classifier,
    quality_rules,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like the corpus."""
    return pseudo_likelihood.pseudo_likelihood(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that other documents repeat."""
    return line_dedup.line_dedup_digest(table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data(table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def mixture_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixture.mixture_counts(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their places."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdicts for each document."""
    return quality_rules.quality_verdicts(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labelled ones."""
    return toxicity.toxicity_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_counts.token_budget_report(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, with how close its vectors lie."""
    return centroid_clustering.cluster_vectors(table(spark, data_dir, "embeddings"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a sample that reads like the benchmark takes."""
    return importance_resampling.selection_ranks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learnt from the labelled ones."""
    return quality_classifier.quality_predictions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
