"""From raw documents to a training mix.

Each stage takes what the one before it kept: toxic documents go, lines that many documents repeat
go, one of each group of near-duplicates stays, documents with benchmark passages go, and what is
left is mixed to the target weights of its sources.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricweave.llm.decontamination import drop_leaked
from metricweave.llm.line_dedup import drop_repeated_lines
from metricweave.llm.mixture import draw_mixture
from metricweave.llm.near_duplicates import drop_near_duplicates
from metricweave.llm.queries import table
from metricweave.llm.toxicity import drop_toxic
from metricweave.session import checkpoint_dir

#: Similarity in percent from which only one of two documents stays in the training mix.
NEAR_PERCENT = 80


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without their repeated lines; n_chars follows the text."""
    kept = drop_repeated_lines(docs).select(docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, NEAR_PERCENT)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaked(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return draw_mixture(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixture", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in data_dir; each result is written below the checkpoint folder."""
    docs = table(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
