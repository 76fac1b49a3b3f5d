"""Lift the five known metrics of a merged sample into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import METRIC_COLUMNS


def project_metrics(merged: DataFrame) -> DataFrame:
    """Known metrics by exact name from the `metrics` map; absent or null names give null."""
    cols = [F.try_element_at(F.col("metrics"), F.lit(name)).alias(field) for field, name in METRIC_COLUMNS]
    return merged.select("idContainer", "timestamp", "window_start", *cols)


def known_columns(samples: DataFrame) -> list:
    """The five output columns from samples that carry one column per metric name."""
    return [F.col(name).cast("float").alias(field) for field, name in METRIC_COLUMNS]
