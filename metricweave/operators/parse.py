"""Ingest: typed fragments and integers, and the records each parser rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import COUNTERS_TOPIC, METRICS_TOPIC
from ..functions.integers import int_reason, int_value
from ..functions.json_fragments import classify_fragments
from ..functions.windows import floor_to
from ..sources.envelope import POSITION

FRAGMENT_COLUMNS = ("partition", "offset", "record_ts", "idContainer", "timestamp", "metrics")


def classified_records(records: DataFrame, keep_metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Every metric record with its parse outcome: `reason` (null when accepted) and typed fields."""
    return classify_fragments(records.select("topic", "partition", "offset", "record_ts", "value"), keep_metrics)


def accepted_of(classified: DataFrame) -> DataFrame:
    """Accepted fragments of classified records, one per row given (no dedupe)."""
    return classified.where(F.col("reason").isNull()).drop("reason", "value")


def rejected_of(classified: DataFrame) -> DataFrame:
    """Rejected records of classified records, one per distinct position, with the reason.

    Copies classify identically, so only the rejects (a small share) are deduplicated.
    """
    rejected = classified.where(F.col("reason").isNotNull())
    return rejected.select("topic", "partition", "offset", "record_ts", "value", "reason").distinct().drop("topic")


def fragments(records: DataFrame, keep_metrics: tuple[str, ...] | None = None) -> DataFrame:
    """Accepted metric fragments of `records`, one per row given (no dedupe)."""
    return accepted_of(classified_records(records, keep_metrics))


def keyed_fragments(records: DataFrame, keep_metrics: tuple[str, ...] | None = None) -> DataFrame:
    """fragments, each with its record's key."""
    return accepted_of(classify_fragments(records.select("topic", "partition", "offset", "record_ts", "key", "value"), keep_metrics))


def parse_metrics(records: DataFrame) -> DataFrame:
    """One row per distinct position whose JSON fragment is accepted.

    Copies parse identically, so the raw text is parsed first and never shuffled.
    """
    return fragments(records).dropDuplicates([*POSITION]).select(*FRAGMENT_COLUMNS)


def rejected_metric_records(records: DataFrame) -> DataFrame:
    """One row per distinct position whose fragment is rejected, with the reason.

    Copies classify identically, so records are classified first and only the rejects (a small
    share) are deduplicated.
    """
    return rejected_of(classified_records(records))


def integers(records: DataFrame) -> DataFrame:
    """Accepted integer records of `records` (no dedupe), value as INT, key kept even if null."""
    return records.withColumn("value", int_value(F.col("value"))).where(F.col("value").isNotNull())


def parse_ints(records: DataFrame) -> DataFrame:
    """One row per distinct position whose value is a 32-bit integer text (typed before dedupe)."""
    typed = integers(records).select("topic", "partition", "offset", "record_ts", "key", "value")
    return typed.distinct().drop("topic")


def rejected_int_records(records: DataFrame) -> DataFrame:
    """One row per distinct position whose value is rejected, with the reason (rejects deduped)."""
    return (
        records.withColumn("reason", int_reason(F.col("value")))
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "record_ts", "key", "value", "reason")
        .distinct()
        .drop("topic")
    )


def strict(records: DataFrame) -> DataFrame:
    """Fail the job on the first null or invalid value; otherwise pass the records through.

    The check is an expression on every row, so the job fails as soon as a task meets a bad row
    and never returns partial output.
    """
    bad = int_reason(F.col("value"))
    return records.withColumn(
        "value",
        F.when(
            bad.isNull(), F.col("value")
        ).otherwise(
            F.raise_error(F.concat(F.lit("invalid integer record at partition "), F.col("partition").cast("string"),
                                   F.lit(" offset "), F.col("offset").cast("string"), F.lit(": "), bad))
        ),
    )


def parse_ints_strict(records: DataFrame) -> DataFrame:
    """parse_ints, except that a single null or invalid value fails the job."""
    return parse_ints(strict(records))


def reject_counts(metric_records: DataFrame, counter_records: DataFrame) -> DataFrame:
    """Rejected distinct positions per topic and reason, for both jobs."""
    metric = rejected_metric_records(metric_records).select(F.lit(METRICS_TOPIC).alias("topic"), "reason")
    counter = rejected_int_records(counter_records).select(F.lit(COUNTERS_TOPIC).alias("topic"), "reason")
    return metric.unionByName(counter).groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def clock_skew_fragments(records: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Accepted fragments whose payload timestamp is more than `limit_ms` from their record time."""
    skew = F.unix_millis(F.col("record_ts")) - F.col("timestamp")
    return (
        parse_metrics(records)
        .withColumn("skew_ms", skew)
        .where(F.abs(F.col("skew_ms")) > limit_ms)
        .select("partition", "offset", "idContainer", "timestamp", "record_ts", "skew_ms")
    )


def ingest_delay_hourly(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per hour of record time, how long accepted fragments took from payload time to the topic.

    delay_ms = record time in ms - payload timestamp. Counts and the maximum are exact; the median
    and 95th percentile are estimates whose rank error is at most 1/accuracy of the hour's count.
    A timestamp sent in seconds shows up as a huge delay, a clock running ahead as a negative one.
    """
    delay = F.unix_millis(F.col("record_ts")) - F.col("timestamp")
    frags = parse_metrics(records).select(
        floor_to(F.col("record_ts"), 3600).alias("hour_start"), delay.alias("delay_ms")
    )
    q = F.percentile_approx("delay_ms", [0.5, 0.95], accuracy)
    return frags.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("fragments"),
        q.alias("q"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
    ).select(
        "hour_start",
        "fragments",
        F.col("q")[0].alias("p50_delay_ms"),
        F.col("q")[1].alias("p95_delay_ms"),
        "min_delay_ms",
        "max_delay_ms",
    )
