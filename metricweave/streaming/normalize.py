"""The normalizer and the fragment merge as streams.

The merge is a streaming aggregation in append mode: a sample's merged row is final once the
watermark (latest accepted record time minus the lateness) passes its window's end. Per fragment,
keyed state (keyed.py) holds the samples still open and emits their merges so far.

Pairing runs per micro-batch in `foreachBatch` with the batch normalizer's own expressions, so a busy
container is split by hour there too. What the next micro-batch needs of earlier ones is one row per
container, in a table versioned by batch id: a replayed micro-batch reads the same state and rewrites
the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_LATENESS, NEEDED_METRICS, RESET_MS, WINDOW
from ..functions.json_fragments import classify_fragments
from ..functions.windows import tumbling
from ..operators.encode import encode_normalized
from ..operators.merge import first_wins_fold, known_values
from ..plans.normalize import OUTPUT, merge_state, normalize_samples
from ..sources.envelope import arrival_key
from .runner import VersionPruner, read_batches, write_output_records

MERGED_SCHEMA = (
    "idContainer STRING, timestamp BIGINT, window_start TIMESTAMP, metrics MAP<STRING,FLOAT>, "
    "last_record_ts TIMESTAMP, fragments BIGINT"
)
NORMALIZED_SCHEMA = (
    "idContainer STRING, timestamp BIGINT, window_start TIMESTAMP, memoryLimit FLOAT, memoryUsage FLOAT, "
    "memoryUsagePercent FLOAT, cpuLimit FLOAT, cpuUsage FLOAT, cpuUsagePercent FLOAT"
)
EACH_SCHEMA = "partition INT, offset BIGINT, " + NORMALIZED_SCHEMA
STATE_SCHEMA = "container_id STRING, timestamp BIGINT, metrics MAP<STRING,FLOAT>, record_ts TIMESTAMP"


def accepted_copies(records: DataFrame, lateness: str, keep=None) -> DataFrame:
    """Accepted fragments of a record stream, watermarked, redelivered copies included."""
    classified = classify_fragments(records.select("topic", "partition", "offset", "record_ts", "value"), keep)
    return classified.where(F.col("reason").isNull()).drop("reason", "value").withWatermark("record_ts", lateness)


def accepted_stream(records: DataFrame, lateness: str, keep=None) -> DataFrame:
    """Accepted fragments of a record stream, watermarked, one per position."""
    return accepted_copies(records, lateness, keep).dropDuplicates(["topic", "partition", "offset", "record_ts"])


def streaming_window_merge(records: DataFrame, size: str = WINDOW, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Merged samples of a record stream, appended once their window closes.

    Copies of a fragment have its arrival and change no first value, so only the count leaves them out,
    and the stream keeps no state per position.
    """
    frags = accepted_copies(records, lateness).withColumn("arrival", arrival_key())
    w = tumbling(F.col("record_ts"), size)
    merged = frags.groupBy("idContainer", "timestamp", w.alias("w")).agg(
        F.collect_list(F.struct("arrival", F.map_entries("metrics").alias("entries"))).alias("parts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    maps = F.transform(F.array_sort("parts"), lambda p: F.map_from_entries(p["entries"]))
    return merged.select(
        "idContainer",
        "timestamp",
        F.col("w.start").alias("window_start"),
        first_wins_fold(maps).alias("metrics"),
        "last_record_ts",
        F.size(F.array_distinct("parts.arrival")).cast("long").alias("fragments"),
    )


def streaming_known_samples(records: DataFrame, size: str = WINDOW, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Final merged samples with one column per known metric, appended once their window closes."""
    frags = accepted_stream(records, lateness, keep=NEEDED_METRICS).withColumn("arrival", arrival_key())
    merged = frags.groupBy("idContainer", "timestamp", tumbling(F.col("record_ts"), size).alias("w")).agg(*known_values())
    return merged.withColumn("window_start", F.col("w.start")).drop("w")


def _known_map() -> Column:
    """The known metric columns as a map."""
    return F.map_from_arrays(F.array(*map(F.lit, NEEDED_METRICS)), F.array(*NEEDED_METRICS))


def _version_before(spark: SparkSession, path: str, schema: str, batch_id: int, first: DataFrame | None = None) -> DataFrame:
    """The newest state version that an earlier micro-batch wrote; `first`, or nothing, if there is none."""
    versions = read_batches(spark, path, schema).where(F.col("batch_id") < batch_id)
    latest = versions.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return first if first is not None else spark.createDataFrame([], schema)
    return versions.where(F.col("batch_id") == latest).drop("batch_id")


def _write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def _last_per_container(samples: DataFrame) -> DataFrame:
    """Each container's last sample, shaped as the saved pairing state."""
    last = F.max_by(F.struct("timestamp", _known_map().alias("metrics"), "last_record_ts"), F.struct("window_start", "last_arrival"))
    return samples.groupBy("idContainer").agg(last.alias("s")).select(
        F.col("idContainer").alias("container_id"), "s.timestamp", "s.metrics", F.col("s.last_record_ts").alias("record_ts")
    )


def pairing_writer(output_path: str, state_path: str, reset_ms: int | None = RESET_MS, formula: str = "literal",
                   records=None, saved_state: DataFrame | None = None, each: bool = False, encode=encode_normalized):
    """foreachBatch function: pair a micro-batch of samples with the last samples before it.

    The samples are final ones or, with `each`, what every fragment emitted; then rows name their fragment.

    Each batch writes a new state version; versions no batch can read any more are removed.
    `saved_state` precedes the first batch. `records` also gets the normalized rows as output
    records, made by `encode` (see write_output_records).
    """
    extra = ("partition", "offset") if each else ()
    pruner: list[VersionPruner] = []

    def write(samples: DataFrame, batch_id: int) -> None:
        spark = samples.sparkSession
        if not pruner:
            pruner.append(VersionPruner(spark, state_path))
        if each:
            samples = samples.withColumn("last_arrival", arrival_key()).withColumnRenamed("record_ts", "last_record_ts")
        samples = samples.persist()
        state = _version_before(spark, state_path, STATE_SCHEMA, batch_id, saved_state)
        rows = normalize_samples(samples, reset_ms, formula, extra, state).select(*extra, *OUTPUT)
        _write_version(rows, output_path, batch_id)
        if records is not None:
            written = spark.read.schema(NORMALIZED_SCHEMA).parquet(os.path.join(output_path, f"batch_id={batch_id}"))
            write_output_records(encode(written), records, batch_id)
        _write_version(merge_state(state, _last_per_container(samples)), state_path, batch_id)
        samples.unpersist()
        pruner[0].written(batch_id)

    return write
