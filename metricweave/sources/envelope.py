"""Record positions, arrival order and the global arrival sequence.

A record is identified by its position (topic, partition, offset). A redelivered copy has the
same position and the same content, so every job keeps one row per position. Arrival order is
(record_ts, partition, offset): producer time first, position as a tie-breaker.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .tables import shuffle_partitions

POSITION = ("topic", "partition", "offset")
ARRIVAL = ("record_ts", "partition", "offset")
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "record_ts", "key", "value")


def distinct_positions(records: DataFrame, *cluster_by: str) -> DataFrame:
    """One row per record position.

    With `cluster_by`, the records are first hash-partitioned on those columns, which must be
    functions of the record content (copies are identical, so they land together). The dedupe
    and any later aggregation on the same columns then reuse that single shuffle.
    """
    if cluster_by:
        records = records.repartition(*[F.col(c) for c in cluster_by])
        return records.dropDuplicates([*cluster_by, *POSITION])
    # copies are identical rows, so a distinct over whole rows keeps one per position and plans
    # as a hash aggregation (dropDuplicates would carry string buffers through a sort aggregate)
    return records.distinct()


def with_sequence(
    records: DataFrame, order: tuple[str, ...] = ARRIVAL, name: str = "seq", dedupe: bool = False
) -> DataFrame:
    """Add a dense 1-based rank in `order`, computed without a single-partition window.

    The rows are range-partitioned and sorted on `order`, then checkpointed to the session's
    checkpoint directory so the partition boundaries stay fixed if a task is re-run. Per
    partition row counts (one small row per partition) give each partition its base; the rank
    is the base plus the row's index inside its partition. With `dedupe`, identical rows are
    dropped inside the same range partitioning (copies share their order key), at no extra shuffle.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    cols = [F.col(c) for c in order]
    ranged = records.repartitionByRange(shuffle_partitions(records), *cols)
    if dedupe:
        ranged = ranged.distinct()
    ranged = ranged.sortWithinPartitions(*cols).checkpoint(eager=True)
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = sorted(
        (r["_part"], r["n"]) for r in located.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    bases = spark.createDataFrame(
        [(part, start) for (part, _), start in zip(counts, starts)], "_part INT, _base BIGINT"
    )
    row_in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        located.join(F.broadcast(bases), "_part")
        .withColumn(name, F.col("_base") + row_in_part + F.lit(1))
        .drop("_part", "_mono", "_base")
    )


def land_records(records: DataFrame) -> DataFrame:
    """Envelope table: one row per position, as stored, with its global arrival sequence."""
    return with_sequence(records.select(*ENVELOPE_COLUMNS), dedupe=True)


def redelivered_positions(records: DataFrame) -> DataFrame:
    """Positions that occur in more than one row, with the number of copies."""
    return (
        records.groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def arrival_key() -> Column:
    """Arrival order packed into one DECIMAL(38,0), so min/max/min_by stay in hash aggregation.

    micros(record_ts) * 10^22 + partition * 10^17 + offset orders exactly like
    (record_ts, partition, offset) while |micros| < 10^16 (years 1654 to 2286),
    0 <= partition < 10^5 and 0 <= offset < 10^17.
    """
    micros = F.unix_micros(F.col("record_ts")).cast("decimal(38,0)")
    part = F.col("partition").cast("decimal(38,0)")
    off = F.col("offset").cast("decimal(38,0)")
    return (micros * F.expr("CAST('1e22' AS DECIMAL(38,0))") + part * F.expr("CAST('1e17' AS DECIMAL(38,0))") + off).cast(
        "decimal(38,0)"
    )
