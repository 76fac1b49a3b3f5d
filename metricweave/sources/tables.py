"""Readers for the landed tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES

#: Bytes of input files whose records one task gets from a shuffle. Records compress well: a megabyte
#: of files may hold over 30,000 of them, which take a task about 80 MB to merge.
PARTITION_BYTES = 2 << 20
#: Bytes of input files that one task parses. What it sends to a wide shuffle waits in its memory.
SCAN_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` stored as one parquet dataset under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, spread_narrow: bool = False) -> DataFrame:
    """Read a landed table with its declared schema (never inferred).

    With `spread_narrow`, a scan with fewer splits than cores is spread first (see `spread`).
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    return spread(df) if spread_narrow else df


def read_stream_table(spark: SparkSession, source: str | DataFrame, name: str, max_files: int | None = None) -> DataFrame:
    """Read a directory of parquet files of table `name` as a stream, some files per trigger if asked.

    A source that is a stream already, such as a topic's, is taken as it is.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(TABLES[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def stream_source(data_dir: str, name: str) -> str:
    """Glob for table `name` as a file-stream source.

    The file source wants a folder or a glob; the glob matches the table whether it is stored as
    one parquet file or as a folder of them.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def spread(records: DataFrame) -> DataFrame:
    """Hash-partition records by position when they arrive in fewer splits than there are cores, or in large ones.

    A landed table stored as a few large row groups scans in a few tasks, which would leave the
    JSON parse on a handful of cores. A task also keeps all it sends to a later shuffle in memory, if
    that has more partitions than Spark writes one by one; so the records are first dealt into no more
    than that, which takes no memory. Call it on a plain scan, where counting splits is free.
    Partitioning on (partition, offset) keeps copies of a position together, so a later dedupe by
    position reuses this shuffle. When the scan already has enough splits, nothing changes.
    """
    sc = records.sparkSession.sparkContext
    one_by_one = int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    wanted = max(sc.defaultParallelism, min(input_bytes(records) // SCAN_BYTES, one_by_one))
    if records.rdd.getNumPartitions() >= wanted:
        return records
    return records.repartition(wanted, "partition", "offset")


def input_bytes(rows: DataFrame) -> int:
    """Bytes of the files that `rows` are read from.

    Inputs of unknown size, which Spark takes for the largest there is, count as empty.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < 2**63 - 1)


def shuffle_partitions(rows: DataFrame) -> int:
    """How many partitions a shuffle of `rows` needs for each to stay small; at least one per core.

    The session's own number is no help: if it is low, a task's share of a large input has no bound, and
    if it is high, Spark joins partitions up to a size of compressed rows that takes gigabytes to merge or
    sort.
    """
    return max(-(-input_bytes(rows) // PARTITION_BYTES), rows.sparkSession.sparkContext.defaultParallelism)


def deal(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition rows on the columns, over more partitions the larger the input is."""
    return rows.repartition(shuffle_partitions(rows), *columns)
