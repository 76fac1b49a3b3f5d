"""Running streaming queries to idle and reading their sinks back as tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from ..session import checkpoint_dir


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoints and sinks, inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")


def run_until_idle(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now query to drain its input; fail if it errored, or after timeout_s if given."""
    finished = query.awaitTermination(timeout_s) if timeout_s is not None else query.awaitTermination() is None
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not finish in {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, on disk, instead of in executor memory.

    The session's own setting is put back afterwards. A query restarted from a checkpoint keeps
    the store recorded there.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def start(rows: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None,
          mode: str = "append") -> StreamingQuery:
    """Start a query into parquet files under `sink`, or into a function of (micro-batch, batch id).

    `trigger` defaults to draining the available input and stopping.
    """
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    writer = writer.format("parquet").option("path", sink) if isinstance(sink, str) else writer.foreachBatch(sink)
    with rocksdb_state(rows.sparkSession):
        return writer.start()


def write_output_records(encoded: DataFrame, records: str | Callable[[DataFrame], object], batch_id: int) -> None:
    """Write a micro-batch's (key, value) records below a folder, or hand them to a function such as a topic writer.

    A replayed micro-batch replaces its folder; a topic gets its records again.
    """
    if isinstance(records, str):
        encoded.write.mode("overwrite").parquet(os.path.join(records, f"batch_id={batch_id}"))
    else:
        records(encoded)


def batch_writer(path: str, partition_by: tuple[str, ...] = (), records=None, encode=None):
    """foreachBatch function writing each micro-batch under batch_id=N, replacing a replayed batch.

    A micro-batch that is re-run after a failure overwrites its own folder, so every row is
    written exactly once however often the batch runs. `records` also gets the batch as output
    records (`encode(batch)`, key and value); see write_output_records.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if records is not None:
            batch = batch.persist()
        (
            batch.write.mode("overwrite")
            .partitionBy(*partition_by)
            .parquet(os.path.join(path, f"batch_id={batch_id}"))
        )
        if records is not None:
            write_output_records(encode(batch), records, batch_id)
            batch.unpersist()

    return write


class VersionPruner:
    """Removes state versions (path/batch_id=N folders) that this writer made and no batch can read.

    Micro-batch N reads the newest version below N and writes version N. Spark commits batch N-1
    before it starts batch N, and may re-run only the uncommitted batch N, which reads version
    N-1. So once version N is written, versions up to N-2 are dead. Only versions written by this
    process are removed: state written by an earlier run is left alone.
    """

    def __init__(self, spark: SparkSession, *paths: str):
        self._spark = spark
        self._paths = paths
        self._written: list[int] = []

    def written(self, batch_id: int) -> None:
        self._written.append(batch_id)
        dead = [b for b in self._written if b <= batch_id - 2]
        for b in dead:
            for path in self._paths:
                self._remove(os.path.join(path, f"batch_id={b}"))
            self._written.remove(b)

    def _remove(self, folder: str) -> None:
        jvm = self._spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = hadoop_path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by `batch_writer`, with their batch_id; empty if nothing was written yet."""
    full = f"{schema}, batch_id INT"
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], full)
        raise


def last_per_key(rows: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The row of the latest micro-batch for every key: the final state of an update-mode sink."""
    latest = F.max_by(F.struct(*cols), F.col("batch_id"))
    return rows.groupBy(*keys).agg(latest.alias("r")).select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols])
