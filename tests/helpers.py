from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from metricweave.sources.schemas import RECORDS

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def ts_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def records(spark: SparkSession, rows, topic="metrics.raw"):
    """Records from (partition, offset, record_ts_ms, key, value) tuples."""
    data = [(topic, p, o, ts_ms(t), k, v) for p, o, t, k, v in rows]
    return spark.createDataFrame(data, RECORDS)


def landed_rows(spark: SparkSession, path: str):
    return [r.asDict() for r in spark.read.schema(RECORDS).parquet(path).collect()]
