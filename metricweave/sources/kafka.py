"""Kafka topics as record sources and sinks.

Spark's Kafka source yields (key BINARY, value BINARY, topic, partition, offset, timestamp, ...);
the envelope the jobs consume is (topic, partition, offset, record_ts, key, value) with text key
and value. The connector itself (`spark-sql-kafka`) must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def envelope_from_kafka(rows: DataFrame) -> DataFrame:
    """Kafka source rows as envelope records: key and value decoded as UTF-8 text."""
    return rows.select(
        F.col("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("timestamp").cast("timestamp").alias("record_ts"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True, **options: str) -> DataFrame:
    """Envelope records of `topic`, as a stream (default) or as a bounded batch read."""
    reader = spark.readStream if streaming else spark.read
    rows = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        rows = rows.option(k, v)
    return envelope_from_kafka(rows.load())


def kafka_payload(records: DataFrame) -> DataFrame:
    """(key, value) output records in the shape the Kafka sink writes."""
    return records.select(F.col("key").cast("string"), F.col("value").cast("string"))


def topic_payload(records: DataFrame, topic: str) -> DataFrame:
    """(key, value) output records as records of `topic`: the shape of a topic, in a table or for the Kafka sink."""
    return records.select(F.lit(topic).alias("topic"), F.col("key").cast("binary"), F.col("value").cast("binary"))


def topic_writer(servers: str, topic: str):
    """A function that writes a micro-batch's (key, value) records to `topic`."""
    return lambda records: write_topic(records, servers, topic)


def write_topic(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Write (key, value) records to `topic`: a batch write, or a started stream with a checkpoint."""
    payload = kafka_payload(records)
    if records.isStreaming:
        return (
            payload.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    payload.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
