"""Declared schemas of the landed tables; nothing is ever inferred."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORDS = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
    ]
)

SAMPLE_STATE = StructType(
    [
        StructField("container_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("metrics", MapType(StringType(), FloatType())),
        StructField("record_ts", TimestampType()),
    ]
)

CONSUMER_OFFSETS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("committed_at", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

WINDOW_TOTALS = StructType(
    [
        StructField("key", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("total", LongType()),
        StructField("emitted_at", TimestampType()),
    ]
)

TABLES = {
    "metric_records": RECORDS,
    "counter_records": RECORDS,
    "sample_state": SAMPLE_STATE,
    "consumer_offsets": CONSUMER_OFFSETS,
    "window_totals": WINDOW_TOTALS,
}
