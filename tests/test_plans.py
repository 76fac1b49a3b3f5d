"""Plan properties of the batch queries and the Kafka envelope mapping."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from metricweave.operators import merge, parse
from metricweave.plans import batch
from metricweave.sources import tables
from metricweave.sources.kafka import envelope_from_kafka
from metricweave.sources.schemas import RECORDS

from .helpers import ts_ms

SLOW = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
QUERIES = sorted(
    name for name, fn in inspect.getmembers(batch, inspect.isfunction)
    if fn.__module__ == batch.__name__ and not name.startswith("_") and name not in {"parsed_ints_strict", "strict_sums_10s"}
)


@pytest.mark.parametrize("name", QUERIES)
def test_batch_plan_stays_in_the_jvm_and_never_funnels(spark, sf0001, name):
    df = getattr(batch, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in SLOW if k in plan]
    assert "SinglePartition" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = batch.sums_per_window(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,record_ts:timestamp,key:string,value:string>" in plan


def test_normalizer_with_a_reset_needs_no_join_and_no_checkpoint(spark, sf0001):
    for query in (batch.normalized, batch.normalized_each, batch.reset_pairs):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "FileScan" in plan and "Join" not in plan and "ExistingRDD" not in plan


def test_raw_text_of_accepted_records_is_never_shuffled(spark, sf0001, capsys):
    records = spark.read.schema(RECORDS).parquet(f"{sf0001}/metric_records.parquet")
    parsed = parse.parse_metrics(records)
    reports = (parsed, merge.key_by_sample(parsed), merge.tumbling_window(parsed), parse.clock_skew_fragments(records),
               parse.ingest_delay_hourly(records))
    for report in reports:
        report.explain("formatted")
        steps = capsys.readouterr().out.split("\n\n")
        exchanged = [s for s in steps if re.match(r"\s*\(\d+\) Exchange", s)]
        assert exchanged and not [s for s in exchanged if re.search(r"\bvalue#", s)]


def test_larger_inputs_get_more_partitions(spark, sf0001, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 4096)
    for query in (batch.merged_samples, batch.conflicting_fragment_report, batch.metric_envelope):
        assert query(spark, sf0001).rdd.getNumPartitions() > 8  # the session's number


@pytest.mark.parametrize("query", [batch.merged_samples, batch.rekeyed_samples, batch.metric_envelope])
def test_partitions_of_large_inputs_are_not_joined_again(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(tables, "PARTITION_BYTES", 2048)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1000")
    try:
        assert query(spark, sf0001).rdd.getNumPartitions() > 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_task_gets_few_megabytes_of_input(spark):
    assert tables.shuffle_partitions(spark.range(8 << 20).toDF("offset")) >= 32  # 64 MB of numbers


@pytest.mark.parametrize("scan_bytes, most", [(4096, 200), (1, 200)])
def test_large_files_are_dealt_into_small_tasks(spark, sf0001, monkeypatch, scan_bytes, most):
    monkeypatch.setattr(tables, "SCAN_BYTES", scan_bytes)
    records = tables.read_table(spark, sf0001, "metric_records", spread_narrow=True)
    wanted = min(tables.input_bytes(tables.read_table(spark, sf0001, "metric_records")) // scan_bytes, most)
    assert records.rdd.getNumPartitions() == wanted > spark.sparkContext.defaultParallelism


def test_kafka_rows_become_envelope_records(spark):
    # Kafka-shaped rows made up for the test: binary key and value
    rows = spark.createDataFrame(
        [(b"host", b'{"idContainer":"a"}', "metrics.raw", 3, 42, ts_ms(5)), (None, None, "metrics.raw", 3, 43, ts_ms(6))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    env = envelope_from_kafka(rows)
    assert env.columns == ["topic", "partition", "offset", "record_ts", "key", "value"]
    got = [(r["offset"], r["key"], r["value"]) for r in env.orderBy("offset").collect()]
    assert got == [(42, "host", '{"idContainer":"a"}'), (43, None, None)]
    assert env.select(F.unix_millis("record_ts")).orderBy(F.col("unix_millis(record_ts)")).collect()[0][0] == 5
