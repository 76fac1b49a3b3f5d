import math
import os

import pytest
from pyspark.sql import functions as F

from metricweave.functions.integers import int_reason, int_value
from metricweave.operators import parse
from metricweave.sources.envelope import distinct_positions

from . import model
from .helpers import landed_rows, records

BASE = '{"idContainer":"a","timestamp":1,"metrics":{"x":1}}'
# Made-up fragments covering every accept and reject rule.
JSON_CASES = [
    (BASE, None, "a", 1, {"x": 1.0}),
    (BASE + " tail", None, "a", 1, {"x": 1.0}),
    ('{"idContainer":"a","timestamp":"1","metrics":{"x":1}}', None, "a", 1, {"x": 1.0}),
    ('{"idContainer":"a","timestamp":1.9,"metrics":{"x":1}}', None, "a", 1, {"x": 1.0}),
    ('{"idContainer":"a","timestamp":-1.9,"metrics":{"x":1}}', None, "a", -1, {"x": 1.0}),
    ('{"idContainer":7,"timestamp":1,"metrics":{"x":1}}', None, "7", 1, {"x": 1.0}),
    ('{"idContainer":" A ","timestamp":1,"metrics":{"x":1}}', None, " A ", 1, {"x": 1.0}),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":"1.5"}}', None, "a", 1, {"x": 1.5}),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":null}}', None, "a", 1, {"x": None}),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":1,"x":2}}', None, "a", 1, {"x": 2.0}),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":1,"y":3,"x":2}}', None, "a", 1, {"x": 2.0, "y": 3.0}),
    ('{"idContainer":"a","timestamp":1}', None, "a", 1, {}),
    ('{"idContainer":"a","timestamp":1,"metrics":{}}', None, "a", 1, {}),
    # numbers as ids keep their text, wherever the name occurs besides
    ('{"idContainer":7.0,"timestamp":1,"metrics":{"x":1}}', None, "7.0", 1, {"x": 1.0}),
    ('{"idContainer": 1.50 ,"timestamp":1,"metrics":{"x":1}}', None, "1.50", 1, {"x": 1.0}),
    ('{"timestamp":1,"metrics":{"idContainer":5,"}":2},"idContainer":1e3}', None, "1e3", 1, {"idContainer": 5.0, "}": 2.0}),
    ('{"timestamp":"1","idContainer":-2.50} {"idContainer":9}', None, "-2.50", 1, {}),
    # truncated, not rounded
    ('{"idContainer":"a","timestamp":0.9999999999999999999999,"metrics":{}}', None, "a", 0, {}),
    ('{"idContainer":"a","timestamp":"-7.9999999999999999999999","metrics":{}}', None, "a", -7, {}),
    ('{"idContainer":"a","timestamp":1.5e3,"metrics":{}}', None, "a", 1500, {}),
    # beyond FLOAT and beyond DOUBLE
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":1e39,"y":1e309,"z":-1e309}}', None, "a", 1, {"x": math.inf, "y": math.inf, "z": -math.inf}),
    # numeric strings are what a cast to FLOAT reads
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":"12.5f","y":"0x1p3"}}', None, "a", 1, {"x": 12.5, "y": 8.0}),
    ("junk", "malformed", None, None, None),
    ("", "malformed", None, None, None),
    ("{'idContainer':'a','timestamp':1,'metrics':{'x':1}}", "malformed", None, None, None),
    ("[" + BASE + "]", "malformed", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":NaN}}', "malformed", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":1}', "malformed", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":1},"extra":1}', "unknown_field", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":"abc"}}', "wrong_type", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":{"x":true}}', "wrong_type", None, None, None),
    ('{"idContainer":{"z":1},"timestamp":1,"metrics":{"x":1}}', "wrong_type", None, None, None),
    ('{"idContainer":true,"timestamp":1,"metrics":{"x":1}}', "wrong_type", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":[1]}', "wrong_type", None, None, None),
    ('{"idContainer":"a","timestamp":"soon","metrics":{}}', "wrong_type", None, None, None),
    ('{"idContainer":"a","timestamp":99999999999999999999,"metrics":{}}', "wrong_type", None, None, None),
    (None, "missing_value", None, None, None),
    ("null", "missing_value", None, None, None),
    ("\tnull\n", "missing_value", None, None, None),
    ("{}", "missing_value", None, None, None),
    ('{"idContainer":"a","timestamp":1,"metrics":null}', "missing_value", None, None, None),
    ('{"timestamp":1,"metrics":{}}', "missing_value", None, None, None),
    ('{"idContainer":"a","timestamp":null,"metrics":{}}', "missing_value", None, None, None),
]


def test_json_rules(spark):
    df = records(spark, [(0, i, 1000, "h", v) for i, (v, *_rest) in enumerate(JSON_CASES)])
    accepted = {r["offset"]: r for r in parse.parse_metrics(df).collect()}
    rejected = {r["offset"]: r["reason"] for r in parse.rejected_metric_records(df).collect()}
    for i, (value, reason, ident, ts, metrics) in enumerate(JSON_CASES):
        if reason is None:
            assert i in accepted and i not in rejected, value
            row = accepted[i]
            assert (row["idContainer"], row["timestamp"], row["metrics"]) == (ident, ts, metrics), value
        else:
            assert rejected.get(i) == reason and i not in accepted, value
        assert model.classify(value)[0] == reason, value


INT_CASES = [
    ("2", 2), ("+2", 2), ("007", 7), ("-2147483648", -2147483648), ("2147483647", 2147483647),
    (" 2", "not_an_integer"), ("2\n", "not_an_integer"), ("2.0", "not_an_integer"), ("1e3", "not_an_integer"),
    ("0x1f", "not_an_integer"), ("", "not_an_integer"), ("n/a", "not_an_integer"), ("٣", "not_an_integer"),
    ("2147483648", "out_of_range"), ("-2147483649", "out_of_range"), ("12345678901234567890", "out_of_range"),
    (None, "null_value"),
]


def test_integer_rules(spark):
    df = spark.createDataFrame([(v,) for v, _ in INT_CASES], "value string")
    got = df.select(int_value(F.col("value")).alias("v"), int_reason(F.col("value")).alias("r")).collect()
    for (text, expected), row in zip(INT_CASES, got):
        if isinstance(expected, int):
            assert (row["v"], row["r"]) == (expected, None), text
        else:
            assert (row["v"], row["r"]) == (None, expected), text


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reasons_match_model(spark, folder, request):
    path = os.path.join(request.getfixturevalue(folder), "metric_records.parquet")
    rows = model.distinct_positions(landed_rows(spark, path))
    expected = {(r["partition"], r["offset"]): model.classify(r["value"])[0] for r in rows}
    df = spark.read.schema("topic string, partition int, offset bigint, record_ts timestamp, key string, value string").parquet(path)
    got = {(r["partition"], r["offset"]): r["reason"] for r in parse.rejected_metric_records(df).collect()}
    accepted = parse.parse_metrics(df).select("partition", "offset").collect()
    for r in accepted:
        got[(r["partition"], r["offset"])] = None
    assert len(got) == len(expected)
    mismatched = {k: (got[k], expected[k]) for k in expected if got[k] != expected[k]}
    assert not mismatched


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_accepted_plus_rejected_is_all_positions(spark, folder, request):
    path = os.path.join(request.getfixturevalue(folder), "counter_records.parquet")
    df = spark.read.schema("topic string, partition int, offset bigint, record_ts timestamp, key string, value string").parquet(path)
    total = distinct_positions(df).count()
    assert parse.parse_ints(df).count() + parse.rejected_int_records(df).count() == total


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_ingest_delay_matches_model(spark, folder, request):
    from collections import defaultdict

    path = os.path.join(request.getfixturevalue(folder), "metric_records.parquet")
    delays = defaultdict(list)
    for f in model.accepted_fragments(landed_rows(spark, path)):
        delays[f["us"] - f["us"] % 3_600_000_000].append(f["us"] // 1000 - f["timestamp"])
    df = spark.read.schema("topic string, partition int, offset bigint, record_ts timestamp, key string, value string").parquet(path)
    got = {int(r["hour_start"].timestamp() * 1_000_000): r for r in parse.ingest_delay_hourly(df).collect()}
    assert got.keys() == delays.keys()
    for hour, ds in delays.items():
        r, ds = got[hour], sorted(ds)
        assert (r["fragments"], r["min_delay_ms"], r["max_delay_ms"]) == (len(ds), ds[0], ds[-1])
        for q, v in ((0.5, r["p50_delay_ms"]), (0.95, r["p95_delay_ms"])):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(k - q * len(ds)) for k in ranks) <= len(ds) / 1000 + 1
            assert not math.isnan(v)


def test_ingest_delay_on_made_up_rows(spark):
    # made-up fragments: one on time, one 2 s late, one sent in seconds instead of milliseconds, one rejected
    rows = [
        (0, 0, 10_000, "h", '{"idContainer":"a","timestamp":10000,"metrics":{}}'),
        (0, 1, 12_000, "h", '{"idContainer":"a","timestamp":10000,"metrics":{}}'),
        (0, 1, 12_000, "h", '{"idContainer":"a","timestamp":10000,"metrics":{}}'),
        (0, 2, 13_000, "h", '{"idContainer":"b","timestamp":13,"metrics":{}}'),
        (0, 3, 14_000, "h", "{broken"),
    ]
    r = parse.ingest_delay_hourly(records(spark, rows)).collect()
    assert [(x["fragments"], x["min_delay_ms"], x["max_delay_ms"], x["p50_delay_ms"]) for x in r] == [(3, 0, 12_987, 2_000)]
