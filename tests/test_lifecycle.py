"""Container resizes and restarts found between consecutive samples, against hand-built rows and
the row-by-row model."""

import math
import os
from collections import defaultdict

import pytest

from metricweave.operators.pairing import counter_resets, limit_changes
from metricweave.plans import batch
from metricweave.plans import normalize as norm

from . import model
from .helpers import landed_rows, records

CPU = "container_cpu_usage"
CPU_LIMIT = "container_cpu_limit"
MEM_LIMIT = "container_memory_limit"


def frag(ident, ts, body):
    return f'{{"idContainer":"{ident}","timestamp":{ts},"metrics":{{{body}}}}}'


# (offset, record_ts_ms, id, payload ts, metrics JSON body); one container per situation.
CASES = [
    # "a": memory limit 100 -> 200 (a resize), then unchanged
    (0, 1_000, "a", 1_000, '"container_memory_limit":100,"container_cpu_usage":5'),
    (1, 2_000, "a", 2_000, '"container_memory_limit":200,"container_cpu_usage":6'),
    (2, 3_000, "a", 3_000, '"container_memory_limit":200,"container_cpu_usage":7'),
    # "b": cpu limit missing in the middle sample is not a change; 2 -> 2 neither
    (3, 1_000, "b", 1_000, '"container_cpu_limit":2'),
    (4, 2_000, "b", 2_000, '"container_memory_limit":1'),
    (5, 3_000, "b", 3_000, '"container_cpu_limit":2'),
    # "c": usage falls 50 -> 3 while time moves on (a restart), then rises
    (6, 1_000, "c", 1_000, '"container_cpu_usage":50'),
    (7, 2_000, "c", 2_000, '"container_cpu_usage":3'),
    (8, 3_000, "c", 3_000, '"container_cpu_usage":4'),
    # "d": an older sample arrives later (dt < 0) with lower usage: not a restart; NaN usage neither
    (9, 1_000, "d", 5_000, '"container_cpu_usage":9'),
    (10, 2_000, "d", 4_000, '"container_cpu_usage":8'),
    (11, 3_000, "d", 6_000, '"container_cpu_usage":"NaN"'),
    (12, 4_000, "d", 7_000, '"container_cpu_usage":1'),
    # "e": a NaN cpu limit followed by a number is a change; NaN after NaN is not
    (13, 1_000, "e", 1_000, '"container_cpu_limit":"NaN"'),
    (14, 2_000, "e", 2_000, '"container_cpu_limit":"NaN"'),
    (15, 3_000, "e", 3_000, '"container_cpu_limit":4'),
]


@pytest.fixture(scope="module")
def case_samples(spark):
    recs = records(spark, [(0, o, t, "h", frag(i, ts, body)) for o, t, i, ts, body in CASES])
    return norm.samples_of(recs)


def test_resizes_on_hand_built_rows(spark, case_samples):
    got = {(r["idContainer"], r["timestamp"]): r for r in limit_changes(case_samples).collect()}
    assert sorted(got) == [("a", 2_000), ("e", 3_000)]
    a = got[("a", 2_000)]
    assert (a["prev_memory_limit"], a["memory_limit"], a["prev_timestamp"]) == (100.0, 200.0, 1_000)
    e = got[("e", 3_000)]
    assert math.isnan(e["prev_cpu_limit"]) and e["cpu_limit"] == 4.0


def test_restarts_on_hand_built_rows(spark, case_samples):
    got = [(r["idContainer"], r["timestamp"], r["cpu_usage"], r["prev_cpu_usage"], r["dt"])
           for r in counter_resets(case_samples).collect()]
    assert got == [("c", 2_000, 3.0, 50.0, 1_000)]


def ordered_pairs(samples):
    by = defaultdict(list)
    for s in samples:
        by[s["idContainer"]].append(s)
    for ss in by.values():
        ss.sort(key=lambda s: s["order"])
        yield from zip(ss, ss[1:])


def differs(a, b):
    if a is None or b is None:
        return False
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) != math.isnan(b)
    return a != b


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def model_samples(request, spark):
    data = request.getfixturevalue(request.param)
    rows = landed_rows(spark, os.path.join(data, "metric_records.parquet"))
    return data, model.merged_samples(model.accepted_fragments(rows))


def us(ts):
    return int(ts.timestamp() * 1_000_000)


def test_resizes_match_model(spark, model_samples):
    data, samples = model_samples
    want = set()
    for prev, s in ordered_pairs(samples):
        if any(differs(prev["metrics"].get(n), s["metrics"].get(n)) for n in (MEM_LIMIT, CPU_LIMIT)):
            want.add((s["idContainer"], s["timestamp"], s["window"], prev["timestamp"]))
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"]), r["prev_timestamp"])
           for r in batch.resized_containers(spark, data).collect()}
    assert got == want


def test_restarts_match_model(spark, model_samples):
    data, samples = model_samples
    want = set()
    for prev, s in ordered_pairs(samples):
        new, old = s["metrics"].get(CPU), prev["metrics"].get(CPU)
        dt = s["timestamp"] - prev["timestamp"]
        if new is not None and old is not None and not math.isnan(new) and not math.isnan(old) and dt > 0 and new < old:
            want.add((s["idContainer"], s["timestamp"], s["window"], dt))
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"]), r["dt"])
           for r in batch.restarted_containers(spark, data).collect()}
    assert got == want
    assert all(r["cpu_usage"] < r["prev_cpu_usage"] for r in batch.restarted_containers(spark, data).collect())



def test_reporting_gaps_match_model(spark, model_samples):
    data, samples = model_samples
    want = set()
    for prev, s in ordered_pairs(samples):
        if s["timestamp"] - prev["timestamp"] > 300_000:
            want.add((s["idContainer"], s["timestamp"], s["window"], s["timestamp"] - prev["timestamp"]))
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"]), r["gap_ms"])
           for r in batch.silent_periods(spark, data).collect()}
    assert got == want


def test_reporting_gaps_on_hand_built_rows(spark):
    from metricweave.operators.pairing import reporting_gaps

    # made-up samples of one container: 1 min apart, then silent for 10 min, then an older sample
    rows = [(0, 0, 60_000, "h", frag("a", 60_000, "")), (0, 1, 120_000, "h", frag("a", 120_000, "")),
            (0, 2, 720_000, "h", frag("a", 720_000, "")), (0, 3, 780_000, "h", frag("a", 100_000, ""))]
    got = [(r["prev_timestamp"], r["timestamp"], r["gap_ms"]) for r in reporting_gaps(norm.samples_of(records(spark, rows))).collect()]
    assert got == [(120_000, 720_000, 600_000)]
