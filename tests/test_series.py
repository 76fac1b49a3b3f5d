"""Time series, episodes, rates and anomalies against plain Python versions, on the small and the odd tables."""

import math
import os
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from metricweave.operators import pairing
from metricweave.plans import batch

from . import model
from .helpers import landed_rows, records, ts_ms

HOUR, DAY, MINUTE_US = 3_600_000, 86_400_000, 60_000_000
PERCENT = "container_memory_usage_percent"


def us(ts):
    return int(ts.timestamp() * 1_000_000)


def close(got, want):
    assert got.keys() == want.keys()
    assert all(math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) for k in want for a, b in zip(got[k], want[k], strict=True))


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request, spark):
    data = request.getfixturevalue(request.param)
    rows = landed_rows(spark, os.path.join(data, "metric_records.parquet"))
    frags = model.accepted_fragments(rows)
    series = {}
    for f in sorted(frags, key=lambda f: f["order"]):
        for name, value in f["metrics"].items():
            series.setdefault((f["idContainer"], f["timestamp"], name), (value, f["us"]))
    return data, rows, frags, series


def usable(series, wanted):
    """Plausible finite points per container and name, in order of time."""
    points = defaultdict(list)
    for (ident, ts, name), (value, seen) in series.items():
        if wanted(name) and value is not None and math.isfinite(value) and abs(seen // 1000 - ts) <= HOUR:
            points[ident, name].append((ts, value))
    return {k: sorted(v) for k, v in points.items()}


def test_series_are_archived_by_day(spark, case, scratch_dir):
    data, _, _, series = case
    got = {(r["idContainer"], r["timestamp"], r["name"]): (r["value"], us(r["record_ts"])) for r in batch.archived_series(spark, data).collect()}
    assert got.keys() == series.keys()
    assert all(model.same_float(got[k][0], v[0], 0) and got[k][1] == v[1] for k, v in series.items())


def test_hourly_increases(spark, case):
    data, _, _, series = case
    want = defaultdict(float)
    for key, points in usable(series, lambda n: n.split("{")[0].endswith("_total")).items():
        for (_, old), (ts, new) in zip(points, points[1:], strict=False):
            want[*key, ts - ts % HOUR] += new - old if new >= old else new
    got = {(r["idContainer"], r["name"], us(r["hour_start"]) // 1000): (r["increase"],) for r in batch.metric_increases(spark, data).collect()}
    assert len(want) > 50
    close(got, {k: (v,) for k, v in want.items()})


def test_memory_forecast(spark, case):
    data, _, _, series = case
    want = {}
    for (ident, _), points in usable(series, lambda n: n == PERCENT).items():
        last = points[-1][0]
        x, y = np.array([(ts - last, v) for ts, v in points if ts > last - DAY], float).T
        if len(x) > 1:
            slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
            want[ident] = (last, len(x), -x.min(), y.mean() + slope * (DAY - x.mean()))
    got = {r["idContainer"]: tuple(r)[1:] for r in batch.memory_forecasts(spark, data).collect()}
    assert len(want) > 5
    close(got, want)


def test_high_memory_episodes(spark, case):
    data, _, frags, _ = case
    by, want = defaultdict(list), set()
    for s in sorted(model.merged_samples(frags), key=lambda s: s["order"]):
        percent = s["metrics"].get(PERCENT)
        if percent is not None and not math.isnan(percent):
            by[s["idContainer"]].append((s, percent))
    for ident, samples in by.items():
        run = []
        for s, percent in [*samples, (None, -1)]:
            if percent >= 80:
                run.append((s, percent))
            elif run:
                want.add((ident, run[0][0]["timestamp"], run[0][0]["window"], run[-1][0]["timestamp"], len(run), max(p for _, p in run)))
                run = []
    got = {(r[0], r[1], us(r[2]), *r[3:]) for r in map(tuple, batch.memory_pressure(spark, data).collect())}
    assert got == want and want


def test_episodes_reach_over_hours_and_skip_unusable_samples(spark):
    percents = [90, None, 95, math.nan, 81, 20, 80, 79]  # made-up samples, 40 minutes apart
    rows = [("a", i, ts_ms(i * 2_400_000), i, None if p is None else float(p)) for i, p in enumerate(percents)]
    samples = spark.createDataFrame(rows, f"idContainer string, timestamp long, window_start timestamp, last_arrival long, {PERCENT} float")
    found = pairing.high_memory_episodes(samples).select("start_timestamp", "end_timestamp", "samples", "peak_percent")
    assert sorted(map(tuple, found.collect())) == [(0, 4, 3, 95.0), (6, 6, 1, 80.0)]


def test_host_memory_timeline(spark, case):
    data, rows, frags, _ = case
    keys = {(r["partition"], r["offset"]): r["key"] for r in rows}
    readings = defaultdict(list)
    for f in sorted(frags, key=lambda f: f["order"]):
        values = [f["metrics"].get(n) for n in ("container_memory_usage", "container_memory_limit")]
        host = keys[f["partition"], f["offset"]]
        if host is not None and all(v is not None and math.isfinite(v) for v in values):
            readings[f["idContainer"]].append((f["us"], host, *values))
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for own in readings.values():
        current = {}
        for seen, *reading in own:  # later readings replace earlier ones in the minutes that they reach
            first = -(-seen // MINUTE_US) * MINUTE_US
            current.update({t: reading for t in range(first, seen + 5 * MINUTE_US, MINUTE_US)})
        for t, (host, usage, limit) in current.items():
            total = want[host, t]
            total[0], total[1], total[2] = total[0] + 1, total[1] + usage, total[2] + limit
    close({(r["host"], us(r["minute"])): tuple(r)[2:] for r in batch.host_memory(spark, data).collect()}, want)


def test_counter_anomalies(spark, case):
    data, *_ = case
    hourly = {(r["key"], us(r["hour_start"])): r["total"] for r in batch.sums_hourly(spark, data).collect()}
    latest, day, want = max(h for _, h in hourly), DAY * 1000, set()
    for key, hour in {(k, h + n * day) for k, h in hourly for n in range(8)}:
        history = [hourly[key, hour - n * day] for n in range(1, 8) if (key, hour - n * day) in hourly]
        if hour <= latest and len(history) >= 3:
            usual = median(history)
            spread = median(abs(t - usual) for t in history)
            if abs(hourly.get((key, hour), 0) - usual) > 10 * spread:
                want.add((key, hour, hourly.get((key, hour), 0), usual, spread))
    assert {(r[0], us(r[1]), *r[2:]) for r in map(tuple, batch.unusual_hours(spark, data).collect())} == want and want


def test_reconciled_totals(spark, case):
    data, *_ = case
    side = lambda df: {(r["key"], us(r["window_start"])): r["total"] for r in df.collect()}
    sink, records = side(batch.current_totals(spark, data)), side(batch.sums_per_window(spark, data))
    got = {(r[0], us(r[1])): tuple(r[2:]) for r in map(tuple, batch.totals_reconciled(spark, data).collect())}
    assert got.keys() == sink.keys() | records.keys()
    for k, (a, b, outcome) in got.items():
        assert (a, b) == (sink.get(k), records.get(k))
        assert outcome == ("missing_in_sink" if a is None else "missing_in_records" if b is None else "equal" if a == b else "different")
