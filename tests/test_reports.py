"""Remaining batch queries against the row-by-row model, on the small and the odd tables."""

import math
import os
from collections import defaultdict

import pytest

from metricweave.plans import batch

from . import model
from .helpers import landed_rows

CPU = "container_cpu_usage"
FIVE_SORTED = sorted(name for _, name in model.FIVE)


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request, spark):
    data = request.getfixturevalue(request.param)
    rows = landed_rows(spark, os.path.join(data, "metric_records.parquet"))
    frags = model.accepted_fragments(rows)
    samples = model.merged_samples(frags)
    return data, frags, samples


def us(ts):
    return int(ts.timestamp() * 1_000_000)


def ordered_pairs(samples):
    by = defaultdict(list)
    for s in samples:
        by[s["idContainer"]].append(s)
    for ss in by.values():
        ss.sort(key=lambda s: s["order"])
        yield from zip(ss, ss[1:])


def test_previous_sample(spark, case):
    data, _, samples = case
    want = {}
    for prev, s in ordered_pairs(samples):
        want[(s["idContainer"], s["timestamp"], s["window"])] = (
            prev["timestamp"], prev["window"], s["metrics"].get(CPU), prev["metrics"].get(CPU), s["timestamp"] - prev["timestamp"])
    got = {}
    for r in batch.sample_pairs(spark, data).collect():
        got[(r["idContainer"], r["timestamp"], us(r["window_start"]))] = (
            r["prev_timestamp"], us(r["prev_window_start"]), r["cpu_usage"], r["prev_cpu_usage"], r["dt"])
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        assert g[0] == v[0] and g[1] == v[1] and g[4] == v[4]
        assert model.same_float(g[2], v[2], 0) and model.same_float(g[3], v[3], 0)


def test_cpu_usage_percent_and_state_reset(spark, case):
    data, _, samples = case
    figures, epochs = {}, {}
    for prev, s in ordered_pairs(samples):
        k = (s["idContainer"], s["timestamp"], s["window"])
        figures[k] = model.literal_figure(s["metrics"].get(CPU), prev["metrics"].get(CPU), s["timestamp"] - prev["timestamp"])
        if (s["last_us"] // 1000) // 60000 == (prev["last_us"] // 1000) // 60000:
            epochs[k] = (s["last_us"] // 1000) // 60000
    for r in batch.cpu_figures(spark, data).collect():
        f = figures[(r["idContainer"], r["timestamp"], us(r["window_start"]))]
        assert model.same_float(r["cpuUsagePercent"], f)
        kind = None if f is None else "nan" if math.isnan(f) else "pos_inf" if f == math.inf else "neg_inf" if f == -math.inf else "finite"
        assert r["kind"] == kind
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"])): r["epoch"] for r in batch.reset_pairs(spark, data).collect()}
    assert got == epochs


def test_project_incomplete_and_state(spark, case):
    data, _, samples = case
    by_key = {(s["idContainer"], s["timestamp"], s["window"]): s for s in samples}
    projected = batch.projected_metrics(spark, data).collect()
    assert len(projected) == len(samples)
    for r in projected:
        s = by_key[(r["idContainer"], r["timestamp"], us(r["window_start"]))]
        for col, name in model.FIVE:
            assert model.same_float(r[col], s["metrics"].get(name), 0)
    missing = {k: [n for n in FIVE_SORTED if n not in s["metrics"]] for k, s in by_key.items()}
    want = {k: v for k, v in missing.items() if v}
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"])): r["missing"] for r in batch.incomplete_sample_report(spark, data).collect()}
    assert got == want
    last = {}
    for s in sorted(samples, key=lambda s: s["order"]):
        last[s["idContainer"]] = s
    state = {r["container_id"]: r for r in batch.saved_state(spark, data).collect()}
    assert state.keys() == last.keys()
    for ident, s in last.items():
        r = state[ident]
        assert r["timestamp"] == s["timestamp"] and us(r["record_ts"]) == s["last_us"]
        assert set(r["metrics"]) == set(s["metrics"])


def test_conflicts_and_changelog(spark, case):
    data, frags, _ = case
    groups = defaultdict(list)
    for f in frags:
        groups[(f["idContainer"], f["timestamp"], f["window"])].append(f)
    want = {}
    for k, fs in groups.items():
        fs.sort(key=lambda f: f["order"])
        values, kept = defaultdict(set), {}
        for f in fs:
            for name, v in f["metrics"].items():
                values[name].add("nan" if v is not None and math.isnan(v) else v)
                kept.setdefault(name, v)
        for name, vs in values.items():
            if len(vs) >= 2:
                want[(*k, name)] = (kept[name], len(vs))
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"]), r["name"]): (r["kept"], r["values"])
           for r in batch.conflicting_fragment_report(spark, data).collect()}
    assert got.keys() == want.keys()
    for k, (kept, n) in want.items():
        assert got[k][1] == n and model.same_float(got[k][0], kept, 0)
    emissions = {(e["partition"], e["offset"]): e for e in model.running_emissions(frags)}
    log = batch.merged_changelog(spark, data).collect()
    assert len(log) == len(emissions)
    for r in log:
        e = emissions[(r["partition"], r["offset"])]
        assert set(r["metrics"]) == set(e["metrics"])
        assert all(model.same_float(r["metrics"][n], v, 0) for n, v in e["metrics"].items())


def test_keys_windows_and_skew(spark, case):
    data, frags, _ = case
    keys = {(r["partition"], r["offset"]): r["sample_key"] for r in batch.sample_keys(spark, data).collect()}
    assert keys == {(f["partition"], f["offset"]): f"{f['idContainer']}-{f['timestamp']}" for f in frags}
    windows = {(r["partition"], r["offset"]): us(r["window_start"]) for r in batch.fragment_windows(spark, data).collect()}
    assert windows == {(f["partition"], f["offset"]): f["window"] for f in frags}
    skew = {(r["partition"], r["offset"]): r["skew_ms"] for r in batch.skewed_fragments(spark, data).collect()}
    want = {(f["partition"], f["offset"]): f["us"] // 1000 - f["timestamp"] for f in frags if abs(f["us"] // 1000 - f["timestamp"]) > 3_600_000}
    assert skew == want


def test_estimates_within_bounds(spark, case):
    data, frags, samples = case
    exact = defaultdict(set)
    for f in frags:
        exact[f["us"] - f["us"] % 3_600_000_000].add(f["idContainer"])
    got = {us(r["hour_start"]): r["containers"] for r in batch.active_containers(spark, data).collect()}
    assert got.keys() == exact.keys()
    for h, ids in exact.items():
        assert abs(got[h] - len(ids)) <= 0.05 * len(ids)
    values = defaultdict(list)
    for s in samples:
        v = s["metrics"].get("container_memory_usage_percent")
        if v is not None and not math.isnan(v):
            values[s["idContainer"]].append(v)
    for r in batch.memory_percentiles(spark, data).collect():
        vs = sorted(values[r["idContainer"]])
        assert r["samples"] == len(vs)
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(rk - q * len(vs)) for rk in ranks) <= 0.01 * len(vs) + 1


def test_hourly_usage_and_kinds(spark, case):
    data, _, samples = case
    rows = model.normalized(samples, 60_000, "rate")
    groups = defaultdict(list)
    for row in rows:
        groups[(row["idContainer"], row["window"] - row["window"] % 3_600_000_000)].append(row)
    got = {(r["idContainer"], us(r["hour_start"])): r for r in batch.hourly_usage(spark, data).collect()}
    assert got.keys() == groups.keys()
    for k, rs in groups.items():
        figs = [x["cpuUsagePercent"] for x in rs if x["cpuUsagePercent"] is not None]
        mems = [x["memoryUsagePercent"] for x in rs if x["memoryUsagePercent"] is not None and not math.isnan(x["memoryUsagePercent"])]
        assert got[k]["samples"] == len(rs)
        assert model.same_float(got[k]["cpu_rate_avg"], sum(figs) / len(figs) if figs else None, 1e-9)
        assert model.same_float(got[k]["memory_pct_max"], max(mems) if mems else None, 0)
    literal = model.normalized(samples, 60_000)
    kinds = defaultdict(int)
    for row in literal:
        f = row["cpuUsagePercent"]
        kinds["missing" if f is None else "nan" if math.isnan(f) else "pos_inf" if f == math.inf else "neg_inf" if f == -math.inf else "finite"] += 1
    assert {r["kind"]: r["rows"] for r in batch.cpu_kind_counts(spark, data).collect()} == dict(kinds)


def _resume_inputs(spark, data):
    offsets = [r.asDict() for r in spark.read.parquet(os.path.join(data, "consumer_offsets.parquet")).collect()]
    current = {}
    for o in sorted(offsets, key=lambda o: o["committed_at"]):
        if o["group_id"] == "metrics-normalizer" and o["topic"] == "metrics.raw":
            current[o["partition"]] = o["committed_offset"]
    rows = [r for r in landed_rows(spark, os.path.join(data, "metric_records.parquet"))
            if r["partition"] not in current or r["offset"] >= current[r["partition"]]]
    state = {}
    for r in spark.read.parquet(os.path.join(data, "sample_state.parquet")).collect():
        state[r["container_id"]] = dict(timestamp=r["timestamp"], metrics=dict(r["metrics"]), last_us=us(r["record_ts"]))
    return rows, state


def test_resume_and_state_merge(spark, case):
    data, _, _ = case
    rows, state = _resume_inputs(spark, data)
    samples = model.merged_samples(model.accepted_fragments(rows))
    want = {(r["idContainer"], r["timestamp"], r["window"]): r for r in model.normalized(samples, 60_000, state=state)}
    got = {(r["idContainer"], r["timestamp"], us(r["window_start"])): r for r in batch.normalized_resumed(spark, data).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for col in ("memoryLimit", "memoryUsage", "memoryUsagePercent", "cpuLimit", "cpuUsage", "cpuUsagePercent"):
            assert model.same_float(got[k][col], w[col]), (k, col)
    last = dict(state)
    for s in sorted(samples, key=lambda s: s["order"]):
        last[s["idContainer"]] = dict(timestamp=s["timestamp"], metrics=s["metrics"], last_us=s["last_us"])
    merged = {r["container_id"]: r for r in batch.merged_state(spark, data).collect()}
    assert merged.keys() == last.keys()
    for ident, s in last.items():
        assert merged[ident]["timestamp"] == s["timestamp"] and us(merged[ident]["record_ts"]) == s["last_us"]
        assert set(merged[ident]["metrics"]) == set(s["metrics"])
