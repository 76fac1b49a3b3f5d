import math
import os

import pytest
from pyspark.sql import functions as F

from metricweave.operators import merge, parse
from metricweave.plans import normalize as norm
from metricweave.sources.tables import read_table

from . import model
from .helpers import landed_rows, records

CPU = "container_cpu_usage"
MEM = "container_memory_usage"


def frag(ident, ts, **metrics):
    body = ",".join(f'"{k}":{v}' for k, v in metrics.items())
    return f'{{"idContainer":"{ident}","timestamp":{ts},"metrics":{{{body}}}}}'


# Two made-up fragments of one sample: CPU figures first, then memory figures.
F1 = [
    (0, 0, 0, "host", '{"idContainer":"id2","timestamp":10000,"metrics":{"container_cpu_limit":1,"container_cpu_usage":1}}'),
    (0, 1, 1, "host", '{"idContainer":"id2","timestamp":10000,"metrics":{"container_memory_limit":1,"container_memory_usage":1,"container_memory_usage_percent":1}}'),
]

# Merge conflicts, ordering, a window boundary and the reset; columns: offset, record_ts, id, ts, metrics.
F3 = [
    (0, 1000, "a", 1000, {CPU: 1}),
    (1, 2000, "a", 1000, {CPU: 9, MEM: 5}),
    (2, 3000, "b", 1000, {CPU: 0}),
    (3, 4000, "a", 2000, {CPU: 3}),
    (4, 5000, "a", 4000, {CPU: 8}),
    (5, 6000, "a", 3000, {CPU: 6}),
    (6, 60000, "b", 1000, {CPU: 0}),
    (7, 61000, "a", 5000, {MEM: 7}),
    (8, 62000, "a", 5000, {CPU: 10}),
]
NULL = object()
# Expected cpuUsagePercent per offset for (each, each reset, final, final reset); None = no row.
F3_EXPECTED = {
    1: (-math.inf, -math.inf, None, None),
    3: (299.9, 299.9, 299.9, 299.9),
    4: (799.85, 799.85, 799.85, 799.85),
    5: (600.8, 600.8, 600.8, 600.8),
    6: (math.nan, None, math.nan, None),
    7: (NULL, None, None, None),
    8: (NULL, NULL, 999.69995, None),
}


def f3_records(spark):
    return records(spark, [(0, o, t, "h", frag(i, ts, **m)) for o, t, i, ts, m in F3])


def figure_matches(got, want):
    if want is NULL:
        return got is None
    return model.same_float(got, want)


@pytest.mark.parametrize("emit,reset,col", [("each", None, 0), ("each", 60_000, 1), ("final", None, 2), ("final", 60_000, 3)])
def test_f3_cpu_figures(spark, emit, reset, col):
    out = norm.normalize_metrics(f3_records(spark), emit=emit, reset_ms=reset)
    rows = out.collect()
    if emit == "each":
        got = {r["offset"]: r["cpuUsagePercent"] for r in rows}
    else:
        # a final sample is reported under the offset of its last fragment
        last = {(1000, "a"): 1, (2000, "a"): 3, (4000, "a"): 4, (3000, "a"): 5, (5000, "a"): 8}
        got = {}
        for r in rows:
            key = (r["timestamp"], r["idContainer"])
            got[6 if r["idContainer"] == "b" else last[key]] = r["cpuUsagePercent"]
    want = {o: v[col] for o, v in F3_EXPECTED.items() if v[col] is not None}
    assert set(got) == set(want)
    for o, v in want.items():
        assert figure_matches(got[o], v), (o, got[o], v)


def test_f3_rate_formula(spark):
    out = norm.normalize_metrics(f3_records(spark), reset_ms=None, formula="rate").orderBy("window_start", "timestamp")
    figures = sorted((r["timestamp"], r["idContainer"], r["cpuUsagePercent"]) for r in out.collect())
    assert [(t, i) for t, i, _ in figures] == [(1000, "b"), (2000, "a"), (3000, "a"), (4000, "a"), (5000, "a")]
    by = {(t, i): f for t, i, f in figures}
    assert by[(2000, "a")] == pytest.approx(0.2)
    assert by[(4000, "a")] == pytest.approx(0.25)
    assert by[(3000, "a")] == pytest.approx(0.2)
    assert by[(1000, "b")] is None
    assert by[(5000, "a")] == pytest.approx(0.2)


def test_f1_each_and_final(spark):
    df = records(spark, F1)
    each = norm.normalize_metrics(df, emit="each", reset_ms=None).collect()
    assert len(each) == 1
    row = each[0]
    assert row["idContainer"] == "id2" and row["timestamp"] == 10000
    assert row["cpuUsagePercent"] == -math.inf
    assert all(row[c] == 1.0 for c in ("memoryLimit", "memoryUsage", "memoryUsagePercent", "cpuLimit", "cpuUsage"))
    assert norm.normalize_metrics(df, reset_ms=None).count() == 0


def _model_rows(spark, path, emit, reset, formula="literal"):
    frags = model.accepted_fragments(landed_rows(spark, path))
    samples = model.merged_samples(frags) if emit == "final" else model.running_emissions(frags)
    return model.normalized(samples, reset, formula)


COLS = ("memoryLimit", "memoryUsage", "memoryUsagePercent", "cpuLimit", "cpuUsage", "cpuUsagePercent")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("emit,reset,formula", [("final", 60_000, "literal"), ("final", None, "literal"),
                                                 ("each", 60_000, "literal"), ("final", 60_000, "rate")])
def test_normalize_matches_model(spark, folder, emit, reset, formula, request):
    data = request.getfixturevalue(folder)
    want = _model_rows(spark, os.path.join(data, "metric_records.parquet"), emit, reset, formula)
    got = norm.normalize_metrics(read_table(spark, data, "metric_records"), emit=emit, reset_ms=reset, formula=formula)
    got = got.withColumn("window_us", F.unix_micros("window_start")).collect()
    key = (lambda r: (r["partition"], r["offset"])) if emit == "each" else (lambda r: (r["idContainer"], r["timestamp"], r["window_us"] if "window_us" in r else r["window"]))
    g = {key(r.asDict()): r.asDict() for r in got}
    w = {key(r): r for r in want}
    assert len(g) == len(got) and len(w) == len(want)
    assert set(g) == set(w)
    for k, row in w.items():
        for c in COLS:
            assert model.same_float(g[k][c], row[c]), (k, c, g[k][c], row[c])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_window_merge_matches_model(spark, folder, request):
    data = request.getfixturevalue(folder)
    frags = model.accepted_fragments(landed_rows(spark, os.path.join(data, "metric_records.parquet")))
    want = {(s["idContainer"], s["timestamp"], s["window"]): s for s in model.merged_samples(frags)}
    got = merge.window_merge(parse.fragments(read_table(spark, data, "metric_records")))
    got = got.withColumn("w", F.unix_micros("window_start")).withColumn("l", F.unix_micros("last_record_ts")).collect()
    assert len(got) == len(want)
    for r in got:
        s = want[(r["idContainer"], r["timestamp"], r["w"])]
        assert r["fragments"] == s["fragments"] and r["l"] == s["last_us"]
        assert set(r["metrics"]) == set(s["metrics"])
        for k, v in s["metrics"].items():
            assert model.same_float(r["metrics"][k], v, rel=0), (k, r["metrics"][k], v)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_changelog_last_row_equals_merge(spark, folder, request):
    data = request.getfixturevalue(folder)
    frags = parse.fragments(read_table(spark, data, "metric_records"))
    log = merge.window_merge_changelog(frags)
    merged = merge.window_merge(frags)
    wm = merge.windowed(frags)
    last = (
        log.join(wm.select("partition", "offset", "arrival").dropDuplicates(["partition", "offset"]), ["partition", "offset"])
        .groupBy(*merge.SAMPLE).agg(F.max_by("metrics", "arrival").alias("last_metrics"))
    )
    joined = merged.join(last, list(merge.SAMPLE))
    assert joined.count() == merged.count()
    bad = joined.where(F.to_json(F.map_entries(F.map_from_entries(F.array_sort(F.map_entries("metrics"))))) !=
                       F.to_json(F.map_entries(F.map_from_entries(F.array_sort(F.map_entries("last_metrics"))))))
    assert bad.count() == 0


def test_no_reset_law(spark, sf0001):
    recs = read_table(spark, sf0001, "metric_records")
    frags = parse.fragments(recs)
    merged = merge.window_merge(frags)
    containers = merged.select("idContainer").distinct().count()
    assert norm.normalize_metrics(recs, reset_ms=None).count() == merged.count() - containers


def test_resume_uses_saved_state(spark):
    saved = spark.createDataFrame(
        [("a", 1000, {CPU: 1.0}, model_ts(59_000))], "container_id string, timestamp bigint, metrics map<string,float>, record_ts timestamp"
    )
    new = records(spark, [(0, 10, 59_500, "h", frag("a", 2000, **{CPU: 3})), (0, 11, 59_600, "h", frag("z", 2000, **{CPU: 3}))])
    rows = norm.normalize_metrics(new, state=saved).collect()
    assert [(r["idContainer"], r["timestamp"]) for r in rows] == [("a", 2000)]
    assert rows[0]["cpuUsagePercent"] == pytest.approx(299.9)


def model_ts(ms):
    from .helpers import ts_ms

    return ts_ms(ms)


def test_split_samples_counts_windows_and_positions(spark):
    # made-up fragments: sample (a, 1000) straddles a window boundary and one fragment is redelivered
    rows = [(0, 0, 59_000, "h", frag("a", 1000, **{CPU: 1})), (0, 0, 59_000, "h", frag("a", 1000, **{CPU: 1})),
            (0, 1, 61_000, "h", frag("a", 1000, **{MEM: 2})), (0, 2, 62_000, "h", frag("b", 1000, **{CPU: 1}))]
    got = merge.split_samples(parse.fragments(records(spark, rows))).collect()
    assert [(r["idContainer"], r["timestamp"], r["windows"], r["fragments"]) for r in got] == [("a", 1000, 2, 2)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_split_samples_matches_model(spark, folder, request):
    data = request.getfixturevalue(folder)
    frags = model.accepted_fragments(landed_rows(spark, os.path.join(data, "metric_records.parquet")))
    windows, counts = {}, {}
    for f in frags:
        k = (f["idContainer"], f["timestamp"])
        windows.setdefault(k, set()).add(f["window"])
        counts[k] = counts.get(k, 0) + 1
    want = {(k, len(w), counts[k]) for k, w in windows.items() if len(w) >= 2}
    got = merge.split_samples(parse.fragments(read_table(spark, data, "metric_records"))).collect()
    assert {((r["idContainer"], r["timestamp"]), r["windows"], r["fragments"]) for r in got} == want
