"""Results that are stated by hand instead of by a model: encoded records, counts and keys."""

import json
import math

from metricweave.operators import merge, parse
from metricweave.sources.envelope import distinct_positions

from .helpers import records


def test_reject_counts_per_topic_and_reason(spark):
    metrics = [(0, 0, 1, "h", "{broken"), (0, 0, 1, "h", "{broken"), (0, 1, 2, "h", None), (0, 2, 3, "h", '{"idContainer":"a","timestamp":1}')]
    counters = [(0, 0, 1, "k", "x"), (0, 1, 1, "k", "y"), (0, 2, 1, "k", "4")]
    got = parse.reject_counts(records(spark, metrics), records(spark, counters, "counters.raw")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("counters.raw", "not_an_integer", 2), ("metrics.raw", "malformed", 1), ("metrics.raw", "missing_value", 1)]


def test_rekeyed_samples_drop_the_window(spark):
    rows = [(0, o, t, "h", f'{{"idContainer":"a","timestamp":5,"metrics":{{"{n}":{v}}}}}')
            for o, t, n, v in ((0, 1_000, "x", 1), (1, 2_000, "y", 2), (2, 61_000, "x", 3))]
    got = merge.rekey_windowed(merge.window_merge(parse.fragments(records(spark, rows))))
    assert got.columns == ["key", "timestamp", "metrics", "last_record_ts"]
    found = sorted((r["last_record_ts"].timestamp(), r["key"], r["timestamp"], r["metrics"]) for r in got.collect())
    assert found == [(2.0, "a", 5, {"x": 1.0, "y": 2.0}), (61.0, "a", 5, {"x": 3.0})]
