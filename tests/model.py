"""A row-by-row model of the two jobs, written without Spark, used as the brute-force check.

It reads the landed rows as Python objects and replays the documented rules one record at a
time: parse, window, first-value merge, pairing with the previous sample, reset and CPU figure.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import numpy as np

FIVE = (
    ("memoryLimit", "container_memory_limit"),
    ("memoryUsage", "container_memory_usage"),
    ("memoryUsagePercent", "container_memory_usage_percent"),
    ("cpuLimit", "container_cpu_limit"),
    ("cpuUsage", "container_cpu_usage"),
)
FIELDS = {"idContainer", "timestamp", "metrics"}
_FLOAT_TEXT = re.compile(r"^[+-]?(nan|inf|infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)$", re.IGNORECASE)


class _Reject(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def _float_text(s: str):
    t = s.strip()
    if re.match(r"^[+-]?0x[0-9a-f.]+p[+-]?[0-9]+$", t, re.IGNORECASE):
        return float.fromhex(t)
    if not _FLOAT_TEXT.match(t):
        return None
    t = t.rstrip("fFdD") if not t.lower().endswith(("inf", "nan")) else t
    return float(np.float32(float(t)))


def _decode(text: str):
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_constant=_no_constants)
    obj, _ = decoder.raw_decode(text.lstrip(" \t\r\n"))
    return obj


def classify(value):
    """(reason, idContainer, timestamp, metrics) for one record value."""
    if value is None or value.strip() == "null":
        return "missing_value", None, None, None
    try:
        pairs = _decode(value)
    except (ValueError, RecursionError):
        return "malformed", None, None, None
    if not isinstance(pairs, list) or (pairs and not isinstance(pairs[0], tuple)):
        return "malformed", None, None, None
    top = dict(pairs)
    if any(k not in FIELDS for k, _ in pairs):
        return "unknown_field", None, None, None
    if top.get("idContainer") is None or top.get("timestamp") is None or ("metrics" in top and top["metrics"] is None):
        return "missing_value", None, None, None
    try:
        ident = top["idContainer"]
        if isinstance(ident, bool) or not isinstance(ident, (str, int, float)):
            raise _Reject
        ident = ident if isinstance(ident, str) else str(ident)
        ts = top["timestamp"]
        if isinstance(ts, bool) or not isinstance(ts, (str, int, float)):
            raise _Reject
        try:
            d = Decimal(str(ts).strip()) if isinstance(ts, str) else Decimal(repr(ts) if isinstance(ts, float) else ts)
        except InvalidOperation:
            raise _Reject
        if not d.is_finite():
            raise _Reject
        ts_long = int(d)
        if not -(2**63) <= ts_long < 2**63:
            raise _Reject
        metrics = top.get("metrics", [])
        if not isinstance(metrics, list) or (metrics and not isinstance(metrics[0], tuple)):
            raise _Reject
        typed = {}
        for name, v in metrics:
            if v is None:
                typed[name] = None
            elif isinstance(v, bool):
                raise _Reject
            elif isinstance(v, (int, float)):
                typed[name] = float(np.float32(float(v)))
            elif isinstance(v, str):
                f = _float_text(v)
                if f is None:
                    raise _Reject
                typed[name] = f
            else:
                raise _Reject
    except _Reject:
        return "wrong_type", None, None, None
    return None, ident, ts_long, typed


def distinct_positions(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def micros(ts) -> int:
    return int(ts.timestamp() * 1_000_000) if not isinstance(ts, int) else ts


def accepted_fragments(rows):
    out = []
    for r in distinct_positions(rows):
        reason, ident, ts, metrics = classify(r["value"])
        if reason is None:
            us = micros(r["record_ts"])
            out.append(
                dict(partition=r["partition"], offset=r["offset"], us=us, idContainer=ident, timestamp=ts,
                     metrics=metrics, window=us - us % 60_000_000, order=(us, r["partition"], r["offset"]))
            )
    return out


def merged_samples(frags):
    groups = defaultdict(list)
    for f in frags:
        groups[(f["idContainer"], f["timestamp"], f["window"])].append(f)
    samples = []
    for (ident, ts, window), fs in groups.items():
        fs.sort(key=lambda f: f["order"])
        merged = {}
        for f in fs:
            for k, v in f["metrics"].items():
                merged.setdefault(k, v)
        samples.append(dict(idContainer=ident, timestamp=ts, window=window, metrics=merged,
                            last_us=fs[-1]["us"], order=(window, fs[-1]["order"]), fragments=len(fs)))
    return samples


def running_emissions(frags):
    """Per fragment, its sample's merged-so-far map, ordered by arrival."""
    merged = defaultdict(dict)
    out = []
    for f in sorted(frags, key=lambda f: f["order"]):
        m = merged[(f["idContainer"], f["timestamp"], f["window"])]
        for k, v in f["metrics"].items():
            m.setdefault(k, v)
        out.append(dict(idContainer=f["idContainer"], timestamp=f["timestamp"], window=f["window"], metrics=dict(m),
                        last_us=f["us"], order=f["order"], partition=f["partition"], offset=f["offset"]))
    return out


def literal_figure(new, old, dt):
    if new is None or old is None:
        return None
    with np.errstate(all="ignore"):
        q = np.float32(old) / np.float32(dt)
        d = np.float32(np.float32(new) - q)
        return float(np.float32(np.float32(100) * d))


def rate_figure(new, old, dt):
    if new is None or old is None or dt == 0:
        return None
    return 100.0 * (float(new) - float(old)) / float(dt)


def pairs(samples, reset_ms=60_000, state=None):
    by_container = defaultdict(list)
    for s in samples:
        by_container[s["idContainer"]].append(s)
    out = []
    for ident, ss in by_container.items():
        ss.sort(key=lambda s: s["order"])
        prev = state.get(ident) if state else None
        for s in ss:
            if prev is not None:
                same = reset_ms is None or (prev["last_us"] // 1000) // reset_ms == (s["last_us"] // 1000) // reset_ms
                if same:
                    out.append((prev, s))
            prev = s
    return out


def normalized(samples, reset_ms=60_000, formula="literal", state=None):
    rows = []
    fig = literal_figure if formula == "literal" else rate_figure
    for prev, s in pairs(samples, reset_ms, state):
        new = s["metrics"].get("container_cpu_usage")
        old = prev["metrics"].get("container_cpu_usage")
        row = dict(idContainer=s["idContainer"], timestamp=s["timestamp"], window=s["window"])
        for col, name in FIVE:
            row[col] = s["metrics"].get(name)
        row["cpuUsagePercent"] = fig(new, old, s["timestamp"] - prev["timestamp"])
        if "partition" in s:
            row["partition"], row["offset"] = s["partition"], s["offset"]
        rows.append(row)
    return rows


def same_float(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
