import os

import duckdb
import pytest

from metricweave.operators import parse
from metricweave.plans import batch, batch_sql
from metricweave.sources.schemas import TABLES

from .helpers import records

TABLE_NAMES = tuple(TABLES)


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def normal(v):
    if hasattr(v, "timestamp"):
        return int(v.timestamp() * 1_000_000)
    return v


def as_bag(rows):
    out = {}
    for r in rows:
        k = tuple(normal(v) for v in r)
        out[k] = out.get(k, 0) + 1
    return out


CASES = [
    ("parse_ints", batch.parsed_ints, batch_sql.ACCEPTED_INTEGERS),
    ("rejected_int_records", batch.rejected_ints, batch_sql.REJECTED_INTEGERS),
    ("window_sum", batch.sums_per_window, batch_sql.WINDOW_SUMS),
    ("window_sum_wrap32", batch.sums_wrapped, batch_sql.WINDOW_SUMS_WRAPPED),
    ("window_sum_changelog", batch.sums_changelog, batch_sql.WINDOW_SUM_CHANGELOG),
    ("encode_sum_records", batch.sum_records, batch_sql.SUM_RECORDS),
    ("window_sum_hourly", batch.sums_hourly, batch_sql.HOURLY_SUMS),
    ("top_counters_hourly", batch.top_counters, batch_sql.TOP_COUNTERS_HOURLY),
    ("latest_window_totals", batch.current_totals, batch_sql.LATEST_WINDOW_TOTALS),
    ("window_sum_resume", batch.sums_resumed, batch_sql.RESUMED_WINDOW_SUMS),
    ("consumer_lag", batch.lag_report, batch_sql.CONSUMER_LAG),
    ("late_window_updates", batch.late_updates, batch_sql.LATE_WINDOW_UPDATES),
    ("redelivered_records", batch.redelivered, batch_sql.REDELIVERED_POSITIONS),
    ("counter_record_source", batch.counter_envelope, batch_sql.COUNTER_ENVELOPE),
    ("record_source", batch.metric_envelope, batch_sql.METRIC_ENVELOPE),
]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_sql(spark, folder, name, query, sql, request):
    data = request.getfixturevalue(folder)
    df = query(spark, data)
    got = as_bag(tuple(r) for r in df.collect())
    con = duck(data)
    cur = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in df.columns)} FROM ({sql}) q")
    want = as_bag(cur.fetchall())
    assert got == want


def test_strict_parsing_fails_the_job(spark, sf0001):
    df = records(spark, [(0, 0, 1, "k", "2"), (0, 1, 1, "k", " 2")], topic="counters.raw")
    with pytest.raises(Exception, match="invalid integer record"):
        parse.parse_ints_strict(df).collect()
    ok = records(spark, [(0, 0, 1, "k", "2"), (0, 1, 1, None, "3")], topic="counters.raw")
    assert parse.parse_ints_strict(ok).count() == 2
    with pytest.raises(Exception, match="invalid integer record"):
        batch.strict_sums_10s(spark, sf0001).collect()


def test_sequence_is_dense_and_ordered(spark, sf0001):
    env = batch.metric_envelope(spark, sf0001)
    rows = env.select("record_ts", "partition", "offset", "seq").collect()
    ordered = sorted(rows, key=lambda r: (r["record_ts"], r["partition"], r["offset"]))
    assert [r["seq"] for r in ordered] == list(range(1, len(rows) + 1))
