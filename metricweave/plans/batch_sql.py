"""Reference SQL (DuckDB dialect) for the batch queries whose result plain SQL can state.

Each constant runs over views named after the landed tables and returns the same rows as the
query of the same purpose in `batch`; the tests compare the two.
"""

_COUNTERS = """
  SELECT DISTINCT topic, "partition", "offset", record_ts, key, value FROM counter_records
"""

_ACCEPTED = f"""
  SELECT topic, "partition", "offset", record_ts, key, TRY_CAST(value AS INTEGER) AS value
  FROM ({_COUNTERS}) r
  WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL
"""

ACCEPTED_INTEGERS = f'SELECT "partition", "offset", record_ts, key, value FROM ({_ACCEPTED}) a'

REJECTED_INTEGERS = f"""
  SELECT "partition", "offset", record_ts, key, value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN 'out_of_range'
              ELSE 'not_an_integer' END AS reason
  FROM ({_COUNTERS}) r
  WHERE value IS NULL OR NOT regexp_full_match(value, '[+-]?[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL
"""

_WINDOWED = f"""
  SELECT *, to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS window_start
  FROM ({_ACCEPTED}) a WHERE key IS NOT NULL
"""

WINDOW_SUMS = f"""
  SELECT key, window_start, window_start + INTERVAL 60 SECOND AS window_end, SUM(value::BIGINT) AS total
  FROM ({_WINDOWED}) w GROUP BY key, window_start
"""

WINDOW_SUMS_WRAPPED = f"""
  SELECT key, window_start, window_end,
         (((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INTEGER AS total
  FROM ({WINDOW_SUMS}) s
"""

WINDOW_SUM_CHANGELOG = f"""
  SELECT "partition", "offset", key, window_start,
         SUM(value::BIGINT) OVER (PARTITION BY key, window_start ORDER BY record_ts, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM ({_WINDOWED}) w
"""

SUM_RECORDS = f"SELECT key, total::VARCHAR AS value FROM ({WINDOW_SUMS}) s"

HOURLY_SUMS = f"""
  SELECT key, to_timestamp(floor(epoch_ms(window_start) / 3600000) * 3600) AS hour_start, SUM(total) AS total
  FROM ({WINDOW_SUMS}) s GROUP BY 1, 2
"""

TOP_COUNTERS_HOURLY = f"""
  SELECT hour_start, rank, key, total FROM (
    SELECT hour_start, key, total,
           ROW_NUMBER() OVER (PARTITION BY hour_start ORDER BY total DESC, key ASC) AS rank
    FROM ({HOURLY_SUMS}) h
  ) r WHERE rank <= 10
"""

LATEST_WINDOW_TOTALS = """
  SELECT key, window_start, arg_max(window_end, (emitted_at, total)) AS window_end,
         arg_max(total, (emitted_at, total)) AS total, COUNT(*) AS updates
  FROM window_totals GROUP BY key, window_start
"""

_SUMMER_COMMITS = """
  SELECT topic, "partition", arg_max(committed_offset, committed_at) AS committed_offset
  FROM consumer_offsets WHERE group_id = 'counter-summer' AND topic = 'counters.raw'
  GROUP BY topic, "partition"
"""

RESUMED_WINDOW_SUMS = f"""
  WITH fresh AS (
    SELECT r.* FROM counter_records r LEFT JOIN ({_SUMMER_COMMITS}) c USING (topic, "partition")
    WHERE c.committed_offset IS NULL OR r."offset" >= c.committed_offset
  ), accepted AS (
    SELECT DISTINCT topic, "partition", "offset", record_ts, key, TRY_CAST(value AS INTEGER) AS value,
           to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS window_start
    FROM fresh
    WHERE regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL AND key IS NOT NULL
  ), sums AS (
    SELECT key, window_start, SUM(value::BIGINT) AS total FROM accepted GROUP BY 1, 2
  ), prior AS (
    SELECT key, window_start, arg_max(total, (emitted_at, total)) AS total FROM window_totals GROUP BY 1, 2
  )
  SELECT s.key, s.window_start, s.window_start + INTERVAL 60 SECOND AS window_end,
         COALESCE(p.total, 0) + s.total AS total
  FROM sums s LEFT JOIN prior p USING (key, window_start)
"""

CONSUMER_LAG = """
  WITH ends AS (
    SELECT topic, "partition", MAX("offset") + 1 AS end_offset, MIN("offset") AS low FROM metric_records GROUP BY 1, 2
    UNION ALL
    SELECT topic, "partition", MAX("offset") + 1, MIN("offset") FROM counter_records GROUP BY 1, 2
  ), commits AS (
    SELECT group_id, topic, "partition", arg_max(committed_offset, committed_at) AS committed_offset
    FROM consumer_offsets GROUP BY 1, 2, 3
  )
  SELECT CASE e.topic WHEN 'metrics.raw' THEN 'metrics-normalizer' ELSE 'counter-summer' END AS group_id,
         e.topic, e."partition", c.committed_offset, e.end_offset,
         e.end_offset - COALESCE(c.committed_offset, e.low) AS lag
  FROM ends e LEFT JOIN commits c
    ON c.topic = e.topic AND c."partition" = e."partition"
   AND c.group_id = CASE e.topic WHEN 'metrics.raw' THEN 'metrics-normalizer' ELSE 'counter-summer' END
"""

LATE_WINDOW_UPDATES = f"""
  WITH everything AS (
    SELECT *, to_timestamp(floor(epoch_ms(record_ts) / 60000) * 60) AS ws FROM counter_records
  ), marked AS (
    SELECT f.key, f.window_start, f.value,
           (SELECT MAX(b.ws) FROM everything b
             WHERE b.topic = f.topic AND b."partition" = f."partition" AND b."offset" < f."offset") > f.window_start AS late
    FROM ({_WINDOWED}) f
  )
  SELECT key, window_start, COUNT(*) FILTER (WHERE late) AS late_records, SUM(value::BIGINT) AS total
  FROM marked GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE late) > 0
"""

REDELIVERED_POSITIONS = """
  SELECT topic, "partition", "offset", COUNT(*) AS copies FROM (
    SELECT topic, "partition", "offset" FROM metric_records
    UNION ALL SELECT topic, "partition", "offset" FROM counter_records
  ) GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

_ENVELOPE = """
  SELECT topic, "partition", "offset", record_ts, key, value,
         ROW_NUMBER() OVER (ORDER BY record_ts, "partition", "offset") AS seq
  FROM (SELECT DISTINCT topic, "partition", "offset", record_ts, key, value FROM {table}) d
"""

METRIC_ENVELOPE = _ENVELOPE.format(table="metric_records")
COUNTER_ENVELOPE = _ENVELOPE.format(table="counter_records")
