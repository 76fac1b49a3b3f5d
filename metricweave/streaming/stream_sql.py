"""Reference SQL (DuckDB dialect) for the streaming sums when the whole table is one micro-batch."""

from ..plans.batch_sql import WINDOW_SUMS, _WINDOWED

# update mode: every window's last emission is its batch total
STREAM_WINDOW_SUMS = WINDOW_SUMS

# append mode: only windows that end at or before the watermark (latest accepted record time with
# a non-null key, minus one day) are written
STREAM_WINDOW_SUMS_APPENDED = f"""
  SELECT * FROM ({WINDOW_SUMS}) s
  WHERE window_end <= (SELECT MAX(record_ts) FROM ({_WINDOWED}) w) - INTERVAL 1 DAY
"""
