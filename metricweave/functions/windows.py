"""Tumbling windows of record time, aligned to the epoch, and the reset epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tumbling(ts: Column, size: str) -> Column:
    """Struct(start, end) of the [start, start + size) window holding `ts`."""
    return F.window(ts, size)


def reset_epoch(ts: Column, period_ms: int) -> Column:
    """Index of the fixed reset period holding `ts`: floor(ts in ms / period)."""
    return F.floor(F.unix_millis(ts) / F.lit(period_ms)).cast("long")


def floor_to(ts: Column, seconds: int) -> Column:
    """`ts` rounded down to a multiple of `seconds` since the epoch (time zone independent)."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))
