"""Pairing each sample with the one processed just before it for the same container.

The order is (window start, last arrival) per container. Arrivals start with the record time, which
lies inside the window, so the last arrival alone gives this order. A plain `lag` over
`partitionBy(container)` would send a busy container's whole history to one task, so the lag runs
per container and hour of windows instead, and only the first row of each hour looks up the last row
of the container's previous non-empty hour. That lookup runs over one summary row per container and
hour: its size is bounded by the data's time span, not by the number of samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cpu import figure_kind, literal_figure, rate_figure
from ..functions.windows import floor_to, reset_epoch
from ..session import checkpoint_dir


def pair_with_previous(
    rows: DataFrame,
    carry: list[str],
    key: tuple[str, ...] = ("idContainer",),
    chunk: Column | None = None,
    order: str = "last_arrival",
) -> DataFrame:
    """Add `prev_<c>` for every column in `carry` and `has_prev`; the first row of a key has none.

    `chunk`, by default the hour of window_start, must never fall as `order` rises; rows with a null
    chunk or order come first. The rows are shuffled once, on (key, chunk), for the in-chunk lag. The last row of every
    chunk comes from a hash aggregation on (key, chunk) that combines map-side, so the boundary
    lookup shuffles one small row per (key, chunk) and map task, never the rows themselves.

    The rows feed both the lag and that aggregation, so they are first checkpointed to the
    session's checkpoint folder: the input (a JSON parse and a merge, usually) runs once, and a
    lost executor recomputes from the checkpoint instead of from the raw records.
    """
    checkpoint_dir(rows.sparkSession)
    chunk = chunk if chunk is not None else floor_to(F.col("window_start"), 3600)
    rows, own = rows.withColumn("_chunk", chunk).checkpoint(eager=True), rows.columns
    carried = F.struct(*[F.col(c) for c in carry])
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(order)
    tagged = rows.withColumn("_lag", F.lag(carried).over(in_chunk))
    # the window orders null `order` values first, so the last row is the one with the largest
    # non-null order, or any row of a chunk whose rows all lack one
    ordered = F.count(F.col(order)) > 0
    last_values = [
        F.when(ordered, F.max_by(F.col(c), F.col(order))).otherwise(F.any_value(F.col(c))).alias(f"_last{i}")
        for i, c in enumerate(carry)
    ]
    last_row = F.struct(*[F.col(f"_last{i}").alias(c) for i, c in enumerate(carry)])
    chunk_order = Window.partitionBy(*key).orderBy("_chunk")
    last_of_chunk = rows.groupBy(*key, "_chunk").agg(*last_values).select(
        *key, "_chunk", F.lag(last_row).over(chunk_order).alias("_prev_chunk_last")
    )
    # parsed records are estimated far too small, so without the hint the summary would be broadcast
    joined = tagged.join(last_of_chunk.hint("merge"), [*key, "_chunk"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_prev_chunk_last"))
    return joined.select(
        *own,
        *[prev[c].alias(f"prev_{c}") for c in carry],
        prev.isNotNull().alias("has_prev"),
    )


def pair_within_period(samples: DataFrame, carry: list[str], period_ms: int) -> DataFrame:
    """Pairs of consecutive samples whose last record times fall in the same reset period.

    A container's samples of one period follow each other in the pairing order, so one `lag` per
    (container, period) finds the predecessor; no task gets more than one period of a container.
    """
    period = reset_epoch(F.col("last_record_ts"), period_ms)
    order = Window.partitionBy("idContainer", "_period").orderBy("window_start", "last_arrival")
    prev = F.lag(F.struct(*carry)).over(order)
    paired = samples.withColumn("_period", period).withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    return paired.select(*samples.columns, *[F.col("_prev")[c].alias(f"prev_{c}") for c in carry])


def previous_sample(samples: DataFrame) -> DataFrame:
    """Sample pairs with timestamps, windows, CPU usages and dt = timestamp - prev_timestamp."""
    paired = pair_with_previous(samples, ["timestamp", "window_start", "container_cpu_usage"])
    return paired.where("has_prev").select(
        "idContainer",
        "timestamp",
        "window_start",
        "prev_timestamp",
        F.col("prev_window_start"),
        F.col("container_cpu_usage").alias("cpu_usage"),
        F.col("prev_container_cpu_usage").alias("prev_cpu_usage"),
        (F.col("timestamp") - F.col("prev_timestamp")).alias("dt"),
    )


def limit_changes(samples: DataFrame) -> DataFrame:
    """Sample pairs whose memory or CPU limit changed: the container was resized or rescheduled.

    Pairs follow previous_sample's order, with no reset. A limit counts as changed only when both
    samples carry it and the values differ; a limit missing on either side is not a change.
    """
    limits = ["container_memory_limit", "container_cpu_limit"]
    paired = pair_with_previous(samples, ["timestamp", *limits]).where("has_prev")

    def changed(c: str):
        both = F.col(c).isNotNull() & F.col(f"prev_{c}").isNotNull()
        return both & ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))

    return paired.where(changed(limits[0]) | changed(limits[1])).select(
        "idContainer",
        "timestamp",
        "window_start",
        "prev_timestamp",
        F.col("prev_container_memory_limit").alias("prev_memory_limit"),
        F.col("container_memory_limit").alias("memory_limit"),
        F.col("prev_container_cpu_limit").alias("prev_cpu_limit"),
        F.col("container_cpu_limit").alias("cpu_limit"),
    )


def counter_resets(samples: DataFrame) -> DataFrame:
    """Sample pairs where cumulative CPU usage fell while the payload time moved forward.

    CPU usage is a cumulative counter, so a drop between a sample and a later one means the
    counter restarted with the container; the CPU figure of such a pair is meaningless. Pairs
    with dt <= 0 (split or out-of-order samples) and NaN usages are not counted.
    """
    cpu = "container_cpu_usage"
    paired = pair_with_previous(samples, ["timestamp", cpu]).where("has_prev")
    dt = F.col("timestamp") - F.col("prev_timestamp")
    new, old = F.col(cpu), F.col(f"prev_{cpu}")
    valid = new.isNotNull() & old.isNotNull() & ~F.isnan(new) & ~F.isnan(old)
    return paired.where(valid & (dt > 0) & (new < old)).select(
        "idContainer",
        "timestamp",
        "window_start",
        "prev_timestamp",
        new.alias("cpu_usage"),
        old.alias("prev_cpu_usage"),
        dt.alias("dt"),
    )


def reporting_gaps(samples: DataFrame, gap_ms: int = 300_000) -> DataFrame:
    """Consecutive samples of a container (previous_sample order) more than `gap_ms` apart in
    payload time: the container went silent, and no figure spans the gap meaningfully."""
    paired = pair_with_previous(samples, ["timestamp", "window_start"]).where("has_prev")
    gap = F.col("timestamp") - F.col("prev_timestamp")
    return paired.where(gap > gap_ms).select(
        "idContainer",
        "timestamp",
        "window_start",
        "prev_timestamp",
        "prev_window_start",
        gap.alias("gap_ms"),
    )


def high_memory_episodes(samples: DataFrame, threshold: float = 80.0) -> DataFrame:
    """The longest runs of a container's consecutive samples with memory usage at or above `threshold` percent.

    Samples without a usable figure are skipped and end nothing, and neither does silence. Episodes
    are numbered per container by counting their first samples: within each hour, and from one summary
    row per hour for the hours before it, so a busy container is split by hour here too.
    """
    percent = F.col("container_memory_usage_percent")
    known = samples.where(percent.isNotNull() & ~F.isnan(percent)).withColumn("high", percent >= threshold)
    high = pair_with_previous(known, ["high"]).where("high").select(
        "idContainer", "timestamp", "window_start", "last_arrival", percent.alias("percent"),
        (~F.coalesce("prev_high", F.lit(False))).cast("long").alias("first"), floor_to(F.col("window_start"), 3600).alias("hour"),
    )
    hours = high.groupBy("idContainer", "hour").agg(F.sum("first").alias("started"))
    earlier = Window.partitionBy("idContainer").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("idContainer", "hour", F.coalesce(F.sum("started").over(earlier), F.lit(0)).alias("before"))
    in_hour = Window.partitionBy("idContainer", "hour").orderBy("last_arrival")
    numbered = high.withColumn("started", F.sum("first").over(in_hour)).join(hours, ["idContainer", "hour"])
    start, end = (f(F.struct("timestamp", "window_start"), "last_arrival") for f in (F.min_by, F.max_by))
    return numbered.groupBy("idContainer", (F.col("before") + F.col("started")).alias("episode")).agg(
        start.alias("start"), end.alias("end"), F.count("*").alias("samples"), F.max("percent").alias("peak_percent")
    ).select(
        "idContainer", F.col("start.timestamp").alias("start_timestamp"), F.col("start.window_start").alias("start_window"),
        F.col("end.timestamp").alias("end_timestamp"), "samples", "peak_percent",
    )


def same_reset_epoch(paired: DataFrame, period_ms: int | None) -> DataFrame:
    """Keep pairs whose two samples' last record times fall in the same reset period."""
    if period_ms is None:
        return paired
    return paired.where(
        reset_epoch(F.col("last_record_ts"), period_ms) == reset_epoch(F.col("prev_last_record_ts"), period_ms)
    )


def state_reset(samples: DataFrame, period_ms: int) -> DataFrame:
    """Sample pairs that survive the periodic state wipe, with their reset epoch."""
    return pair_within_period(samples, ["last_record_ts"], period_ms).select(
        "idContainer", "timestamp", "window_start", reset_epoch(F.col("last_record_ts"), period_ms).alias("epoch")
    )


def cpu_usage_percent(pairs: DataFrame) -> DataFrame:
    """The literal CPU figure of each pair and its kind (finite, nan, pos_inf, neg_inf or null)."""
    figure = literal_figure(F.col("cpu_usage"), F.col("prev_cpu_usage"), F.col("dt"))
    return pairs.select("idContainer", "timestamp", "window_start", figure.alias("cpuUsagePercent")).withColumn(
        "kind", figure_kind(F.col("cpuUsagePercent"))
    )


def cpu_figure(formula: str):
    if formula == "literal":
        return literal_figure
    if formula == "rate":
        return rate_figure
    raise ValueError(f"unknown formula {formula!r}; use 'literal' or 'rate'")
