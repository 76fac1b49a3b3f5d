"""The metric normalizer: JSON fragments in, one normalized row per paired sample out.

Chain: parse (keeping only the five names the output needs) -> tumbling window -> first-value
merge per sample -> pair with the container's previous sample -> drop pairs across a reset
period -> project the five metrics -> CPU figure.

Parameters:
* window: tumbling window size of record time ("60 seconds").
* emit: "final" pairs each merged sample once; "each" re-emits the sample's running merge for
  every accepted fragment and pairs consecutive emissions, as a per-record changelog would.
* reset_ms: the period of the full state wipe (None disables it): a pair is kept only when both
  samples' last record times fall in the same period.
* formula: "literal" (100 * (new - old / dt) in 32-bit floats) or "rate" (difference over dt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import CPU_USAGE, NEEDED_METRICS, RESET_MS, WINDOW
from ..operators.merge import SAMPLE, merge_known, running_known, window_merge, windowed
from ..operators.pairing import cpu_figure, pair_with_previous, pair_within_period, same_reset_epoch
from ..operators.parse import accepted_of, fragments
from ..operators.project import known_columns

OUTPUT = (
    "idContainer",
    "timestamp",
    "window_start",
    "memoryLimit",
    "memoryUsage",
    "memoryUsagePercent",
    "cpuLimit",
    "cpuUsage",
    "cpuUsagePercent",
)
_CARRY = ["timestamp", CPU_USAGE, "last_record_ts"]


def samples_of(records: DataFrame, window: str = WINDOW, emit: str = "final") -> DataFrame:
    """Merged samples (final) or per-fragment running merges (each), one column per known name."""
    return samples_of_fragments(fragments(records, keep_metrics=NEEDED_METRICS), window, emit)


def samples_of_fragments(frags: DataFrame, window: str = WINDOW, emit: str = "final") -> DataFrame:
    """samples_of for fragments that are already parsed and accepted."""
    if emit == "final":
        return merge_known(frags, window)
    if emit == "each":
        return running_known(frags, window).withColumnsRenamed({"record_ts": "last_record_ts", "arrival": "last_arrival"})
    raise ValueError(f"unknown emit {emit!r}; use 'final' or 'each'")


def state_as_samples(state: DataFrame) -> DataFrame:
    """Saved pairing state shaped as samples that precede every new one (null window start)."""
    return state.select(
        F.col("container_id").alias("idContainer"),
        "timestamp",
        F.lit(None).cast("timestamp").alias("window_start"),
        *[F.try_element_at(F.col("metrics"), F.lit(n)).alias(n) for n in NEEDED_METRICS],
        F.col("record_ts").alias("last_record_ts"),
        F.lit(None).cast("decimal(38,0)").alias("last_arrival"),
    )


def normalize_samples(
    samples: DataFrame,
    reset_ms: int | None = RESET_MS,
    formula: str = "literal",
    extra: tuple[str, ...] = (),
    state: DataFrame | None = None,
) -> DataFrame:
    """Pair samples, apply the reset, and compute the normalized columns.

    A saved sample precedes only its container's first new one, wherever the reset periods lie, so
    runs with saved state look up predecessors over the whole container.
    """
    if state is None and reset_ms is not None:
        kept = pair_within_period(samples, _CARRY, reset_ms)
    else:
        if state is not None:
            samples = samples.unionByName(state_as_samples(state), allowMissingColumns=True)
        paired = pair_with_previous(samples, _CARRY).where(F.col("has_prev") & F.col("window_start").isNotNull())
        kept = same_reset_epoch(paired, reset_ms)
    dt = F.col("timestamp") - F.col("prev_timestamp")
    figure = cpu_figure(formula)(F.col(CPU_USAGE), F.col(f"prev_{CPU_USAGE}"), dt)
    return kept.select(
        *extra,
        "idContainer",
        "timestamp",
        "window_start",
        *known_columns(kept),
        figure.alias("cpuUsagePercent"),
    )


def normalize_metrics(
    records: DataFrame,
    window: str = WINDOW,
    emit: str = "final",
    reset_ms: int | None = RESET_MS,
    formula: str = "literal",
    state: DataFrame | None = None,
) -> DataFrame:
    """Normalized rows of raw metric records; see the module docstring for the parameters.

    With emit="each" the rows also carry the partition and offset of the emitting fragment.
    """
    return normalize_fragments(fragments(records, keep_metrics=NEEDED_METRICS), window, emit, reset_ms, formula, state)


def normalize_classified(
    classified: DataFrame,
    window: str = WINDOW,
    emit: str = "final",
    reset_ms: int | None = RESET_MS,
    formula: str = "literal",
    state: DataFrame | None = None,
) -> DataFrame:
    """normalize_metrics over records that were classified once already (see parse.classified_records)."""
    return normalize_fragments(accepted_of(classified), window, emit, reset_ms, formula, state)


def normalize_fragments(
    frags: DataFrame,
    window: str = WINDOW,
    emit: str = "final",
    reset_ms: int | None = RESET_MS,
    formula: str = "literal",
    state: DataFrame | None = None,
) -> DataFrame:
    samples = samples_of_fragments(frags, window, emit)
    extra = ("partition", "offset") if emit == "each" else ()
    return normalize_samples(samples, reset_ms, formula, extra, state)


def last_samples(frags: DataFrame, window: str = WINDOW) -> DataFrame:
    """Last merged sample per container, shaped as the saved pairing state.

    It is the sample of the container's last fragment to arrive, so only that sample's fragments
    are merged.
    """
    last = windowed(frags, window).groupBy("idContainer").agg(F.max_by(F.struct("timestamp", "window_start"), "arrival").alias("s"))
    last = last.select("idContainer", "s.timestamp", "s.window_start")
    start = F.window("record_ts", window)["start"]
    own = frags.withColumn("window_start", start).join(last, [*SAMPLE], "left_semi").drop("window_start")
    return window_merge(own, window).select(
        F.col("idContainer").alias("container_id"), "timestamp", "metrics", F.col("last_record_ts").alias("record_ts")
    )


def merge_state(saved: DataFrame, new_last: DataFrame) -> DataFrame:
    """Upsert: a container's new last sample replaces its saved one; others keep the saved row."""
    n = new_last.select("container_id", F.struct("timestamp", "metrics", "record_ts").alias("n"))
    s = saved.select("container_id", F.struct("timestamp", "metrics", "record_ts").alias("s"))
    merged = s.join(n, "container_id", "full").select("container_id", F.coalesce("n", "s").alias("r"))
    return merged.select("container_id", "r.timestamp", "r.metrics", "r.record_ts")
