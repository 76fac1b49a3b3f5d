"""Batch queries over a folder of landed tables: each takes (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COUNTERS_TOPIC, METRICS_TOPIC, NEEDED_METRICS, NORMALIZER_GROUP, SUMMER_GROUP
from ..functions.cpu import figure_kind
from ..functions.windows import floor_to
from ..operators import merge, parse, series, sums
from ..operators.encode import encode_normalized, encode_sums
from ..operators.pairing import (
    counter_resets,
    cpu_usage_percent,
    high_memory_episodes,
    limit_changes,
    previous_sample,
    reporting_gaps,
    state_reset,
)
from ..operators.project import project_metrics
from ..sources import envelope, offsets
from ..session import checkpoint_dir
from ..sources.tables import read_table, table_path
from . import normalize as norm
from .jobs import archive_series


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_records", spread_narrow=True)


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_records")


# ---- landing and ingest -------------------------------------------------------------------


def metric_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics topic as an envelope table: one row per position, with a dense arrival sequence.

    The range partitioning of the sequence spreads the records itself, so the scan is not spread.
    """
    return envelope.land_records(read_table(spark, data_dir, "metric_records"))


def counter_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters topic as an envelope table: one row per position, with a dense arrival sequence."""
    return envelope.land_records(_counters(spark, data_dir))


def redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once into either landing table, with their number of copies."""
    both = read_table(spark, data_dir, "metric_records").select(*envelope.POSITION).unionByName(
        read_table(spark, data_dir, "counter_records").select(*envelope.POSITION)
    )
    return envelope.redelivered_positions(both)


def parsed_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted metric fragments, one per position: container id, payload timestamp, typed metrics."""
    return parse.parse_metrics(_metrics(spark, data_dir))


def rejected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric records the parser rejects, one per position, with the reason."""
    return parse.rejected_metric_records(_metrics(spark, data_dir))


def parsed_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted integer records, one per position, with the value as INT."""
    return parse.parse_ints(_counters(spark, data_dir))


def parsed_ints_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted integer records; a single null or invalid value fails the job."""
    return parse.parse_ints_strict(_counters(spark, data_dir))


def rejected_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer records the parser rejects, one per position, with the reason."""
    return parse.rejected_int_records(_counters(spark, data_dir))


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected positions per topic and reason, to monitor the input quality of both jobs."""
    return parse.reject_counts(_metrics(spark, data_dir), _counters(spark, data_dir))


def skewed_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted fragments whose payload timestamp is more than an hour from their record time."""
    return parse.clock_skew_fragments(_metrics(spark, data_dir))


def ingest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delay from payload time to record time of accepted fragments: count, p50, p95, extremes."""
    return parse.ingest_delay_hourly(_metrics(spark, data_dir))


# ---- merge ----------------------------------------------------------------------------------


def _frags(spark: SparkSession, data_dir: str, keep=None) -> DataFrame:
    return parse.fragments(_metrics(spark, data_dir), keep_metrics=keep)


def sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample key (container id, hyphen, payload timestamp) of every accepted fragment."""
    return merge.key_by_sample(parse.parse_metrics(_metrics(spark, data_dir)))


def fragment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60 s tumbling window of record time of every accepted fragment."""
    return merge.tumbling_window(parse.parse_metrics(_metrics(spark, data_dir)))


def merged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments merged per sample and 60 s window; the first value given for a name wins."""
    return merge.window_merge(_frags(spark, data_dir)).drop("last_arrival")


def merged_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partly merged sample after every accepted fragment, in arrival order."""
    return merge.window_merge_changelog(_frags(spark, data_dir))


def rekeyed_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged samples keyed by container id with the window dropped: the pairing step's input."""
    return merge.rekey_windowed(merge.window_merge(_frags(spark, data_dir)))


def split_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose fragments fell in two or more windows and were therefore never merged."""
    return merge.split_samples(_frags(spark, data_dir, keep=()))


def conflicting_fragment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric names given different values inside one merged sample, with the value kept."""
    return merge.conflicting_fragments(_frags(spark, data_dir))


def incomplete_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged samples lacking some of the five metrics the normalized output needs."""
    return merge.incomplete_samples(merge.window_merge(_frags(spark, data_dir, keep=NEEDED_METRICS)))


# ---- pairing and normalization ---------------------------------------------------------------


def _known_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return norm.samples_of(_metrics(spark, data_dir))


def projected_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five known metrics of every merged sample as typed columns."""
    samples = _known_samples(spark, data_dir)
    return project_metrics(
        samples.select("idContainer", "timestamp", "window_start", F.map_from_arrays(
            F.array(*[F.lit(n) for n in NEEDED_METRICS]), F.array(*[F.col(n) for n in NEEDED_METRICS])
        ).alias("metrics"))
    )


def sample_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged sample with the container's previous one, timestamps, CPU usages and dt."""
    return previous_sample(_known_samples(spark, data_dir))


def cpu_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal CPU figure of every sample pair and its kind (finite, NaN or infinite)."""
    return cpu_usage_percent(previous_sample(_known_samples(spark, data_dir)))


def reset_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample pairs that survive the 60 s reset: both samples in the same reset period."""
    return state_reset(_known_samples(spark, data_dir), 60_000)


def resized_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive samples of a container whose memory or CPU limit differs (a resize)."""
    return limit_changes(_known_samples(spark, data_dir))


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive samples of a container more than five minutes apart in payload time."""
    return reporting_gaps(_known_samples(spark, data_dir))


def memory_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches during which a container's memory usage was at 80 percent of its limit or more."""
    return high_memory_episodes(_known_samples(spark, data_dir))


def restarted_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive samples where cumulative CPU usage fell as time moved on (a restart)."""
    return counter_resets(_known_samples(spark, data_dir))


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: normalized container metrics (60 s windows, 60 s reset, literal CPU figure)."""
    return norm.normalize_metrics(_metrics(spark, data_dir))


def normalized_each(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization at per-fragment granularity: every fragment re-emits its running merge."""
    return norm.normalize_metrics(_metrics(spark, data_dir), emit="each")


def normalized_no_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization without the periodic state wipe: every sample after a container's first."""
    return norm.normalize_metrics(_metrics(spark, data_dir), reset_ms=None)


def normalized_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalization with the corrected CPU rate, 100 * (new - old) / dt in double."""
    return norm.normalize_metrics(_metrics(spark, data_dir), formula="rate")


def cpu_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rows per kind of CPU figure, to watch infinite, NaN and missing figures."""
    rows = norm.normalize_metrics(_metrics(spark, data_dir))
    kind = F.coalesce(figure_kind(F.col("cpuUsagePercent")), F.lit("missing"))
    return rows.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("rows"))


def normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized rows as output records: key container id, value JSON with nulls kept."""
    return encode_normalized(norm.normalize_metrics(_metrics(spark, data_dir)))


def saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing state after a full run: each container's last merged sample."""
    return norm.last_samples(_frags(spark, data_dir))


def _new_metric_records(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = offsets.current_commits(read_table(spark, data_dir, "consumer_offsets"), NORMALIZER_GROUP, METRICS_TOPIC)
    return offsets.uncommitted(_metrics(spark, data_dir), commits)


def normalized_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart: normalize only uncommitted records, continuing from the saved pairing state."""
    state = read_table(spark, data_dir, "sample_state")
    return norm.normalize_metrics(_new_metric_records(spark, data_dir), state=state)


def merged_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart: the saved pairing state updated with the new last sample of each container."""
    new_frags = parse.fragments(_new_metric_records(spark, data_dir))
    new_last = norm.last_samples(new_frags)
    return norm.merge_state(read_table(spark, data_dir, "sample_state"), new_last)


# ---- sums -----------------------------------------------------------------------------------


def sums_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per counter key and 60 s tumbling window of record time, as BIGINT."""
    return sums.window_sum(_counters(spark, data_dir))


def sums_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running total of its key and window after every accepted record."""
    return sums.window_sum_changelog(_counters(spark, data_dir))


def sums_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals wrapped into the signed 32-bit range, for consumers that add in INT."""
    return sums.window_sum_wrap32(_counters(spark, data_dir))


def strict_sums_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s window totals with strict parsing: a single invalid value fails the job."""
    checked = parse.strict(envelope.distinct_positions(_counters(spark, data_dir)))
    return sums.window_sum(checked, "10 seconds")


def sum_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals as output records: key, and the total as decimal text."""
    return encode_sums(sums.window_sum(_counters(spark, data_dir)))


def sums_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window totals rolled up to hourly totals per key."""
    return sums.hourly_rollup(sums.window_sum(_counters(spark, data_dir)))


def top_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten counters with the largest totals in every hour, for dashboards."""
    return sums.top_keys_per_hour(sums.hourly_rollup(sums.window_sum(_counters(spark, data_dir))))


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum windows that late records updated, with the late count and the full total."""
    return sums.late_window_updates(_counters(spark, data_dir))


def current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum sink's changelog read as a table: current total and update count per window."""
    return sums.latest_window_totals(read_table(spark, data_dir, "window_totals"))


def totals_reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum sink's current totals compared with totals recomputed from the records."""
    return sums.reconcile_totals(current_totals(spark, data_dir), sums_per_window(spark, data_dir))


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's error rate over hours that slide by five minutes."""
    return sums.service_error_rates(_counters(spark, data_dir))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a counter was far from its usual total for that time of day, or fell silent."""
    return sums.counter_anomalies(sums_hourly(spark, data_dir))


def _new_counter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    commits = offsets.current_commits(read_table(spark, data_dir, "consumer_offsets"), SUMMER_GROUP, COUNTERS_TOPIC)
    return offsets.uncommitted(_counters(spark, data_dir), commits)


def sums_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart: uncommitted records added to the totals already written, changed windows only."""
    new = sums.window_sum(_new_counter_records(spark, data_dir))
    prior = sums.latest_window_totals(read_table(spark, data_dir, "window_totals"))
    return sums.add_to_totals(new, prior)


def lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, how far the owning consumer group's current commit trails the data."""
    return offsets.consumer_lag(
        *(read_table(spark, data_dir, name) for name in ("consumer_offsets", "metric_records", "counter_records"))
    )


# ---- time series ------------------------------------------------------------------------------


def archived_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric's time series, archived as a table stored by day and read back from there."""
    path = f"{checkpoint_dir(spark)}/series-{uuid4()}"
    return archive_series(spark, table_path(data_dir, "metric_records"), path).drop("day")


def metric_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly increases of the cumulative metrics, such as network bytes, across counter restarts."""
    return series.hourly_increases(series.metric_series(_frags(spark, data_dir)))


def memory_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each container's memory usage a day ahead, from the trend of its last day."""
    return series.memory_forecast(series.metric_series(_frags(spark, data_dir, keep=(series.MEMORY_PERCENT,))))


def host_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory used and allowed on each host, minute by minute."""
    return series.host_memory_timeline(parse.keyed_fragments(_metrics(spark, data_dir), keep_metrics=series.MEMORY))


# ---- dashboards and estimates -----------------------------------------------------------------


def active_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct containers per hour (HyperLogLog++, 1% relative standard deviation)."""
    frags = _frags(spark, data_dir, keep=())
    hour = floor_to(F.col("record_ts"), 3600)
    return frags.groupBy(hour.alias("hour_start")).agg(
        F.approx_count_distinct("idContainer", rsd=0.01).alias("containers")
    )


def memory_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container median and 95th percentile of memory usage percent (rank error <= 1/1000)."""
    samples = _known_samples(spark, data_dir)
    v = F.col("container_memory_usage_percent")
    valid = samples.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.95], 1000)
    return valid.groupBy("idContainer").agg(F.count(F.lit(1)).alias("samples"), q.alias("q")).select(
        "idContainer", "samples", F.col("q")[0].cast("float").alias("p50"), F.col("q")[1].cast("float").alias("p95")
    )


def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly dashboard figures per container: samples, mean CPU rate, peak memory percent."""
    rows = norm.normalize_metrics(_metrics(spark, data_dir), formula="rate")
    mem = F.col("memoryUsagePercent")
    return rows.groupBy("idContainer", floor_to(F.col("window_start"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpuUsagePercent").alias("cpu_rate_avg"),
        F.max(F.when(~F.isnan(mem), mem)).alias("memory_pct_max"),
    )
