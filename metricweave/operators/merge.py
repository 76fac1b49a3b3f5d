"""Windowed merge of metric fragments into samples.

A sample is the set of fragments with the same container id and payload timestamp; fragments
are merged only inside one tumbling window of record time, so a sample whose fragments straddle
a window boundary stays split. Within a group the first value given for a name wins, in arrival
order, even when that value is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import NEEDED_METRICS, WINDOW
from ..sources.envelope import arrival_key
from ..sources.tables import deal
from ..functions.windows import tumbling

SAMPLE = ("idContainer", "timestamp", "window_start")


def windowed(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    """Add window_start, window_end and the packed arrival order to fragments."""
    w = tumbling(F.col("record_ts"), size)
    return frags.withColumns({"window_start": w["start"], "window_end": w["end"], "arrival": arrival_key()})


def key_by_sample(frags: DataFrame) -> DataFrame:
    """Sample key text: container id, a hyphen, the payload timestamp in decimal."""
    key = F.concat(F.col("idContainer"), F.lit("-"), F.col("timestamp").cast("string"))
    return frags.select("partition", "offset", key.alias("sample_key"))


def tumbling_window(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    w = tumbling(F.col("record_ts"), size)
    return frags.select("partition", "offset", w["start"].alias("window_start"), w["end"].alias("window_end"))


def known_values(names=NEEDED_METRICS) -> list[Column]:
    """Aggregates of a sample's fragments: the first value of each name, the last record time and arrival."""
    first = "min_by(metrics['{0}'], arrival) FILTER (WHERE map_contains_key(metrics, '{0}'))"
    return [
        *[F.expr(first.format(n)).alias(n) for n in names],
        F.max("record_ts").alias("last_record_ts"),
        F.max("arrival").alias("last_arrival"),
    ]


def merge_known(frags: DataFrame, size: str = WINDOW, names=NEEDED_METRICS) -> DataFrame:
    """Merge samples keeping only `names`, one column per name.

    Every name is a fixed-size `min_by(value, arrival)` over the fragments that carry the name, so
    the aggregation combines map-side and never collects fragments. Redelivered copies repeat a
    fragment with the same arrival, which changes neither the first value nor the last arrival,
    so no dedupe shuffle is needed here.
    """
    return windowed(frags, size).groupBy(*SAMPLE).agg(*known_values(names))


def _entries_with_marker(metrics: Column) -> Column:
    """Map entries as (name, value) structs, plus one marker struct with a null name per fragment."""
    entries = F.transform(F.map_entries(metrics), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    marker = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("float").alias("value")))
    return F.explode(F.concat(marker, entries))


def window_merge(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    """One row per sample and window: first-value-wins metrics, last_record_ts and fragment count.

    Fragments are hash-partitioned once on the sample key and both aggregation levels (per name,
    then per sample) reuse that partitioning. Every fragment also contributes one marker row
    keyed by its arrival, which counts distinct positions; the other aggregates are unaffected by
    redelivered copies, so no separate dedupe runs. Memory per group is bounded by the number of
    distinct names, not by the number of fragments.
    """
    rows = deal(windowed(frags, size), *SAMPLE)
    exploded = rows.select(*SAMPLE, "record_ts", "arrival", _entries_with_marker(F.col("metrics")).alias("e"))
    marker_pos = F.when(F.col("e.name").isNull(), F.col("arrival"))
    per_name = exploded.groupBy(*SAMPLE, F.col("e.name").alias("name"), marker_pos.alias("position")).agg(
        F.min_by("e.value", "arrival").alias("kept"),
        F.max("record_ts").alias("last_ts"),
        F.max("arrival").alias("last_arrival"),
    )
    entry = F.when(F.col("name").isNotNull(), F.struct(F.col("name"), F.col("kept")))
    return per_name.groupBy(*SAMPLE).agg(
        F.map_from_entries(F.collect_list(entry)).alias("metrics"),
        F.max("last_ts").alias("last_record_ts"),
        F.count(F.col("position")).alias("fragments"),
        F.max("last_arrival").alias("last_arrival"),
    )


def first_wins_fold(maps: Column) -> Column:
    """Fold an array of maps in order; a name keeps the value of the first map holding it."""
    empty = F.create_map().cast("map<string,float>")
    return F.aggregate(
        maps,
        empty,
        lambda acc, m: F.map_concat(acc, F.map_filter(m, lambda k, v: ~F.map_contains_key(acc, k))),
    )


def window_merge_changelog(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    """The partly merged sample after every accepted fragment, in arrival order.

    The first value of each name is found once per sample, with its arrival; a fragment's partly merged
    sample is what had arrived by then. All steps share one partitioning by sample.
    """
    rows = deal(windowed(frags, size), *SAMPLE)
    named = rows.select(*SAMPLE, "arrival", F.explode("metrics").alias("name", "value")).groupBy(*SAMPLE, "name")
    named = named.agg(F.min_by("value", "arrival").alias("value"), F.min("arrival").alias("since"))
    firsts = named.groupBy(*SAMPLE).agg(F.collect_list(F.struct("since", "name", "value")).alias("firsts"))
    arrived = F.filter(F.coalesce("firsts", F.array()), lambda f: f["since"] <= F.col("arrival"))
    emitted = rows.select("partition", "offset", "arrival", *SAMPLE).distinct().join(firsts, [*SAMPLE], "left")
    metrics = F.map_from_entries(F.transform(arrived, lambda f: F.struct(f["name"], f["value"])))
    return emitted.select("partition", "offset", *SAMPLE, metrics.alias("metrics"))


def _is_copy(ordered) -> Column:
    """True for a redelivered copy: the previous row in arrival order has the same arrival."""
    return F.coalesce(F.lag("arrival").over(ordered) == F.col("arrival"), F.lit(False))


def running_known(frags: DataFrame, size: str = WINDOW, names=NEEDED_METRICS) -> DataFrame:
    """Per accepted fragment, its sample's merged-so-far value of each of `names`."""
    rows = deal(windowed(frags, size), *SAMPLE)
    ordered = Window.partitionBy(*SAMPLE).orderBy("arrival")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = {
        n: F.first(
            F.when(F.map_contains_key("metrics", F.lit(n)), F.struct(F.col("metrics")[n].alias("v"))),
            ignorenulls=True,
        ).over(running)
        for n in names
    }
    values = [c["v"].alias(n) for n, c in firsts.items()]
    running_rows = rows.select("partition", "offset", "record_ts", "arrival", *SAMPLE, *values, _is_copy(ordered).alias("_copy"))
    return running_rows.where(~F.col("_copy")).drop("_copy")


def rekey_windowed(merged: DataFrame) -> DataFrame:
    """Drop the window: key = container id, as the pairing step consumes it."""
    return merged.select(F.col("idContainer").alias("key"), "timestamp", "metrics", "last_record_ts")


def split_samples(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    """Samples whose fragments fall in two or more windows, with window and fragment counts."""
    rows = deal(windowed(frags, size), "idContainer", "timestamp")
    positions = rows.select("idContainer", "timestamp", "window_start", "arrival").distinct()
    per_window = positions.groupBy("idContainer", "timestamp", "window_start").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_window.groupBy("idContainer", "timestamp")
        .agg(F.count(F.lit(1)).alias("windows"), F.sum("n").alias("fragments"))
        .where(F.col("windows") >= 2)
    )


def conflicting_fragments(frags: DataFrame, size: str = WINDOW) -> DataFrame:
    """Names given two or more distinct values inside one merged sample, with the value kept."""
    rows = deal(windowed(frags, size), *SAMPLE)
    exploded = rows.select(*SAMPLE, "arrival", F.explode(F.col("metrics")).alias("name", "value"))
    per_value = exploded.groupBy(*SAMPLE, "name", "value").agg(F.min("arrival").alias("first_arrival"))
    return (
        per_value.groupBy(*SAMPLE, "name")
        .agg(F.min_by("value", "first_arrival").alias("kept"), F.count(F.lit(1)).alias("values"))
        .where(F.col("values") >= 2)
    )


def incomplete_samples(merged: DataFrame, names=NEEDED_METRICS) -> DataFrame:
    """Merged samples lacking some of `names`, with the absent names sorted ascending."""
    wanted = F.array(*[F.lit(n) for n in sorted(names)])
    missing = F.filter(wanted, lambda n: ~F.map_contains_key(F.col("metrics"), n))
    return merged.select(*SAMPLE, missing.alias("missing")).where(F.size("missing") > 0)
