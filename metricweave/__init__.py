"""metricweave: container telemetry normalization and windowed counter sums on Spark.

Two jobs share this package:

* the metric normalizer turns raw JSON metric fragments into one normalized row per
  container sample, with a CPU figure derived from the container's previous sample;
* the counter summer turns integer text records into totals per key and tumbling window.

Both are plain DataFrame -> DataFrame functions that run on batch tables and, where state
is needed, on Structured Streaming queries.
"""

__all__ = ["config"]
