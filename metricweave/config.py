"""Names and defaults shared by the normalizer and the summer."""

# Metric names the normalized output lifts into columns, with their output column names.
# Other metric names pass through the merge but never reach the normalized row.
METRIC_COLUMNS = (
    ("memoryLimit", "container_memory_limit"),
    ("memoryUsage", "container_memory_usage"),
    ("memoryUsagePercent", "container_memory_usage_percent"),
    ("cpuLimit", "container_cpu_limit"),
    ("cpuUsage", "container_cpu_usage"),
)
CPU_USAGE = "container_cpu_usage"
NEEDED_METRICS = tuple(name for _, name in METRIC_COLUMNS)

# Field order of a normalized record, as written to the output topic.
NORMALIZED_FIELDS = (
    "idContainer",
    "timestamp",
    "memoryLimit",
    "memoryUsage",
    "memoryUsagePercent",
    "cpuLimit",
    "cpuUsage",
    "cpuUsagePercent",
)

METRICS_TOPIC = "metrics.raw"
COUNTERS_TOPIC = "counters.raw"
NORMALIZER_GROUP = "metrics-normalizer"
SUMMER_GROUP = "counter-summer"

WINDOW = "60 seconds"
RESET_MS = 60_000
DEFAULT_LATENESS = "1 day"
