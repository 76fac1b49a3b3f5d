"""Command line for the jobs: `python -m metricweave <job> ...`, or `main()` from a spark-submit launcher.

    normalize        full run of the metric normalizer (output records, quarantine, pairing state)
    sum              full run of the counter summer (output records, quarantine)
    archive-series   every metric as a time series, in a table stored by day
    resume-normalize restart of the normalizer from committed offsets and the saved state
    resume-sum       restart of the summer from committed offsets, upserting the totals sink
    normalize-stream the normalizer as a checkpointed stream over a landing folder or a topic
    sum-stream       the summer as a checkpointed stream over a landing folder or a topic

The session comes from the environment (spark-submit settings); `spark.checkpoint.dir` must name
a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .config import DEFAULT_LATENESS, RESET_MS, WINDOW


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metricweave", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    normalize = jobs.add_parser("normalize", help="full run of the metric normalizer")
    normalize.add_argument("--records", required=True, help="metric records (parquet)")
    normalize.add_argument("--output", required=True)
    normalize.add_argument("--quarantine", required=True)
    normalize.add_argument("--state", help="pairing state table to replace with this run's last samples")
    normalize.add_argument("--commits", help="consumer commit log to append to, so that resume-normalize can carry on")
    normalize.add_argument("--window", default=WINDOW)
    normalize.add_argument("--emit", choices=("final", "each"), default="final")
    normalize.add_argument("--reset-ms", type=int, default=RESET_MS, help="0 disables the reset")
    normalize.add_argument("--formula", choices=("literal", "rate"), default="literal")

    summer = jobs.add_parser("sum", help="full run of the counter summer")
    summer.add_argument("--records", required=True, help="counter records (parquet)")
    summer.add_argument("--output", required=True)
    summer.add_argument("--quarantine", required=True)
    summer.add_argument("--totals", help="totals changelog sink to start anew")
    summer.add_argument("--commits", help="consumer commit log to append to, so that resume-sum can carry on")
    summer.add_argument("--window", default=WINDOW)

    series = jobs.add_parser("archive-series", help="time series of every metric, stored by day")
    series.add_argument("--records", required=True, help="metric records (parquet), whole days")
    series.add_argument("--output", required=True, help="table whose days are replaced")

    for name, help_text in (("resume-normalize", "restart the normalizer"), ("resume-sum", "restart the summer")):
        resume = jobs.add_parser(name, help=help_text)
        resume.add_argument("--records", required=True)
        resume.add_argument("--offsets", required=True, help="consumer commit log; new commits are appended")
        resume.add_argument("--output", required=True)
        resume.add_argument("--quarantine", required=True)
        resume.add_argument("--window", default=WINDOW, help="that of the run it continues")
        if name == "resume-normalize":
            resume.add_argument("--state", required=True)
            resume.add_argument("--reset-ms", type=int, default=RESET_MS, help="0 disables the reset")
            resume.add_argument("--formula", choices=("literal", "rate"), default="literal")
        else:
            resume.add_argument("--totals", required=True, help="totals changelog sink to upsert into")

    for name in ("normalize-stream", "sum-stream"):
        stream = jobs.add_parser(name, help=f"{name.split('-')[0]} job as a checkpointed stream")
        stream.add_argument("--source", required=True, help="landing folder of parquet record files, or a topic with --servers")
        stream.add_argument("--servers", help="Kafka bootstrap servers")
        stream.add_argument("--output-topic", help="topic for the output records, instead of a folder")
        stream.add_argument("--window", default=WINDOW)
        stream.add_argument("--root", required=True, help="folder for the sinks and checkpoints")
        stream.add_argument("--lateness", default=DEFAULT_LATENESS)
        stream.add_argument("--every", help="keep running with this trigger interval, such as '1 minute'; "
                                            "without it the stream drains the available input and stops")
        if name == "sum-stream":
            stream.add_argument("--mode", choices=("update", "append", "each"), default="update")
        else:
            stream.add_argument("--emit", choices=("final", "each"), default="final", help="a row per closed sample or per fragment")
            stream.add_argument("--reset-ms", type=int, default=RESET_MS, help="0 disables the reset")
            stream.add_argument("--formula", choices=("literal", "rate"), default="literal")
    return parser


def main(argv: list[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if getattr(args, "output_topic", None) and not args.servers:
        parser.error("--output-topic needs --servers")
    spark = SparkSession.builder.appName(f"metricweave-{args.job}").getOrCreate()
    from .plans import jobs
    from .sources import kafka
    from .streaming import jobs as streams

    reset = getattr(args, "reset_ms", None) or None
    if args.job == "normalize":
        paths = jobs.Paths(output=args.output, quarantine=args.quarantine, state=args.state, commits=args.commits)
        jobs.run_normalizer(spark, args.records, paths, args.window, args.emit, reset, args.formula)
    elif args.job == "sum":
        paths = jobs.Paths(output=args.output, quarantine=args.quarantine, totals=args.totals, commits=args.commits)
        jobs.run_summer(spark, args.records, paths, args.window)
    elif args.job == "archive-series":
        jobs.archive_series(spark, args.records, args.output)
    elif args.job == "resume-normalize":
        paths = jobs.Paths(output=args.output, quarantine=args.quarantine, state=args.state)
        jobs.resume_normalizer(spark, args.records, args.offsets, paths, reset, args.formula, args.window)
    elif args.job == "resume-sum":
        paths = jobs.Paths(output=args.output, quarantine=args.quarantine, totals=args.totals)
        jobs.resume_summer(spark, args.records, args.offsets, paths, args.window)
    else:
        source = kafka.read_topic(spark, args.servers, args.source, startingOffsets="earliest") if args.servers else args.source
        output = kafka.topic_writer(args.servers, args.output_topic) if args.output_topic else None
        shared = {"every": args.every, "window": args.window, "output": output}
        if args.job == "normalize-stream":
            streams.run_normalizer_stream(spark, source, args.root, args.lateness, reset, args.formula, emit=args.emit, **shared)
        else:
            streams.run_summer_stream(spark, source, args.root, args.mode, args.lateness, **shared)
    if getattr(args, "every", None):
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
