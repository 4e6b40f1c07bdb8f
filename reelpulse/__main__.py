"""Command-line entry point: ``python -m reelpulse <job> ...``, or
``spark-submit`` of this file with the package on the Python path.

Batch jobs read a data set folder (``--root``); streaming jobs read the
rating topic (Kafka with ``--topic-format kafka`` and ``--option`` pairs, or
a folder of Parquet topic dumps) and run until stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _options(pairs: list[str] | None) -> dict:
    out = {}
    for p in pairs or []:
        key, _, value = p.partition("=")
        out[key] = value
    return out


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelpulse", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)

    s = sub.add_parser("stats", help="final (C) or running (A) film statistics into the document store")
    s.add_argument("--root", required=True)
    s.add_argument("--mode", required=True, help="C: final rows, A: running rows")
    s.add_argument("--store", required=True)

    a = sub.add_parser("anomalies", help="titles rated often and highly, published to the anomaly topic")
    a.add_argument("--root", required=True)
    a.add_argument("--days", type=int, default=30)
    a.add_argument("--min-count", type=int, default=20)
    a.add_argument("--min-mean", type=float, default=4.3)
    a.add_argument("--topic", help="folder topic location")
    a.add_argument("--topic-format", default="parquet")
    a.add_argument("--option", action="append", help="topic option key=value")

    b = sub.add_parser("backfill", help="replay the CSV archive into the rating topic")
    b.add_argument("--root", required=True)
    b.add_argument("--bad-lines", default="fail", choices=["fail", "skip"])
    b.add_argument("--topic")
    b.add_argument("--topic-format", default="parquet")
    b.add_argument("--option", action="append")

    r = sub.add_parser("rebuild", help="replace the statistics store with a fresh computation")
    r.add_argument("--root", required=True)
    r.add_argument("--store", required=True)

    i = sub.add_parser("incremental", help="fold new messages into the upserted statistics table")
    i.add_argument("--root", required=True)
    i.add_argument("--state", required=True)

    for name, text in (("stream-stats", "streaming statistics"), ("stream-anomalies", "streaming anomaly detection")):
        t = sub.add_parser(name, help=text)
        t.add_argument("--root", required=True, help="data set folder holding the film catalogue")
        t.add_argument("--source", help="folder topic to read (default: Kafka via --option)")
        t.add_argument("--source-format", default="kafka")
        t.add_argument("--option", action="append", help="source option key=value")
        t.add_argument("--checkpoint", required=True)
        if name == "stream-stats":
            t.add_argument("--mode", required=True)
            t.add_argument("--store", required=True)
        else:
            t.add_argument("--days", type=int, default=30)
            t.add_argument("--min-count", type=int, default=20)
            t.add_argument("--min-mean", type=float, default=4.3)
            t.add_argument("--topic")
            t.add_argument("--topic-format", default="parquet")
            t.add_argument("--sink-option", action="append")
    return parser


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    from reelpulse.operators.anomalies import check_days
    from reelpulse.plans import anomalies, archive, inputs, statistics, storage
    from reelpulse.sources import topic
    from reelpulse.streaming import jobs

    if args.job == "stats":
        statistics.check_mode(args.mode)
        statistics.run_film_stats(spark, args.root, args.mode, store=args.store)
    elif args.job == "anomalies":
        check_days(args.days)
        anomalies.run_anomalies(
            spark, args.root, args.days, args.min_count, args.min_mean, args.topic, args.topic_format, _options(args.option)
        )
    elif args.job == "backfill":
        archive.archive_backfill(
            spark, args.root, args.bad_lines, args.topic, args.topic_format, _options(args.option)
        )
    elif args.job == "rebuild":
        storage.film_stats_rebuild(spark, args.root, store=args.store)
    elif args.job == "incremental":
        storage.film_stats_incremental(spark, args.root, state=args.state)
    else:
        if args.job == "stream-stats":
            statistics.check_mode(args.mode)
        else:
            check_days(args.days)
        source = topic.stream_messages(spark, args.source, args.source_format, _options(args.option))
        films = inputs.films(spark, args.root)
        if args.job == "stream-stats":
            start = jobs.start_final_stats if args.mode == statistics.FINAL else jobs.start_running_stats
            query = start(source, films, args.store, args.checkpoint)
        else:
            query = jobs.start_anomalies(
                source, films, args.checkpoint, args.days, args.min_count, args.min_mean,
                args.topic, args.topic_format, _options(args.sink_option),
            )
        query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelpulse-{args.job}").getOrCreate()
    run(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
