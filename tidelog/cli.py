"""Command line for the jobs, for ``spark-submit``.

    spark-submit --py-files tidelog.zip tidelog/cli.py order-join \\
        --orders /landing/order --addresses /landing/address --run-dir /jobs/order_join

Batch jobs keep their progress in ``--run-dir``: run the same command again
to process what arrived since. Continuous queries (``stream-*``) run until
stopped, with progress in ``--checkpoint``; ``--once`` processes what is
there and stops.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tidelog.operators.offsets import offsets_for_time
from tidelog.plans import jobs
from tidelog.sources import kafka
from tidelog.sources.topics import read_commits, read_records
from tidelog.streaming import changelog as changelog_stream
from tidelog.streaming import join as join_stream
from tidelog.streaming import topics as topic_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidelog", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("copy", help="copy a topic to another, as text")
    c.add_argument("--source", required=True)
    c.add_argument("--run-dir", required=True)
    c.add_argument("--topic", default="stream_log_copy")

    f = sub.add_parser("filter", help="keep records whose value is longer than N UTF-16 units")
    f.add_argument("--source", required=True)
    f.add_argument("--run-dir", required=True)
    f.add_argument("--topic", default="stream_log_filter")
    f.add_argument("--longer-than", type=int, default=5)

    t = sub.add_parser("changelog-table", help="fold a changelog topic into a stored latest-value table")
    t.add_argument("--source", required=True)
    t.add_argument("--run-dir", required=True)

    j = sub.add_parser("order-join", help="enrich orders with the address in force, incrementally")
    j.add_argument("--orders", required=True)
    j.add_argument("--addresses", required=True)
    j.add_argument("--run-dir", required=True)
    j.add_argument("--since", help="first run only: start each order partition at this time (UTC)")

    g = sub.add_parser("consumer", help="consumer group run: audit lines, then new positions")
    g.add_argument("--source", required=True)
    g.add_argument("--commits", required=True, help="commit history table")
    g.add_argument("--group", required=True)
    g.add_argument("--run-dir", required=True)

    for name, help_text in (
        ("stream-copy", "continuous copy"),
        ("stream-filter", "continuous length filter"),
        ("stream-audit", "continuous audit lines"),
        ("stream-changelog-table", "continuously maintained latest-value table"),
    ):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--source", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        _trigger_args(s)

    s = sub.add_parser("stream-join", help="continuous order-address join")
    s.add_argument("--orders", required=True)
    s.add_argument("--addresses", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    _trigger_args(s)
    return p


def _trigger_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p.add_argument("--every", default="30 seconds", help="micro-batch interval")
    p.add_argument(
        "--kafka-bootstrap",
        help="read the sources as topics of this broker (from their earliest records) instead of folders",
    )


def _source(spark: SparkSession, args, name: str):
    if not args.kafka_bootstrap:
        return name
    return kafka.read_kafka(spark, kafka.subscribe_options(args.kafka_bootstrap, [name], starting="earliest"))


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def main(argv: list[str] | None = None, spark: SparkSession | None = None):
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tidelog {args.command}").getOrCreate()
    cmd = args.command
    if cmd == "copy":
        return jobs.run_copy(spark, args.source, args.run_dir, topic=args.topic)
    if cmd == "filter":
        return jobs.run_filter(spark, args.source, args.run_dir, topic=args.topic, min_exclusive=args.longer_than)
    if cmd == "changelog-table":
        return jobs.run_changelog_table(spark, args.source, args.run_dir)
    if cmd == "order-join":
        start = None
        if args.since:
            start = offsets_for_time(read_records(spark, args.orders), args.since)
        return jobs.run_order_join(spark, args.orders, args.addresses, args.run_dir, start_positions=start)
    if cmd == "consumer":
        lines, _ = jobs.run_consumer(spark, args.source, read_commits(spark, args.commits), args.group, args.run_dir)
        return lines
    if cmd == "stream-join":
        q = join_stream.start_join(
            spark,
            _source(spark, args, args.orders),
            _source(spark, args, args.addresses),
            args.out,
            args.checkpoint,
            trigger=_trigger(args),
        )
    else:
        start = {
            "stream-copy": topic_stream.start_copy,
            "stream-filter": topic_stream.start_filter,
            "stream-audit": topic_stream.start_audit,
            "stream-changelog-table": changelog_stream.start_changelog_table,
        }[cmd]
        q = start(spark, _source(spark, args, args.source), args.out, args.checkpoint, trigger=_trigger(args))
    q.awaitTermination()
    return None


if __name__ == "__main__":
    main(sys.argv[1:])
