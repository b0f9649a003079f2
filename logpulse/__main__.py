"""Command-line entry points for the production jobs.

Run with ``python -m logpulse <command> ...``, or on a cluster with
``spark-submit --py-files logpulse.zip logpulse/__main__.py <command> ...``;
the session comes from the submitting environment.

    format      raw shipped lines -> tab-separated text + quarantine
    clean       raw shipped lines -> day-partitioned facts + quarantine
    report      one day's three rankings, replacing that day in the result tables
    report-all  the rankings of every day in the fact table
    clicks      streaming course counters from the click topic
    compact     fold the counts that the click job stored so far into totals
    publish     the rankings of some days into a database
    watch       streaming daily rankings from access-log lines as they arrive
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logpulse.functions.urls import SITE_PREFIX


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="logpulse", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    f = sub.add_parser("format", help="format raw access lines as tab-separated text")
    f.add_argument("--log", required=True, help="Parquet table of shipped lines (server, file_name, line_no, line)")
    f.add_argument("--out", required=True, help="new folder for the text lines")
    f.add_argument("--rejects", required=True, help="new folder for rejected lines")
    f.add_argument("--tz", default="UTC", help="zone in which times are rendered")

    c = sub.add_parser("clean", help="clean raw access lines into the day-partitioned fact table")
    c.add_argument("--log", required=True)
    c.add_argument("--ranges", required=True, help="Parquet table of start_ip, end_ip, city")
    c.add_argument("--facts", required=True)
    c.add_argument("--rejects", required=True)
    c.add_argument("--tz", default="UTC")
    c.add_argument("--prefix", default=SITE_PREFIX, help="address of the site, which its content pages start with")
    c.add_argument("--dynamic", action="store_true", help="replace only the days present in this input")

    r = sub.add_parser("report", help="rebuild one day's rankings")
    r.add_argument("--facts", required=True)
    r.add_argument("--day", required=True, help="yyyyMMdd")
    r.add_argument("--results", required=True)

    a = sub.add_parser("report-all", help="rebuild the rankings of every day")
    a.add_argument("--facts", required=True)
    a.add_argument("--results", required=True)

    k = sub.add_parser("clicks", help="keep the course counters current from the click topic")
    k.add_argument("--brokers", required=True)
    k.add_argument("--topics", required=True, help="comma-separated topic names")
    k.add_argument("--target", required=True, help="folder of per-batch counter deltas")
    k.add_argument("--checkpoint", required=True)
    k.add_argument("--interval", default="60 seconds")

    m = sub.add_parser("compact", help="fold the counts that the click job stored so far into totals")
    m.add_argument("--target", required=True, help="the click job's folder")

    d = sub.add_parser("publish", help="replace some days' rankings in a database")
    d.add_argument("--facts", required=True)
    d.add_argument("--days", required=True, help="comma-separated, yyyyMMdd")
    d.add_argument("--url", required=True, help="JDBC address")
    d.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="JDBC option such as driver or user")

    w = sub.add_parser("watch", help="keep the daily rankings current while access-log lines arrive")
    w.add_argument("--log", required=True, help="folder in which Parquet files of shipped lines land")
    w.add_argument("--ranges", required=True)
    w.add_argument("--prefix", default=SITE_PREFIX, help="address of the site, which its content pages start with")
    w.add_argument("--out", required=True)
    w.add_argument("--checkpoint", required=True)
    w.add_argument("--interval", help="time between batches, such as '60 seconds'; by default it ends when all files are read")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"logpulse-{args.command}").getOrCreate()
    from logpulse.plans import access_jobs as J

    if args.command == "format":
        J.format_job(spark.read.parquet(args.log), args.out, args.rejects, args.tz)
    elif args.command == "clean":
        J.clean_job(spark.read.parquet(args.log), spark.read.parquet(args.ranges), args.facts, args.rejects,
                    args.tz, args.dynamic, prefix=args.prefix)
    elif args.command == "report":
        J.daily_report_job(spark, args.facts, args.day, J.ReportPaths(args.results))
    elif args.command == "report-all":
        J.all_days_job(spark, args.facts, J.ReportPaths(args.results))
    elif args.command == "clicks":
        from logpulse.streaming.counters import click_counter_job

        click_counter_job(spark, args.brokers, args.topics.split(","), args.target, args.checkpoint,
                          args.interval).awaitTermination()
    elif args.command == "compact":
        from logpulse.sinks.versions import FolderTable
        from logpulse.streaming.counters import fold_stores

        fold_stores(FolderTable(spark, args.target))
    elif args.command == "publish":
        options = dict(option.split("=", 1) for option in args.option)
        J.publish_reports(spark, J.read_facts(spark, args.facts), args.days.split(","), args.url, **options)
    elif args.command == "watch":
        from logpulse.schemas import ACCESS_LOG
        from logpulse.streaming.reports import keep_reports
        from logpulse.streaming.sources import stream_table_files
        from logpulse.streaming.words import run_to_end

        trigger = {"processingTime": args.interval} if args.interval else None
        log = stream_table_files(spark, args.log, ACCESS_LOG)
        run_to_end(keep_reports(log, spark.read.parquet(args.ranges), args.out, args.checkpoint, args.prefix, trigger=trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())
