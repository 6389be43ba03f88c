"""Clean and check cloud billing records with Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import get_args

from pyspark.sql import SparkSession

from meterwash.jobs.cleaning import SourceFormat, annotate_exports, clean_export
from meterwash.jobs.deliveries import CleanTable, CurrentCharges
from meterwash.jobs.publishing import publish_monthly_partitions, quarantine_bad_rows
from meterwash.operators.cleaner import Cleaner
from meterwash.plans.registry import all_queries
from meterwash.plans.tables import Tables
from meterwash.session import get_session
from meterwash.sources.exports import read_parquet_export
from meterwash.sources.scratch import work_scope
from meterwash.streaming import records
from meterwash.streaming.feeds import read_file_stream, read_record_stream
from meterwash.streaming.files import FileIngestStream

Arguments = argparse.Namespace

RECORD_STREAMS = {
    "clean": records.CleanStream,
    "deduplicate": records.DeduplicateStream,
    "usage-stats": records.UsageStatsStream,
    "daily-spend": records.DailySpendStream,
    "quality": records.QualityMonitorStream,
}


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean an export, check it and save it as CSV. Prints the run's report."""
    with work_scope(spark):
        _, report = clean_export(
            spark, args.source, args.output, _build_cleaner(spark, args), args.format
        )
    print(json.dumps(asdict(report), indent=2))


def annotate(spark: SparkSession, args: Arguments) -> None:
    """Profile a folder of CSV exports, and mark copies and usage spikes without removing anything."""
    annotate_exports(spark, args.source, args.output, _build_cleaner(spark, args))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Clean an export and store it as Parquet, divided by billing month."""
    clean_df = _build_cleaner(spark, args).clean(
        read_parquet_export(spark, args.source)
    )
    publish_monthly_partitions(clean_df, f"{args.output}/months", args.month)


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Clean an export and split it into the records that pass the checks and those that do not."""
    quarantine_bad_rows(
        read_parquet_export(spark, args.source),
        _build_cleaner(spark, args),
        args.output,
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Start a stored table from an export, if it is new, and apply the late deliveries that it lacks."""
    table = (CleanTable if args.keep == "first" else CurrentCharges)(
        spark, args.output, _build_cleaner(spark, args)
    )
    table.load_export(read_parquet_export(spark, args.source))
    if args.deliveries:
        table.load_deliveries(read_parquet_export(spark, args.deliveries))


def watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that appear in a folder."""
    if args.job == "files":
        job = FileIngestStream(spark, args.output)
        stream_df = read_file_stream(spark, args.source)
    elif args.job == "anomalies":
        job = records.AnomalyScoreStream(
            spark,
            args.output,
            _build_cleaner(spark, args),
            spark.read.parquet(args.baseline),
        )
        stream_df = read_record_stream(spark, args.source)
    else:
        job = RECORD_STREAMS[args.job](spark, args.output, _build_cleaner(spark, args))
        stream_df = read_record_stream(spark, args.source)
    job.start(stream_df, args.every).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder, and show or save its result."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name:26} {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    if args.command == "watch" and args.job == "anomalies" and not args.baseline:
        parser.error("--job anomalies needs a --baseline")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterwash").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args)


def _build_cleaner(spark: SparkSession, args: Arguments) -> Cleaner:
    catalog_df = spark.read.parquet(args.catalog) if args.catalog else None
    return Cleaner(catalog_df, Tables(spark, args.site).site if args.site else None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterwash", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        handler: Callable[[SparkSession, Arguments], None],
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        handler: Callable[[SparkSession, Arguments], None],
    ) -> argparse.ArgumentParser:
        subparser = add_command(handler)
        subparser.add_argument("source", help="file or folder to read")
        subparser.add_argument("output", help="folder to write to")
        subparser.add_argument(
            "--catalog",
            help="Parquet product catalog; without it only built-in products are known",
        )
        subparser.add_argument(
            "--site", help="folder with the site's alias and unit tables"
        )
        return subparser

    add_job(clean).add_argument(
        "--format",
        choices=get_args(SourceFormat),
        default="parquet",
        help="kind of source",
    )
    add_job(annotate)
    add_job(publish).add_argument(
        "--month", help="replace only this month, written YYYY-MM"
    )
    add_job(quarantine)

    subparser = add_job(merge)
    subparser.add_argument("--deliveries", help="Parquet table of late deliveries")
    subparser.add_argument(
        "--keep",
        choices=["first", "latest"],
        default="first",
        help="which version of a record stays",
    )

    subparser = add_job(watch)
    subparser.add_argument(
        "--job", choices=[*RECORD_STREAMS, "anomalies", "files"], required=True
    )
    subparser.add_argument(
        "--every",
        help="time between batches, such as '5 minutes'; without it, catch up and stop",
    )
    subparser.add_argument(
        "--baseline", help="saved result of the query group_usage_stats"
    )

    subparser = add_command(query)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command list"
    )
    subparser.add_argument(
        "data_dir", help="folder with the tables, each named <table>.parquet"
    )
    subparser.add_argument("--save", help="new folder for the result, as Parquet")

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
