"""Command-line interface for running named queries and streaming jobs."""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from storetide.plans.catalog import get_named_queries
from storetide.plans.inputs import campaign_requests, listed_stores, stored_visits
from storetide.session import build_session
from storetide.sinks.warehouse import Warehouse
from storetide.sources.feed import stream_campaign_requests, stream_scans
from storetide.sources.uploads import stream_upload_lines
from storetide.streaming.arrivals import start_hourly_arrivals
from storetide.streaming.campaign_requests import start_campaign_desk
from storetide.streaming.campaigns import start_campaign_monitor
from storetide.streaming.crossover import start_crossover
from storetide.streaming.dedup import start_dedup
from storetide.streaming.live_devices import start_live_devices
from storetide.streaming.sessions import start_sessions
from storetide.streaming.silence import start_silence_watch
from storetide.streaming.uploads import start_scan_loader, start_visit_updater


def day(text: str) -> datetime.date:
    """Parse a date in yyyy-MM-dd format."""
    return datetime.date.fromisoformat(text)


def secret_file(path: str) -> str:
    """Read a secret from a file, since command-line arguments are visible to other users."""
    try:
        return Path(path).read_text("utf-8").strip()
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


TODAY = datetime.date.today()

# argparse settings for each optional query parameter.
OPTIONS = {
    "run_day": {
        "type": day,
        "default": TODAY,
        "help": "the day on which it is due; else today",
    },
    "run_days": {
        "type": day,
        "nargs": "+",
        "default": [TODAY],
        "help": "such days; else today",
    },
    "first_day": {"type": day, "required": True, "help": "the first day of the period"},
    "last_day": {"type": day, "required": True, "help": "the last day of the period"},
    "stores": {
        "nargs": "+",
        "help": "the stores to report on; by default the stores table",
    },
    "same_year": {
        "action": "store_true",
        "help": "leave out the same month of other years",
    },
    "from_warehouse": {
        "action": "store_true",
        "help": "read the warehouse, not the input tables",
    },
    "secret": {
        "type": secret_file,
        "required": True,
        "help": "a file that holds the secret",
    },
    "batches": {
        "type": int,
        "help": "the least number of steps in which scans are fed in",
    },
    "buckets": {
        "type": int,
        "help": "the buckets of a new ledger; about one per 200 MB of it",
    },
    "keep_days": {
        "type": int,
        "help": "for how many days after their receipt scans are kept",
    },
    "max_age_days": {
        "type": int,
        "help": "a scan that seems older comes from a reset clock",
    },
    "carried_share": {
        "type": float,
        "help": "the share of twin stays that are one person",
    },
    "request": {"nargs": 5, "metavar": ("STORE", "NAME", "TYPE", "START", "END")},
    "size": {"type": int, "help": "the number of rows"},
    "weight": {"type": int, "help": "one device in this many is chosen"},
    "warehouse": {
        "required": True,
        "help": "the folder for tables, reports and checkpoints",
    },
}

# Streaming job name -> (source reader, start function, readers for additional input tables).
STREAM_CONFIGS = {
    "scans": (stream_upload_lines, start_scan_loader, []),
    "visits": (stream_upload_lines, start_visit_updater, []),
    "dedup": (stream_scans, start_dedup, []),
    "hourly_arrivals": (stream_scans, start_hourly_arrivals, []),
    "live_devices": (stream_scans, start_live_devices, []),
    "sessions": (stream_scans, start_sessions, []),
    "crossover": (stream_scans, start_crossover, [listed_stores]),
    "campaign_monitor": (stream_scans, start_campaign_monitor, [campaign_requests]),
    "sensor_silence": (stream_scans, start_silence_watch, []),
    "campaign_requests": (
        stream_campaign_requests,
        start_campaign_desk,
        [stored_visits],
    ),
}


def _get_query_parameters(query: Callable) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in get_named_queries().items():
        query_parser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%")
        )
        query_parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        query_parser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        for parameter in _get_query_parameters(query):
            flag = f"--{parameter.replace('_', '-')}"
            query_parser.add_argument(
                flag, **{"default": argparse.SUPPRESS} | OPTIONS[parameter]
            )

    watch_parser = subparsers.add_parser(
        "watch", help="Run a streaming job on files as they arrive."
    )
    watch_parser.add_argument("job", choices=STREAM_CONFIGS)
    watch_parser.add_argument(
        "--source", required=True, help="the inbox of uploads, or the scan feed"
    )
    watch_parser.add_argument("--warehouse", **OPTIONS["warehouse"])
    watch_parser.add_argument(
        "--data", help="the folder of the input tables that the job needs"
    )
    watch_parser.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop once caught up'
    )
    return parser


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    read_stream, start_job, table_readers = STREAM_CONFIGS[args.job]
    tables = [read(spark, args.data) for read in table_readers]
    stream_df = read_stream(spark, args.source)
    return start_job(args.warehouse, stream_df, *tables, interval=args.interval)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_named_queries()[args.command]
    kwargs = {
        name: getattr(args, name)
        for name in _get_query_parameters(query)
        if name in args
    }
    result = query(spark, args.data, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "watch" and STREAM_CONFIGS[args.job][2] and not args.data:
        parser.error(f"watch {args.job} needs --data")
    spark = build_session(f"storetide {args.command}")
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse)
    if args.command == "watch":
        _start_stream(spark, args).awaitTermination()
    else:
        _run_query(spark, args)
