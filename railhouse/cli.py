"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from railhouse import commands
from railhouse.analyses import ANALYSES, RESPONSE_ANALYSES
from railhouse.errors import ValidationError
from railhouse.queries import describe_queries, find_queries
from railhouse.session import build_session
from railhouse.settings import CALENDAR_START
from railhouse.sources.scratch import cleanup_retained_scratch

logger = logging.getLogger(__name__)

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS = {
    "--source": {"required": True, "help": "file or folder to read"},
    "--target": {"required": True, "help": "folder to write into"},
    "--landing": {"required": True, "help": "folder of the landing files"},
    "--warehouse": {"required": True, "help": "root folder of the warehouse's tables"},
    "--stations": {"required": True, "help": "CSV lookup of station names"},
    "--database": {"required": True, "help": "name of the database in the catalog"},
    "--data": {"required": True, "help": "folder of a recorded feed"},
    "--as-of": {**_DATE_OPTION, "help": "the day to take for today"},
    "--start": {
        **_DATE_OPTION,
        "default": CALENDAR_START,
        "help": "first day of a new calendar",
    },
    "--since": {
        **_DATE_OPTION,
        "help": "consider only the service days from this one on",
    },
    "--lookback": {
        "type": int,
        "metavar": "DAYS",
        "help": "also load late rows of these days",
    },
    "--backfill": {"action": "store_true", "help": "rebuild from all of bronze"},
    "--newest-only": {"action": "store_true", "help": "consider only the newest file"},
    "--accept-drift": {
        "action": "store_true",
        "help": "conform files with other columns",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set rows with invalid values aside",
    },
    "--complete": {
        "action": "store_true",
        "help": "rebuild from bronze, each event exactly once",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "apply corrections, and take waiting rows",
    },
    "--publish-as": {
        "metavar": "DATABASE",
        "help": "keep the tables listed in the catalog",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "--files-per-batch": {
        "type": int,
        "metavar": "N",
        "help": "work off a backlog in such steps",
    },
    "--where": {"help": "SQL condition on the star's columns"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, its start is shown"
    },
    "--test-days": {
        "type": int,
        "default": 14,
        "help": "last days, kept back to score the model",
    },
    "model": {
        "choices": ["delays", "late-arrival", "traffic", "stations"],
        "help": "what to fit",
    },
    "subject": {
        "choices": RESPONSE_ANALYSES,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": commands.STREAMS, "help": "what the stream keeps current"},
    "analysis": {"choices": ANALYSES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "name": {
        "choices": find_queries(),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "statement": {"help": "Spark SQL over the warehouse's tables"},
}

_COMMANDS = {
    "init": (commands.init, "--warehouse"),
    "validate": (commands.validate, "--source", "--warehouse", "--output"),
    "inspect": (commands.inspect, "subject", "--source", "--output"),
    "land-week": (commands.week, "--source", "--landing", "--as-of"),
    "land-archive": (commands.archive, "--source", "--landing"),
    "export-stations": (commands.export_stations, "--source", "--target"),
    "compact": (commands.compact, "--source", "--target"),
    "bronze": (
        commands.bronze,
        "--landing",
        "--warehouse",
        "--newest-only",
        "--accept-drift",
    ),
    "silver": (commands.silver, "--warehouse", "--lookback", "--backfill"),
    "calendar": (commands.calendar, "--warehouse", "--as-of", "--start"),
    "star": (
        commands.star,
        "--warehouse",
        "--stations",
        "--since",
        "--complete",
        "--catch-up",
    ),
    "check-star": (commands.check_star, "--warehouse"),
    "arrivals": (
        commands.arrivals,
        "--landing",
        "--warehouse",
        "--stations",
        "--as-of",
    ),
    "weekly": (
        commands.weekly,
        "--landing",
        "--warehouse",
        "--stations",
        "--quarantine",
        "--publish-as",
    ),
    "stream": (
        commands.stream,
        "job",
        "--source",
        "--warehouse",
        "--every",
        "--files-per-batch",
    ),
    "gold": (commands.gold, "--warehouse", "--stations"),
    "station-days": (commands.station_days, "--warehouse"),
    "report": (commands.report, "--warehouse", "--where", "--output"),
    "analyze": (commands.analyze, "analysis", "--warehouse", "--stations", "--output"),
    "learn": (
        commands.learn,
        "model",
        "--warehouse",
        "--as-of",
        "--test-days",
        "--output",
    ),
    "sql": (commands.sql, "statement", "--warehouse", "--output"),
    "catalog": (commands.catalog, "--warehouse", "--database"),
    "query": (commands.query, "name", "--data", "--output"),
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, storing the subcommand's handler in ``action``."""
    parser = argparse.ArgumentParser(prog="railhouse", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many threads"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            epilog=describe_queries() if action is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command and return its exit code: 1 if data validation failed, otherwise 0."""
    try:
        args.action(spark, args)
    except ValidationError as error:
        logger.error("%s stopped: %s", args.command, error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session, then clean up its scratch space."""
    args = parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("railhouse").setLevel(logging.INFO)
    with build_session(args.cores) as spark:
        try:
            return run(spark, args)
        finally:
            cleanup_retained_scratch()
