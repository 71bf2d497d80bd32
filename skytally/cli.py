"""The command line: one subcommand per job that a scheduler or an operator would start."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.clock import HOUR_S, ONE_HOUR, truncate_to_hour
from skytally.functions.fields import POLLED_BBOX, Box
from skytally.plans import backfill, ingest, maintenance, published, views
from skytally.plans.archive import LandingArchive
from skytally.plans.unattended import UnattendedLoad
from skytally.queries.catalog import QUERIES
from skytally.session import build_session
from skytally.sources.flight_table import define_external_table, discover_partitions
from skytally.streaming.loaders import LandingLoader

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 1 if a poll or a load came up with nothing but failures."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except (ingest.NoGoodSnapshots, ingest.UnreadableFile) as error:
        logger.error("%s", error)
        return 1
    return 0


def poll(spark: SparkSession, options: argparse.Namespace) -> None:
    """Poll every feed once, land the answers and list the feeds that failed. Schedule it every ten minutes."""
    if options.feeds:
        feeds = spark.read.parquet(options.feeds)
    else:
        feeds = spark.createDataFrame([(0, *POLLED_BBOX)], ["feed_id", *Box._fields])
    failed = ingest.poll_and_land(feeds, options.url, options.landing, options.log)
    _write_or_show_result(failed, options)
    if failed.count() == feeds.count():
        raise ingest.NoGoodSnapshots("No feed answered.")


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load every file below a folder into the flight table."""
    _print_report(
        ingest.process_landing(
            spark, options.landing, options.table, options.quarantine
        )
    )


def load_hour(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one hour, by default the last that has ended. Schedule it at a quarter past."""
    hour = options.hour or truncate_to_hour(datetime.now(timezone.utc)) - ONE_HOUR
    if not options.log:
        _print_report(
            ingest.process_hour(
                spark, options.landing, options.table, hour, options.quarantine
            )
        )
        return
    attempt = UnattendedLoad(
        spark, options.landing, options.table, options.log, options.quarantine
    ).run(hour)
    print(json.dumps({"attempts": attempt.number, "status": attempt.status}))
    if attempt.cause:
        raise ingest.NoGoodSnapshots(attempt.cause)


def reload_hours(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a range of hours and report the outcome of each."""
    folders = options.landing, options.table
    _write_or_show_result(
        backfill.backfill_range(
            spark, *folders, options.first, options.last, options.quarantine
        ),
        options,
    )


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill all landed hours, going on where the last run with this progress folder stopped."""
    folders = options.landing, options.table, options.progress
    hours = backfill.resume_backfill(
        spark, *folders, max_hours=options.max_hours, quarantine_dir=options.quarantine
    )
    print(json.dumps({"hours_finished": len(hours)}))


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add files to the flight table as they land."""
    job = LandingLoader(
        spark, options.table, options.state, options.landing, options.quarantine
    )
    if options.every:
        running = job.start(job.files(), options.every)
        while not running.awaitTermination(HOUR_S):
            job.sweep_empty_files()
    else:
        job.catch_up(job.files())


def archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Pack the landing hours before a cut-off into daily archives, and move their folders aside."""
    hours = LandingArchive(spark, options.archive).pack(options.landing, options.before)
    print(json.dumps({"hours_archived": len(hours)}))


def restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Unpack a range of archived hours into their landing folders, for a backfill."""
    LandingArchive(spark, options.archive).restore(
        options.landing, options.first, options.last
    )


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the flight table's small files."""
    _write_or_show_result(
        maintenance.compact(spark, options.table, options.target_mb * 1024 * 1024),
        options,
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Define the flight table and the KPI views in a dataset folder, or else in the session's catalog."""
    if options.dataset:
        published.publish_dataset(spark, options.dataset, options.table, options.name)
        table, *others = published.open_dataset(spark.newSession(), options.dataset)
        print(
            json.dumps({"table": table.name, "views": [view.name for view in others]})
        )
        return
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "This session's catalog is in memory: the views vanish when it ends. Pass --dataset instead."
        )
    if spark.catalog.tableExists(options.name):
        discover_partitions(spark, options.name)
    else:
        define_external_table(spark, options.name, options.table)
    print(
        json.dumps(
            {"table": options.name, "views": views.publish_views(spark, options.name)}
        )
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a data set."""
    chosen = QUERIES[options.name]
    parameters = {name: getattr(options, name) for name in chosen.parameters}
    _write_or_show_result(chosen.run(spark, options.data, **parameters), options)


def _print_report(report: ingest.LoadReport) -> None:
    print(json.dumps(report._asdict()))
    report.require_snapshots()


def _write_or_show_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)


def comma_separated(text: str) -> list[str]:
    return text.split(",")


def four_bounds(text: str) -> Box:
    return Box(*map(float, comma_separated(text)))


def _add_query_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Offer a query's parameter as an option that is read like its default."""
    readers = {
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tuple: comma_separated,
        Box: four_bounds,
    }
    shown = ",".join(map(str, default)) if isinstance(default, tuple) else default
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(
        flag,
        type=readers.get(type(default), str),
        default=default,
        help=f"default: {shown}",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Air-traffic jobs. Times are in UTC."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    table = argparse.ArgumentParser(add_help=False)
    table.add_argument("--table", required=True, help="folder of the flight table")
    landing = argparse.ArgumentParser(add_help=False, parents=[table])
    landing.add_argument(
        "--landing", required=True, help="root of the YYYY/MM/DD/HH folders"
    )
    landing.add_argument(
        "--quarantine", help="folder for bad files (default: beside the table)"
    )
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    result.add_argument(
        "--show", type=int, default=48, help="rows to print if there is no --output"
    )

    def command(
        run: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        subparser.set_defaults(run=run)
        return subparser

    polled = command(poll, result)
    polled.add_argument(
        "--url",
        required=True,
        help="address with {lat_min}, {lon_min}, {lat_max} and {lon_max}",
    )
    polled.add_argument(
        "--landing", required=True, help="root of the YYYY/MM/DD/HH folders"
    )
    polled.add_argument(
        "--feeds",
        help="Parquet table of feed_id and bounds (default: the home box alone)",
    )
    polled.add_argument(
        "--log", help="Parquet table to add the answers to, for the reports on feeds"
    )

    command(load, landing)

    hourly = command(load_hour, landing)
    hourly.add_argument(
        "--hour", type=datetime.fromisoformat, help="for example 2025-04-11T06"
    )
    hourly.add_argument(
        "--log",
        help="folder for attempts and alerts; with it, a failed load is tried once more",
    )

    ranged = argparse.ArgumentParser(add_help=False)
    ranged.add_argument(
        "--first", type=datetime.fromisoformat, required=True, help="first hour"
    )
    ranged.add_argument(
        "--last", type=datetime.fromisoformat, required=True, help="last hour, included"
    )
    command(reload_hours, landing, ranged, result)

    archived = argparse.ArgumentParser(add_help=False)
    archived.add_argument(
        "--landing", required=True, help="root of the YYYY/MM/DD/HH folders"
    )
    archived.add_argument(
        "--archive", required=True, help="folder of the daily archives"
    )
    command(archive, archived).add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="cut-off"
    )
    command(restore, archived, ranged)

    resumed = command(rebuild, landing)
    resumed.add_argument(
        "--progress", required=True, help="folder that records the finished hours"
    )
    resumed.add_argument("--max-hours", type=int, help="stop after this many hours")

    streamed = command(follow, landing)
    streamed.add_argument(
        "--state", required=True, help="folder for the stream's checkpoint"
    )
    streamed.add_argument(
        "--every", help='interval such as "1 minute" (default: catch up and stop)'
    )

    compacted = command(compact, table, result)
    compacted.add_argument(
        "--target-mb", type=int, default=128, help="file size to aim for"
    )

    named = command(publish, table)
    named.add_argument("--name", default="flight_data", help="name of the table")
    named.add_argument(
        "--dataset", help="folder that keeps the definitions for later sessions"
    )

    queries = command(query).add_subparsers(dest="name", required=True, metavar="name")
    for name, entry in QUERIES.items():
        queried = queries.add_parser(
            name, help=entry.summary, description=entry.summary, parents=[result]
        )
        queried.add_argument(
            "--data",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        for parameter, default in entry.parameters.items():
            _add_query_option(queried, parameter, default)
    return parser
