"""Backfill hourly partitions from the landing area. All hours in a batch share one Spark job."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import (
    HOUR_CLOSE_OFFSET_S,
    HOUR_S,
    hour_range,
    seconds_between,
)
from skytally.operators.snapshots import (
    decode_states,
    is_valid_snapshot,
    snapshot_hour,
    vector_count,
)
from skytally.plans.ingest import (
    UnreadableFile,
    default_quarantine,
    screened_load,
    with_neighbours,
)
from skytally.sources import landing
from skytally.sources.flight_table import flight_table, hour_partition
from skytally.sources.folders import Folder
from skytally.sources.partitioned import PartitionedTable

logger = logging.getLogger(__name__)

_REPORT_SCHEMA = "heure timestamp, files bigint, bad_files bigint, status string, rows_before bigint, rows_after bigint"
_COUNT_COLUMNS = ("files", "bad_files", "new_rows")


class HourOutcome(NamedTuple):
    """Load result for one hour. ``new_rows`` includes its rows from files that landed in adjacent hours."""

    files: int = 0
    bad_files: int = 0
    new_rows: int = 0
    unreadable: bool = False

    @property
    def status(self) -> str:
        if self.files == 0:
            return "skipped"
        if self.unreadable or self.bad_files == self.files:
            return "failed"
        return "written" if self.new_rows else "empty"


def backfill_range(
    spark: SparkSession,
    landing_root: str,
    table_dir: str,
    first_hour: datetime,
    last_hour: datetime,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Backfill an inclusive range of hours and return a per-hour report.

    An hour is ``skipped`` if it has no files, ``failed`` if all its files are invalid or a required file is unreadable,
    and ``empty`` if it has no rows. These hours are left unchanged and do not block the ``written`` ones.
    """
    hours = hour_range(first_hour, last_hour)
    table = flight_table(spark, table_dir)
    table.recover()
    rows_before = _count_stored_rows(table, hours)
    outcomes = _load_hours(
        table, landing_root, hours, quarantine_dir or default_quarantine(table_dir)
    )
    report = {
        "heure": hours,
        "files": [outcome.files for outcome in outcomes],
        "bad_files": [outcome.bad_files for outcome in outcomes],
        "status": [outcome.status for outcome in outcomes],
        "rows_before": rows_before,
        "rows_after": _count_stored_rows(table, hours),
    }
    return spark.createDataFrame(pa.table(report), _REPORT_SCHEMA)


def resume_backfill(
    spark: SparkSession,
    landing_root: str,
    table_dir: str,
    progress_dir: str,
    hours_per_batch: int = 24,
    max_hours: int | None = None,
    quarantine_dir: str | None = None,
) -> list[datetime]:
    """Load landed hours with no completion marker in ``progress_dir``, oldest first, and return those loaded.

    A marker is written only after the partition is committed, so an interrupted hour is reloaded and its
    partial partition overwritten. Hours that failed or may still receive files are not marked complete.
    The run stops after loading ``max_hours`` hours, so it can fit in a maintenance window.
    """
    closed_cutoff = datetime.now(timezone.utc) - timedelta(seconds=HOUR_CLOSE_OFFSET_S)
    table = flight_table(spark, table_dir)
    progress = Folder(spark, progress_dir)
    markers = set(progress.glob("*.finished"))
    pending = [
        hour
        for hour in landing.list_landed_hours(spark, landing_root)
        if _marker_file_name(hour) not in markers
    ]
    loaded = []
    limit = len(pending) if max_hours is None else max_hours
    while batch := pending[: min(hours_per_batch, limit - len(loaded))]:
        outcomes = _load_hours(
            table, landing_root, batch, quarantine_dir or default_quarantine(table_dir)
        )
        succeeded = [
            hour
            for hour, outcome in zip(batch, outcomes)
            if outcome.status in ("written", "empty")
        ]
        for hour in succeeded:
            if hour <= closed_cutoff:
                progress.touch(_marker_file_name(hour))
        loaded = loaded + succeeded
        pending = pending[len(batch) :]
    return loaded


def _marker_file_name(hour: datetime) -> str:
    return f"{hour:%Y-%m-%dT%H}.finished"


def _load_hours(
    table: PartitionedTable,
    landing_root: str,
    hours: Sequence[datetime],
    quarantine_dir: str,
) -> list[HourOutcome]:
    """Load hours as one batch. If a file is unreadable, bisect the batch until only the affected hours fail."""
    try:
        return _load_hour_batch(table, landing_root, hours, quarantine_dir)
    except UnreadableFile as error:
        if len(hours) == 1:
            logger.error("The hour %s was not loaded: %s", hours[0], error)
            files = Folder(table.spark, landing_root).glob(
                f"{landing.hour_folder(hours[0])}/[!._]*"
            )
            return [HourOutcome(len(files), unreadable=True)]
    halves = hours[: len(hours) // 2], hours[len(hours) // 2 :]
    return [
        outcome
        for half in halves
        for outcome in _load_hours(table, landing_root, half, quarantine_dir)
    ]


def _load_hour_batch(
    table: PartitionedTable,
    landing_root: str,
    hours: Sequence[datetime],
    quarantine_dir: str,
) -> list[HourOutcome]:
    """Read the landing directories once, compute each hour's outcome and overwrite the ``written`` hours."""
    files = landing.list_files(table.spark, landing_root, with_neighbours(hours))
    hour_columns = landing.landing_hour(), snapshot_hour().alias("fetch_hour")
    within_one_hour = F.abs(seconds_between("fetch_hour", "landing_hour")) <= HOUR_S
    with screened_load(files, quarantine_dir) as (snapshots, full_snapshots):
        with_hours = snapshots.select("*", *hour_columns)
        file_counts = with_hours.select(
            F.unix_seconds("landing_hour"),
            F.lit(1),
            (~is_valid_snapshot()).cast("int"),
            F.lit(0),
        )
        row_counts = with_hours.filter(within_one_hour).select(
            F.unix_seconds("fetch_hour"), F.lit(0), F.lit(0), vector_count()
        )
        by_hour = (
            file_counts.union(row_counts)
            .toDF("start", *_COUNT_COLUMNS)
            .groupBy("start")
        )
        outcomes_by_hour = {
            datetime.fromtimestamp(start, timezone.utc): HourOutcome(*counts)
            for start, *counts in by_hour.sum(*_COUNT_COLUMNS).collect()
        }
        outcomes = [outcomes_by_hour.get(hour, HourOutcome()) for hour in hours]
        hours_to_write = [
            hour
            for hour, outcome in zip(hours, outcomes)
            if outcome.status == "written"
        ]
        table.overwrite(
            decode_states(
                full_snapshots.select("*", *hour_columns).filter(
                    within_one_hour & F.col("fetch_hour").isin(hours_to_write)
                )
            )
        )
    return outcomes


def _count_stored_rows(table: PartitionedTable, hours: Sequence[datetime]) -> list[int]:
    partitions = [hour_partition(hour) for hour in hours]
    counts = {
        row[:-1]: row[-1]
        for row in table.read(partitions).groupBy(*table.keys).count().collect()
    }
    return [counts.get(partition, 0) for partition in partitions]
