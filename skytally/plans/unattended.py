"""Scheduled hourly load with one retry, a log of every attempt and an alert on failure."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import (
    HOUR_CLOSE_OFFSET_S,
    fetch_hour,
    truncate_to_hour,
    utc_timestamp_lit,
)
from skytally.functions.fields import state_rows
from skytally.operators.snapshots import snapshot_hour, vector_count
from skytally.plans import ingest
from skytally.sources import landing
from skytally.sources.flight_table import flight_table
from skytally.sources.folders import Folder

logger = logging.getLogger(__name__)

RETRY_AFTER = timedelta(minutes=5)


class LoadAttempt(NamedTuple):
    """Result of one load attempt. ``status`` is written, empty or failed; ``cause`` is set only on failure."""

    heure: datetime
    number: int
    started_at: datetime
    status: str
    cause: str | None = None


def sleep_until(moment: datetime) -> datetime:
    """Sleep until ``moment`` if it is in the future, then return the current UTC time."""
    time.sleep(max(0.0, (moment - datetime.now(timezone.utc)).total_seconds()))
    return datetime.now(timezone.utc)


class UnattendedLoad:
    """Loads one hour at a time, writing each attempt and one alert per failed hour to ``log_dir`` as JSON files."""

    def __init__(
        self,
        spark: SparkSession,
        landing_root: str,
        table_dir: str,
        log_dir: str,
        quarantine_dir: str | None = None,
    ):
        self.spark = spark
        self.landing_root = landing_root
        self.table = flight_table(spark, table_dir)
        self.log = Folder(spark, log_dir)
        self.quarantine_dir = quarantine_dir or ingest.default_quarantine(table_dir)

    def run(
        self,
        hour: datetime,
        wait_until: Callable[[datetime], datetime] = sleep_until,
        outages: Collection[datetime] = (),
    ) -> LoadAttempt:
        """Load an hour at its scheduled time and return the last attempt. Load failures are recorded, not raised.

        For fault injection, ``outages`` lists the start times at which to simulate an unreadable landing area.
        """
        hour = truncate_to_hour(hour)
        scheduled_at = hour + timedelta(seconds=HOUR_CLOSE_OFFSET_S)
        for attempt_number in (1, 2):
            start = wait_until(scheduled_at)
            try:
                if start in outages:
                    raise ingest.UnreadableFile(
                        "The landing area is taken to be unreachable."
                    )
                attempt = LoadAttempt(
                    hour, attempt_number, start, self._load(hour, start)
                )
            except (OSError, ingest.NoGoodSnapshots) as error:
                attempt = LoadAttempt(hour, attempt_number, start, "failed", str(error))
            self._record(
                f"attempts/{hour:%Y-%m-%dT%H}-{attempt_number}-{uuid.uuid4().hex}.json",
                attempt,
            )
            if attempt.status != "failed":
                return attempt
            scheduled_at = start + RETRY_AFTER
        if not self.log.exists(alert_path := f"alerts/{hour:%Y-%m-%dT%H}.json"):
            logger.error("The hour %s could not be loaded: %s", hour, attempt.cause)
            self._record(alert_path, attempt)
        return attempt

    def replay(
        self, hours: Sequence[datetime], outages: Collection[datetime] = ()
    ) -> DataFrame:
        """Replay past hours as of their scheduled times and return a per-hour report with missed vector counts."""
        final_attempts = [
            self.run(hour, lambda scheduled_at: scheduled_at, outages) for hour in hours
        ]
        runs = [
            (attempt.heure, attempt.number, attempt.status)
            for attempt in final_attempts
        ]
        runs = self.spark.createDataFrame(
            runs, "heure timestamp, attempts int, status string"
        )
        table_counts = self.table.read().groupBy(fetch_hour()).agg(state_rows())
        landing_counts = ingest.read_snapshots(self.spark, self.landing_root).groupBy(
            snapshot_hour().alias("heure")
        )
        landing_counts = landing_counts.agg(F.sum(vector_count()).alias("vectors"))
        report = (
            runs.join(table_counts, "heure", "left")
            .join(landing_counts, "heure", "left")
            .fillna(0)
        )
        return report.withColumn(
            "missed_vectors", F.col("vectors") - F.col("state_rows")
        ).drop("vectors")

    def _load(self, hour: datetime, start: datetime) -> str:
        files = landing.list_files(
            self.spark,
            self.landing_root,
            ingest.with_neighbours([hour]),
            landed_before=start,
        )
        with ingest.screened_load(files, self.quarantine_dir) as (
            snapshots,
            full_snapshots,
        ):
            ingest.count_load(
                snapshots.filter(landing.landing_hour() == utc_timestamp_lit(hour))
            ).require_snapshots()
            written = ingest.overwrite_hour(
                self.table, full_snapshots, hour, files.size_bytes
            )
        return "written" if written else "empty"

    def _record(self, name: str, attempt: LoadAttempt) -> None:
        self.log.write(
            name, json.dumps(attempt._asdict(), default=datetime.isoformat).encode()
        )
