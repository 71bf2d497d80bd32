"""Landing area lifecycle: move old files into verified daily archives and restore them on demand."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import as_utc, hour_range, partition_keys
from skytally.operators.skew import Lookup
from skytally.session import overridden
from skytally.sources import landing
from skytally.sources.flight_table import hour_partition
from skytally.sources.folders import Folder, small_file_settings
from skytally.sources.partitioned import PartitionedTable

_FILE_KEY = ("path", "digest")


class LandingArchive:
    """Archive of landing files (path, content), stored as a few compressed Parquet files per landing date."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = f"{landing.FILE_SCHEMA}, year int, month int, day int"
        self._table = PartitionedTable(spark, path, schema, ["year", "month", "day"])

    def pack(self, landing_root: str, cutoff: datetime) -> list[datetime]:
        """Archive the hours that start before ``cutoff`` and return those moved out of the landing area.

        An hour is moved only after all its files have been verified against the archive by checksum. Its directory
        goes to ``_archived`` in the landing root, which no job reads; nothing is deleted. Files that are already
        archived are skipped, so an interrupted run is safe to retry.
        """
        root = Folder(self.spark, landing_root)
        hours = [
            hour
            for hour in landing.list_landed_hours(self.spark, root.path)
            if hour < as_utc(cutoff)
        ]
        if not hours:
            return []
        with small_file_settings(self.spark), overridden(
            self.spark, {"spark.sql.parquet.compression.codec": "zstd"}
        ):
            self._add(self._missing(root.path, hours))
            unverified_hours = (
                self._missing(root.path, hours)
                .select(F.unix_seconds(landing.landing_hour()))
                .distinct()
            )
            unverified_hours = {row[0] for row in unverified_hours.collect()}
            verified_hours = [
                hour for hour in hours if hour.timestamp() not in unverified_hours
            ]
            archived_dir = f"_archived/{uuid.uuid4().hex}"
            for hour_dir in map(landing.hour_folder, verified_hours):
                root.move(hour_dir, f"{archived_dir}/{hour_dir}")
            # Archive any files that arrived between verification and the move.
            if verified_hours:
                self._add(self._missing(root / archived_dir, verified_hours))
        return verified_hours

    def restore(
        self, landing_root: str, first_hour: datetime, last_hour: datetime
    ) -> None:
        """Restore the archived files for an inclusive range of hours to their landing directories."""
        hours = hour_range(first_hour, last_hour)
        landing.write_files(
            self._days_of(hours).filter(landing.landing_hour().isin(hours)),
            landing_root,
        )

    def read(self) -> DataFrame:
        """Return all archived files with their ``archive_date``."""
        return self._table.read().select(
            "path", "content", F.make_date(*self._table.keys).alias("archive_date")
        )

    def _days_of(self, hours: list[datetime]) -> DataFrame:
        return self._table.read(hour_partition(hour)[:3] for hour in hours)

    def _missing(self, root: str, hours: list[datetime]) -> DataFrame:
        """Return the files for ``hours`` that have no archived copy with the same path and checksum."""
        digest = F.sha2("content", 256).alias("digest")
        archived_files = Lookup(self._days_of(hours).select("path", digest), *_FILE_KEY)
        return archived_files.join_to(
            landing.read_files(self.spark, root, hours).select("*", digest), "left_anti"
        )

    def _add(self, files: DataFrame) -> None:
        self._table.append_once(
            files.select("*", *partition_keys(landing.landing_hour())), uuid.uuid4().hex
        )
