"""Streaming ingestion into the flight table from landing files or a message queue.

Messages have message_id, published_at and payload columns, regardless of the streaming source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import HOUR_S, partition_keys
from skytally.operators.sequences import first_per_key
from skytally.operators.snapshots import (
    decode_states,
    is_valid_snapshot,
    parse_snapshots,
)
from skytally.plans.ingest import default_quarantine, screened
from skytally.schema import FLIGHT_SCHEMA, PARTITION_COLUMNS
from skytally.session import overridden
from skytally.sources import landing
from skytally.sources.dataset import TABLE_SCHEMAS
from skytally.sources.flight_table import flight_table
from skytally.sources.folders import Folder, small_file_settings
from skytally.sources.partitioned import PartitionedTable
from skytally.streaming.job import BatchwiseJob
from skytally.workspace import cached

# The file stream source runs tasks to fetch the status of each newly listed file. This helps on remote storage, but
# on a mounted file system the lookup is cheaper than sending its result to the driver, so list on the driver instead.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 2**31 - 1
}


def message_vectors(messages: DataFrame) -> DataFrame:
    """Decode valid messages into flight rows with message_id and published_at. Redeliveries are not deduplicated."""
    return decode_states(
        parse_snapshots(messages, "payload"), ["message_id", "published_at"]
    )


def deduplicate_messages(
    job: BatchwiseJob, batch: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate messages by message_id, both within the batch and against earlier batches.

    Duplicates share the same published_at, so only the ledger partitions for those periods are read,
    no matter how late a duplicate arrives.
    """
    period = job.period_of("published_at").alias("period")
    message_ids = batch.select(
        "message_id", period, F.lit(batch_id).alias("batch_id")
    ).distinct()
    ledger = job.ledger("message_ids", message_ids)
    periods = [partition[:1] for partition in ledger.overwrite(message_ids)]
    processed_ids = ledger.read(periods).filter(F.col("batch_id") < batch_id)
    return first_per_key(batch, ["message_id"], ["published_at"]).join(
        processed_ids, "message_id", "left_anti"
    )


class SideOutput:
    """Store rejected messages verbatim with a reason, partitioned by publication date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLE_SCHEMAS['state_messages']}, reason string, year int, month int, day int"
        self._table = PartitionedTable(spark, path, schema, ["year", "month", "day"])

    def add(self, messages: DataFrame, load_id: str) -> None:
        self._table.append_once(
            messages.select("*", *partition_keys("published_at")), load_id
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(*self._table.keys)


class LandingLoader(BatchwiseJob):
    """Ingest each landing file into the flight table exactly once.

    The table remains a plain Parquet directory, which the batch jobs can compact and correct between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        landing_root: str,
        quarantine_dir: str | None = None,
    ):
        super().__init__(spark, table_dir, state_dir)
        self.landing_root = landing_root
        self.quarantine_dir = quarantine_dir or default_quarantine(table_dir)
        self._table = flight_table(spark, table_dir)

    def files(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Return the stream of landing files to use as the job's input."""
        return landing.stream_files(self.spark, self.landing_root, max_files_per_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with screened(batch, self.quarantine_dir) as snapshots:
            self._table.append_once(decode_states(snapshots), self.load_id(batch_id))

    def catch_up(self, stream: DataFrame) -> None:
        is_mounted = Folder(self.spark, self.landing_root).path.startswith("file:")
        with overridden(self.spark, _DRIVER_LISTING_SETTINGS if is_mounted else {}):
            super().catch_up(stream)
        self.sweep_empty_files()

    def sweep_empty_files(self) -> None:
        """Quarantine empty files, which produce no rows in the stream. Call this periodically while the job runs."""
        target = Folder(self.spark, f"{self.quarantine_dir}/not_object")
        target.create()
        landed, quarantined = (
            landing.list_empty_files(self.spark, root)
            for root in (self.landing_root, target.path)
        )
        with small_file_settings(self.spark):
            landing.write_files(
                landed.join(quarantined, "path", "left_anti"), target.path
            )

    def read(self) -> DataFrame:
        return self._table.read()


class MessageLoader(BatchwiseJob):
    """Append each message's state vectors to a flight table exactly once, and quarantine each invalid message once."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        period_s: int = HOUR_S,
    ):
        super().__init__(spark, table_dir, state_dir, period_s)
        self.quarantine = SideOutput(spark, default_quarantine(table_dir))
        schema = f"message_id bigint, vector_index int, {FLIGHT_SCHEMA}"
        self._table = PartitionedTable(spark, table_dir, schema, PARTITION_COLUMNS)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            parse_snapshots(deduplicate_messages(self, batch, batch_id), "payload")
        ) as messages:
            self.quarantine.add(
                messages.filter(~is_valid_snapshot()), self.load_id(batch_id)
            )
            self._table.append_once(
                decode_states(messages, ["message_id"]), self.load_id(batch_id)
            )

    def read(self) -> DataFrame:
        return self._table.read()
