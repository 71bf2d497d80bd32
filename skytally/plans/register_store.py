"""Persistent aircraft register table, updated from a change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import register
from skytally.plans.upsert import ADDRESS_BUCKETS, address_bucket, upsert
from skytally.sources.partitioned import PartitionedTable


class RegisterStore:
    """Table holding the latest register record for each aircraft address.

    Deletes are stored as tombstones, so a late-arriving older update cannot restore a deleted aircraft.
    Merges are idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = ADDRESS_BUCKETS):
        self._buckets = buckets
        self._table = PartitionedTable(
            spark, path, f"{register.VERSION_SCHEMA}, bucket int", ["bucket"]
        )

    def load_dump(self, records: DataFrame) -> None:
        """Merge a register dump, preserving changes that are newer than its records."""
        self._merge(register.register_to_versions(records))

    def apply_changes(self, changes: DataFrame) -> None:
        """Merge a batch from the change feed."""
        self._merge(register.changes_to_versions(changes))

    def read(self) -> DataFrame:
        """Return the current aircraft records, excluding tombstones."""
        active_records = self._table.read().filter(~F.col("deleted"))
        return active_records.select(
            F.col("address").alias("icao24"),
            *register.AIRCRAFT_COLUMNS,
            F.col("valid_from").alias("updated_at"),
        )

    def _merge(self, versions: DataFrame) -> None:
        bucket = address_bucket(self._table, "address", self._buckets)
        upsert(
            self._table,
            versions.select("*", bucket),
            ["address"],
            register.newest_first(),
        )
