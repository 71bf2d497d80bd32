"""Key-based upserts into partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.sequences import first_per_key
from skytally.sources.partitioned import PartitionedTable

# Default number of hash buckets (partitions) for a new table with one row per aircraft.
ADDRESS_BUCKETS = 16


def address_bucket(
    table: PartitionedTable, address_column: str, num_buckets: int
) -> Column:
    """Return an address's hash bucket. The table's first ``num_buckets`` is persisted and reused on later calls."""
    if not table.folder.exists("_buckets"):
        table.folder.write("_buckets", str(num_buckets).encode())
    return (
        F.pmod(F.xxhash64(address_column), int(table.folder.read("_buckets")))
        .cast("int")
        .alias("bucket")
    )


def upsert(
    table: PartitionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> None:
    """Merge ``updates`` into the table, keeping the first row per key by ``order_by``. Incoming rows win ties.

    The keys must determine the partition. Only partitions with incoming rows are rewritten. The upsert is
    idempotent, because a row that was superseded once is superseded again on a rerun.
    """
    table.recover()
    incoming, partitions = table.pin_with_partitions(
        first_per_key(updates, keys, order_by) if order_by else updates
    )
    if not table.has_any(partitions):
        table.overwrite(incoming)
        return
    existing = table.read(partitions).withColumn("stored", F.lit(True))
    combined = (
        incoming.withColumn("stored", F.lit(False))
        .select(*existing.columns)
        .union(existing)
    )
    table.rewrite(first_per_key(combined, keys, [*order_by, "stored"]))
