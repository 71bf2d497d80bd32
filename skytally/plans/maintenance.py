"""Flight table corrections and compaction. Only the affected hourly partitions are read or written."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.sequences import first_per_key
from skytally.operators.skew import Lookup
from skytally.operators.snapshots import decode_states
from skytally.schema import FLIGHT_COLUMNS, PARTITION_COLUMNS
from skytally.sources.flight_table import flight_table
from skytally.sources.folders import small_file_settings
from skytally.sources.partitioned import Partition
from skytally.workspace import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def overwrite_hours(snapshots: DataFrame, table_dir: str) -> list[Partition]:
    """Overwrite and return the hourly partitions for which the snapshots (time, states) contain state vectors."""
    return flight_table(snapshots.sparkSession, table_dir).overwrite(
        decode_states(snapshots)
    )


def merge_refetched(snapshots: DataFrame, table_dir: str) -> list[Partition]:
    """Upsert state vectors from refetched snapshots by (fetch_time, icao24) and return the rewritten partitions.

    For each key, the last vector in the latest snapshot replaces all matching rows in the table.
    """
    table = flight_table(snapshots.sparkSession, table_dir)
    merge_keys = ["fetch_time", "icao24"]
    table.recover()
    states = decode_states(snapshots, ["snapshot_id"]).filter(
        F.col("icao24").isNotNull()
    )
    latest_states = first_per_key(
        states, merge_keys, [F.desc("snapshot_id"), F.desc("vector_index")]
    )
    corrections = Lookup(latest_states.select(*FLIGHT_COLUMNS), *merge_keys)
    existing = table.read(table.partitions_of(corrections.rows))
    return table.rewrite(
        corrections.join_to(existing, "left_anti").unionByName(corrections.rows)
    )


def compact(
    spark: SparkSession, table_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact hourly partitions that have more files than their size requires.

    Returns files_before and files_after for every partition. A partition below the target size is written as
    one file; a larger one is distributed evenly across one task per output file.
    """
    table = flight_table(spark, table_dir)
    table.recover()
    with small_file_settings(spark):
        partition_stats = table.file_counts().withColumn(
            "needed", F.ceil(F.col("bytes") / target_bytes)
        )
        stats_before = Lookup(partition_stats, *PARTITION_COLUMNS)
        fragmented = stats_before.rows.filter(F.col("files") > F.col("needed")).select(
            F.struct(*PARTITION_COLUMNS), "bytes"
        )
        bytes_by_partition = {
            tuple(partition): size for partition, size in fragmented.collect()
        }
        if bytes_by_partition:
            num_tasks = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(sum(bytes_by_partition.values()) / target_bytes),
            )
            table.rewrite(
                table.read(bytes_by_partition),
                lambda df: _repartition_for_compaction(df, stats_before, num_tasks),
            )
        stats_after = materialize(table.file_counts())
    counts_before = stats_before.rows.select(
        *PARTITION_COLUMNS, F.col("files").alias("files_before")
    )
    return counts_before.join(
        stats_after.select(*PARTITION_COLUMNS, F.col("files").alias("files_after")),
        list(PARTITION_COLUMNS),
    )


def _repartition_for_compaction(
    df: DataFrame, partition_stats: Lookup, num_tasks: int
) -> DataFrame:
    """Distribute each hour's rows across ``needed`` consecutive tasks by hashing source file name and row index."""
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    with_stats = partition_stats.join_to(df.withColumn("place", row_hash))
    task_id = F.pmod(
        F.hash(*PARTITION_COLUMNS) + F.pmod("place", F.col("needed")), num_tasks
    )
    return with_stats.repartitionById(num_tasks, task_id.cast("int"))
