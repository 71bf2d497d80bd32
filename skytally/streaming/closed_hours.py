"""Finalized hourly counts using Spark's state store, for a queue that delivers messages in publish order.

Each hour is written once, after the watermark passes it, and its state is then evicted. This makes it the
cheapest streaming count. For a queue that reorders or replays messages, use ``counts.UniqueHourly``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally.functions.clock import (
    HOUR_CLOSE_OFFSET_S,
    HOUR_S,
    hour_start,
    seconds_between,
)
from skytally.sources.folders import Folder
from skytally.sources.partitioned import no_rows
from skytally.streaming.job import StreamJob
from skytally.streaming.loaders import message_vectors

# Event times more than this far ahead of the publish time are rejected, as they would close windows early.
MAX_CLOCK_SKEW_S = 300

_REJECTED_COLUMNS = (
    "message_id",
    "published_at",
    "vector_index",
    "fetch_time",
    "icao24",
    "reason",
)
_SCHEMA = """
    heure timestamp, nombre_avions_uniques bigint, message_id bigint, published_at timestamp, vector_index int,
    fetch_time timestamp, icao24 string, reason string, kind string
"""


def classify_vectors(messages: DataFrame) -> DataFrame:
    """Return vectors with a rejection ``reason``: late, ahead_of_time, no_address, or null if valid."""
    rejection_reason = (
        F.when(
            seconds_between(hour_start("fetch_time"), "published_at")
            >= HOUR_CLOSE_OFFSET_S,
            "late",
        )
        .when(
            seconds_between("published_at", "fetch_time") > MAX_CLOCK_SKEW_S,
            "ahead_of_time",
        )
        .when(F.col("icao24").isNull(), "no_address")
    )
    return message_vectors(messages).withColumn("reason", rejection_reason)


def closed_hour_counts(vectors: DataFrame) -> DataFrame:
    """Count distinct aircraft per closed hourly window, using only vectors classified as valid.

    All valid vectors for an hour are read before the watermark passes it, so the watermark drops none of them.
    """
    return (
        vectors.filter(F.col("reason").isNull())
        .withWatermark(
            "fetch_time", f"{HOUR_CLOSE_OFFSET_S - HOUR_S + MAX_CLOCK_SKEW_S} seconds"
        )
        .select(F.window("fetch_time", "1 hour"), "icao24")
        .dropDuplicates()
        .groupBy("window")
        .agg(F.count("*").alias("nombre_avions_uniques"))
        .select(F.col("window.start").alias("heure"), "nombre_avions_uniques")
    )


class ClosedHours(StreamJob):
    """Write an append-only table with one partition for finalized hourly counts and one for rejected vectors."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        vectors = classify_vectors(stream)
        hourly_counts = closed_hour_counts(vectors).withColumn("kind", F.lit("hours"))
        rejected_vectors = vectors.filter(F.col("reason").isNotNull()).select(
            *_REJECTED_COLUMNS, F.lit("set_aside").alias("kind")
        )
        output_df = hourly_counts.unionByName(
            rejected_vectors, allowMissingColumns=True
        )
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", self.table_dir)
        )

    def read(self) -> DataFrame:
        """Return final counts for ``closed`` hours, plus running counts for open hours from the state store."""
        closed_counts = self._stored("hours").select(
            "heure", "nombre_avions_uniques", F.lit(True).alias("closed")
        )
        checkpoint = Folder(self.spark, f"{self.state_dir}/checkpoint")
        if not checkpoint.glob("commits/[0-9]*"):
            return closed_counts
        state_df = self.spark.read.format("statestore").load(checkpoint.path)
        return closed_counts.union(
            state_df.select("key.window.start", "value.count", F.lit(False))
        )

    def set_aside(self) -> DataFrame:
        """Return all vectors excluded from the hourly counts, with their rejection reason."""
        return self._stored("set_aside").select(*_REJECTED_COLUMNS)

    def _stored(self, kind: str) -> DataFrame:
        if not Folder(self.spark, self.table_dir).exists(f"kind={kind}"):
            return no_rows(self.spark, _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(self.table_dir)
            .filter(F.col("kind") == kind)
        )
