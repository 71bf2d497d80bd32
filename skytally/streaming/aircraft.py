"""Per-aircraft streaming tables: latest position, sequenced trajectory and contact sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, HOUR_S, epoch_period_index, seconds_between
from skytally.functions.fields import is_airborne
from skytally.operators.sequences import (
    merge_section_sequences,
    number_rows,
    summarize_sections,
)
from skytally.operators.timelines import sessionize, session_gap_cutoff
from skytally.operators.tracks import (
    TRAJECTORY_ORDER,
    TRAJECTORY_LAG_COLUMNS,
    position_reports,
)
from skytally.plans.upsert import ADDRESS_BUCKETS, address_bucket, upsert
from skytally.sources.partitioned import Partition, PartitionedTable
from skytally.streaming.job import BatchwiseJob, PeriodicSummary
from skytally.streaming.loaders import deduplicate_messages, message_vectors
from skytally.workspace import materialize_and_aggregate


class LatestPositions(BatchwiseJob):
    """Upsert the latest position per aircraft. Late or duplicate messages never overwrite a newer position."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        buckets: int = ADDRESS_BUCKETS,
    ):
        super().__init__(spark, table_dir, state_dir)
        self._buckets = buckets
        schema = """
            icao24 string, message_id bigint, fetch_time timestamp, time_position timestamp, callsign string,
            longitude double, latitude double, baro_altitude double, on_ground boolean, velocity double,
            true_track double, vector_index int, bucket int
        """
        self._table = PartitionedTable(spark, table_dir, schema, ["bucket"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucket = address_bucket(self._table, "icao24", self._buckets)
        reports = position_reports(message_vectors(batch)).select("*", bucket)
        latest_first = [
            F.desc(name)
            for name in ("time_position", "fetch_time", "message_id", "vector_index")
        ]
        upsert(
            self._table,
            reports.select(*self._table.schema.names),
            ["icao24"],
            latest_first,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("vector_index", "bucket")


class Trajectories(PeriodicSummary):
    """Add a sequence number and the previous point to each aircraft's reports, from an unordered flight stream.

    Stored sequence numbers are local to each period. On read, they are offset by the aircraft's report count
    in earlier periods, taken from a small end-of-period summary table. A late row therefore renumbers all later
    history while only its own period is rewritten.
    """

    _ORDER = TRAJECTORY_ORDER[: 1 + TRAJECTORY_ORDER.index("baro_altitude")]

    result_schema = """
        icao24 string, sequence_num bigint, time_position timestamp, fetch_time timestamp,
        longitude double, latitude double, baro_altitude double,
        prev_time_position timestamp, prev_longitude double, prev_latitude double, prev_baro_altitude double
    """
    time_column = "time_position"
    # Rows that tie on all of these are indistinguishable in the output, so no further tie-breakers are needed.
    input_columns = ("icao24", *_ORDER)

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        period_s: int = HOUR_S,
    ):
        super().__init__(spark, table_dir, state_dir, period_s)
        self._ends = PartitionedTable(
            spark, f"{state_dir}/ends", self._ends_of([]).schema, ["period"]
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("time_position").isNotNull()).select(
            *self.input_columns
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        return number_rows(
            entries, ["icao24", "period"], self._ORDER, TRAJECTORY_LAG_COLUMNS
        )

    def store(self, result: DataFrame) -> None:
        self._ends.overwrite(self._ends_of(self.table.overwrite(result)))

    def read(self) -> DataFrame:
        reports_and_summaries = self.table.read(), self._ends.read()
        return merge_section_sequences(
            *reports_and_summaries, ["icao24"], "period", TRAJECTORY_LAG_COLUMNS
        ).drop("period")

    def _ends_of(self, periods: list[Partition]) -> DataFrame:
        return summarize_sections(
            self.table.read(periods), ["icao24"], "period", TRAJECTORY_LAG_COLUMNS
        )


class ContactSessions(BatchwiseJob):
    """Track each aircraft's sessions of continuous reception and whether it was airborne at the end of each.

    Sessions are partitioned by end day, since a batch can only affect those that end shortly before
    its earliest vector or later. When a session is extended, its old row is kept as ``superseded`` until that
    partition is next rewritten. This ensures the partition is overwritten even if it held no other session.
    """

    _COLUMNS = ("icao24", "start_time", "end_time", "vectors", "ended_airborne")

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        state_dir: str,
        period_s: int = HOUR_S,
        max_gap_s: int = 900,
    ):
        super().__init__(spark, table_dir, state_dir, period_s)
        self._max_gap_s = max_gap_s
        schema = """
            icao24 string, start_time timestamp, end_time timestamp, vectors bigint, ended_airborne boolean,
            superseded boolean, load_id string, end_day int
        """
        self._table = PartitionedTable(spark, table_dir, schema, ["end_day"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.recover()
        messages = deduplicate_messages(self, batch, batch_id)
        new_sessions, min_start_s = materialize_and_aggregate(
            self._sessions_within(messages), F.min(F.unix_seconds("start_time"))
        )
        if min_start_s is None:
            return
        first_day = (min_start_s - self._max_gap_s) // DAY_S
        load_id = self.load_id(batch_id)
        stored_sessions = self._table.read(
            [day for day in self._table.partitions() if day >= (first_day,)]
        )
        # Vector counts are summed, so skip a batch already written before a failure to avoid double counting.
        if stored_sessions.filter(F.col("load_id") == load_id).isEmpty():
            merged_sessions = self._merge(
                stored_sessions.filter(~F.col("superseded")).select(*self._COLUMNS),
                new_sessions,
            )
            end_day = epoch_period_index("end_time", DAY_S).cast("int")
            self._table.rewrite(
                merged_sessions.withColumns(
                    {"load_id": F.lit(load_id), "end_day": end_day}
                )
            )

    def read(self) -> DataFrame:
        return self._table.read().filter(~F.col("superseded")).select(*self._COLUMNS)

    def _sessions_within(self, messages: DataFrame) -> DataFrame:
        vectors = message_vectors(messages).filter(F.col("icao24").isNotNull())
        polls = vectors.groupBy("icao24", "fetch_time").agg(
            F.count("*").alias("vectors"),
            (F.count_if(is_airborne()) > 0).alias("ended_airborne"),
        )
        aggregations = {
            "vectors": (F.sum, F.col("vectors")),
            "ending": (F.max, F.struct("fetch_time", "ended_airborne")),
        }
        sessions = sessionize(
            polls,
            ["icao24"],
            "fetch_time",
            session_gap_cutoff("fetch_time", self._max_gap_s),
            aggregations,
        )
        return sessions.select("*", "ending.ended_airborne").select(*self._COLUMNS)

    def _merge(self, stored_sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``max_gap_s`` apart.

        Each input has at most one session per aircraft in any ``max_gap_s`` interval.
        """
        sessions = stored_sessions.withColumn("was_stored", F.lit(True)).union(
            new_sessions.withColumn("was_stored", F.lit(False))
        )
        aircraft_window = Window.partitionBy("icao24").orderBy(
            "start_time", "was_stored"
        )
        prev_max_end = F.max("end_time").over(
            aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = F.when(
            seconds_between(prev_max_end, "start_time") <= self._max_gap_s, 0
        ).otherwise(1)
        session_groups = sessions.withColumn("opens", starts_session).withColumn(
            "run", F.sum("opens").over(aircraft_window)
        )
        current_sessions = session_groups.groupBy("icao24", "run").agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("vectors").alias("vectors"),
            F.max(F.struct("end_time", "ended_airborne"))["ended_airborne"].alias(
                "ended_airborne"
            ),
            F.lit(False).alias("superseded"),
        )
        is_merged = F.count("*").over(Window.partitionBy("icao24", "run")) > 1
        superseded_sessions = session_groups.withColumn(
            "superseded", F.col("was_stored") & is_merged
        ).filter("superseded")
        return current_sessions.unionByName(
            superseded_sessions.select(*current_sessions.columns)
        )
