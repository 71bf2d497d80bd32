"""Flight table maintenance queries: catalog registration, corrections, compaction and data quality checks."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import utc_timestamp_lit, epoch_period_index
from skytally.functions.fields import (
    POLL_INTERVAL_S,
    state_rows,
    count_distinct_aircraft,
)
from skytally.operators import tracks
from skytally.operators.filters import filter_by_fetch_time
from skytally.operators.snapshots import with_partition_columns
from skytally.plans import maintenance, published, reports
from skytally.queries import shared_sql as sql
from skytally.queries.staging import stage_flight_table
from skytally.schema import PARTITION_COLUMNS
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.flight_table import (
    define_external_table,
    discover_partitions,
    flight_table,
)
from skytally.sources.folders import small_file_settings
from skytally.workspace import scratch_folder


def _partition_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return (
        flight_table(spark, table_dir)
        .read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(state_rows(), count_distinct_aircraft())
    )


def flight_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 31, 21, 30),
    end: datetime = datetime(2025, 4, 1, 6, 15),
    defined_at: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Read a time range from an external table, discovering partitions written after the table was defined."""
    flights_df = with_partition_columns(read_flights(spark, data_dir))
    table_name = f"flight_data_{uuid.uuid4().hex}"
    table = flight_table(spark, scratch_folder(spark, "flights"))
    is_before_cutoff = F.col("fetch_time") < utc_timestamp_lit(defined_at)
    table.overwrite(flights_df.filter(is_before_cutoff))
    define_external_table(spark, table_name, table.folder.path)
    table.overwrite(flights_df.filter(~is_before_cutoff))
    discover_partitions(spark, table_name)
    return filter_by_fetch_time(spark.table(table_name), start, end)


FLIGHT_SCAN_SQL = f"""WITH {sql.FLIGHTS}
SELECT *, {sql.PARTITION_EXPRS} FROM flights WHERE fetch_time >= '2025-03-31 21:30' AND fetch_time < '2025-04-01 06:15'"""


def reopen_dataset(
    spark: SparkSession, data_dir: str, published_at: datetime = datetime(2025, 4, 8)
) -> DataFrame:
    """Publish a dataset and count each object's rows from a new session, before and after appending later hours."""
    flights_df = with_partition_columns(read_flights(spark, data_dir))
    is_before_cutoff = F.col("fetch_time") < utc_timestamp_lit(published_at)
    table = flight_table(spark, scratch_folder(spark, "flights"))
    dataset_dir = scratch_folder(spark, "dataset")

    def list_objects_in_new_session() -> list[tuple[str, str, str, int]]:
        session = spark.newSession()
        with small_file_settings(session):
            objects = published.open_dataset(session, dataset_dir)
            return [
                (*obj, session.sql(f"SELECT * FROM {obj.name}").count())
                for obj in objects
            ]

    table.overwrite(flights_df.filter(is_before_cutoff))
    published.publish_dataset(spark, dataset_dir, table.folder.path)
    objects_before = list_objects_in_new_session()
    table.append_once(flights_df.filter(~is_before_cutoff), "later")
    rows = [
        (*after[:3], before[3], after[3])
        for before, after in zip(objects_before, list_objects_in_new_session())
    ]
    schema = "object_name string, object_kind string, description string, rows_before bigint, rows_after bigint"
    return spark.createDataFrame(rows, schema)


def partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hourly partitions covered by refetched snapshots, then read back totals for all partitions."""
    table_dir = stage_flight_table(spark, data_dir)
    rewritten_hours = maintenance.overwrite_hours(
        read_table(spark, data_dir, "raw_snapshots"), table_dir
    )
    is_rewritten = F.concat_ws("/", *PARTITION_COLUMNS).isin(
        ["/".join(map(str, hour)) for hour in rewritten_hours]
    )
    return _partition_totals(spark, table_dir).select(
        *PARTITION_COLUMNS,
        is_rewritten.alias("rewritten"),
        "state_rows",
        "nombre_avions_uniques",
    )


PARTITION_OVERWRITE_SQL = f"""WITH {sql.FLIGHTS}, {sql.REFETCHED}
SELECT {sql.PARTITION_EXPRS}, rewritten, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR} FROM (
    SELECT fetch_time, icao24, true AS rewritten FROM refetched UNION ALL
    SELECT fetch_time, icao24, false FROM flights
    WHERE date_trunc('hour', fetch_time) NOT IN (SELECT {sql.HOUR_EXPR} FROM refetched))
GROUP BY ALL"""


def merge_refetched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected state vectors into the flight table and return the full table."""
    table_dir = stage_flight_table(spark, data_dir)
    maintenance.merge_refetched(read_table(spark, data_dir, "raw_snapshots"), table_dir)
    return flight_table(spark, table_dir).read()


MERGE_REFETCHED_STATES_SQL = f"""WITH {sql.FLIGHTS}, {sql.REFETCHED}, winners AS (
    SELECT {sql.STATE_SELECT_LIST} FROM refetched WHERE icao24 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_time, icao24 ORDER BY snapshot_id DESC, vector_index DESC) = 1)
SELECT *, {sql.PARTITION_EXPRS}
FROM (FROM winners UNION ALL SELECT flights.* FROM flights ANTI JOIN winners USING (fetch_time, icao24))"""


def refresh_hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly KPIs, append the refetched snapshots, and recompute only the affected hours."""
    table_dir = stage_flight_table(spark, data_dir)
    kpi_dir = scratch_folder(spark, "kpis")
    reports.store_hourly_kpis(read_flights(spark, data_dir), kpi_dir)
    late_snapshots_df = read_table(spark, data_dir, "raw_snapshots")
    return reports.add_late_snapshots(
        late_snapshots_df, table_dir, kpi_dir, load_id="refetched"
    ).read()


REFRESH_HOURLY_KPIS_SQL = f"""WITH {sql.FLIGHTS}, {sql.REFETCHED}
SELECT {sql.HOUR_EXPR}, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR}, {sql.AVG_METRICS_EXPRS}, bool_or(late) AS refreshed
FROM (SELECT *, false AS late FROM flights UNION ALL SELECT {sql.STATE_SELECT_LIST}, true FROM refetched) GROUP BY ALL"""


def dedupe_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reports repeated across snapshots, keeping one row per aircraft and position time."""
    return tracks.dedupe_positions(read_flights(spark, data_dir))


DEDUPE_POSITIONS_SQL = f"""WITH {sql.POINTS}
SELECT * FROM points JOIN (
    SELECT icao24, time_position, count(*) AS copies, max(fetch_time) AS last_fetch_time
    FROM flights WHERE {sql.HAS_POSITION} GROUP BY ALL) USING (icao24, time_position)"""


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flight table with one file per poll, compact it, and return totals and file counts per partition."""
    table_dir = scratch_folder(spark, "flights")
    num_partitions = max(6, spark.sparkContext.defaultParallelism)
    partition_id = F.pmod(
        epoch_period_index("fetch_time", POLL_INTERVAL_S), num_partitions
    ).cast("int")
    flights_df = with_partition_columns(read_flights(spark, data_dir))
    flight_table(spark, table_dir).overwrite(
        flights_df, lambda df: df.repartitionById(num_partitions, partition_id)
    )
    file_counts_df = maintenance.compact(spark, table_dir)
    return _partition_totals(spark, table_dir).join(
        file_counts_df, list(PARTITION_COLUMNS)
    )


COMPACT_PARTITIONS_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.PARTITION_EXPRS}, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR},
       count(DISTINCT minute(fetch_time) // 10)::INT AS files_before, 1 AS files_after
FROM flights GROUP BY ALL"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly counts of missing keys, out-of-range positions, future contact times and duplicates."""
    return reports.store_quality_report(
        read_flights(spark, data_dir), scratch_folder(spark, "quality")
    ).read()


_CHECKED = f"""{sql.FLIGHTS}, checked AS (
    SELECT *, {sql.NORMALIZED_ADDRESS} IS NULL AS no_key, abs(latitude) > 90 OR abs(longitude) > 180 AS off_map,
           last_contact > fetch_time AS in_future,
           row_number() OVER (PARTITION BY icao24, time_position, fetch_time ORDER BY {sql.TABLE_ORDER}) > 1 AS again
    FROM flights)"""

QUALITY_REPORT_SQL = f"""WITH {_CHECKED}
SELECT {sql.HOUR_EXPR}, count(*) AS state_rows, count(*) FILTER (no_key) AS missing_key,
       count(*) FILTER (off_map) AS bad_position, count(*) FILTER (in_future) AS future_contact,
       count(*) FILTER (again) AS repeated_vectors,
       missing_key + bad_position + future_contact + repeated_vectors = 0 AS passed
FROM checked GROUP BY heure"""


def quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flight table into accepted and quarantined rows, and return the quarantined rows with reasons."""
    split = reports.QualitySplit(spark, scratch_folder(spark, "checked"))
    split.store(read_flights(spark, data_dir))
    return split.quarantined()


QUALITY_SPLIT_SQL = f"""WITH {_CHECKED}
SELECT {sql.STATE_SELECT_LIST}, concat_ws(',', if(no_key, 'missing_key', NULL), if(off_map, 'bad_position', NULL),
                              if(in_future, 'future_contact', NULL), if(again, 'repeated_vector', NULL)) AS reasons
FROM checked WHERE reasons != ''"""
