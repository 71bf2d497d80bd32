"""Queries for landing, validating, decoding and loading snapshots, and for monitoring ingestion."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.clock import hour_range
from skytally.operators import monitoring, snapshots
from skytally.plans import backfill, ingest
from skytally.plans.archive import LandingArchive
from skytally.plans.unattended import UnattendedLoad
from skytally.queries import shared_sql as sql
from skytally.queries.staging import stage_flight_table, stage_landing
from skytally.sources import landing
from skytally.sources.dataset import read_flights, read_table
from skytally.sources.flight_table import flight_table
from skytally.workspace import scratch_folder

_IN_REACH = "abs(date_diff('hour', date_trunc('hour', landed_at), date_trunc('hour', fetch_time))) <= 1"
# Simulated outages that fail the first attempt to load the 06:00 hour and both attempts for the 09:00 hour.
_OUTAGES = [
    datetime(2025, 4, 11, *hour_minute, tzinfo=timezone.utc)
    for hour_minute in ((7, 15), (10, 15), (10, 20))
]


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.parse_snapshots(
        read_table(spark, data_dir, "landing_files"), "body"
    )


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each poll response verbatim to hourly folders, then read back and list the files."""
    return ingest.list_landed(spark, stage_landing(spark, data_dir))


LAND_SNAPSHOTS_SQL = """
SELECT file_id, strftime(timezone('UTC', landed_at), '%Y/%m/%d/%H/states_%Y%m%d_%H%M%S_') || file_id || '.json' AS path,
       strlen(body) AS size_bytes, sha256(body) AS body_sha256
FROM landing_files"""


def archive_landing(
    spark: SparkSession, data_dir: str, cut_off: datetime = datetime(2025, 4, 12)
) -> DataFrame:
    """Pack files landed before the cutoff into daily archives, then list both archived and remaining files."""
    landing_root = stage_landing(spark, data_dir)
    archive = LandingArchive(spark, scratch_folder(spark, "archive"))
    archive.pack(landing_root, cut_off)
    return ingest.describe_files(
        archive.read().unionByName(
            landing.read_files(spark, landing_root), allowMissingColumns=True
        )
    )


ARCHIVE_LANDING_SQL = f"""
SELECT file_id, path, if(path < '2025/04/12', strptime(path[:10], '%Y/%m/%d')::DATE, NULL) AS archive_date,
       size_bytes, body_sha256
FROM ({LAND_SNAPSHOTS_SQL})"""


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each valid landing file with its fetch time and state vector count."""
    parsed_df = ingest.read_snapshots(spark, stage_landing(spark, data_dir))
    return snapshots.describe_snapshots(parsed_df, "content", [landing.file_id()])


SNAPSHOT_SCAN_SQL = f"""WITH {sql.POLLS}
SELECT file_id, {sql.epoch_to_timestamp('"time"')} AS fetch_time, coalesce(len(states), 0)::INT AS state_count,
       CASE WHEN state_count > 0 THEN 'aircraft' WHEN json_exists(body, '$.states') THEN 'no_aircraft'
            ELSE 'no_field' END AS content
FROM polls WHERE reason IS NULL"""


def snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing files, then read them back with their feed and rejection reason."""
    files_df = landing.read_files(spark, stage_landing(spark, data_dir))
    quarantine_dir = scratch_folder(spark, "quarantine")
    with ingest.screened(files_df, quarantine_dir) as parsed_df:
        ingest.count_load(parsed_df).require_snapshots()
    body = F.col("content").cast("string").alias("body")
    quarantined_df = ingest.read_quarantine(spark, quarantine_dir).select(
        landing.file_id(), "reason", body
    )
    return (
        read_table(spark, data_dir, "landing_files")
        .drop("body")
        .join(quarantined_df, "file_id")
    )


SNAPSHOT_QUARANTINE_SQL = f"""WITH {sql.POLLS}
SELECT file_id, feed_id, landed_at, reason, body FROM polls WHERE reason IS NOT NULL"""


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode snapshots into one row per raw state vector, for inspecting values before type conversion."""
    return snapshots.explode_states(
        read_table(spark, data_dir, "raw_snapshots"), ["snapshot_id"]
    )


EXPLODE_STATES_SQL = f"""
SELECT snapshot_id, (generate_subscripts(states, 1) - 1)::INT AS vector_index,
       {sql.epoch_to_timestamp('"time"')} AS fetch_time, unnest(states) AS vector
FROM raw_snapshots WHERE fetch_time IS NOT NULL"""


def decode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode positional string vectors into typed flight rows with partition columns."""
    return snapshots.decode_states(
        read_table(spark, data_dir, "raw_snapshots"), ["snapshot_id"]
    )


DECODE_STATES_SQL = (
    f"WITH {sql.REFETCHED} SELECT *, {sql.PARTITION_EXPRS} FROM refetched"
)


def vector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the three epoch time fields of each state vector, converted to timestamps."""
    timestamp_columns = ["fetch_time", "time_position", "last_contact"]
    return decode_states(spark, data_dir).select(
        "snapshot_id", "vector_index", *timestamp_columns
    )


VECTOR_TIMES_SQL = f"""WITH {sql.REFETCHED}
SELECT snapshot_id, vector_index, fetch_time, time_position, last_contact FROM refetched"""


def partition_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month, day and hour partition columns to each flight row."""
    return snapshots.with_partition_columns(read_flights(spark, data_dir))


PARTITION_COLUMNS_SQL = (
    f"WITH {sql.FLIGHTS} SELECT *, {sql.PARTITION_EXPRS} FROM flights"
)


def process_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main batch job: load the entire landing area into a new flight table and return the table."""
    table_dir = scratch_folder(spark, "flights")
    ingest.process_landing(spark, stage_landing(spark, data_dir), table_dir)
    return flight_table(spark, table_dir).read()


PROCESS_LANDING_SQL = f"WITH {sql.LANDED} SELECT {sql.STATE_SELECT_LIST}, {sql.PARTITION_EXPRS} FROM landed"


def process_hour(
    spark: SparkSession, data_dir: str, hour: datetime = datetime(2025, 4, 11, 6)
) -> DataFrame:
    """Run the scheduled job: load one hour into the existing flight table and return the full table."""
    table_dir = stage_flight_table(spark, data_dir)
    ingest.process_hour(spark, stage_landing(spark, data_dir), table_dir, hour)
    return flight_table(spark, table_dir).read()


PROCESS_HOUR_SQL = f"""WITH {sql.FLIGHTS}, {sql.LANDED}, loaded AS (
    SELECT {sql.STATE_SELECT_LIST} FROM landed WHERE date_trunc('hour', fetch_time) = '2025-04-11 06:00' AND {_IN_REACH})
SELECT *, {sql.PARTITION_EXPRS} FROM (
    FROM loaded UNION ALL
    FROM flights WHERE date_trunc('hour', fetch_time) NOT IN (SELECT {sql.HOUR_EXPR} FROM loaded))"""


def scheduled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled hourly loads with simulated storage outages and report rows written and missed per run."""
    landing_root = stage_landing(spark, data_dir)
    job = UnattendedLoad(
        spark,
        landing_root,
        scratch_folder(spark, "flights"),
        scratch_folder(spark, "log"),
    )
    landed_hours = landing.list_landed_hours(spark, landing_root)
    return job.replay(
        landed_hours and hour_range(landed_hours[0], landed_hours[-1]), _OUTAGES
    )


SCHEDULED_LOADS_SQL = f"""WITH {sql.LANDED}, runs AS (
    SELECT heure, heure = '2025-04-11 09:00' OR coalesce(
               (SELECT bool_and(reason IS NOT NULL) FROM polls WHERE date_trunc('hour', landed_at) = heure), false
           ) AS failed
    FROM (SELECT unnest(generate_series(date_trunc('hour', min(landed_at)), max(landed_at), INTERVAL 1 HOUR)) AS heure
          FROM polls)
), counted AS (
    SELECT heure, attempts, failed, count(fetch_time) AS vectors, count(fetch_time) FILTER (
               NOT failed AND landed_at >= heure - INTERVAL 1 HOUR AND landed_at < heure + to_minutes(70 + 5 * attempts)
           ) AS state_rows
    FROM (SELECT *, if(failed OR heure = '2025-04-11 06:00', 2, 1) AS attempts FROM runs)
    LEFT JOIN landed ON date_trunc('hour', fetch_time) = heure GROUP BY heure, attempts, failed)
SELECT heure, attempts, CASE WHEN failed THEN 'failed' WHEN state_rows = 0 THEN 'empty' ELSE 'written' END AS status,
       state_rows, vectors - state_rows AS missed_vectors
FROM counted"""


def backfill_range(
    spark: SparkSession,
    data_dir: str,
    first_hour: datetime = datetime(2025, 4, 11, 0),
    last_hour: datetime = datetime(2025, 4, 11, 23),
) -> DataFrame:
    """Backfill a range of hours into the existing flight table and report each hour's status."""
    landing_root = stage_landing(spark, data_dir)
    table_dir = stage_flight_table(spark, data_dir)
    return backfill.backfill_range(
        spark, landing_root, table_dir, first_hour, last_hour
    )


BACKFILL_RANGE_SQL = f"""WITH {sql.FLIGHTS}, {sql.LANDED}, counted AS (
    SELECT heure,
        (SELECT count(*) FROM polls WHERE date_trunc('hour', landed_at) = heure) AS files,
        (SELECT count(reason) FROM polls WHERE date_trunc('hour', landed_at) = heure) AS bad_files,
        (SELECT count(*) FROM flights WHERE date_trunc('hour', fetch_time) = heure) AS rows_before,
        (SELECT count(*) FROM landed WHERE date_trunc('hour', fetch_time) = heure AND {_IN_REACH}) AS new_rows
    FROM range(TIMESTAMP '2025-04-11', TIMESTAMP '2025-04-12', INTERVAL 1 HOUR) AS hours(heure))
SELECT heure, files, bad_files,
       CASE WHEN files = 0 THEN 'skipped' WHEN bad_files = files THEN 'failed' WHEN new_rows = 0 THEN 'empty'
            ELSE 'written' END AS status,
       rows_before, if(status = 'written', new_rows, rows_before) AS rows_after
FROM counted"""


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the flight table in two backfill runs, the second resuming from the first's checkpoint."""
    landing_root = stage_landing(spark, data_dir)
    table_dir = scratch_folder(spark, "flights")
    progress_dir = scratch_folder(spark, "progress")
    first_run_hours = len(landing.list_landed_hours(spark, landing_root)) // 2
    backfill.resume_backfill(
        spark, landing_root, table_dir, progress_dir, max_hours=first_run_hours
    )
    backfill.resume_backfill(spark, landing_root, table_dir, progress_dir)
    return flight_table(spark, table_dir).read()


BACKFILL_RESUME_SQL = f"""WITH {sql.LANDED}
SELECT {sql.STATE_SELECT_LIST}, {sql.PARTITION_EXPRS} FROM landed
WHERE {_IN_REACH}
  AND date_trunc('hour', fetch_time) IN (SELECT date_trunc('hour', landed_at) FROM polls WHERE reason IS NULL)"""


def landing_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: load landing files into the partitioned flight table and compute hourly KPIs."""
    return ingest.landing_to_kpis(
        spark, stage_landing(spark, data_dir), scratch_folder(spark, "flights")
    )


LANDING_TO_KPIS_SQL = f"""WITH {sql.LANDED}
SELECT {sql.HOUR_EXPR}, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR},
       count(DISTINCT nullif(origin_country, '')) AS countries, {sql.AVG_METRICS_EXPRS},
       count(DISTINCT icao24) FILTER ({sql.IN_HOME_ZONE}) AS nombre_avions_uniques_zone_tls
FROM landed GROUP BY ALL"""


def landing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map landing hours to table partition hours and flag snapshots outside the hourly load's read window."""
    return monitoring.landing_hours(_read_polls(spark, data_dir))


LANDING_HOURS_SQL = f"""WITH {sql.POLLS}
SELECT landing_hour, fetch_hour, strftime(landing_hour, '%Y/%m/%d/%H') AS folder, count(*) AS files,
       coalesce(sum(len(states)), 0)::BIGINT AS vectors, max(floor(epoch(landed_at))::BIGINT - "time") AS max_lag_s,
       abs({sql.diff_seconds("fetch_hour", "landing_hour")}) > 3600 AS out_of_reach
FROM (SELECT *, date_trunc('hour', landed_at) AS landing_hour, date_trunc('hour', {sql.epoch_to_timestamp('"time"')}) AS fetch_hour
      FROM polls WHERE reason IS NULL)
GROUP BY landing_hour, fetch_hour"""


def vector_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and unconvertible values per state vector field to detect source schema drift."""
    return monitoring.vector_field_profile(read_table(spark, data_dir, "raw_snapshots"))


VECTOR_FIELD_PROFILE_SQL = f"""WITH vectors AS (SELECT unnest(states) AS v FROM raw_snapshots),
places AS (SELECT unnest(range(greatest(17, max(len(v)))))::INT AS field_index FROM vectors),
verdicts AS (
    SELECT field_index, v[field_index + 1] AS item, CASE
        WHEN field_index >= coalesce(len(v), 0) THEN 'missing'
        WHEN item IS NULL THEN 'null'
        WHEN field_index IN (3, 4) AND {sql.epoch_to_timestamp(sql.number("item"))} IS NULL
          OR field_index IN (5, 6, 7, 9, 10, 11, 13) AND {sql.number("item")} IS NULL
          OR field_index IN (8, 15) AND {sql.parse_boolean("item")} IS NULL
          OR field_index = 16 AND try_cast(trunc({sql.number("item")}) AS INT) IS NULL THEN 'lost'
        ELSE 'usable' END AS verdict
    FROM (SELECT v, unnest((SELECT list(field_index) FROM places)) AS field_index FROM vectors))
SELECT field_index, count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'null') AS null_values, count(*) FILTER (verdict = 'lost') AS unconvertible,
       count(*) FILTER (verdict = 'usable') AS usable
FROM places LEFT JOIN verdicts USING (field_index) GROUP BY ALL"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ingestion feed's invalid responses, empty responses and positions outside its bounding box."""
    return monitoring.feed_health(
        _read_polls(spark, data_dir), read_table(spark, data_dir, "ingest_feeds")
    )


FEED_HEALTH_SQL = f"""WITH {sql.LANDED}, strays AS (
    SELECT feed_id FROM landed LEFT JOIN ingest_feeds USING (feed_id)
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
      AND NOT (latitude BETWEEN coalesce(lat_min, 43.4) AND coalesce(lat_max, 43.8)
               AND longitude BETWEEN coalesce(lon_min, 1.2) AND coalesce(lon_max, 1.7)))
SELECT f.feed_id, count(file_id) AS files, count(reason) AS bad_files,
       count("time") FILTER (coalesce(len(states), 0) = 0) AS quiet_files,
       coalesce(sum(len(states)), 0)::BIGINT AS vectors,
       (SELECT count(*) FROM strays WHERE strays.feed_id = f.feed_id) AS outside_box,
       max(landed_at) FILTER (reason IS NULL) AS last_good_at
FROM (FROM polls FULL JOIN ingest_feeds USING (feed_id)) f GROUP BY f.feed_id"""


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings exclusive to each feed to identify redundant feeds that could be disabled."""
    return monitoring.feed_overlap(_read_polls(spark, data_dir))


FEED_OVERLAP_SQL = f"""WITH {sql.LANDED}
SELECT feed_id, count(*) AS sightings, count(*) FILTER (len(feeds) = 1) AS exclusive_sightings,
       avg(len(feeds)) AS mean_feeds
FROM (SELECT feeds, unnest(feeds) AS feed_id FROM (
    SELECT list(DISTINCT feed_id) AS feeds FROM landed WHERE icao24 IS NOT NULL
    GROUP BY icao24, time_bucket(INTERVAL 10 MINUTE, fetch_time + INTERVAL 5 MINUTE)))
GROUP BY ALL"""


def message_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message queue metrics: redeliveries, invalid payloads and delays."""
    return monitoring.message_delays(read_table(spark, data_dir, "state_messages"))


MESSAGE_DELAYS_SQL = f"""WITH {sql.PUSHED}
SELECT date_trunc('hour', published_at) AS heure, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
       count(reason) AS bad_messages, count(*) FILTER (delay_s < 0) AS ahead_of_time,
       count(*) FILTER (delay_s > 60) AS over_1_minute, count(*) FILTER (delay_s > 900) AS over_15_minutes,
       count(*) FILTER (delay_s > 3600) AS over_1_hour, max(delay_s) AS max_delay_s
FROM (SELECT *, floor(epoch(published_at))::BIGINT - "time" AS delay_s FROM messages)
JOIN (SELECT message_id, count(*) AS copies FROM state_messages GROUP BY ALL) USING (message_id)
GROUP BY ALL"""


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the ten-minute polling schedule during which a feed landed no valid snapshot."""
    return monitoring.poll_gaps(_read_polls(spark, data_dir))


POLL_GAPS_SQL = f"""WITH {sql.POLLS}
SELECT feed_id, lag(gap_end) OVER (PARTITION BY feed_id ORDER BY gap_end) AS gap_start, gap_end,
       ({sql.diff_seconds("gap_start", "gap_end")} + 300) // 600 - 1 AS missed_polls
FROM (SELECT DISTINCT feed_id, date_trunc('second', landed_at) AS gap_end FROM polls WHERE reason IS NULL)
QUALIFY {sql.diff_seconds("gap_start", "gap_end")} >= 900"""


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed snapshots with the flight table by hour to find the hours that need a backfill."""
    return monitoring.reconcile_landing(
        _read_polls(spark, data_dir), read_flights(spark, data_dir)
    )


RECONCILE_LANDING_SQL = f"""WITH {sql.FLIGHTS}, {sql.LANDED}
SELECT {sql.HOUR_EXPR}, count(l + t) AS in_both, count(l) - in_both AS only_landed,
       count(t) - in_both AS only_in_table, only_landed > 0 AS needs_backfill
FROM (SELECT DISTINCT fetch_time, icao24, 1 AS l FROM landed)
FULL JOIN (SELECT DISTINCT fetch_time, icao24, 1 AS t FROM flights) USING (fetch_time, icao24)
WHERE icao24 IS NOT NULL GROUP BY heure"""
