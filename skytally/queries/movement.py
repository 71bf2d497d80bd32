"""Aircraft movement queries: trajectory legs, flight segments, track lines, encounters and emergencies."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import conflicts, despike, encounters, simplify, tracks
from skytally.queries import shared_sql as sql
from skytally.sources import geojson
from skytally.sources.dataset import read_flights
from skytally.workspace import scratch_folder


def trajectory_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute elapsed time, distance, implied speed and climb rate between consecutive trajectory points."""
    return tracks.trajectory_legs(read_flights(spark, data_dir))


TRAJECTORY_LEGS_SQL = f"""WITH {sql.POINTS_WITH_PREVIOUS}
SELECT icao24, time_position, prev_time_position, elapsed_s, {sql.distance("prev_", "")} AS distance_m,
       distance_m / elapsed_s AS speed_mps, (baro_altitude - prev_baro_altitude) / elapsed_s AS climb_mps
FROM steps WHERE elapsed_s IS NOT NULL"""


def flight_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each aircraft's position history into flights and return one summary row per flight."""
    return tracks.flight_segments(read_flights(spark, data_dir))


FLIGHT_SEGMENTS_SQL = f"""WITH {sql.FLIGHT_POINTS}
SELECT icao24, callsign, min(time_position) AS start_time, max(time_position) AS end_time, count(*) AS points,
       coalesce(sum({sql.distance("prev_", "")}), 0) AS distance_m, max(baro_altitude) AS max_altitude_m
FROM (SELECT *, lag(longitude) OVER w AS prev_longitude, lag(latitude) OVER w AS prev_latitude
      FROM flight_points WINDOW w AS (PARTITION BY icao24, callsign, run ORDER BY time_position))
GROUP BY icao24, callsign, run"""


def track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each flight as a GeoJSON LineString, partitioned by start date, and read the features back."""
    output_dir = scratch_folder(spark, "lines")
    geojson.write_line_features(
        tracks.track_lines(read_flights(spark, data_dir)), output_dir
    )
    return geojson.read_line_features(spark, output_dir)


TRACK_LINES_SQL = f"""WITH {sql.FLIGHT_POINTS}
SELECT icao24, callsign, min(time_position) AS start_time, max(time_position) AS end_time,
       list([longitude, latitude] ORDER BY time_position) AS coordinates
FROM flight_points GROUP BY icao24, callsign, run HAVING count(*) > 1"""


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular position reports onto a common five-minute time grid."""
    return tracks.resample_tracks(read_flights(spark, data_dir))


RESAMPLE_TRACKS_SQL = f"""WITH {sql.POINTS_WITH_PREVIOUS}
SELECT icao24, time_position AS grid_time, longitude, latitude, baro_altitude, false AS interpolated
FROM steps WHERE epoch(time_position) % 300 = 0
UNION ALL
SELECT icao24, tick, prev_longitude + (longitude - prev_longitude) * part,
       prev_latitude + (latitude - prev_latitude) * part,
       prev_baro_altitude + (baro_altitude - prev_baro_altitude) * part, true
FROM (SELECT *, {sql.diff_seconds("prev_time_position", "tick")} / elapsed_s AS part FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, prev_time_position), time_position, INTERVAL 5 MINUTE)) tick
    FROM steps WHERE elapsed_s <= 1800))
WHERE part > 0"""


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each flight's track for map display while preserving its shape."""
    return simplify.simplify_tracks(read_flights(spark, data_dir))


FLIGHT_POINT_LISTS_SQL = f"""WITH {sql.FLIGHT_POINTS}
SELECT list(struct_pack(icao24, time_position, longitude, latitude) ORDER BY time_position) AS points
FROM flight_points GROUP BY icao24, callsign, run"""


def despike_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight points, flagging outliers that imply an impossible speed from the last accepted point."""
    return despike.despike_tracks(read_flights(spark, data_dir))


DESPIKE_TRACKS_SQL = f"""WITH RECURSIVE {sql.FLIGHT_POINTS}, numbered AS (
    SELECT icao24, callsign, run, row_number() OVER (PARTITION BY icao24, callsign, run ORDER BY time_position) AS n,
           time_position, longitude, latitude
    FROM flight_points
), walk AS (
    SELECT *, NULL::DOUBLE AS speed_mps, struct_pack(time_position, longitude, latitude) AS good
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT p.*, {sql.distance("w.good.", "p.")} / {sql.diff_seconds("w.good.time_position", "p.time_position")} AS needed,
           if(needed <= 400, struct_pack(p.time_position, p.longitude, p.latitude), w.good)
    FROM walk w JOIN numbered p ON (p.icao24, p.callsign, p.run, p.n) = (w.icao24, w.callsign, w.run, w.n + 1))
SELECT icao24, callsign, time_position, longitude, latitude, speed_mps, coalesce(speed_mps <= 400, true) AS accepted
FROM walk"""


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which an aircraft transmitted an emergency squawk code."""
    return tracks.emergency_episodes(read_flights(spark, data_dir))


EMERGENCY_EPISODES_SQL = f"""WITH {sql.FLIGHTS},
    alarms AS (FROM flights WHERE icao24 IS NOT NULL AND squawk IN ('7500', '7600', '7700'))
SELECT icao24, squawk, min(fetch_time) AS start_time, max(fetch_time) AS end_time,
       count(DISTINCT fetch_time) AS snapshots, min(baro_altitude) AS min_altitude_m
FROM ({sql.number_runs("alarms", "icao24, squawk", "fetch_time", 1800)}) GROUP BY icao24, squawk, run"""


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ICAO addresses used by multiple transponders at once, which distort counts and trajectories."""
    return conflicts.find_shared_addresses(read_flights(spark, data_dir))


SHARED_ADDRESSES_SQL = f"""WITH {sql.FLIGHTS}, fixes AS (FROM flights WHERE {sql.HAS_POSITION})
SELECT icao24, count(*) AS snapshots, count(*) FILTER (apart) AS conflicts,
       min(fetch_time) FILTER (apart) AS first_conflict, max(fetch_time) FILTER (apart) AS last_conflict
FROM (SELECT icao24, fetch_time, max({sql.distance("a.", "b.")}) > 100000 AS apart
      FROM fixes a JOIN fixes b USING (icao24, fetch_time) GROUP BY ALL)
GROUP BY icao24 HAVING conflicts > 0"""

_CLOSE_PAIRS = f"""{sql.FLIGHTS}, fixes AS (FROM flights WHERE NOT on_ground AND {sql.HAS_POSITION}), pairs AS (
    SELECT fetch_time, a.icao24 AS icao24_a, b.icao24 AS icao24_b, {sql.distance("a.", "b.")} AS across,
           abs(a.baro_altitude - b.baro_altitude) AS above
    FROM fixes a JOIN fixes b USING (fetch_time) WHERE a.icao24 != b.icao24 AND above < 300 AND across <= 9260)"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft in close proximity within the same snapshot."""
    return encounters.close_encounters(read_flights(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""WITH {_CLOSE_PAIRS}
SELECT fetch_time, icao24_a, icao24_b, min(across) AS distance_m, min(above) AS vertical_m
FROM pairs WHERE icao24_a < icao24_b GROUP BY ALL"""


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of nearby aircraft per snapshot to identify formations and congested airspace."""
    return encounters.find_encounter_groups(read_flights(spark, data_dir))


ENCOUNTER_GROUPS_SQL = f"""WITH RECURSIVE {_CLOSE_PAIRS}, reached AS (
    SELECT fetch_time, icao24_a AS icao24, icao24_a AS other FROM pairs
    UNION
    SELECT r.fetch_time, r.icao24, p.icao24_b
    FROM reached r JOIN pairs p ON p.fetch_time = r.fetch_time AND p.icao24_a = r.other)
SELECT fetch_time, icao24, min(other) AS group_leader, count(*) AS group_size FROM reached GROUP BY ALL"""
