"""Queries for traffic in airspace zones and at airports."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import airports, trips, zone_traffic
from skytally.operators.zone_checks import validate_zones, report_invalid_zones
from skytally.plans.reports import store_trip_logbook
from skytally.queries import shared_sql as sql
from skytally.sources.dataset import read_flights, read_table, read_zones
from skytally.workspace import scratch_folder


def zone_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each zone's polygon and return its vertex count or the reason it is invalid."""
    return validate_zones(read_zones(spark, data_dir))


def zones_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft per zone and hour, and write invalid zones to a report."""
    zones = read_zones(spark, data_dir)
    report_invalid_zones(zones, scratch_folder(spark, "unusable_zones"))
    return zone_traffic.zones_hourly(read_flights(spark, data_dir), zones)


_IN_ZONES = f"""{sql.FLIGHTS}, {sql.ZONES},
    in_zones AS (FROM ({sql.join_zones("flights")}) JOIN airspace_zones USING (zone_id))"""

ZONES_HOURLY_SQL = f"""WITH {_IN_ZONES}
SELECT zone_id, zone_name, {sql.HOUR_EXPR}, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR} FROM in_zones GROUP BY ALL"""


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's zone visits with entry, exit and dwell times."""
    return zone_traffic.zone_visits(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


ZONE_VISITS_SQL = f"""WITH {sql.POINTS}, {sql.ZONES}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY time_position) AS n
    FROM ({sql.number_runs("points", "icao24", "time_position", 1800)}))
SELECT zone_id, icao24, min(time_position) AS entered_at, max(time_position) AS left_at,
       {sql.diff_seconds("entered_at", "left_at")} AS dwell_s, count(*) AS points
FROM (SELECT *, n - row_number() OVER (PARTITION BY zone_id, icao24 ORDER BY n) AS points_outside
      FROM ({sql.join_zones("numbered")}))
GROUP BY zone_id, icao24, run, points_outside"""


def zone_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft whose tracks intersect each zone per day, including crossings between two polls."""
    return zone_traffic.zone_crossings(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


def _unit_vector_sql(prefix: str) -> str:
    lon = f"radians({prefix}longitude)"
    lat = f"radians({prefix}latitude)"
    return f"array_value(cos({lat}) * cos({lon}), cos({lat}) * sin({lon}), sin({lat}))"


ZONE_CROSSINGS_SQL = f"""WITH {sql.POINTS_WITH_PREVIOUS}, {sql.ZONES}, inside AS ({sql.join_zones("points")}),
legs AS (SELECT icao24, time_position, prev_time_position, prev_longitude, longitude,
                {_unit_vector_sql("prev_")} AS p, {_unit_vector_sql("")} AS q, array_cross_product(p, q) AS pq
         FROM steps WHERE elapsed_s <= 1800),
arcs AS (SELECT *, {_unit_vector_sql("a_")} AS a, {_unit_vector_sql("b_")} AS b, array_cross_product(a, b) AS ab FROM edges),
touches AS (
    SELECT zone_id, icao24, time_position, true AS seen FROM legs JOIN inside USING (icao24, time_position)
    UNION ALL
    SELECT zone_id, l.icao24, l.time_position, true
    FROM legs l JOIN inside i ON i.icao24 = l.icao24 AND i.time_position = l.prev_time_position
    UNION ALL
    SELECT zone_id, icao24, time_position, false FROM legs JOIN arcs
      ON least(prev_longitude, longitude) <= greatest(a_longitude, b_longitude)
     AND greatest(prev_longitude, longitude) >= least(a_longitude, b_longitude)
    WHERE abs(sign(array_dot_product(pq, a)) - sign(array_dot_product(pq, b))
              + sign(array_dot_product(ab, q)) - sign(array_dot_product(ab, p))) >= 3)
SELECT zone_id, time_position::DATE AS traffic_date, count(*) AS legs,
       count(*) FILTER (NOT seen) AS unseen_legs, {sql.UNIQUE_AIRCRAFT_EXPR}
FROM (SELECT zone_id, icao24, time_position, bool_or(seen) AS seen FROM touches GROUP BY ALL) GROUP BY ALL"""


def zone_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the distinct aircraft in each zone by category."""
    lookups = (
        read_table(spark, data_dir, name)
        for name in ("aircraft_register", "aircraft_types")
    )
    return zone_traffic.zone_fleet_mix(
        read_flights(spark, data_dir), read_zones(spark, data_dir), *lookups
    )


ZONE_FLEET_MIX_SQL = f"""WITH {_IN_ZONES}, {sql.CURRENT_RECORDS}
SELECT *, aircraft / sum(aircraft) OVER (PARTITION BY zone_id) AS share FROM (
    SELECT zone_id, coalesce(category, 'unknown') AS category, count(DISTINCT address) AS aircraft
    FROM (SELECT zone_id, {sql.NORMALIZED_ADDRESS} AS address FROM in_zones WHERE address IS NOT NULL)
    LEFT JOIN records USING (address) LEFT JOIN aircraft_types USING (type_code) GROUP BY ALL)"""


def night_overflights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise low-altitude flights over noise-sensitive zones per night, in local time."""
    return zone_traffic.night_overflights(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


NIGHT_OVERFLIGHTS_SQL = f"""WITH {_IN_ZONES}
SELECT zone_id, (wall_clock - INTERVAL 6 HOUR)::DATE AS night_of, count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR},
       min(baro_altitude) AS min_altitude_m
FROM (SELECT *, timezone('Europe/Paris', timezone('UTC', fetch_time)) AS wall_clock FROM in_zones)
WHERE zone_kind = 'noise' AND NOT on_ground AND baro_altitude <= coalesce(ceiling_m, baro_altitude)
  AND hour(wall_clock) NOT BETWEEN 6 AND 21
GROUP BY ALL"""


def restricted_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which an aircraft flew in a restricted zone, at or below its ceiling."""
    return zone_traffic.restricted_zone_entries(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


_BELOW_CEILING = "icao24 IS NOT NULL AND NOT on_ground AND baro_altitude <= coalesce(ceiling_m, baro_altitude)"

RESTRICTED_ZONE_ENTRIES_SQL = f"""WITH {_IN_ZONES},
    intruding AS (FROM in_zones WHERE zone_kind = 'restricted' AND {_BELOW_CEILING})
SELECT zone_id, icao24, min(fetch_time) AS start_time, max(fetch_time) AS end_time,
       count(DISTINCT fetch_time) AS snapshots, min(baro_altitude) AS min_altitude_m
FROM ({sql.number_runs("intruding", "zone_id, icao24", "fetch_time", 1800)}) GROUP BY zone_id, icao24, run"""


def sector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak concurrent aircraft count per control sector and hour."""
    return zone_traffic.sector_load(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


SECTOR_LOAD_SQL = f"""WITH {_IN_ZONES}
SELECT zone_id, date_trunc('hour', poll) AS heure, count(*) AS occupied_polls, max(aircraft) AS peak_aircraft,
       first(poll ORDER BY aircraft DESC, poll) AS peak_time
FROM (SELECT zone_id, time_bucket(INTERVAL 10 MINUTE, fetch_time + INTERVAL 5 MINUTE) AS poll,
             count(DISTINCT icao24) AS aircraft
      FROM in_zones WHERE zone_kind = 'sector' AND {_BELOW_CEILING} GROUP BY ALL)
GROUP BY ALL"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours at each airport, for capacity planning."""
    return zone_traffic.peak_hours(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


PEAK_HOURS_SQL = f"""WITH {_IN_ZONES}
SELECT zone_id, (row_number() OVER (PARTITION BY zone_id ORDER BY nombre_avions_uniques DESC, heure))::INT AS peak_rank,
       heure, nombre_avions_uniques
FROM (SELECT zone_id, {sql.HOUR_EXPR}, {sql.UNIQUE_AIRCRAFT_EXPR} FROM in_zones
      WHERE zone_kind = 'airport' AND icao24 IS NOT NULL GROUP BY ALL)
QUALIFY peak_rank <= 5"""


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect take-offs and landings and match them to airports."""
    return airports.detect_airport_movements(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


_MOVEMENTS = f"""{sql.POINTS}, {sql.ZONES}, changes AS (
    SELECT icao24, time_position AS movement_time, if(on_ground, 'landing', 'takeoff') AS movement,
           if(on_ground, longitude, lag(longitude) OVER w) AS longitude,
           if(on_ground, latitude, lag(latitude) OVER w) AS latitude
    FROM points WHERE on_ground IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
    QUALIFY on_ground != lag(on_ground) OVER w AND epoch(time_position - lag(time_position) OVER w) <= 1800
), movements AS (
    SELECT icao24, movement_time, changes.movement, min(zone_id) FILTER (zone_kind = 'airport') AS zone_id
    FROM changes LEFT JOIN ({sql.join_zones("changes")}) USING (icao24, movement_time)
    LEFT JOIN airspace_zones USING (zone_id) GROUP BY ALL
), successive AS (
    SELECT *, lag(movement) OVER w AS prev_movement, lag(zone_id) OVER w AS prev_zone_id,
           epoch(movement_time - lag(movement_time) OVER w) AS duration_s
    FROM movements WINDOW w AS (PARTITION BY icao24 ORDER BY movement_time) QUALIFY duration_s <= 6 * 3600
), flows AS (
    SELECT prev_zone_id AS origin_zone_id, zone_id AS destination_zone_id, count(*) AS trips, {sql.UNIQUE_AIRCRAFT_EXPR},
           median(duration_s) AS median_duration_s
    FROM successive
    WHERE prev_movement = 'takeoff' AND movement = 'landing' AND prev_zone_id IS NOT NULL AND zone_id IS NOT NULL
    GROUP BY ALL)"""

AIRPORT_MOVEMENTS_SQL = f"WITH {_MOVEMENTS} FROM movements"


def airport_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and median duration for each origin-destination pair."""
    return airports.compute_airport_flows(airport_movements(spark, data_dir))


AIRPORT_FLOWS_SQL = f"WITH {_MOVEMENTS} FROM flows"


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround time statistics (landing to next take-off) per airport."""
    return airports.compute_turnaround_times(airport_movements(spark, data_dir))


TURNAROUND_TIMES_SQL = f"""WITH {_MOVEMENTS}
SELECT zone_id, count(*) AS turnarounds, avg(duration_s) AS mean_s, median(duration_s) AS median_s,
       quantile_cont(duration_s, 0.9) AS p90_s
FROM successive WHERE prev_movement = 'landing' AND movement = 'takeoff' AND prev_zone_id = zone_id GROUP BY ALL"""


def runway_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per airport, day and runway direction."""
    return airports.compute_runway_usage(
        read_flights(spark, data_dir), read_zones(spark, data_dir)
    )


RUNWAY_USAGE_SQL = f"""WITH {_MOVEMENTS}, aloft AS (
    SELECT m.icao24, movement_time, movement, zone_id AS airport, longitude, latitude, true_track
    FROM movements m ASOF JOIN (FROM points WHERE NOT on_ground) p
      ON p.icao24 = m.icao24 AND movement_time >= time_position
    WHERE zone_id IS NOT NULL)
SELECT airport AS zone_id, movement_time::DATE AS traffic_date,
       CASE WHEN overhead AND true_track BETWEEN 0 AND 360 THEN coalesce(nullif(round(true_track / 10), 0), 36)::INT
            ELSE 0 END AS runway,
       count(*) FILTER (movement = 'takeoff') AS takeoffs, count(*) FILTER (movement = 'landing') AS landings
FROM aloft LEFT JOIN (
    SELECT icao24, movement_time, true AS overhead FROM ({sql.join_zones("aloft")}) WHERE zone_id = airport
) USING (icao24, movement_time) GROUP BY ALL"""


def trip_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of all trips with their airports, times, aircraft, operator and distance flown."""
    history = (
        read_table(spark, data_dir, name)
        for name in ("aircraft_register", "register_changes")
    )
    flights_and_zones = read_flights(spark, data_dir), read_zones(spark, data_dir)
    return store_trip_logbook(
        *flights_and_zones, *history, scratch_folder(spark, "trips")
    )


_TRIPS = f"""{_MOVEMENTS}, known AS (
    SELECT *, lead(time_position) OVER w AS next_time, lag(longitude) OVER w AS prev_longitude,
           lag(latitude) OVER w AS prev_latitude
    FROM points WHERE on_ground IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY time_position)
), trip_points AS (
    SELECT *, count(name) OVER (PARTITION BY icao24, takeoff_time, name) AS uses FROM (
        SELECT *, {sql.NORMALIZED_CALLSIGN} AS name, movement_time - to_seconds(duration_s) AS takeoff_time
        FROM successive JOIN known USING (icao24)
        WHERE prev_movement = 'takeoff' AND movement = 'landing'
          AND time_position <= movement_time AND coalesce(next_time, time_position) >= takeoff_time)
), trips AS (
    SELECT icao24, takeoff_time, movement_time AS landing_time, prev_zone_id AS origin_zone_id,
           zone_id AS destination_zone_id, first(name ORDER BY uses DESC, name) AS callsign,
           sum({sql.distance("prev_", "")}) FILTER (time_position >= takeoff_time) AS flown_m,
           arg_min(longitude, time_position) AS a_longitude, arg_min(latitude, time_position) AS a_latitude,
           arg_max(longitude, time_position) AS b_longitude, arg_max(latitude, time_position) AS b_latitude
    FROM trip_points GROUP BY ALL)"""

TRIP_LOGBOOK_SQL = f"""WITH {_TRIPS}, {sql.VERSIONS}
SELECT icao24, takeoff_time, landing_time, origin_zone_id, destination_zone_id, callsign, flown_m,
       {sql.distance("a_", "b_")} AS direct_m, if(deleted, NULL, registration) AS registration,
       if(deleted, NULL, type_code) AS type_code, if(deleted, NULL, airline_code) AS airline_code
FROM trips LEFT JOIN versions ON address = {sql.NORMALIZED_ADDRESS} AND coalesce(valid_from <= takeoff_time, true)
QUALIFY row_number() OVER (PARTITION BY icao24, takeoff_time ORDER BY {sql.NEWEST_FIRST}) = 1"""


def recurring_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each recurring flight's schedule: weekdays, typical departure time and mean deviation from it."""
    return trips.recurring_flights(
        trips.build_trips(read_flights(spark, data_dir), read_zones(spark, data_dir))
    )


RECURRING_FLIGHTS_SQL = f"""WITH {_TRIPS}, takeoffs AS (
    SELECT callsign, origin_zone_id, destination_zone_id, takeoff_time::DATE AS day,
           epoch(takeoff_time::TIME)::INT AS departure
    FROM trips)
SELECT callsign, origin_zone_id, destination_zone_id, count(*) AS trips, count(DISTINCT day) AS days_flown,
       list_sort(list(DISTINCT isodow(day)::INT)) AS weekdays, usual_departure_s,
       avg(least(abs(departure - usual_departure_s), 86400 - abs(departure - usual_departure_s))) AS mean_deviation_s
FROM takeoffs JOIN (SELECT DISTINCT * EXCLUDE (day, departure), departure AS usual_departure_s FROM takeoffs)
USING (callsign, origin_zone_id, destination_zone_id)
GROUP BY callsign, origin_zone_id, destination_zone_id, usual_departure_s HAVING days_flown >= 3
QUALIFY row_number() OVER (
    PARTITION BY callsign, origin_zone_id, destination_zone_id ORDER BY mean_deviation_s, usual_departure_s) = 1"""


def airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of observed trips."""
    return airports.compute_airport_pagerank(airport_flows(spark, data_dir))


AIRPORT_RANK_SQL = f"""WITH RECURSIVE {_MOVEMENTS},
links AS (FROM flows WHERE origin_zone_id != destination_zone_id),
nodes AS (
    SELECT zone_id, sum(arriving)::BIGINT AS trips_in, sum(leaving)::BIGINT AS trips_out FROM (
        SELECT destination_zone_id AS zone_id, trips AS arriving, 0 AS leaving FROM links
        UNION ALL SELECT origin_zone_id, 0, trips FROM links) GROUP BY ALL),
shares AS (SELECT *, trips / sum(trips) OVER (PARTITION BY origin_zone_id) AS share FROM links),
walk AS (
    SELECT 0 AS pass, zone_id, 1 / count(*) OVER () AS score FROM nodes
    UNION ALL
    SELECT pass + 1, zone_id, received + (1 - sum(received) OVER ()) / count(*) OVER () FROM (
        SELECT pass, zone_id, sum(amount) AS received FROM (
            SELECT pass, destination_zone_id AS zone_id, 0.85 * score * share AS amount
            FROM walk JOIN shares ON origin_zone_id = walk.zone_id
            UNION ALL SELECT pass, zone_id, 0 FROM walk) GROUP BY ALL)
    WHERE pass < 200)
SELECT nodes.*, score FROM nodes JOIN walk USING (zone_id) WHERE pass = 200"""


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest path in hops between each pair of airports connected by observed routes."""
    return airports.find_airport_connections(airport_flows(spark, data_dir))


AIRPORT_CONNECTIONS_SQL = f"""WITH RECURSIVE {_MOVEMENTS},
routes AS (SELECT origin_zone_id AS a, destination_zone_id AS b FROM flows WHERE a != b AND nombre_avions_uniques >= 2),
chains AS (
    SELECT a, b, 1 AS hops, b AS via FROM routes
    UNION ALL
    SELECT c.a, r.b, hops + 1, min(via) FROM chains c JOIN routes r ON r.a = c.b
    WHERE hops < (SELECT count(DISTINCT a) FROM routes) GROUP BY ALL)
SELECT a AS origin_zone_id, b AS destination_zone_id, min(hops) AS hops, arg_min(via, hops) AS next_zone_id
FROM chains WHERE a != b GROUP BY ALL"""


def ground_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect aprons and airfields as connected components of grid cells with dense ground traffic."""
    return airports.find_ground_hotspots(read_flights(spark, data_dir))


GROUND_HOTSPOTS_SQL = f"""WITH RECURSIVE grounded AS (
    SELECT *, floor(longitude * 1024)::INT AS x, floor(latitude * 1024)::INT AS y
    FROM flight_states WHERE on_ground AND icao24 IS NOT NULL AND {sql.HAS_POSITION}),
busy AS (SELECT x, y FROM grounded GROUP BY ALL HAVING count(DISTINCT icao24) >= 3),
touching AS (SELECT [a.x, a.y] AS cell, [b.x, b.y] AS other
             FROM busy a JOIN busy b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND abs(a.y - b.y) <= 1),
reached AS (FROM touching UNION SELECT r.cell, t.other FROM reached r JOIN touching t ON t.cell = r.other)
SELECT leader[1] AS cell_x, leader[2] AS cell_y, count(DISTINCT cell) AS cells, count(*) AS state_rows,
       {sql.UNIQUE_AIRCRAFT_EXPR}, avg(longitude) AS longitude, avg(latitude) AS latitude
FROM grounded JOIN (SELECT cell, min(other) AS leader FROM reached GROUP BY ALL) ON cell = [x, y] GROUP BY ALL"""
