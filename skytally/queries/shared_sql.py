"""Shared common table expressions and SQL fragments used to build the queries' DuckDB statements."""

HOUR_EXPR = "date_trunc('hour', fetch_time) AS heure"
TRAFFIC_DATE_EXPR = "fetch_time::DATE AS traffic_date"
PARTITION_EXPRS = """year(fetch_time)::INT AS year, month(fetch_time)::INT AS month,
    day(fetch_time)::INT AS day, hour(fetch_time)::INT AS hour"""
UNIQUE_AIRCRAFT_EXPR = "count(DISTINCT icao24) AS nombre_avions_uniques"
HAS_POSITION = "abs(latitude) <= 90 AND abs(longitude) <= 180"
HAS_METRICS = "NOT on_ground AND baro_altitude IS NOT NULL AND velocity IS NOT NULL"
AVG_METRICS_EXPRS = f"""avg(baro_altitude) FILTER ({HAS_METRICS}) AS altitude_moyenne_m,
    avg(velocity) FILTER ({HAS_METRICS}) AS vitesse_moyenne_mps"""
NORMALIZED_ADDRESS = "nullif(lower(trim(icao24, ' ')), '')"
NORMALIZED_CALLSIGN = "nullif(upper(trim(callsign, ' ')), '')"
STATE_SELECT_LIST = """fetch_time, icao24, callsign, origin_country, time_position, last_contact, longitude, latitude,
    baro_altitude, on_ground, velocity, true_track, vertical_rate, geo_altitude, squawk, spi, position_source"""
TABLE_ORDER = ", ".join(
    f"{name.strip()} NULLS FIRST" for name in STATE_SELECT_LIST.split(",")
)

# The home zone's east-west edges are great-circle arcs that curve north. The tolerance keeps the corners inside.
_HOME_EDGE_LATITUDE = "degrees(atan(tan(radians({})) * cos(radians(longitude - 1.35)) / cos(radians(0.1))))"
IN_HOME_ZONE = f"""longitude BETWEEN 1.25 AND 1.45
    AND latitude BETWEEN {_HOME_EDGE_LATITUDE.format(43.55)} - 1e-10 AND {_HOME_EDGE_LATITUDE.format(43.70)} + 1e-10"""


def select_in_utc(table: str, *columns: str) -> str:
    """Build a query that selects ``table`` with ``columns`` converted to timezone-naive UTC timestamps."""
    return f"SELECT * REPLACE ({', '.join(f'''timezone('UTC', {c}) AS {c}''' for c in columns)}) FROM {table}"


def diff_seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def distance(prefix_a: str, prefix_b: str) -> str:
    """Build an expression for the haversine distance in metres between two positions, given their column prefixes."""
    return f"""2 * 6371008.8 * asin(sqrt(sin(radians({prefix_b}latitude - {prefix_a}latitude) / 2) ** 2
        + cos(radians({prefix_a}latitude)) * cos(radians({prefix_b}latitude))
        * sin(radians({prefix_b}longitude - {prefix_a}longitude) / 2) ** 2))"""


def number_runs(
    source: str, partition_keys: str, time_column: str, max_gap_s: int
) -> str:
    """Build a query that sessionizes rows, incrementing ``run`` after each gap longer than ``max_gap_s`` seconds."""
    return f"""SELECT * EXCLUDE (gap),
        count(*) FILTER (gap > {max_gap_s}) OVER (PARTITION BY {partition_keys} ORDER BY {time_column}) AS run
        FROM (SELECT *, epoch({time_column} - lag({time_column}) OVER (PARTITION BY {partition_keys} ORDER BY {time_column})) AS gap FROM {source})"""


def parse_documents(source: str, json_column: str) -> str:
    """Build a query that parses JSON snapshots into ``time`` and ``states``, or a rejection ``reason`` if invalid."""
    return f"""SELECT * EXCLUDE (doc),
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
             WHEN coalesce(json_type(doc, '$.time'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'no_time'
             WHEN coalesce(json_type(doc, '$.states'), 'NULL') NOT IN ('ARRAY', 'NULL')
                  OR NOT list_has_all(['ARRAY', 'NULL'], json_type(doc, '$.states[*]')) THEN 'bad_states'
        END AS reason,
        CASE WHEN reason IS NULL THEN json_extract(doc, '$.time')::BIGINT END AS "time",
        CASE WHEN reason IS NULL THEN json_transform(json_extract(doc, '$.states'), '[["VARCHAR"]]') END AS states
    FROM (SELECT *, CASE WHEN json_valid({json_column}) THEN {json_column}::JSON END AS doc FROM ({source}))"""


def number(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def epoch_to_timestamp(epoch: str) -> str:
    return f"CASE WHEN {epoch} BETWEEN -62135596800 AND 253402300799 THEN epoch_ms(trunc({epoch})::BIGINT * 1000) END"


def parse_boolean(expr: str) -> str:
    return f"""CASE WHEN lower(trim({expr})) IN ('true', 't', 'yes', 'y', '1') THEN true
        WHEN lower(trim({expr})) IN ('false', 'f', 'no', 'n', '0') THEN false END"""


def decode_vectors(source: str, passthrough_columns: str) -> str:
    """Build a query that decodes the snapshots in ``source`` into one typed row per state vector."""
    return f"""SELECT {passthrough_columns}, (place - 1)::INT AS vector_index, fetch_time,
        v[1] AS icao24, v[2] AS callsign, v[3] AS origin_country,
        {epoch_to_timestamp(number("v[4]"))} AS time_position, {epoch_to_timestamp(number("v[5]"))} AS last_contact,
        {number("v[6]")} AS longitude, {number("v[7]")} AS latitude, {number("v[8]")} AS baro_altitude,
        {parse_boolean("v[9]")} AS on_ground, {number("v[10]")} AS velocity, {number("v[11]")} AS true_track,
        {number("v[12]")} AS vertical_rate, {number("v[14]")} AS geo_altitude, v[15] AS squawk,
        {parse_boolean("v[16]")} AS spi, try_cast(trunc({number("v[17]")}) AS INT) AS position_source
    FROM (SELECT {passthrough_columns}, {epoch_to_timestamp('"time"')} AS fetch_time, unnest(states) AS v, generate_subscripts(states, 1) AS place
          FROM {source})
    WHERE fetch_time IS NOT NULL"""


def join_zones(source: str) -> str:
    """Build a point-in-polygon join that adds each containing zone_id, by ray casting north. Requires ZONES."""
    return f"""SELECT s.*, held.zone_id FROM {source} s JOIN (
        SELECT zone_id, longitude, latitude FROM (
            SELECT *, degrees(atan(
                (tan(radians(a_latitude)) * sin(radians(b_longitude - longitude))
                 + tan(radians(b_latitude)) * sin(radians(longitude - a_longitude)))
                / nullif(sin(radians(b_longitude - a_longitude)), 0))) AS edge_latitude
            FROM (SELECT DISTINCT longitude, latitude FROM {source} WHERE {HAS_POSITION})
            JOIN edges ON longitude BETWEEN least(a_longitude, b_longitude) AND greatest(a_longitude, b_longitude))
        GROUP BY ALL
        HAVING count(*) FILTER (edge_latitude > latitude AND longitude < greatest(a_longitude, b_longitude)) % 2 = 1
            OR bool_or(coalesce(abs(edge_latitude - latitude) < 1e-10,
                                latitude BETWEEN least(a_latitude, b_latitude) AND greatest(a_latitude, b_latitude)))
    ) held USING (longitude, latitude)"""


FLIGHTS = f"flights AS ({select_in_utc('flight_states', 'fetch_time', 'time_position', 'last_contact')})"
POLLS = (
    f"polls AS ({parse_documents(select_in_utc('landing_files', 'landed_at'), 'body')})"
)
LANDED = f"{POLLS}, landed AS ({decode_vectors('polls', 'feed_id, landed_at')})"
REFETCHED = f"refetched AS ({decode_vectors('raw_snapshots', 'snapshot_id')})"
PUSHED = f"""messages AS ({parse_documents(select_in_utc("(SELECT DISTINCT * FROM state_messages)", "published_at"), "payload")}),
    pushed AS ({decode_vectors("messages", "message_id, published_at")})"""

POINTS = f"""{FLIGHTS}, points AS (
    SELECT * FROM flights WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {HAS_POSITION}
    QUALIFY row_number() OVER (PARTITION BY icao24, time_position ORDER BY {TABLE_ORDER}) = 1)"""

POINTS_WITH_PREVIOUS = f"""{POINTS}, steps AS (
    SELECT *, lag(time_position) OVER w AS prev_time_position, lag(longitude) OVER w AS prev_longitude,
           lag(latitude) OVER w AS prev_latitude, lag(baro_altitude) OVER w AS prev_baro_altitude,
           {diff_seconds("prev_time_position", "time_position")} AS elapsed_s
    FROM points WINDOW w AS (PARTITION BY icao24 ORDER BY time_position))"""

FLIGHT_POINTS = f"""{POINTS},
    named AS (SELECT * REPLACE ({NORMALIZED_CALLSIGN} AS callsign) FROM points WHERE NOT on_ground AND {NORMALIZED_CALLSIGN} IS NOT NULL),
    flight_points AS ({number_runs("named", "icao24, callsign", "time_position", 1800)})"""

ZONES = r"""rings AS (
    SELECT zone_id, list_transform(string_split(regexp_extract(wkt, '\(\s*\((.*)\)\s*\)', 1), ','),
                                   lambda pair: try_cast(regexp_split_to_array(trim(pair), '\s+') AS DOUBLE[])) AS ring
    FROM airspace_zones WHERE regexp_full_match(wkt, '(?i)\s*polygon\s*\(\s*\([^()]*\)\s*\)\s*')
), edges AS (
    SELECT zone_id, a[1] AS a_longitude, a[2] AS a_latitude, b[1] AS b_longitude, b[2] AS b_latitude
    FROM (SELECT zone_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
          FROM rings WHERE ring[1] = ring[-1] AND list_unique(ring) >= 3))"""

CURRENT_RECORDS = f"""records AS (
    SELECT {NORMALIZED_ADDRESS} AS address, registration, type_code, airline_code FROM aircraft_register
    WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1)"""

VERSIONS = f"""versions AS (
    SELECT {NORMALIZED_ADDRESS} AS address, timezone('UTC', since) AS valid_from, * EXCLUDE (icao24, since) FROM (
        SELECT icao24, updated_at AS since, 0 AS is_change, record_id AS id, false AS deleted,
               registration, type_code, airline_code
        FROM aircraft_register UNION ALL
        SELECT icao24, changed_at, 1, change_id, change_type = 'delete', registration, type_code, airline_code
        FROM register_changes WHERE change_type IN ('upsert', 'delete'))
    WHERE address IS NOT NULL)"""
NEWEST_FIRST = "valid_from DESC NULLS LAST, is_change DESC, id DESC"
