"""Queries for the KPI views and dashboard panels."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.fields import POLLED_BBOX, Box
from skytally.operators import filters, kpis, series, sketches, tracks
from skytally.plans.reports import store_aircraft_sketches
from skytally.plans.views import publish_views
from skytally.queries import shared_sql as sql
from skytally.sources.dataset import read_flights, register_table
from skytally.workspace import scratch_folder


def unique_aircraft_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft per hour."""
    return kpis.unique_aircraft_hourly(read_flights(spark, data_dir))


UNIQUE_AIRCRAFT_HOURLY_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.HOUR_EXPR}, {sql.PARTITION_EXPRS}, {sql.UNIQUE_AIRCRAFT_EXPR} FROM flights GROUP BY ALL"""


def aircraft_by_origin_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct aircraft per hour and country of origin."""
    return kpis.aircraft_by_origin_hourly(read_flights(spark, data_dir))


AIRCRAFT_BY_ORIGIN_HOURLY_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.PARTITION_EXPRS}, origin_country, {sql.UNIQUE_AIRCRAFT_EXPR} FROM flights WHERE origin_country != '' GROUP BY ALL"""


def avg_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean barometric altitude and ground speed of airborne traffic per hour."""
    return kpis.avg_metrics_hourly(read_flights(spark, data_dir))


AVG_METRICS_HOURLY_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.PARTITION_EXPRS}, {sql.AVG_METRICS_EXPRS} FROM flights WHERE {sql.HAS_METRICS} GROUP BY ALL"""


def trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each aircraft's position reports over its full history and add the previous point."""
    return tracks.trajectories(read_flights(spark, data_dir))


TRAJECTORIES_SQL = f"""WITH {sql.FLIGHTS}
SELECT * EXCLUDE (fetch_time), fetch_time, {sql.PARTITION_EXPRS}, row_number() OVER w AS sequence_num,
       lag(time_position) OVER w AS prev_time_position, lag(longitude) OVER w AS prev_longitude,
       lag(latitude) OVER w AS prev_latitude, lag(baro_altitude) OVER w AS prev_baro_altitude
FROM flights WHERE time_position IS NOT NULL
WINDOW w AS (PARTITION BY icao24 ORDER BY time_position, {sql.TABLE_ORDER})"""


def zone_hourly(
    spark: SparkSession, data_dir: str, wkt: str = filters.HOME_ZONE_WKT
) -> DataFrame:
    """Count distinct aircraft per hour in a zone, by default the one around the home airport."""
    return kpis.zone_hourly(read_flights(spark, data_dir), wkt)


ZONE_HOURLY_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.PARTITION_EXPRS}, {sql.HOUR_EXPR}, count(DISTINCT icao24) AS nombre_avions_uniques_zone_tls
FROM flights WHERE {sql.IN_HOME_ZONE} GROUP BY ALL"""

# Column to sum for each view's control total.
_CONTROL_COLUMNS = {
    "vw_unique_aircraft_per_hour": "nombre_avions_uniques",
    "vw_aircraft_count_by_origin_hourly": "nombre_avions_uniques",
    "vw_avg_flight_metrics_hourly": "altitude_moyenne_m",
    "vw_flight_trajectories_sequenced": "sequence_num",
    "vw_aircraft_in_tls_zone_hourly": "nombre_avions_uniques_zone_tls",
}


def views_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five SQL views and list each with its description, row count and a control total."""

    def build_summary(view_name: str) -> DataFrame:
        return spark.table(view_name).agg(
            F.lit(view_name).alias("view_name"),
            F.lit(spark.catalog.getTable(view_name).description).alias("description"),
            F.count("*").alias("row_count"),
            F.sum(F.col(_CONTROL_COLUMNS[view_name]).cast("double")).alias("total"),
        )

    summaries = map(
        build_summary,
        publish_views(spark, register_table(spark, data_dir, "flight_states")),
    )
    return reduce(lambda acc, df: acc.union(df), summaries)


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known position of each aircraft, for the map panel."""
    return tracks.latest_positions(read_flights(spark, data_dir))


LATEST_POSITIONS_SQL = f"""WITH {sql.FLIGHTS}
SELECT icao24, callsign, origin_country, time_position, fetch_time, longitude, latitude, baro_altitude,
       on_ground, velocity, true_track
FROM flights WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND {sql.HAS_POSITION}
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position, {sql.TABLE_ORDER})
        = count(*) OVER (PARTITION BY icao24)"""


def kpi_filtered(
    spark: SparkSession,
    data_dir: str,
    first_date: date = date(2025, 3, 30),
    last_date: date = date(2025, 4, 2),
    countries: Sequence[str] = ("Valdoria", "Kestrany", "Côte d'Orvane"),
) -> DataFrame:
    """Compute hourly aircraft count, mean altitude and mean speed, filtered by date range and country."""
    return kpis.filtered_panel(
        read_flights(spark, data_dir), first_date, last_date, countries
    )


KPI_FILTERED_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.HOUR_EXPR}, {sql.UNIQUE_AIRCRAFT_EXPR}, {sql.AVG_METRICS_EXPRS} FROM flights
WHERE fetch_time::DATE BETWEEN '2025-03-30' AND '2025-04-02'
  AND origin_country IN ('Valdoria', 'Kestrany', 'Côte d''Orvane')
GROUP BY ALL"""


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin country's share of daily traffic."""
    return kpis.country_share(read_flights(spark, data_dir))


COUNTRY_SHARE_SQL = f"""WITH {sql.FLIGHTS}
SELECT *, nombre_avions_uniques / sum(nombre_avions_uniques) OVER (PARTITION BY traffic_date) AS share,
       (rank() OVER (PARTITION BY traffic_date ORDER BY nombre_avions_uniques DESC))::INT AS country_rank
FROM (SELECT {sql.TRAFFIC_DATE_EXPR}, origin_country, {sql.UNIQUE_AIRCRAFT_EXPR}
      FROM flights WHERE icao24 IS NOT NULL AND origin_country != '' GROUP BY ALL)"""


def bbox_filter(
    spark: SparkSession, data_dir: str, box: Box = POLLED_BBOX
) -> DataFrame:
    """Return the flight rows within a bounding box, by default the polled area."""
    return filters.filter_by_bbox(read_flights(spark, data_dir), box)


BBOX_FILTER_SQL = f"""WITH {sql.FLIGHTS}
SELECT * FROM flights WHERE latitude BETWEEN 43.4 AND 43.8 AND longitude BETWEEN 1.2 AND 1.7"""


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight rows with a non-empty origin country, as used by the per-country KPIs."""
    return filters.filter_has_country(read_flights(spark, data_dir))


FILTER_COUNTRY_SQL = (
    f"WITH {sql.FLIGHTS} SELECT * FROM flights WHERE origin_country != ''"
)


def filter_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne flight rows with non-null altitude and speed, as used by the mean metrics."""
    return filters.filter_airborne_with_metrics(read_flights(spark, data_dir))


FILTER_AIRBORNE_SQL = (
    f"WITH {sql.FLIGHTS} SELECT * FROM flights WHERE {sql.HAS_METRICS}"
)


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic by grid cell and altitude band, for a heat map."""
    return kpis.density_grid(read_flights(spark, data_dir))


DENSITY_GRID_SQL = f"""
SELECT floor(longitude * 8)::INT AS cell_x, floor(latitude * 8)::INT AS cell_y,
       floor(baro_altitude / 1000)::BIGINT AS altitude_band,
       count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR}, avg(velocity) AS vitesse_moyenne_mps
FROM flight_states WHERE NOT on_ground AND baro_altitude IS NOT NULL AND {sql.HAS_POSITION} GROUP BY ALL"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct aircraft counts by hour, day and month, per country and overall."""
    return kpis.traffic_rollup(read_flights(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""WITH {sql.FLIGHTS}, series AS (
    SELECT fetch_time, icao24, '' AS origin_country FROM flights
    UNION ALL SELECT fetch_time, icao24, origin_country FROM flights WHERE origin_country != '')
SELECT period, date_trunc(period, fetch_time)::TIMESTAMP AS period_start, origin_country,
       count(*) AS state_rows, {sql.UNIQUE_AIRCRAFT_EXPR}
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS period FROM series) GROUP BY ALL"""

_HOURS = f"""{sql.FLIGHTS}, sightings AS (SELECT DISTINCT {sql.HOUR_EXPR}, icao24 FROM flights),
    hours AS (SELECT unnest(generate_series(min(heure), max(heure), INTERVAL 1 HOUR)) AS heure FROM sightings)"""


def rolling_unique_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled series of hourly, rolling 24-hour, new and cumulative distinct aircraft counts."""
    return series.rolling_unique_aircraft(read_flights(spark, data_dir))


ROLLING_UNIQUE_AIRCRAFT_SQL = f"""WITH {_HOURS}
SELECT h.heure, count(DISTINCT icao24) FILTER (s.heure = h.heure) AS nombre_avions_uniques,
       count(DISTINCT icao24) FILTER (s.heure > h.heure - INTERVAL 24 HOUR) AS aircraft_24h,
       count(DISTINCT icao24) - count(DISTINCT icao24) FILTER (s.heure < h.heure) AS new_aircraft,
       count(DISTINCT icao24) AS aircraft_so_far
FROM hours h JOIN sightings s ON s.heure <= h.heure GROUP BY ALL"""


def traffic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous hourly aircraft counts against the baseline for that hour of the day."""
    return series.traffic_alerts(read_flights(spark, data_dir))


TRAFFIC_ALERTS_SQL = f"""WITH {_HOURS},
    counts AS (SELECT heure, count(icao24) AS n FROM hours LEFT JOIN sightings USING (heure) GROUP BY ALL)
SELECT c.heure, c.n AS nombre_avions_uniques, median(b.n)::BIGINT AS usual,
       CASE WHEN 2 * c.n < usual THEN 'low' WHEN c.n > 2 * usual THEN 'high' ELSE 'normal' END AS status
FROM counts c JOIN counts b
  ON hour(b.heure) = hour(c.heure) AND b.heure < c.heure AND b.heure >= c.heure - INTERVAL 7 DAY
GROUP BY c.heure, c.n HAVING count(*) = 7"""


def approx_unique_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and estimate distinct aircraft per hour, day and month from the sketches alone."""
    sketch_table = store_aircraft_sketches(
        read_flights(spark, data_dir), scratch_folder(spark, "sketches")
    )
    return sketches.roll_up_sketches(sketch_table.read())


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of altitude and speed."""
    return sketches.metric_quantiles(read_flights(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses, such as factory defaults, without counting every address."""
    return sketches.frequent_addresses(read_flights(spark, data_dir))


def sample_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased daily sample of positions small enough to plot, with weights for estimating totals."""
    columns = [
        "fetch_time",
        "icao24",
        "longitude",
        "latitude",
        "baro_altitude",
        "on_ground",
    ]
    return sketches.sample_map_points(read_flights(spark, data_dir), columns)
