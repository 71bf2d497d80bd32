"""Queries that train and apply models on a dataset. The SQL covers only observed columns, not predictions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.models import (
    altitude,
    categories,
    corridors,
    descent,
    forecast,
    phases,
    profiles,
    smoothing,
    unusual,
)
from skytally.queries import shared_sql as sql
from skytally.sources.dataset import read_flights, read_table, read_zones

# Default cutoff for time-based train/test splits: models train on earlier rows and are evaluated on later ones.
LEARN_BEFORE = datetime(2025, 4, 8)


def _load_profiles(
    spark: SparkSession, data_dir: str, parts: Sequence[str] = profiles.FLIGHT_PARTS
) -> DataFrame:
    return profiles.build_flight_profiles(
        read_flights(spark, data_dir), read_zones(spark, data_dir), parts
    )


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, start: datetime = LEARN_BEFORE
) -> DataFrame:
    """Forecast three days of hourly aircraft counts, per country and overall."""
    return forecast.forecast_hourly_traffic(read_flights(spark, data_dir), start)


ACTUAL_AND_BASELINE_TRAFFIC_SQL = f"""WITH {sql.FLIGHTS}, counts AS (
    SELECT origin_country, {sql.HOUR_EXPR}, count(DISTINCT icao24) AS n FROM (
        SELECT fetch_time, icao24, '' AS origin_country FROM flights
        UNION ALL SELECT fetch_time, icao24, origin_country FROM flights WHERE origin_country != '')
    GROUP BY ALL
), series AS (
    SELECT origin_country, coalesce(sum(n) FILTER (heure >= '2025-03-28'), 0) / 264 AS baseline
    FROM counts WHERE heure < '2025-04-08' GROUP BY ALL)
SELECT origin_country, heure, coalesce(n, 0) AS actual, baseline
FROM (SELECT *, unnest(range(TIMESTAMP '2025-04-08', TIMESTAMP '2025-04-11', INTERVAL 1 HOUR)) AS heure FROM series)
LEFT JOIN counts USING (origin_country, heure)"""


def classify_aircraft_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each aircraft's category from its flight characteristics."""
    lookup_dfs = (
        read_table(spark, data_dir, table_name)
        for table_name in ("aircraft_register", "aircraft_types")
    )
    return categories.classify_aircraft_category(
        read_flights(spark, data_dir), *lookup_dfs
    )


LABELLED_AIRCRAFT_SQL = f"""WITH {sql.CURRENT_RECORDS}
SELECT address AS icao24, category,
       CASE WHEN category IS NULL THEN 'unlabelled' WHEN regexp_matches(address, '[0-3]$') THEN 'test'
            ELSE 'train' END AS split
FROM (SELECT DISTINCT {sql.NORMALIZED_ADDRESS} AS address FROM flight_states WHERE {sql.HAS_METRICS} AND address IS NOT NULL)
LEFT JOIN records USING (address) LEFT JOIN aircraft_types USING (type_code)"""


def impute_geo_altitude(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Impute geometric altitude, which is missing from many airborne reports."""
    return altitude.impute_geo_altitude(read_flights(spark, data_dir), learn_before)


def predict_time_to_ground(
    spark: SparkSession, data_dir: str, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict the time until each descending aircraft is reported on the ground."""
    return descent.predict_time_to_ground(read_flights(spark, data_dir), learn_before)


ACTUAL_TIME_TO_GROUND_SQL = f"""WITH {sql.POINTS}
SELECT p.icao24, p.time_position, {sql.diff_seconds("p.time_position", "g.time_position")} AS actual_s,
       if(p.time_position < '2025-04-08', 'train', 'test') AS split
FROM (FROM points WHERE {sql.HAS_METRICS} AND vertical_rate < -1) p
ASOF JOIN (FROM points WHERE on_ground) g ON g.icao24 = p.icao24 AND p.time_position < g.time_position
WHERE actual_s <= 3600"""


def cluster_flight_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne reports into five flight phases."""
    return phases.cluster_flight_phases(read_flights(spark, data_dir))


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find arrival, departure and airport-to-airport corridors by clustering flights with similar trajectories."""
    return corridors.summarize_corridors(
        corridors.assign_corridors(_load_profiles(spark, data_dir))
    )


def flight_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure, route and arrival corridors assigned to each flight."""
    assignments_df = corridors.assign_corridors(_load_profiles(spark, data_dir))
    return assignments_df.select(
        *profiles.FLIGHT_ID_COLUMNS, "kind", "route.*", "corridor"
    )


def score_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank flights by how far their path, altitude and speed deviate from the baseline for their route."""
    return unusual.score_unusual_flights(_load_profiles(spark, data_dir, ["whole"]))


def smooth_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed positions and speeds for each flight from its noisy reports."""
    return smoothing.smooth_tracks(read_flights(spark, data_dir))
