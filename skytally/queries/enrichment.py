"""Queries that join traffic with the aircraft register, aircraft types and airlines."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators import register
from skytally.plans.register_store import RegisterStore
from skytally.queries import shared_sql as sql
from skytally.sources.dataset import read_flights, read_table
from skytally.workspace import scratch_folder


def enrich_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight row with its registration, aircraft type and operating airline."""
    lookups = (
        read_table(spark, data_dir, name)
        for name in ("aircraft_register", "aircraft_types", "airlines")
    )
    return register.enrich_aircraft(read_flights(spark, data_dir), *lookups)


ENRICH_AIRCRAFT_SQL = f"""WITH {sql.FLIGHTS}, {sql.CURRENT_RECORDS}
SELECT flights.*, registration, type_code, airline_code, manufacturer, model_name, category, airline_name
FROM flights LEFT JOIN records ON address = {sql.NORMALIZED_ADDRESS}
LEFT JOIN aircraft_types USING (type_code) LEFT JOIN airlines USING (airline_code)"""


def register_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aircraft register dump into a new store and return its current records."""
    store = RegisterStore(spark, scratch_folder(spark, "register"))
    store.load_dump(read_table(spark, data_dir, "aircraft_register"))
    return store.read()


REGISTER_UPSERT_SQL = f"""WITH {sql.VERSIONS}
SELECT address AS icao24, registration, type_code, airline_code, valid_from AS updated_at FROM versions
QUALIFY row_number() OVER (PARTITION BY address ORDER BY {sql.NEWEST_FIRST}) = 1 AND NOT deleted"""


def enrich_aircraft_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each flight row with the registration, type and airline valid as of its fetch time."""
    flights = read_flights(spark, data_dir).select(
        "fetch_time", "icao24", "callsign", "time_position"
    )
    history = (
        read_table(spark, data_dir, name)
        for name in ("aircraft_register", "register_changes")
    )
    return register.enrich_aircraft_as_of(flights, *history)


ENRICH_AIRCRAFT_AS_OF_SQL = f"""WITH {sql.FLIGHTS}, {sql.VERSIONS}, history AS (
    SELECT *, coalesce(valid_from, TIMESTAMP '0001-01-01') AS since FROM versions
    QUALIFY row_number() OVER (PARTITION BY address, valid_from ORDER BY {sql.NEWEST_FIRST}) = 1)
SELECT fetch_time, icao24, callsign, time_position,
       if(deleted, NULL, registration) AS registration, if(deleted, NULL, type_code) AS type_code,
       if(deleted, NULL, airline_code) AS airline_code, if(deleted, NULL, valid_from) AS valid_from
FROM flights ASOF LEFT JOIN history ON {sql.NORMALIZED_ADDRESS} = address AND fetch_time >= since"""


def airline_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per airline, identified by callsign prefix."""
    return register.airline_traffic_daily(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airlines")
    )


AIRLINE_TRAFFIC_DAILY_SQL = f"""WITH {sql.FLIGHTS}
SELECT {sql.TRAFFIC_DATE_EXPR}, airline_code, airline_name, count(DISTINCT cleaned) AS callsigns, {sql.UNIQUE_AIRCRAFT_EXPR}
FROM (SELECT *, {sql.NORMALIZED_CALLSIGN} AS cleaned, cleaned[:3] AS airline_code FROM flights)
LEFT JOIN airlines USING (airline_code)
WHERE regexp_matches(cleaned, '^[A-Z][A-Z][A-Z][0-9]') GROUP BY ALL"""


def unregistered_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed aircraft that have no match in the aircraft register."""
    register_records = read_table(spark, data_dir, "aircraft_register")
    return register.unregistered_aircraft(
        read_flights(spark, data_dir), register_records
    )


UNREGISTERED_AIRCRAFT_SQL = f"""WITH {sql.FLIGHTS}, {sql.CURRENT_RECORDS}
SELECT address AS icao24, count(*) AS state_rows, count(DISTINCT fetch_time::DATE) AS days_seen,
       min(fetch_time) AS first_seen, max(fetch_time) AS last_seen
FROM (SELECT {sql.NORMALIZED_ADDRESS} AS address, fetch_time FROM flights) ANTI JOIN records USING (address)
WHERE address IS NOT NULL GROUP BY ALL"""
