"""Enrichment from the aircraft register, its change feed, and the type and airline reference tables.

The join key between register and flights is ``address``: icao24, trimmed and lowercased. Blank keys never match.
Joins between reference tables have no broadcast hint, so Spark only broadcasts a side that is small enough.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import traffic_date, utc_date
from skytally.functions.conversions import FIRST_SECOND
from skytally.functions.fields import (
    normalize_icao24,
    normalize_callsign,
    state_rows,
    count_distinct_aircraft,
)
from skytally.operators.sequences import fill_forward, first_per_key
from skytally.operators.skew import Lookup

AIRCRAFT_COLUMNS = ("registration", "type_code", "airline_code")

# An airline callsign is a three-letter code followed by a flight number; private aircraft use their tail number.
AIRLINE_CALLSIGN_PATTERN = "^[A-Z]{3}[0-9]"

# Orders an address's versions from oldest to newest. Null timestamps sort first; on ties, a change supersedes a record.
VERSION_ORDER = ("valid_from", "is_change", "version_id")
VERSION_SCHEMA = """
    address string, valid_from timestamp, is_change boolean, version_id bigint, deleted boolean,
    registration string, type_code string, airline_code string
"""


def _to_versions(
    df: DataFrame, time_column: str, is_change: bool, id_column: str, is_deleted: Column
) -> DataFrame:
    versions = df.select(
        normalize_icao24().alias("address"),
        F.col(time_column).alias("valid_from"),
        F.lit(is_change).alias("is_change"),
        F.col(id_column).alias("version_id"),
        is_deleted.alias("deleted"),
        *AIRCRAFT_COLUMNS,
    )
    return versions.filter(F.col("address").isNotNull())


def register_to_versions(register: DataFrame) -> DataFrame:
    """Convert the records of a register dump to version rows keyed by address."""
    return _to_versions(register, "updated_at", False, "record_id", F.lit(False))


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change feed upserts and deletes to version rows, ignoring other change types."""
    supported_changes = changes.filter(F.col("change_type").isin("upsert", "delete"))
    return _to_versions(
        supported_changes,
        "changed_at",
        True,
        "change_id",
        F.col("change_type") == "delete",
    )


def newest_first() -> list[Column]:
    return [F.desc(name) for name in VERSION_ORDER]


def current_records(register: DataFrame) -> DataFrame:
    """Return the latest record for each address."""
    return first_per_key(
        register_to_versions(register), ["address"], newest_first()
    ).select("address", *AIRCRAFT_COLUMNS)


def aircraft_categories(register: DataFrame, types: DataFrame) -> DataFrame:
    """Return the address and category of each aircraft whose current type code is in ``types``."""
    return (
        current_records(register).join(types, "type_code").select("address", "category")
    )


def with_airline_name(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the airline_name for each airline_code, or null if there is no match."""
    return df.join(
        airlines.select("airline_code", "airline_name"), "airline_code", "left"
    )


def enrich_aircraft(
    flights: DataFrame, register: DataFrame, types: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Add the current registration, type and airline to every flight row, with nulls where there is no match.

    The three reference tables are first denormalized to one row per address, so the flight table is joined only once.
    """
    model_columns = ["manufacturer", "model_name", "category"]
    aircraft = current_records(register).join(
        types.select("type_code", *model_columns), "type_code", "left"
    )
    aircraft_lookup = Lookup(with_airline_name(aircraft, airlines), "address")
    enriched = aircraft_lookup.join_to(
        flights.withColumn("address", normalize_icao24()), "left"
    )
    return enriched.select(
        *flights.columns, *AIRCRAFT_COLUMNS, *model_columns, "airline_name"
    )


def enrich_aircraft_as_of(
    flights: DataFrame,
    register: DataFrame,
    changes: DataFrame,
    max_versions_to_scan: int = 64,
) -> DataFrame:
    """As-of join every flight row to the aircraft version that was valid at its fetch_time.

    Each row scans its address's version history, so the flight table need not be shuffled. Only addresses with
    more than ``max_versions_to_scan`` versions fall back to a sort and forward fill.
    """
    history = register_to_versions(register).unionByName(changes_to_versions(changes))
    version_fields = [
        F.when(~F.col("deleted"), F.col(name)).alias(name)
        for name in (*AIRCRAFT_COLUMNS, "valid_from")
    ]
    versions = history.select(
        "address", *VERSION_ORDER, F.struct(*version_fields).alias("version")
    )
    version_counts = versions.groupBy("address").count()
    skewed_addresses = Lookup(
        version_counts.filter(F.col("count") > max_versions_to_scan).select("address"),
        "address",
    )
    join_inputs = flights.withColumn("address", normalize_icao24()), versions
    if skewed_addresses.is_empty:
        return _as_of_join_by_lookup(*join_inputs).select(*flights.columns, "version.*")
    lookup_result = _as_of_join_by_lookup(
        *(skewed_addresses.join_to(df, "left_anti") for df in join_inputs)
    )
    forward_fill_result = _as_of_join_by_forward_fill(
        *(skewed_addresses.join_to(df, "left_semi") for df in join_inputs)
    )
    return lookup_result.select(*flights.columns, "version.*").union(
        forward_fill_result.select(*flights.columns, "version.*")
    )


def _as_of_join_by_lookup(sightings: DataFrame, versions: DataFrame) -> DataFrame:
    valid_from = F.coalesce("valid_from", F.timestamp_seconds(F.lit(FIRST_SECOND)))
    valid_to = F.lead(valid_from).over(
        Window.partitionBy("address").orderBy(*VERSION_ORDER)
    )
    interval_lookup = Lookup(
        versions.select(
            "address", valid_from.alias("since"), valid_to.alias("until"), "version"
        ),
        "address",
    )
    fetch_time = F.col("fetch_time")
    in_interval = (F.col("since") <= fetch_time) & (
        F.col("until").isNull() | (fetch_time < F.col("until"))
    )
    return interval_lookup.join_to(sightings, "left", in_interval)


def _as_of_join_by_forward_fill(sightings: DataFrame, versions: DataFrame) -> DataFrame:
    """Forward-fill the latest version along each address's timeline. On ties, versions sort before sightings."""
    tagged_sightings = sightings.withColumns(
        {"valid_from": F.col("fetch_time"), "is_sighting": F.lit(True)}
    )
    timeline = tagged_sightings.unionByName(versions, allowMissingColumns=True)
    order_by = ["valid_from", "is_sighting", "is_change", "version_id"]
    return fill_forward(timeline, ["address"], order_by, "version").filter(
        "is_sighting"
    )


def airline_traffic_daily(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count distinct callsigns and aircraft per day and airline, for callsigns matching ``AIRLINE_CALLSIGN_PATTERN``."""
    normalized = flights.select(
        traffic_date(), "icao24", normalize_callsign().alias("callsign")
    )
    airline_flights = normalized.filter(
        F.col("callsign").rlike(AIRLINE_CALLSIGN_PATTERN)
    )
    daily = airline_flights.groupBy(
        "traffic_date", F.substring("callsign", 1, 3).alias("airline_code")
    ).agg(F.count_distinct("callsign").alias("callsigns"), count_distinct_aircraft())
    return with_airline_name(daily, airlines).select(
        "traffic_date",
        "airline_code",
        "airline_name",
        "callsigns",
        "nombre_avions_uniques",
    )


def unregistered_aircraft(flights: DataFrame, register: DataFrame) -> DataFrame:
    """Find addresses seen in traffic but not in the register. Both sides are reduced to one row per address first."""
    address = normalize_icao24().alias("icao24")
    observed_aircraft = flights.groupBy(address).agg(
        state_rows(),
        F.count_distinct(utc_date("fetch_time")).alias("days_seen"),
        F.min("fetch_time").alias("first_seen"),
        F.max("fetch_time").alias("last_seen"),
    )
    return observed_aircraft.filter(F.col("icao24").isNotNull()).join(
        register.select(address).distinct(), "icao24", "left_anti"
    )
