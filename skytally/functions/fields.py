"""Predicates, normalizers and aggregates on flight table columns, shared across reports."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

POLL_INTERVAL_S = 600

# Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")


class Box(NamedTuple):
    """A latitude/longitude range in degrees, with inclusive bounds and no wraparound."""

    lat_min: float | Column
    lon_min: float | Column
    lat_max: float | Column
    lon_max: float | Column

    def holds_position(self) -> Column:
        in_lat_range = F.col("latitude").between(self.lat_min, self.lat_max)
        return in_lat_range & F.col("longitude").between(self.lon_min, self.lon_max)


# Default bounding box polled by a feed: the area around the home airport.
POLLED_BBOX = Box(lat_min=43.4, lon_min=1.2, lat_max=43.8, lon_max=1.7)
WORLD_BBOX = Box(lat_min=-90.0, lon_min=-180.0, lat_max=90.0, lon_max=180.0)


def feed_bbox() -> Box:
    """Build a bounding box from a feed's columns, filling null bounds from ``POLLED_BBOX``."""
    return Box(
        *(
            F.coalesce(name, F.lit(default))
            for name, default in POLLED_BBOX._asdict().items()
        )
    )


def has_position() -> Column:
    return WORLD_BBOX.holds_position()


def has_country() -> Column:
    return F.col("origin_country") != ""


def is_airborne() -> Column:
    """Match rows reported as airborne. A null ``on_ground`` does not match."""
    return ~F.col("on_ground")


def has_flight_metrics() -> Column:
    """Match airborne rows with non-null altitude and speed, the rows used by ``mean_metrics``."""
    return (
        is_airborne()
        & F.col("baro_altitude").isNotNull()
        & F.col("velocity").isNotNull()
    )


def has_airborne_fix() -> Column:
    """Match airborne rows with a valid 3D position."""
    return is_airborne() & F.col("baro_altitude").isNotNull() & has_position()


def is_emergency() -> Column:
    return F.col("squawk").isin(*EMERGENCY_SQUAWKS)


def normalize_icao24() -> Column:
    """Normalize icao24 into the aircraft registry join key: trimmed, lowercased and null if blank."""
    return F.nullif(F.lower(F.trim("icao24")), F.lit(""))


def normalize_callsign() -> Column:
    """Trim and uppercase the callsign, returning null if blank."""
    return F.nullif(F.upper(F.trim("callsign")), F.lit(""))


def nearest_poll_time() -> Column:
    """Round ``fetch_time`` to the nearest scheduled ``poll`` time. Feed timestamps deviate by a few seconds."""
    poll_index = F.floor(F.unix_seconds("fetch_time") / POLL_INTERVAL_S + 0.5)
    return F.timestamp_seconds(poll_index * POLL_INTERVAL_S).alias("poll")


def state_rows() -> Column:
    return F.count("*").alias("state_rows")


def count_distinct_aircraft(alias: str = "nombre_avions_uniques") -> Column:
    return F.count_distinct("icao24").alias(alias)


def mean_metrics() -> list[Column]:
    """Return the mean altitude and speed over a group's airborne rows with both values, or null if there are none."""
    has_metrics = has_flight_metrics()
    return [
        F.avg(F.when(has_metrics, F.col("baro_altitude"))).alias("altitude_moyenne_m"),
        F.avg(F.when(has_metrics, F.col("velocity"))).alias("vitesse_moyenne_mps"),
    ]
