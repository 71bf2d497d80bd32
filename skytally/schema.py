"""Schemas for the raw state vector and the flight table decoded from it."""

from typing import NamedTuple


class VectorField(NamedTuple):
    """Mapping from a state vector index to a column name and type."""

    position: int
    name: str
    type: str


# Source state vector fields by index. Index 12 (the receiver list) is dropped.
VECTOR_FIELDS = (
    VectorField(0, "icao24", "string"),
    VectorField(1, "callsign", "string"),
    VectorField(2, "origin_country", "string"),
    VectorField(3, "time_position", "timestamp"),
    VectorField(4, "last_contact", "timestamp"),
    VectorField(5, "longitude", "double"),
    VectorField(6, "latitude", "double"),
    VectorField(7, "baro_altitude", "double"),
    VectorField(8, "on_ground", "boolean"),
    VectorField(9, "velocity", "double"),
    VectorField(10, "true_track", "double"),
    VectorField(11, "vertical_rate", "double"),
    VectorField(13, "geo_altitude", "double"),
    VectorField(14, "squawk", "string"),
    VectorField(15, "spi", "boolean"),
    VectorField(16, "position_source", "int"),
)
VECTOR_LENGTH = 17

STATE_COLUMNS = ("fetch_time", *(field.name for field in VECTOR_FIELDS))
PARTITION_COLUMNS = ("year", "month", "day", "hour")
FLIGHT_COLUMNS = STATE_COLUMNS + PARTITION_COLUMNS

STATE_SCHEMA = "fetch_time timestamp, " + ", ".join(
    f"{f.name} {f.type}" for f in VECTOR_FIELDS
)
FLIGHT_SCHEMA = STATE_SCHEMA + ", year int, month int, day int, hour int"


def state_columns_except(*excluded: str) -> list[str]:
    """Return the state columns not in ``excluded``, in schema order, which is also the tie-breaking order."""
    return [column for column in STATE_COLUMNS if column not in excluded]
