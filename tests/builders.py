"""Builders for small test inputs. All aircraft, countries and snapshots are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schema import VECTOR_FIELDS, VECTOR_LENGTH
from skytally.sources.dataset import TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 4, 11, tzinfo=timezone.utc)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def state(
    icao24: str | None = "aaa001", time: datetime = MIDNIGHT, **changes: object
) -> dict:
    """Build a flight row for an aircraft cruising over the home airport. ``changes`` overrides the defaults."""
    defaults = {
        "fetch_time": time,
        "icao24": icao24,
        "callsign": "ABC123  ",
        "origin_country": "Valdoria",
        "time_position": time,
        "last_contact": time,
        "longitude": 1.35,
        "latitude": 43.6,
        "baro_altitude": 9000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "geo_altitude": 9100.0,
        "squawk": "0123",
        "spi": False,
        "position_source": 0,
    }
    return defaults | changes


def to_state_vector(row: Mapping) -> list:
    """Convert a flight row to the source's positional state vector format."""
    values = [None] * VECTOR_LENGTH
    for field in VECTOR_FIELDS:
        value = row[field.name]
        values[field.position] = (
            int(value.timestamp()) if isinstance(value, datetime) else value
        )
    return values


def make_snapshot_json(time: datetime, *addresses: str, **changes: object) -> str:
    states = [to_state_vector(state(address, time, **changes)) for address in addresses]
    return json.dumps({"time": int(time.timestamp()), "states": states})


def make_raw_snapshot(snapshot_id: int, time: datetime, *rows: Mapping) -> dict:
    states = [
        [None if value is None else str(value) for value in to_state_vector(row)]
        for row in rows
    ]
    return {"snapshot_id": snapshot_id, "time": int(time.timestamp()), "states": states}


def write_landing_file(root: Path, landed_at: datetime, body: str) -> Path:
    path = root / f"{landed_at:%Y/%m/%d/%H/states_%Y%m%d_%H%M%S}.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    return path


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings (missing keys are null). ``schema`` is DDL or an input table name."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_flights_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, "flight_states", rows)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_occurrences(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, or of each value if there is only one column."""
    rows = collect_records(df.select(*columns) if columns else df)
    return Counter(
        tuple(row.values()) if len(row) > 1 else next(iter(row.values()))
        for row in rows
    )


def list_data_files(directory: Path) -> set[Path]:
    """Return the relative paths of the Parquet files in a directory, excluding hidden paths that readers skip."""
    files = (path.relative_to(directory) for path in directory.rglob("*.parquet"))
    return {
        path
        for path in files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def box_wkt(west: float, south: float, east: float, north: float) -> str:
    return f"POLYGON(({west} {south}, {east} {south}, {east} {north}, {west} {north}, {west} {south}))"
