"""Aircraft histories: sequenced reports, deduplicated points, legs and flights.

A *point* is the report kept after deduplicating by ICAO address and position time. A *flight* is a session of an
aircraft's airborne points with the same callsign and no long gap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import seconds_between
from skytally.functions.fields import (
    normalize_callsign,
    has_position,
    is_airborne,
    is_emergency,
)
from skytally.functions.sphere import distance_from_previous_m
from skytally.operators.sequences import first_per_key, number_rows
from skytally.operators.snapshots import with_partition_columns
from skytally.operators.timelines import (
    sessionize,
    with_previous,
    with_previous_within_gap,
    session_gap_cutoff,
)
from skytally.schema import PARTITION_COLUMNS, STATE_COLUMNS, state_columns_except

# A gap longer than this starts a new flight, visit or episode.
MAX_GAP_S = 1800

POSITION = ("longitude", "latitude")
POINT_KEY = ("icao24", "time_position")
FLIGHT_KEY = ("icao24", "callsign")

TRAJECTORY_ORDER = ("time_position", *state_columns_except(*POINT_KEY))
TRAJECTORY_LAG_COLUMNS = ("time_position", "longitude", "latitude", "baro_altitude")


def trajectories(flights: DataFrame) -> DataFrame:
    """Number each aircraft's reports over its full history and add lag columns. Duplicates are kept."""
    reports = flights.filter(F.col("time_position").isNotNull()).select(*STATE_COLUMNS)
    numbered = number_rows(
        reports, ["icao24"], TRAJECTORY_ORDER, TRAJECTORY_LAG_COLUMNS
    )
    return with_partition_columns(numbered).select(
        *state_columns_except("fetch_time"),
        "fetch_time",
        *PARTITION_COLUMNS,
        "sequence_num",
        *(f"prev_{name}" for name in TRAJECTORY_LAG_COLUMNS),
    )


def position_reports(flights: DataFrame) -> DataFrame:
    """Filter to rows with an ICAO address, a position time and a valid position."""
    return flights.filter(
        F.col("icao24").isNotNull()
        & F.col("time_position").isNotNull()
        & has_position()
    )


def distinct_points(
    flights: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Deduplicate reports by ICAO address and position time, returning the key, position and ``columns``.

    The report that sorts first is kept, comparing columns in schema order. Columns after the last requested one
    cannot affect the result and are not read.
    """
    selected_columns = [*POSITION, *columns]
    value_columns = state_columns_except(*POINT_KEY)
    sort_columns = value_columns[
        : 1 + max(value_columns.index(name) for name in selected_columns)
    ]
    return first_per_key(
        position_reports(flights), POINT_KEY, sort_columns, tasks
    ).select(*POINT_KEY, *selected_columns)


def flight_points(flights: DataFrame, *columns: str) -> DataFrame:
    """Normalize callsigns and return the airborne points that have one."""
    points = distinct_points(flights, "callsign", "on_ground", *columns).withColumn(
        "callsign", normalize_callsign()
    )
    return points.filter(is_airborne() & F.col("callsign").isNotNull()).drop(
        "on_ground"
    )


def dedupe_positions(flights: DataFrame) -> DataFrame:
    """Deduplicate reports repeated across snapshots, recording the number of copies and the last fetch time."""
    grouped = position_reports(flights).groupBy(*POINT_KEY)
    deduplicated = grouped.agg(
        F.min(F.struct(*state_columns_except(*POINT_KEY))).alias("report"),
        F.count("*").alias("copies"),
        F.max("fetch_time").alias("last_fetch_time"),
    )
    return deduplicated.select("*", "report.*").select(
        *STATE_COLUMNS, "copies", "last_fetch_time"
    )


def latest_positions(flights: DataFrame) -> DataFrame:
    """Return the latest position report for each aircraft."""
    value_columns = ["baro_altitude", "on_ground", "velocity", "true_track"]
    sort_columns = TRAJECTORY_ORDER[: 1 + TRAJECTORY_ORDER.index(value_columns[-1])]
    latest = first_per_key(
        position_reports(flights), ["icao24"], [F.desc(name) for name in sort_columns]
    )
    return latest.select(
        "icao24",
        "callsign",
        "origin_country",
        "time_position",
        "fetch_time",
        *POSITION,
        *value_columns,
    )


def trajectory_legs(flights: DataFrame) -> DataFrame:
    """Compute elapsed time, distance, implied speed and climb rate between consecutive points."""
    lagged = with_previous(
        distinct_points(flights, "baro_altitude"),
        ["icao24"],
        "time_position",
        [*POSITION, "baro_altitude"],
    )
    legs = lagged.filter(F.col("prev_time_position").isNotNull()).withColumns(
        {
            "elapsed_s": seconds_between("prev_time_position", "time_position"),
            "distance_m": distance_from_previous_m(),
        }
    )
    return legs.select(
        *POINT_KEY,
        "prev_time_position",
        "elapsed_s",
        "distance_m",
        (F.col("distance_m") / F.col("elapsed_s")).alias("speed_mps"),
        (
            (F.col("baro_altitude") - F.col("prev_baro_altitude")) / F.col("elapsed_s")
        ).alias("climb_mps"),
    )


def flight_segments(flights: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return one row per flight with its time range, point count, distance flown and maximum altitude."""
    airborne = flight_points(flights, "baro_altitude")
    lagged = with_previous_within_gap(
        airborne, FLIGHT_KEY, "time_position", POSITION, max_gap_s
    )
    measures = {
        "points": (F.sum, F.lit(1)),
        "distance_m": (F.sum, F.coalesce(distance_from_previous_m(), F.lit(0.0))),
        "max_altitude_m": (F.max, F.col("baro_altitude")),
    }
    return sessionize(
        lagged,
        FLIGHT_KEY,
        "time_position",
        session_gap_cutoff("time_position", max_gap_s),
        measures,
    )


def concatenated(arrays: Column) -> Column:
    """Aggregate a group's arrays by concatenating them in no particular order."""
    return F.flatten(F.collect_list(arrays))


def track_lines(flights: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return one row per flight of at least two points, with its [longitude, latitude] pairs in time order."""
    measures = {"path": (concatenated, F.array(F.struct("time_position", *POSITION)))}
    gap_cutoff = session_gap_cutoff("time_position", max_gap_s)
    lines = sessionize(
        flight_points(flights), FLIGHT_KEY, "time_position", gap_cutoff, measures
    )
    coordinates = F.transform(
        F.sort_array("path"),
        lambda point: F.array(point["longitude"], point["latitude"]),
    )
    return (
        lines.filter(F.size("path") > 1)
        .withColumn("coordinates", coordinates)
        .drop("path")
    )


def resample_tracks(
    flights: DataFrame, step_s: int = 300, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Resample to a fixed time grid, interpolating linearly over gaps up to ``max_gap_s`` and never extrapolating."""
    value_columns = [*POSITION, "baro_altitude"]
    lagged = with_previous_within_gap(
        distinct_points(flights, "baro_altitude"),
        ["icao24"],
        "time_position",
        value_columns,
        max_gap_s,
    )
    current_s = F.unix_seconds("time_position")
    prev_s = F.unix_seconds("prev_time_position")
    # Each point generates the grid ticks after the previous point, up to and including its own time.
    first_tick = F.floor(F.coalesce(prev_s, current_s - 1) / step_s) + 1
    last_tick = F.floor(current_s / step_s)
    ticks = lagged.filter(first_tick <= last_tick).withColumn(
        "tick", F.explode(F.sequence(first_tick, last_tick))
    )
    tick_s = F.col("tick") * step_s
    is_interpolated = tick_s != current_s

    def interpolate(name: str) -> Column:
        prev_value = F.col(f"prev_{name}")
        current_value = F.col(name)
        interpolated = prev_value + (current_value - prev_value) * (
            (tick_s - prev_s) / (current_s - prev_s)
        )
        return (
            F.when(is_interpolated, interpolated).otherwise(current_value).alias(name)
        )

    grid_time = F.timestamp_seconds(tick_s).alias("grid_time")
    return ticks.select(
        "icao24",
        grid_time,
        *map(interpolate, value_columns),
        is_interpolated.alias("interpolated"),
    )


def emergency_episodes(flights: DataFrame, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """Return the intervals in which an aircraft kept transmitting the same emergency squawk code."""
    return aggregate_episodes(
        flights.filter(is_emergency() & F.col("icao24").isNotNull()),
        ["icao24", "squawk"],
        max_gap_s,
    )


def aggregate_episodes(df: DataFrame, keys: Sequence[str], max_gap_s: int) -> DataFrame:
    """Sessionize snapshots by key, returning each session's snapshot count and minimum altitude."""
    per_snapshot = df.groupBy(*keys, "fetch_time").agg(
        F.min("baro_altitude").alias("lowest")
    )
    measures = {
        "snapshots": (F.sum, F.lit(1)),
        "min_altitude_m": (F.min, F.col("lowest")),
    }
    return sessionize(
        per_snapshot,
        keys,
        "fetch_time",
        session_gap_cutoff("fetch_time", max_gap_s),
        measures,
    )
