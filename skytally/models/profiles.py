"""Resample flight trajectories into comparable profiles.

A flight runs from its last ground point before take-off to its first after landing, where those were observed.
Flights are polled at different positions, so they are resampled at common checkpoints called *gates*. Gates for
the ``whole`` flight are evenly spaced over the distance flown. Gates for its ``departure`` and ``arrival`` are at
fixed distances from the ground point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import seconds_between
from skytally.functions.fields import normalize_callsign
from skytally.functions.sphere import EARTH_RADIUS_M, Vector, chord_length
from skytally.models.plausible import PLAUSIBLE_RANGES, plausible
from skytally.operators.skew import maybe_repartition, estimate_num_partitions
from skytally.operators.timelines import with_previous_within_gap, with_sessions
from skytally.operators.tracks import FLIGHT_KEY, MAX_GAP_S, distinct_points
from skytally.operators.zone_traffic import filter_by_zone_kind
from skytally.operators.zones import ZoneIndex

NUM_GATES = 7
FLIGHT_PARTS = ("whole", "departure", "arrival")
FLIGHT_ID_COLUMNS = (*FLIGHT_KEY, "start_time")

# Offsets are normalized by the distance between a flight's endpoints, clamped to this minimum.
MIN_LINE_LENGTH_M = 30_000.0
_TERMINAL_STEP_M = 10_000.0


def build_flight_profiles(
    flights: DataFrame, zones: DataFrame, parts: Sequence[str] = FLIGHT_PARTS
) -> DataFrame:
    """Return one row per flight and ``part`` with its ``route`` (airports, null if unknown), ``flown_m`` and ``gates``.

    Each gate holds its number and the unit position vector, ``path``, altitude and speed at the first crossing.
    ``path`` is the cross-track offset from the line between the flight's endpoints. A round trip has no such line,
    so its distance from the airport is used instead. A flight consisting only of position jumps has no gates.
    """
    part = F.col("part")
    num_partitions = estimate_num_partitions(flights)
    # Repartition by flight before exploding legs into gate crossings, so later steps need no shuffle.
    legs = maybe_repartition(
        _build_flight_legs(flights, num_partitions), num_partitions, *FLIGHT_ID_COLUMNS
    ).withColumn("part", F.explode(F.lit(list(parts))))
    is_part_observed = F.when(part == "departure", F.col("first.on_ground")).when(
        part == "arrival", F.col("last.on_ground")
    )
    crossings = _interpolate_gate_crossings(
        legs.filter(is_part_observed.otherwise(True))
    ).filter((part == "whole") | F.col("gate").isNotNull())

    crossing = F.struct("time_position", "gate", *"xyz", "altitude", "speed")
    first_crossings = (
        F.min(F.when(F.col("gate") == gate, crossing))
        for gate in range(1, NUM_GATES + 1)
    )
    profiles = crossings.groupBy(
        *FLIGHT_ID_COLUMNS, "part", "first", "last", "flown_m"
    ).agg(F.array_compact(F.array(*first_crossings)).alias("gates"))
    return _with_paths(_with_route(profiles, zones))


def _interpolate_gate_crossings(legs: DataFrame) -> DataFrame:
    """Explode each leg into one interpolated row per ``gate`` crossed, or one null-gate row if it crosses none."""
    first, last, current, previous = (
        Vector.named(prefix) for prefix in ("first.", "last.", "", "prev_")
    )

    def compute_gate_progress(
        position: Vector, time_column: str, flown_m: Column
    ) -> Column:
        """Return the fractional number of gates passed at a point, using elapsed time if the flight never moves."""
        time_fraction = F.try_divide(
            seconds_between("first.time", time_column),
            seconds_between("first.time", "last.time"),
        )
        flight_fraction = F.coalesce(
            F.try_divide(flown_m, F.col("flown_m")), time_fraction
        )
        return (
            F.when(
                F.col("part") == "departure",
                (position - first).length() / chord_length(_TERMINAL_STEP_M),
            )
            .when(
                F.col("part") == "arrival",
                NUM_GATES
                + 1
                - (position - last).length() / chord_length(_TERMINAL_STEP_M),
            )
            .otherwise(flight_fraction * (NUM_GATES + 1))
        )

    cumulative_m = F.col("flown_m_so_far")
    step_m = F.col("step_m")
    legs_with_progress = legs.withColumn(
        "entry",
        compute_gate_progress(previous, "prev_time_position", cumulative_m - step_m),
    )
    legs_with_progress = legs_with_progress.withColumn(
        "exit", compute_gate_progress(current, "time_position", cumulative_m)
    )
    entry, exit_ = F.col("entry"), F.col("exit")
    first_gate = F.greatest(F.floor(entry) + 1, F.lit(1))
    last_gate = F.least(F.floor(exit_), F.lit(NUM_GATES))

    def interpolate_at_gate(name: str) -> Column:
        start_value = F.col(f"prev_{name}")
        end_value = F.col(name)
        return start_value + (end_value - start_value) * F.try_divide(
            F.col("gate") - entry, exit_ - entry
        )

    crossed_gates = F.when(
        step_m.isNotNull() & (first_gate <= last_gate),
        F.sequence(first_gate, last_gate),
    )
    crossings = legs_with_progress.withColumn("gate", F.explode_outer(crossed_gates))
    return crossings.withColumns(
        {name: interpolate_at_gate(name) for name in (*"xyz", "altitude", "speed")}
    )


def _build_flight_legs(flights: DataFrame, num_partitions: int | None) -> DataFrame:
    """Return track segments not entirely on the ground, each with its flight's ``first`` and ``last`` point.

    Implausibly fast segments, such as those around a position jump, have a null ``step_m`` but don't split the flight.
    """
    points = distinct_points(
        flights,
        "callsign",
        "baro_altitude",
        "on_ground",
        "velocity",
        tasks=num_partitions,
    ).select(
        "icao24",
        normalize_callsign().alias("callsign"),
        "time_position",
        "on_ground",
        *Vector.at().columns(),
        F.when(F.col("on_ground"), 0.0)
        .otherwise(plausible("baro_altitude"))
        .alias("altitude"),
        plausible("velocity").alias("speed"),
    )
    valid_points = points.dropna(subset=["callsign", "on_ground"])
    segments = with_previous_within_gap(
        valid_points,
        FLIGHT_KEY,
        "time_position",
        valid_points.columns[3:],
        MAX_GAP_S,
        num_partitions,
    )
    prev_on_ground = F.col("prev_on_ground")
    legs = segments.filter(
        prev_on_ground.isNotNull() & ~(prev_on_ground & F.col("on_ground"))
    )
    step_m = (Vector.named() - Vector.named("prev_")).length() * EARTH_RADIUS_M
    max_step_m = PLAUSIBLE_RANGES["velocity"][1] * seconds_between(
        "prev_time_position", "time_position"
    )
    legs = legs.withColumn("step_m", F.when(step_m <= max_step_m, F.rint(step_m)))
    is_valid_leg = F.col("step_m").isNotNull()

    def build_endpoint(prefix: str) -> Column:
        fields = (F.col(prefix + name).alias(name) for name in ("on_ground", *"xyz"))
        return F.when(
            is_valid_leg,
            F.struct(F.col(f"{prefix}time_position").alias("time"), *fields),
        )

    prev_airborne_time = F.when(~prev_on_ground, F.col("prev_time_position"))
    aggregations = {
        "first": (F.min, build_endpoint("prev_")),
        "last": (F.max, build_endpoint("")),
        "flown_m": (F.sum, F.col("step_m")),
    }
    return with_sessions(
        legs,
        FLIGHT_KEY,
        "time_position",
        prev_airborne_time,
        aggregations,
        running=["flown_m"],
        tasks=num_partitions,
    )


def _with_route(profiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the origin and destination airports for flight endpoints that are on the ground."""
    airport_index = ZoneIndex(filter_by_zone_kind(zones, "airport"))
    for endpoint, zone_column in (
        ("first", "origin_zone_id"),
        ("last", "destination_zone_id"),
    ):
        position = Vector.named(f"{endpoint}.")
        on_ground = F.col(f"{endpoint}.on_ground")
        profiles_with_coords = profiles.withColumns(
            {
                "longitude": F.when(on_ground, position.longitude()),
                "latitude": position.latitude(),
            }
        )
        profiles = airport_index.lowest_zone(profiles_with_coords).withColumnRenamed(
            "zone_id", zone_column
        )
    route = F.struct("origin_zone_id", "destination_zone_id").alias("route")
    start_time = F.coalesce("first.time", "start_time").alias("start_time")
    return profiles.select(
        *FLIGHT_KEY, start_time, "part", route, "first", "last", "flown_m", "gates"
    )


def _with_paths(profiles: DataFrame) -> DataFrame:
    first, axis, normal = (
        Vector.named(prefix) for prefix in ("first.", "axis_", "normal_")
    )
    is_round_trip = F.col("route.origin_zone_id") == F.col("route.destination_zone_id")
    scale = F.greatest(axis.length(), F.lit(chord_length(MIN_LINE_LENGTH_M)))

    def with_path(gate: Column) -> Column:
        displacement = Vector.of(gate) - first
        return gate.withField(
            "path",
            F.when(is_round_trip, displacement.length()).otherwise(
                normal.dot(displacement)
            )
            / scale,
        )

    profiles_with_axes = profiles.select(
        "*", *(Vector.named("last.") - first).columns("axis_")
    )
    profiles_with_axes = profiles_with_axes.select(
        "*", *first.cross(axis).unit().columns("normal_")
    )
    return profiles_with_axes.withColumn(
        "gates", F.transform("gates", with_path)
    ).select(*profiles.columns)
