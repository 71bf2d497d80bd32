"""Build trips from take-off to landing and infer recurring flight schedules from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import DAY_S, seconds_between, utc_date
from skytally.functions.fields import normalize_callsign
from skytally.functions.sphere import distance_from_previous_m, distance_m
from skytally.operators.airports import MAX_DURATION_S
from skytally.operators.register import enrich_aircraft_as_of
from skytally.operators.timelines import (
    DAY_COLUMN,
    replicate_across_days,
    drop_day_replicas,
)
from skytally.operators.tracks import MAX_GAP_S, POSITION, distinct_points
from skytally.operators.zone_traffic import filter_by_zone_kind
from skytally.operators.zones import ZoneIndex
from skytally.workspace import materialize

SERVICE_KEY = ("callsign", "origin_zone_id", "destination_zone_id")


def build_trips(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one trip per take-off followed by a landing within six hours, with airports, callsign and distances.

    A trip runs from the last on-ground point to the landing and uses the most frequent callsign, the lowest on ties.
    ``flown_m`` sums all its legs, including position jumps. An endpoint outside every airport has a null zone.
    """
    is_takeoff = F.col("movement") == "takeoff"
    is_landing = F.col("movement") == "landing"
    callsigns = F.when(is_takeoff, F.array("callsign", "prev_callsign")).otherwise(
        F.array("callsign")
    )
    exploded = _trip_steps(flights).select(
        "*", F.posexplode(callsigns).alias("extra_point", "name")
    )
    trips = exploded.groupBy("icao24", DAY_COLUMN, "takeoff_time").agg(
        F.max(F.when(is_landing, F.col("time_position"))).alias("landing_time"),
        F.mode("name", deterministic=True).alias("callsign"),
        F.sum(F.when(F.col("extra_point") == 0, distance_from_previous_m())).alias(
            "flown_m"
        ),
        *(
            F.max(F.when(is_takeoff, F.col(f"prev_{name}"))).alias(f"origin_{name}")
            for name in POSITION
        ),
        *(
            F.max(F.when(is_landing, F.col(name))).alias(f"destination_{name}")
            for name in POSITION
        ),
    )
    trips = trips.filter(
        seconds_between("takeoff_time", "landing_time") <= MAX_DURATION_S
    )
    airport_index = ZoneIndex(filter_by_zone_kind(zones, "airport"))
    endpoints = ("origin", "destination")
    for endpoint in endpoints:
        with_position = trips.withColumns(
            {name: F.col(f"{endpoint}_{name}") for name in POSITION}
        )
        trips = airport_index.lowest_zone(with_position).withColumnRenamed(
            "zone_id", f"{endpoint}_zone_id"
        )
    direct_m = distance_m(
        *(f"{endpoint}_{name}" for endpoint in endpoints for name in POSITION)
    ).alias("direct_m")
    return trips.select(
        "icao24",
        "takeoff_time",
        "landing_time",
        *SERVICE_KEY[1:],
        "callsign",
        "flown_m",
        direct_m,
    )


def with_aircraft(
    trips: DataFrame, register: DataFrame, changes: DataFrame
) -> DataFrame:
    """Enrich trips with the aircraft's registration, type and airline as of take-off."""
    timestamped = materialize(trips).withColumn("fetch_time", F.col("takeoff_time"))
    return enrich_aircraft_as_of(timestamped, register, changes).drop(
        "fetch_time", "valid_from"
    )


def recurring_flights(trips: DataFrame, min_days: int = 3) -> DataFrame:
    """Return the services (callsign, origin and destination) flown on at least ``min_days`` distinct dates.

    ``usual_departure_s`` is the circular median: the observed take-off second of day with the lowest total circular
    distance to the others, the earliest on ties. ``weekdays`` are numbered from 1 for Monday.
    """
    departure = F.pmod(F.unix_seconds("takeoff_time"), DAY_S).alias("departure")
    takeoffs = materialize(
        trips.dropna(subset=SERVICE_KEY).select(
            *SERVICE_KEY, utc_date("takeoff_time").alias("date"), departure
        )
    )
    services = takeoffs.groupBy(*SERVICE_KEY).agg(
        F.count("*").alias("trips"),
        F.count_distinct("date").alias("days_flown"),
        F.sort_array(F.collect_set(F.weekday("date") + 1)).alias("weekdays"),
    )
    recurring = services.filter(F.col("days_flown") >= min_days).join(
        _usual_departures(takeoffs), list(SERVICE_KEY)
    )
    return recurring.select(
        *services.columns,
        F.col("usual.departure").cast("int").alias("usual_departure_s"),
        (F.col("usual.deviation") / F.col("trips")).alias("mean_deviation_s"),
    )


def _trip_steps(flights: DataFrame) -> DataFrame:
    """Return the legs from each take-off up to the next movement, tagged with their ``takeoff_time``.

    Each window partition covers one aircraft and take-off day, plus the points from adjacent days that a trip can span.
    """
    points = distinct_points(flights, "callsign", "on_ground").filter(
        F.col("on_ground").isNotNull()
    )
    replicated = replicate_across_days(
        points.withColumn("callsign", normalize_callsign()),
        "time_position",
        -MAX_DURATION_S,
        MAX_GAP_S,
    )
    day_window = Window.partitionBy("icao24", DAY_COLUMN).orderBy("time_position")
    legs = replicated.withColumns(
        {f"prev_{name}": F.lag(name).over(day_window) for name in points.columns[1:]}
    )
    on_ground = F.col("on_ground")
    time = F.col("time_position")
    is_movement = (on_ground != F.col("prev_on_ground")) & (
        seconds_between("prev_time_position", time) <= MAX_GAP_S
    )
    legs = legs.withColumn(
        "movement",
        F.when(is_movement & on_ground, "landing").when(is_movement, "takeoff"),
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    last_movement_times = {
        "takeoff_time": F.max(F.when(F.col("movement") == "takeoff", time)).over(
            day_window
        ),
        "landed_at": F.max(F.when(F.col("movement") == "landing", time)).over(
            preceding_window
        ),
    }
    is_in_trip = F.col("landed_at").isNull() | (
        F.col("landed_at") < F.col("takeoff_time")
    )
    return drop_day_replicas(
        legs.withColumns(last_movement_times).filter(is_in_trip), "takeoff_time"
    )


def _usual_departures(takeoffs: DataFrame) -> DataFrame:
    """Compute each service's ``usual`` (deviation, departure), using running sums to avoid pairwise comparison.

    Distinct departure times are replicated one day earlier and later to handle midnight wraparound, so the range of
    twelve hours on either side of a departure contains every other departure exactly once.
    """
    departure = F.col("departure")
    count = F.col("count")
    counts = takeoffs.groupBy(*SERVICE_KEY, departure).count()
    replicated = counts.withColumn(
        "departure", F.explode(F.array(departure - DAY_S, departure, departure + DAY_S))
    )

    def sum_differences_until(offset_s: int) -> Column:
        window = (
            Window.partitionBy(*SERVICE_KEY)
            .orderBy(departure)
            .rangeBetween(Window.unboundedPreceding, offset_s)
        )
        return departure * F.zeroifnull(F.sum(count).over(window)) - F.zeroifnull(
            F.sum(count * departure).over(window)
        )

    deviation = (
        2 * sum_differences_until(0)
        - sum_differences_until(-DAY_S // 2)
        - sum_differences_until(DAY_S // 2)
    )
    candidates = replicated.withColumn("deviation", deviation).filter(
        departure.between(0, DAY_S - 1)
    )
    return candidates.groupBy(*SERVICE_KEY).agg(
        F.min(F.struct("deviation", departure)).alias("usual")
    )
