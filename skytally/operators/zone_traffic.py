"""Traffic metrics per polygon zone. Overlapping zones are counted independently."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.clock import (
    HOUR_S,
    fetch_hour,
    hour_start,
    epoch_period_index,
    seconds_between,
    traffic_date,
    utc_date,
)
from skytally.functions.fields import (
    normalize_icao24,
    has_airborne_fix,
    nearest_poll_time,
    state_rows,
    count_distinct_aircraft,
)
from skytally.operators.register import aircraft_categories
from skytally.operators.skew import Lookup, estimate_num_partitions
from skytally.operators.timelines import (
    DAY_COLUMN,
    sessionize,
    with_previous_within_gap,
)
from skytally.operators.tracks import (
    MAX_GAP_S,
    POINT_KEY,
    POSITION,
    aggregate_episodes,
    distinct_points,
)
from skytally.operators.zones import ZoneIndex, boundary_intersections


def filter_by_zone_kind(zones: DataFrame, kind: str) -> DataFrame:
    return zones.filter(F.col("zone_kind") == kind)


def zones_hourly(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rows and distinct aircraft per zone and hour."""
    hourly_counts = (
        ZoneIndex(zones)
        .locate(flights)
        .groupBy("zone_id", fetch_hour())
        .agg(state_rows(), count_distinct_aircraft())
    )
    return zones.select("zone_id", "zone_name").join(hourly_counts, "zone_id")


def peak_hours(flights: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` busiest hours per airport, breaking ties by earliest hour."""
    airport_rows = ZoneIndex(filter_by_zone_kind(zones, "airport")).locate(
        flights.filter(F.col("icao24").isNotNull())
    )
    hourly_counts = airport_rows.groupBy("zone_id", fetch_hour()).agg(
        count_distinct_aircraft()
    )
    rank_window = Window.partitionBy("zone_id").orderBy(
        F.desc("nombre_avions_uniques"), "heure"
    )
    ranked = hourly_counts.withColumn("peak_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("peak_rank") <= top_n).select(
        "zone_id", "peak_rank", "heure", "nombre_avions_uniques"
    )


def sector_load(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the peak single-poll airborne aircraft count and its earliest time, per control sector and hour."""
    sector_rows = _join_zones_below_ceiling(
        flights.filter(F.col("icao24").isNotNull()),
        filter_by_zone_kind(zones, "sector"),
    )
    poll_counts = sector_rows.groupBy("zone_id", nearest_poll_time()).agg(
        count_distinct_aircraft("aircraft")
    )
    return poll_counts.groupBy("zone_id", hour_start("poll").alias("heure")).agg(
        F.count("*").alias("occupied_polls"),
        F.max("aircraft").alias("peak_aircraft"),
        F.min_by("poll", F.struct(-F.col("aircraft"), "poll")).alias("peak_time"),
    )


def restricted_zone_entries(
    flights: DataFrame, zones: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Return episodes in which an airborne aircraft was in a restricted zone, at or below its ceiling."""
    restricted_rows = _join_zones_below_ceiling(
        flights.filter(F.col("icao24").isNotNull()),
        filter_by_zone_kind(zones, "restricted"),
    )
    return aggregate_episodes(restricted_rows, ["zone_id", "icao24"], max_gap_s)


def _join_zones_below_ceiling(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Join airborne rows to each containing zone, keeping those at or below the zone's ceiling if it has one."""
    zone_rows = ZoneIndex(zones, ["ceiling_m"]).locate(
        flights.filter(has_airborne_fix())
    )
    return zone_rows.filter(
        F.col("ceiling_m").isNull() | (F.col("baro_altitude") <= F.col("ceiling_m"))
    )


def night_overflights(
    flights: DataFrame,
    zones: DataFrame,
    time_zone: str = "Europe/Paris",
    from_hour: int = 22,
    to_hour: int = 6,
) -> DataFrame:
    """Aggregate flights at or below each noise zone's ceiling per night, keyed by the night's local start date."""
    local_time = F.from_utc_timestamp("fetch_time", time_zone)
    shifted_time = F.timestamp_seconds(F.unix_seconds(local_time) - from_hour * HOUR_S)
    is_night = (
        F.pmod(epoch_period_index(shifted_time, HOUR_S), 24)
        < (to_hour - from_hour) % 24
    )
    overflights = _join_zones_below_ceiling(
        flights.filter(is_night), filter_by_zone_kind(zones, "noise")
    )
    by_zone_night = overflights.groupBy(
        "zone_id", utc_date(shifted_time).alias("night_of")
    )
    return by_zone_night.agg(
        state_rows(),
        count_distinct_aircraft(),
        F.min("baro_altitude").alias("min_altitude_m"),
    )


def zone_fleet_mix(
    flights: DataFrame, zones: DataFrame, register: DataFrame, types: DataFrame
) -> DataFrame:
    """Return the count and share of distinct aircraft by category for each zone."""
    positions = flights.select(normalize_icao24().alias("address"), *POSITION).filter(
        F.col("address").isNotNull()
    )
    zone_aircraft = (
        ZoneIndex(zones).locate(positions).select("zone_id", "address").distinct()
    )
    categorized = Lookup(aircraft_categories(register, types), "address").join_to(
        zone_aircraft, "left"
    )
    category_counts = (
        categorized.fillna({"category": "unknown"})
        .groupBy("zone_id", "category")
        .agg(F.count("*").alias("aircraft"))
    )
    return category_counts.withColumn(
        "share",
        F.col("aircraft") / F.sum("aircraft").over(Window.partitionBy("zone_id")),
    )


def zone_visits(
    flights: DataFrame, zones: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Sessionize points into visits per aircraft and zone. A point outside the zone or a long gap ends a visit."""
    lagged_points = with_previous_within_gap(
        distinct_points(flights), ["icao24"], "time_position", [], max_gap_s
    )
    zone_points = ZoneIndex(zones).locate(lagged_points)
    # A visit continues only if the aircraft's previous point in this zone is also its previous point overall.
    prev_point_time = F.col("prev_time_position")
    visits = sessionize(
        zone_points,
        ["icao24", "zone_id"],
        "time_position",
        prev_point_time,
        {"points": (F.sum, F.lit(1))},
    )
    return visits.select(
        "zone_id",
        "icao24",
        F.col("start_time").alias("entered_at"),
        F.col("end_time").alias("left_at"),
        seconds_between("start_time", "end_time").alias("dwell_s"),
        "points",
    )


def zone_crossings(
    flights: DataFrame, zones: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Count the legs that intersect each zone per day, and how many of them have no polled position in it.

    A leg intersects a zone if either endpoint is in the zone or the leg intersects its boundary.
    """
    lagged_points = with_previous_within_gap(
        distinct_points(flights),
        ["icao24"],
        "time_position",
        POSITION,
        max_gap_s,
        estimate_num_partitions(flights),
    )
    legs = lagged_points.filter(F.col("prev_time_position").isNotNull())
    leg_key = [*POINT_KEY, DAY_COLUMN]
    start_position = F.struct(*(F.col(f"prev_{name}").alias(name) for name in POSITION))
    endpoints = legs.select(
        *leg_key, F.inline(F.array(start_position, F.struct(*POSITION)))
    )
    endpoint_matches = (
        ZoneIndex(zones)
        .locate(endpoints)
        .select(*leg_key, "zone_id", F.lit(True).alias("seen"))
    )
    boundary_matches = boundary_intersections(legs, zones).select(
        *leg_key, "zone_id", F.lit(False).alias("seen")
    )
    intersecting_legs = (
        endpoint_matches.unionByName(boundary_matches)
        .groupBy(*leg_key, "zone_id")
        .agg(F.max("seen").alias("seen"))
    )
    return intersecting_legs.groupBy("zone_id", traffic_date("time_position")).agg(
        F.count("*").alias("legs"),
        F.count_if(~F.col("seen")).alias("unseen_legs"),
        count_distinct_aircraft(),
    )
