"""Airport operations derived from traffic data: movements, trips, turnarounds and the route network."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.clock import seconds_between, traffic_date
from skytally.functions.fields import has_position, state_rows, count_distinct_aircraft
from skytally.operators import graphs
from skytally.operators.skew import Lookup
from skytally.operators.timelines import DAY_COLUMN, with_previous_within_gap
from skytally.operators.tracks import MAX_GAP_S, POSITION, distinct_points
from skytally.operators.zone_traffic import filter_by_zone_kind
from skytally.operators.zones import ZoneIndex
from skytally.workspace import materialize

# Maximum time between the two movements of a trip or turnaround. Durations are whole seconds,
# so this also bounds the value counts that Spark's exact percentiles keep per group.
MAX_DURATION_S = 6 * 3600


def detect_airport_movements(
    flights: DataFrame, zones: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Detect take-offs and landings, each with the airport containing its on-ground point, if any."""
    return _detect_movements(
        flights, ZoneIndex(filter_by_zone_kind(zones, "airport")), max_gap_s
    ).drop(DAY_COLUMN)


def _detect_movements(
    flights: DataFrame,
    airports: ZoneIndex,
    max_gap_s: int,
    airborne_cols: Sequence[str] = (),
) -> DataFrame:
    """Detect movements, taking the values of ``airborne_cols`` from each movement's airborne point."""
    points = distinct_points(
        flights, "on_ground", *(name for name in airborne_cols if name not in POSITION)
    ).dropna(subset="on_ground")
    steps = with_previous_within_gap(
        points, ["icao24"], "time_position", points.columns[2:], max_gap_s
    )
    on_ground = F.col("on_ground")

    def current_or_previous(use_current: Column, name: str) -> Column:
        return F.when(use_current, F.col(name)).otherwise(F.col(f"prev_{name}"))

    transitions = steps.filter(on_ground != F.col("prev_on_ground")).select(
        "icao24",
        DAY_COLUMN,
        F.col("time_position").alias("movement_time"),
        F.when(on_ground, "landing").otherwise("takeoff").alias("movement"),
        *(current_or_previous(on_ground, name).alias(name) for name in POSITION),
        *(
            current_or_previous(~on_ground, name).alias(f"aloft_{name}")
            for name in airborne_cols
        ),
    )
    return (
        airports.lowest_zone(transitions)
        .drop(*POSITION)
        .withColumnsRenamed({f"aloft_{name}": name for name in airborne_cols})
    )


def compute_runway_usage(flights: DataFrame, zones: DataFrame) -> DataFrame:
    """Count take-offs and landings per airport, day and runway (the track in tens of degrees, with 36 for north).

    The track is used only if the aircraft is airborne over that airport. All other movements get runway 0.
    """
    airports = ZoneIndex(filter_by_zone_kind(zones, "airport"))
    movements = _detect_movements(
        flights, airports, MAX_GAP_S, (*POSITION, "true_track")
    ).dropna(subset="zone_id")
    with_zones = airports.all_zones(movements.withColumnRenamed("zone_id", "airport"))
    track = F.col("true_track")
    has_valid_track = F.array_contains("zone_ids", F.col("airport")) & track.between(
        0, 360
    )
    runway = (
        F.when(has_valid_track, F.pmod(F.round(track / 10).cast("int") - 1, 36) + 1)
        .otherwise(0)
        .alias("runway")
    )
    return with_zones.groupBy(
        F.col("airport").alias("zone_id"), traffic_date("movement_time"), runway
    ).agg(
        *(
            F.count_if(F.col("movement") == kind).alias(f"{kind}s")
            for kind in ("takeoff", "landing")
        )
    )


def _find_consecutive_movements(
    movements: DataFrame, first_kind: str, second_kind: str
) -> DataFrame:
    """Return ``second_kind`` movements that directly follow a ``first_kind`` movement, both at airports."""
    pairs = with_previous_within_gap(
        movements, ["icao24"], "movement_time", ["movement", "zone_id"], MAX_DURATION_S
    )
    matching = pairs.filter(
        (F.col("prev_movement") == first_kind) & (F.col("movement") == second_kind)
    )
    at_airports = matching.dropna(subset=["prev_zone_id", "zone_id"])
    return at_airports.withColumn(
        "duration_s", seconds_between("prev_movement_time", "movement_time")
    )


def compute_airport_flows(movements: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft count and exact median duration per origin-destination pair."""
    routes = _find_consecutive_movements(movements, "takeoff", "landing").groupBy(
        F.col("prev_zone_id").alias("origin_zone_id"),
        F.col("zone_id").alias("destination_zone_id"),
    )
    median = F.median("duration_s").alias("median_duration_s")
    return routes.agg(F.count("*").alias("trips"), count_distinct_aircraft(), median)


def compute_turnaround_times(movements: DataFrame) -> DataFrame:
    """Compute per-airport statistics of the time between an aircraft's landing and its next take-off."""
    turnarounds = _find_consecutive_movements(movements, "landing", "takeoff").filter(
        F.col("zone_id") == F.col("prev_zone_id")
    )
    return turnarounds.groupBy("zone_id").agg(
        F.count("*").alias("turnarounds"),
        F.avg("duration_s").alias("mean_s"),
        F.median("duration_s").alias("median_s"),
        F.percentile("duration_s", 0.9).alias("p90_s"),
    )


def _build_route_edges(flows: DataFrame) -> DataFrame:
    edges = flows.withColumnsRenamed(
        {"origin_zone_id": "source", "destination_zone_id": "target"}
    )
    return edges.filter(F.col("source") != F.col("target")).select(
        "source", "target", F.col("trips").alias("weight")
    )


def compute_airport_pagerank(flows: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the route network, weighted by trip count."""
    return graphs.page_rank(_build_route_edges(flows)).toDF(
        "zone_id", "trips_in", "trips_out", "score"
    )


def find_airport_connections(flows: DataFrame, min_aircraft: int = 2) -> DataFrame:
    """Find the fewest hops between airports. Routes need ``min_aircraft``, as shared addresses can cause false trips."""
    routes = _build_route_edges(
        flows.filter(F.col("nombre_avions_uniques") >= min_aircraft)
    )
    return graphs.shortest_hops(routes).toDF(
        "origin_zone_id", "destination_zone_id", "hops", "next_zone_id"
    )


def find_ground_hotspots(
    flights: DataFrame, cells_per_degree: int = 1024, min_aircraft: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells with at least ``min_aircraft`` on the ground, keyed by each cluster's minimum cell."""
    ground_points = flights.filter(
        F.col("on_ground") & F.col("icao24").isNotNull() & has_position()
    )
    cell_x, cell_y = (F.floor(F.col(name) * cells_per_degree) for name in POSITION)
    y_offset = 90 * cells_per_degree
    grid_height = 180 * cells_per_degree + 2
    cell_aircraft = materialize(
        ground_points.groupBy(
            (cell_x * grid_height + cell_y + y_offset).alias("node"), "icao24"
        ).agg(state_rows(), *(F.sum(name).alias(name) for name in POSITION))
    )
    dense_cells = (
        cell_aircraft.groupBy("node").count().filter(F.col("count") >= min_aircraft)
    )
    # Cells are adjacent if they share a corner, so edges from each cell's origin corner to its other three connect them.
    cell_id = F.col("node")
    corner_edges = dense_cells.select(
        cell_id.alias("a"),
        F.explode(
            F.array(cell_id + 1, cell_id + grid_height, cell_id + grid_height + 1)
        ).alias("b"),
    )
    components = graphs.connected_components(corner_edges).join(
        dense_cells, "node", "left_semi"
    )
    hotspots = Lookup(components, "node").join_to(cell_aircraft).groupBy("leader")
    totals = hotspots.agg(
        F.count_distinct("node").alias("cells"),
        F.sum("state_rows").alias("state_rows"),
        count_distinct_aircraft(),
        *((F.sum(name) / F.sum("state_rows")).alias(name) for name in POSITION),
    )
    return totals.select(
        F.floor(F.col("leader") / grid_height).cast("int").alias("cell_x"),
        (F.pmod("leader", grid_height) - y_offset).cast("int").alias("cell_y"),
        *totals.columns[1:],
    )
