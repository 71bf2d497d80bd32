"""Detect each route's flight corridors by density-peak clustering of trajectory shapes.

Shapes are binned into a grid and clustering runs on its cells. This avoids pairwise flight comparisons,
so a busy route costs no more than a quiet one.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.fields import count_distinct_aircraft
from skytally.functions.sphere import EARTH_RADIUS_M, Vector
from skytally.models.profiles import FLIGHT_ID_COLUMNS, NUM_GATES
from skytally.operators.graphs import connected_components
from skytally.operators.skew import Lookup, maybe_repartition, num_partitions_for_count
from skytally.workspace import materialize, materialize_and_count

# Grid cell sizes for binning shapes. Bulge and S-bend sizes are fractions of the flight's length.
_BULGE_CELL = 0.006
_BEND_CELL = 0.015
_DIRECTION_CELL = math.radians(3)
_CELL_KEY = ("route", "cell_x", "cell_y")


def assign_corridors(profiles: DataFrame) -> DataFrame:
    """Return the profiles that have a known airport, with their route ``kind`` and ``corridor``.

    A flight counts as a ``departure`` from its origin, an ``arrival`` at its destination and, if both are known,
    as ``between`` or ``local``. Between two airports, the shape features are the amplitudes of the lateral bulge
    and the S-bend; otherwise the shape is the flight's bearing from the airport.
    Corridors are the density peaks of a route's shapes, numbered from 1 by descending flight count.
    """
    binned_df = materialize(
        _with_route_kind(profiles).select(
            *FLIGHT_ID_COLUMNS, "kind", "route", "gates", *_shape_cell()
        )
    )
    return (
        Lookup(_cluster_by_density_peaks(binned_df), *_CELL_KEY)
        .join_to(binned_df)
        .drop("cell_x", "cell_y")
    )


def _with_route_kind(profiles: DataFrame) -> DataFrame:
    """Return profiles with their ``kind``, a ``route`` of the relevant airports, and the ``airport`` endpoint."""
    part = F.col("part")
    origin = F.when(part != "arrival", F.col("route.origin_zone_id"))
    destination = F.when(part != "departure", F.col("route.destination_zone_id"))
    kind = (
        F.when(origin != destination, "between")
        .when(origin == destination, "local")
        .when((part != "whole") & F.coalesce(origin, destination).isNotNull(), part)
    )
    return profiles.filter(kind.isNotNull()).select(
        *FLIGHT_ID_COLUMNS,
        kind.alias("kind"),
        F.struct(
            origin.alias("origin_zone_id"), destination.alias("destination_zone_id")
        ).alias("route"),
        F.when(origin.isNotNull(), F.col("first"))
        .otherwise(F.col("last"))
        .alias("airport"),
        F.get("gates", F.shiftright(F.size("gates"), 1)).alias("middle"),
        "gates",
    )


def _shape_cell() -> list[Column]:
    airport = Vector.named("airport.")
    midpoint = Vector.named("middle.")
    bearing = F.atan2(
        airport.cross(midpoint).z, midpoint.z - airport.z * airport.dot(midpoint)
    )

    def compute_amplitude(harmonic: int) -> Column:
        """Return the amplitude of the sine component with ``harmonic`` half periods in the cross-track offsets."""

        def add_term(acc: Column, gate: Column) -> Column:
            return acc + gate["path"] * F.sin(
                gate["gate"] * (harmonic * math.pi / (NUM_GATES + 1))
            )

        return F.aggregate("gates", F.lit(0.0), add_term) * 2 / (F.size("gates") + 1)

    is_between_airports = F.col("kind") == "between"
    cell_coords = {
        "cell_x": F.when(
            is_between_airports, compute_amplitude(1) / _BULGE_CELL
        ).otherwise(F.sin(bearing) / _DIRECTION_CELL),
        "cell_y": F.when(
            is_between_airports, compute_amplitude(2) / _BEND_CELL
        ).otherwise(F.cos(bearing) / _DIRECTION_CELL),
    }
    return [
        F.round(value).cast("long").alias(name) for name, value in cell_coords.items()
    ]


def _cluster_by_density_peaks(binned_df: DataFrame, radius: int = 3) -> DataFrame:
    """Assign each occupied cell a ``corridor`` by hill climbing through its densest neighbours to a peak."""
    cell_counts, num_cells = materialize_and_count(
        binned_df.groupBy(*_CELL_KEY).agg(F.count("*").alias("flights"))
    )
    offset_range = range(-radius, radius + 1)
    offsets = [
        f"({dx}, {dy})"
        for dx in offset_range
        for dy in offset_range
        if math.hypot(dx, dy) <= radius
    ]
    # Each cell is replicated to all its neighbours, so size the partitions by the exploded row count.
    num_partitions = num_partitions_for_count(
        binned_df.sparkSession, num_cells * len(offsets)
    )
    dx, dy = F.col("dx"), F.col("dy")

    def aggregate_neighbours(cells: DataFrame, agg_expr: Column) -> DataFrame:
        shifted_df = cells.selectExpr(
            "*", f"inline(array({', '.join(offsets)})) AS (dx, dy)"
        )
        shifted_df = shifted_df.withColumns(
            {"cell_x": F.col("cell_x") + dx, "cell_y": F.col("cell_y") + dy}
        )
        centre_count = F.max(F.when((dx == 0) & (dy == 0), F.col("flights"))).alias(
            "flights"
        )
        return (
            maybe_repartition(shifted_df, num_partitions, *_CELL_KEY)
            .groupBy(*_CELL_KEY)
            .agg(centre_count, agg_expr)
            .filter(F.col("flights").isNotNull())
        )

    cell_id = F.to_json(F.struct(*_CELL_KEY))
    density = F.sum(F.col("flights") * (radius**2 + 1 - dx * dx - dy * dy)).alias(
        "density"
    )
    cell_densities = aggregate_neighbours(
        maybe_repartition(cell_counts, num_partitions, *_CELL_KEY), density
    ).withColumn("b", cell_id)
    edges = materialize(
        aggregate_neighbours(
            cell_densities, F.max(F.struct("density", "b"))["b"].alias("b")
        ).withColumn("a", cell_id)
    )
    components = connected_components(edges).withColumnRenamed("node", "a")
    clustered_df = edges.join(components, "a").withColumn(
        "size", F.sum("flights").over(Window.partitionBy("route", "leader"))
    )
    rank_window = Window.partitionBy("route").orderBy(F.desc("size"), "leader")
    return clustered_df.select(
        *_CELL_KEY, F.dense_rank().over(rank_window).alias("corridor")
    )


def summarize_corridors(
    assignments: DataFrame, min_flights: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return one row per corridor with its traffic counts, route share, width and centre line.

    ``width_m`` is twice the root mean square distance of its flights from the centre line. A corridor is
    ``usual`` if it has at least ``min_flights`` flights and at least ``min_share`` of its route's traffic.
    """
    corridor_key = ["kind", "route", "corridor"]
    crossings = assignments.select(*corridor_key, F.inline("gates"))
    gate_centroids = crossings.groupBy(*corridor_key, "gate").agg(
        *(F.avg(axis).alias(axis) for axis in "xyz"),
        sum(map(F.var_pop, "xyz")).alias("variance"),
    )
    waypoint = F.struct(
        "gate",
        F.array(Vector.named().longitude(), Vector.named().latitude()).alias(
            "position"
        ),
    )
    centre_lines = gate_centroids.groupBy(*corridor_key).agg(
        (2 * EARTH_RADIUS_M * F.sqrt(F.avg("variance"))).alias("width_m"),
        F.sort_array(F.collect_list(waypoint))["position"].alias("centre_line"),
    )
    traffic = assignments.groupBy(*corridor_key).agg(
        F.count("*").alias("flights"), count_distinct_aircraft()
    )
    traffic = traffic.withColumn(
        "share", F.col("flights") / F.sum("flights").over(Window.partitionBy("route"))
    )
    is_usual = (F.col("flights") >= min_flights) & (F.col("share") >= min_share)
    summary_df = traffic.withColumn("usual", is_usual).join(centre_lines, corridor_key)
    return summary_df.select("kind", "route.*", *summary_df.columns[2:])
