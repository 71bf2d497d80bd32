"""Spatial joins between positions or paths and a table of polygons.

Zones are decomposed into strips or edges, which are indexed by the grid cells they overlap. An equi-join
on the cell ID finds candidates for each position or path, and a compiled predicate applies the exact test.
This restricts comparisons to nearby zones.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import has_position
from skytally.functions.rings import (
    EDGE_TOLERANCE,
    STRIP_FIELDS,
    Ring,
    InvalidRingError,
    in_strip_sql,
)
from skytally.functions.sphere import Vector
from skytally.operators.skew import Lookup

# Grid cells are narrow and tall to match the shape of the strips they index.
_COLUMNS_PER_DEGREE, _ROWS_PER_DEGREE = 16, 1
# Maximum sampling intervals for paths and edges, in radians. Samples are indexed in cubes one path step wide.
_PATH_STEP = math.radians(0.25)
_EDGE_STEP = math.radians(0.125)
_EDGE_FIELDS = [
    f"{endpoint}_{axis}" for endpoint in ("corner", "next") for axis in "xyz"
]


class ZoneIndex:
    """Spatial index for point-in-polygon lookups, including the boundary. Invalid zones never match."""

    def __init__(self, zones: DataFrame, attributes: Sequence[str] = ()):
        self._columns = ["zone_id", *attributes]
        strips = _decompose_zones(zones, self._columns, Ring.strips, STRIP_FIELDS)
        grid_columns = F.explode(F.sequence(_grid_column("west"), _grid_column("east")))
        grid_rows = F.explode(F.sequence(_grid_row("south"), _grid_row("north")))
        strip_cells = strips.withColumn("map_column", grid_columns).withColumn(
            "map_row", grid_rows
        )
        self._strips = Lookup(
            strip_cells.select(
                *strips.columns, _pack_cell_id(F.col("map_row"), F.col("map_column"))
            ),
            "cell",
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and containing zone, with zone_id and the index's attributes."""
        return self._join(df.filter(has_position()), "inner").select(
            *df.columns, *self._columns
        )

    def lowest_zone(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with the minimum zone_id of their containing zones, or null if there are none."""
        return (
            self._join(df, "left")
            .groupBy(*df.columns)
            .agg(F.min("zone_id").alias("zone_id"))
        )

    def all_zones(self, df: DataFrame) -> DataFrame:
        """Return distinct rows with the ``zone_ids`` of all their containing zones."""
        return (
            self._join(df, "left")
            .groupBy(*df.columns)
            .agg(F.collect_set("zone_id").alias("zone_ids"))
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        point_cells = df.select(
            "*",
            _pack_cell_id(_grid_row("latitude"), _grid_column("longitude")),
            *Vector.at().columns(),
        )
        return self._strips.join_to(
            point_cells,
            how,
            F.expr(in_strip_sql({name: name for name in STRIP_FIELDS})),
        )


def boundary_intersections(legs: DataFrame, zones: DataFrame) -> DataFrame:
    """Return legs with the zone_id of each boundary they intersect. The result may contain duplicates.

    A leg is the shorter great-circle arc from (prev_longitude, prev_latitude) to (longitude, latitude).
    """
    start, end, vertex, next_vertex = (
        Vector.named(prefix) for prefix in ("start_", "end_", "corner_", "next_")
    )
    leg_normal = Vector.named("pole_")
    edge_normal = Vector.named("edge_pole_")
    sample_point = Vector.named("stop_")

    # If a path and an edge intersect, each has a sample point within half its step of the intersection.
    edges = _sample_arcs(
        _decompose_zones(zones, ["zone_id"], _edges, _EDGE_FIELDS),
        vertex,
        next_vertex,
        "edge_pole_",
        _EDGE_STEP,
    )
    search_radius = (_PATH_STEP + _EDGE_STEP) / 2 + 1e-9
    for axis, coord in zip("xyz", sample_point):
        cube_indices = F.sequence(
            F.floor((coord - search_radius) / _PATH_STEP),
            F.floor((coord + search_radius) / _PATH_STEP),
        )
        edges = edges.withColumn(f"cube_{axis}", F.explode(cube_indices))
    edge_cells = edges.select(
        "zone_id",
        *vertex,
        *next_vertex,
        *edge_normal,
        _pack_cell_id(*Vector.named("cube_")),
    )

    arcs = legs.select(
        "*",
        *Vector.at("prev_longitude", "prev_latitude").columns("start_"),
        *Vector.at().columns("end_"),
    )
    cell_id = _pack_cell_id(*(F.floor(coord / _PATH_STEP) for coord in sample_point))
    leg_cells = _sample_arcs(arcs, start, end, "pole_", _PATH_STEP).select("*", cell_id)
    # Two arcs cross if each has the other's endpoints on opposite sides. A vertex on the leg's great circle
    # is on neither side; it counts as an intersection if it lies between the leg's endpoints.
    vertex_side = leg_normal.dot(vertex)
    crosses_edge = (
        (vertex_side * leg_normal.dot(next_vertex) < 0)
        & (vertex_side * edge_normal.dot(start) < 0)
        & (vertex_side * edge_normal.dot(end) > 0)
    )
    vertex_between_endpoints = (vertex - start).dot(vertex - end) <= 0
    intersects = F.when(
        F.abs(vertex_side) <= EDGE_TOLERANCE, vertex_between_endpoints
    ).otherwise(crosses_edge)
    return (
        Lookup(edge_cells.distinct(), "cell")
        .join_to(leg_cells, condition=intersects)
        .select(*legs.columns, "zone_id")
    )


def _sample_arcs(
    arcs: DataFrame, start: Vector, end: Vector, normal_prefix: str, step: float
) -> DataFrame:
    """Explode arcs into segments of at most ``step`` radians, adding the unit normal and midpoint (``stop_*``)."""
    angle = 2 * F.atan2((end - start).length(), (end + start).length())
    with_normals = arcs.select(
        "*", *start.cross(end - start).columns("normal_"), angle.alias("angle")
    )
    with_normals = with_normals.select(
        "*", *Vector.named("normal_").unit().columns(normal_prefix)
    )
    num_segments = F.ceil(F.col("angle") / step)
    segments = with_normals.withColumn(
        "piece", F.explode(F.when(num_segments > 0, F.sequence(F.lit(1), num_segments)))
    )
    with_midpoint_angle = segments.withColumn(
        "angle", (F.col("piece") - 0.5) * F.col("angle") / num_segments
    )
    midpoint = start * F.cos("angle") + Vector.named(normal_prefix).cross(
        start
    ) * F.sin("angle")
    # Generator output is evaluated once; a plain projection would be re-evaluated in the join's null check.
    return with_midpoint_angle.select(
        "*", F.inline(F.array(F.struct(*midpoint.columns("stop_"))))
    )


def _grid_column(longitude: str) -> Column:
    return F.floor(F.col(longitude) * _COLUMNS_PER_DEGREE)


def _grid_row(latitude: str) -> Column:
    return F.floor(F.col(latitude) * _ROWS_PER_DEGREE)


def _pack_cell_id(*coords: Column) -> Column:
    """Pack grid coordinates into a single long, Spark's fastest join key type."""
    return sum(
        F.shiftleft(coord.bitwiseAND(0xFFFF), 16 * i) for i, coord in enumerate(coords)
    ).alias("cell")


def _edges(ring: Ring) -> np.ndarray:
    return np.hstack([ring.starts, ring.ends])


def _decompose_zones(
    zones: DataFrame,
    zone_columns: Sequence[str],
    decompose: Callable[[Ring], np.ndarray],
    fields: Sequence[str],
) -> DataFrame:
    """Apply ``decompose`` to each valid zone's ring and return the numeric rows along with ``zone_columns``."""

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, wkt in enumerate(batch["wkt"].to_pylist()):
                try:
                    parts = decompose(Ring.from_wkt(wkt))
                except InvalidRingError:
                    continue
                zone = batch["zone"].take(np.full(len(parts), row_index))
                yield pa.record_batch([zone, *parts.T.copy()], names=["zone", *fields])

    polygons = zones.select(F.struct(*zone_columns).alias("zone"), "wkt")
    repartitioned = polygons.repartition(
        zones.sparkSession.sparkContext.defaultParallelism, "zone"
    )
    schema = [
        f"zone {polygons.schema['zone'].dataType.simpleString()}",
        *(f"{name} double" for name in fields),
    ]
    return repartitioned.mapInArrow(decompose_batches, ", ".join(schema)).select(
        "zone.*", *fields
    )
