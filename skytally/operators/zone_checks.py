"""Validate zone polygons with Spark expressions, using the same rules as the zone index."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.rings import VERTEX_PATTERN, EDGE_TOLERANCE, POLYGON_PATTERN
from skytally.functions.sphere import Vector
from skytally.session import shuffle_partitions

logger = logging.getLogger(__name__)


def validate_zones(zones: DataFrame) -> DataFrame:
    """Return each zone with its vertex count, or with the first failed polygon check in ``problem``."""
    ring, edges = F.col("ring"), F.col("edges")
    repartitioned = zones.select("zone_id", "zone_name", "wkt").repartition(
        shuffle_partitions(zones.sparkSession), "zone_id"
    )
    # Use explode to evaluate each column once; a plain projection would be recomputed for every edge that uses it.
    parsed = repartitioned.withColumn(
        "ring", F.explode(F.array(_parse_vertices("wkt")))
    )
    parsed = parsed.withColumn("edges", F.explode(F.array(_edges(ring))))
    problem = (
        F.when(F.col("wkt").isNull(), "missing")
        .when(
            F.exists(ring, lambda vertex: vertex["longitude"].isNull()), "not_one_ring"
        )
        .when(F.exists(ring, _out_of_range), "out_of_range")
        .when(F.element_at(ring, 1) != F.element_at(ring, -1), "open_ring")
        .when(F.size(F.array_distinct(edges["start"])) < 3, "too_few_corners")
        .when(
            F.exists(
                edges,
                lambda edge: F.exists(edges, lambda other: _edges_cross(edge, other)),
            ),
            "self_crossing",
        )
    )
    validated = parsed.withColumn("problem", F.explode(F.array(problem)))
    vertex_count = F.when(F.col("problem").isNull(), F.size(edges)).alias("corners")
    return validated.select("zone_id", "zone_name", vertex_count, "problem")


def report_invalid_zones(zones: DataFrame, report_dir: str) -> DataFrame:
    """Write invalid zones, which match no points, to a new directory, warn if there are any, and return them."""
    validate_zones(zones).filter(F.col("problem").isNotNull()).drop(
        "corners"
    ).write.parquet(report_dir)
    invalid_zones = zones.sparkSession.read.schema(
        "zone_id bigint, zone_name string, problem string"
    ).parquet(report_dir)
    if count := invalid_zones.count():
        logger.warning(
            "%d zones have unusable wkt and hold nothing; they are listed in %s",
            count,
            report_dir,
        )
    return invalid_zones


def _parse_vertices(wkt_col: str) -> Column:
    def parse_vertex(text: Column) -> Column:
        longitude, latitude = (
            F.regexp_extract(text, VERTEX_PATTERN, group).try_cast("double")
            for group in (1, 2)
        )
        return F.struct(longitude.alias("longitude"), latitude.alias("latitude"))

    return F.transform(
        F.split(F.regexp_extract(wkt_col, POLYGON_PATTERN, 1), ","), parse_vertex
    )


def _out_of_range(corner: Column) -> Column:
    return (F.abs(corner["longitude"]) > 180) | (F.abs(corner["latitude"]) > 90)


def _edges(ring: Column) -> Column:
    """Return the ring's non-degenerate edges as structs of ``start``, ``end`` and unit ``normal``."""

    def to_cartesian(vertex: Column) -> Column:
        return F.struct(*Vector.at(vertex["longitude"], vertex["latitude"]).columns())

    def build_edge(vertex: Column, index: Column) -> Column:
        return F.struct(
            to_cartesian(vertex).alias("start"),
            to_cartesian(F.get(ring, index + 1)).alias("end"),
        )

    def edge_vector(edge: Column) -> Vector:
        return Vector.of(edge["end"]) - Vector.of(edge["start"])

    def with_normal(edge: Column) -> Column:
        return edge.withField(
            "normal",
            F.struct(
                *Vector.of(edge["start"]).cross(edge_vector(edge)).unit().columns()
            ),
        )

    edges = F.filter(
        F.transform(ring, build_edge),
        lambda edge: edge_vector(edge).length() > EDGE_TOLERANCE,
    )
    return F.transform(edges, with_normal)


def _edges_cross(edge: Column, other: Column) -> Column:
    """Check whether ``other`` crosses ``edge`` from left to right and ``edge`` crosses ``other`` from right to left."""

    def signed_distance(arc: Column, point: Column) -> Column:
        return Vector.of(arc["normal"]).dot(Vector.of(point))

    other_crosses = (signed_distance(edge, other["start"]) > EDGE_TOLERANCE) & (
        signed_distance(edge, other["end"]) < -EDGE_TOLERANCE
    )
    return (
        other_crosses
        & (signed_distance(other, edge["start"]) < -EDGE_TOLERANCE)
        & (signed_distance(other, edge["end"]) > EDGE_TOLERANCE)
    )
