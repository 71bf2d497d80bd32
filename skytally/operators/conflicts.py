"""Detect addresses reported at two distant positions in one snapshot, without an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import has_position
from skytally.functions.sphere import EARTH_RADIUS_M, Vector, chord_length
from skytally.operators.skew import Lookup
from skytally.workspace import materialize, materialize_and_sum


def find_shared_addresses(
    flights: DataFrame, min_distance_m: float = 100_000.0
) -> DataFrame:
    """Find addresses reported at positions more than ``min_distance_m`` apart within a snapshot.

    The bounding box of an address's positions in a snapshot is nearly always conclusive: there is a conflict if any
    side exceeds the threshold and none if the diagonal is within it. Only the few ambiguous snapshots are read again.
    """
    valid_reports = flights.filter(F.col("icao24").isNotNull() & has_position())
    fixes = valid_reports.select("icao24", "fetch_time", *Vector.at().columns())
    bboxes = fixes.groupBy("icao24", "fetch_time").agg(
        *(F.min(axis).alias(f"min_{axis}") for axis in "xyz"),
        *(F.max(axis).alias(f"max_{axis}") for axis in "xyz"),
    )
    bbox_min = Vector.named("min_")
    bbox_max = Vector.named("max_")
    is_definite_conflict = F.greatest(*(bbox_max - bbox_min)) > chord_length(
        min_distance_m
    )
    recheck_key = F.struct(
        "fetch_time", *(bbox_min + bbox_max).unit().columns("centre_")
    )
    recheck_key = F.when(
        ~is_definite_conflict
        & ((bbox_max - bbox_min).length() > chord_length(min_distance_m)),
        recheck_key,
    ).alias("doubt")
    conflict_time = F.when(is_definite_conflict, F.col("fetch_time"))
    # Conclusive snapshots are aggregated into one row per address; each ambiguous snapshot keeps its own row.
    partial_counts, num_ambiguous = materialize_and_sum(
        bboxes.groupBy("icao24", recheck_key).agg(
            F.count("*").alias("snapshots"),
            F.count(conflict_time).alias("conflicts"),
            F.min(conflict_time).alias("first_conflict"),
            F.max(conflict_time).alias("last_conflict"),
        ),
        F.col("doubt").isNotNull().cast("int"),
    )
    counts = partial_counts.drop("doubt")
    if num_ambiguous:
        ambiguous = partial_counts.filter(F.col("doubt").isNotNull()).select(
            "icao24", "doubt.*"
        )
        confirmed = _find_position_conflicts(
            Lookup(ambiguous, "icao24", "fetch_time").join_to(fixes).distinct(),
            min_distance_m,
        )
        counts = counts.union(
            confirmed.select("icao24", F.lit(0), F.lit(1), "fetch_time", "fetch_time")
        )
    totals = counts.groupBy("icao24").agg(
        F.sum("snapshots").alias("snapshots"),
        F.sum("conflicts").alias("conflicts"),
        F.min("first_conflict").alias("first_conflict"),
        F.max("last_conflict").alias("last_conflict"),
    )
    return totals.filter(F.col("conflicts") > 0)


def _find_position_conflicts(
    fixes: DataFrame, min_distance_m: float, num_directions: int = 16
) -> DataFrame:
    """Return each (icao24, fetch_time) with two fixes over ``min_distance_m`` apart. Fixes must be near their ``centre``.

    Any such pair is nearly parallel to one of a few compass directions. If a pair exists, there is also one between
    the fixes near the minimum and maximum of the projection onto that direction, so only those are compared.
    """
    snapshot_key = ["icao24", "fetch_time"]
    chord_threshold = chord_length(min_distance_m)
    margin = chord_threshold * (
        1
        - math.cos(math.pi / num_directions / 2)
        * math.cos(2 * min_distance_m / EARTH_RADIUS_M)
    )
    position = Vector.named()
    centre = Vector.named("centre_")
    centre_longitude = F.atan2(centre.y, centre.x)
    east = Vector(-F.sin(centre_longitude), F.cos(centre_longitude), F.lit(0.0))
    planar_fixes = fixes.select(
        *snapshot_key,
        *"xyz",
        position.dot(east).alias("east"),
        position.dot(centre.cross(east)).alias("north"),
    )
    bearing = F.col("direction") * (math.pi / num_directions)
    projected = (
        materialize(planar_fixes)
        .withColumn(
            "direction", F.explode(F.sequence(F.lit(0), F.lit(num_directions - 1)))
        )
        .withColumn(
            "along", F.col("east") * F.sin(bearing) + F.col("north") * F.cos(bearing)
        )
    )
    projection_key = [*snapshot_key, "direction"]
    extents = projected.groupBy(*projection_key).agg(
        F.min("along").alias("back"), F.max("along").alias("front")
    )
    candidates = Lookup(
        extents.filter(F.col("front") - F.col("back") > chord_threshold - margin),
        *projection_key,
    ).join_to(projected)
    near_max = candidates.filter(F.col("along") >= F.col("front") - margin)
    near_min = candidates.filter(F.col("along") <= F.col("back") + margin).select(
        F.struct(*projection_key, *"xyz").alias("other")
    )
    join_conditions = [F.col(name) == F.col(f"other.{name}") for name in projection_key]
    join_conditions.append(
        (position - Vector.named("other.")).length() > chord_threshold
    )
    return (
        near_max.join(near_min.hint("merge"), join_conditions, "left_semi")
        .select(*snapshot_key)
        .distinct()
    )
