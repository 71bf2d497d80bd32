"""Detect aircraft that are close to each other in the same snapshot.

A *fix* is an airborne position with its altitude. Fixes are equi-joined on snapshot and spatial block, so each
is compared only with nearby fixes.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.fields import has_airborne_fix
from skytally.functions.sphere import Vector, chord_length, distance_m
from skytally.operators.graphs import connected_components
from skytally.operators.skew import Lookup
from skytally.operators.tracks import POSITION
from skytally.session import DENSE_GROUP_ROWS, shuffle_partitions
from skytally.workspace import materialize

# Allows for floating-point error wherever a grid or bounding box prefilters pairs for the exact test.
_TOLERANCE_FACTOR = 1 + 1e-9
_SAMPLED_ROWS_PER_DENSE_BLOCK = 40
_NUM_BUCKETS = 64
_AXES = ("x", "y", "z", "baro_altitude")
_BLOCK_KEY = ("fetch_time", "block")
_CELL_COLUMNS = tuple(f"cell_{axis}" for axis in _AXES)


class SeparationThreshold(NamedTuple):
    """Aircraft are close if at most ``horizontal_m`` apart horizontally and less than ``vertical_m`` vertically."""

    horizontal_m: float = 9260.0
    vertical_m: float = 300.0

    @property
    def reach(self) -> float:
        """The horizontal threshold as a chord length on the unit sphere."""
        return chord_length(self.horizontal_m)

    def is_undercut(self, axis_distance: Callable[[str], Column]) -> Column:
        """Return whether the given per-axis distances are within the separation threshold."""
        offset = Vector(*map(axis_distance, "xyz"))
        return (axis_distance("baro_altitude") < self.vertical_m) & (
            offset.dot(offset) <= self.reach**2
        )


def _select_airborne_fixes(flights: DataFrame) -> DataFrame:
    airborne = flights.filter(has_airborne_fix() & F.col("icao24").isNotNull())
    return airborne.select(
        "fetch_time", "icao24", *POSITION, "baro_altitude", *Vector.at().columns()
    )


def _add_column_suffix(df: DataFrame, suffix: str, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_cols else name + suffix for name in df.columns)
    )


class _SpatialGrid:
    """Grid of position and altitude blocks for finding the neighbours of ``fixes`` within a separation threshold.

    Blocks are several times the search radius, so most searches touch only a few. Searching only upwards in altitude
    still finds every pair, from its lower fix. Dense blocks are salted to spread their work across several tasks.
    """

    def __init__(self, fixes: DataFrame, threshold: SeparationThreshold):
        radius = threshold.reach * _TOLERANCE_FACTOR
        vertical_m = threshold.vertical_m * _TOLERANCE_FACTOR
        # Per axis: the block size, and the lower and upper search offsets.
        self._spans = [(axis, 6 * radius, -radius, radius) for axis in "xyz"]
        self._spans.append(("baro_altitude", 3 * vertical_m, 0.0, vertical_m))
        self._crowded = Lookup(self._crowded_blocks(fixes), *_BLOCK_KEY)

    def own_block(self) -> Column:
        return F.xxhash64(
            *(
                F.floor(F.col(axis) / block_size)
                for axis, block_size, _, _ in self._spans
            )
        ).alias("block")

    def search(self, fixes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join each fix to the targets in every block that may contain one of its neighbours."""
        probes = fixes
        for axis, block_size, lower_offset, upper_offset in self._spans:
            first_block, last_block = (
                F.floor((F.col(axis) + offset) / block_size)
                for offset in (lower_offset, upper_offset)
            )
            probes = probes.withColumn(
                f"block_{axis}", F.explode(F.sequence(first_block, last_block))
            )
        probes = probes.select(
            *fixes.columns,
            F.xxhash64(*(f"block_{axis}" for axis in _AXES)).alias("block"),
        )
        if self._crowded.is_empty:
            return probes.join(targets.hint("merge"), list(_BLOCK_KEY))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                self._crowded.join_to(df, "left")
                .withColumn("shard", salt)
                .drop("shards")
            )

        num_shards = F.coalesce("shards", F.lit(1))
        hash_salt = F.pmod(F.hash(*fixes.columns), num_shards)
        all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
        return add_salt(probes, hash_salt).join(
            add_salt(targets, all_salts).hint("merge"), [*_BLOCK_KEY, "shard"]
        )

    def _crowded_blocks(self, fixes: DataFrame) -> DataFrame:
        """Estimate from a sample which blocks need multiple ``shards``. Join cost is quadratic in a block's row count."""
        dense_group_rows = DENSE_GROUP_ROWS.of(fixes.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_DENSE_BLOCK / dense_group_rows)
        counts = (
            fixes.sample(fraction, seed=0)
            .groupBy("fetch_time", self.own_block())
            .count()
        )
        required_shards = F.ceil((F.col("count") / (fraction * dense_group_rows)) ** 2)
        num_shards = F.least(
            required_shards, F.lit(shuffle_partitions(fixes.sparkSession))
        ).alias("shards")
        return counts.filter(required_shards > 1).select(*_BLOCK_KEY, num_shards)


def close_encounters(
    flights: DataFrame, threshold: SeparationThreshold = SeparationThreshold()
) -> DataFrame:
    """Find close pairs of airborne addresses per snapshot, with their minimum horizontal and vertical separation."""
    grid = _SpatialGrid(_select_airborne_fixes(flights), threshold)
    fix = F.struct(*POSITION, "baro_altitude")
    # Collect each address's fixes in a block into a few hash buckets. This deduplicates them before the shuffle, and
    # self-matches of a heavily shared address are filtered out per bucket rather than per pair of fixes.
    buckets = materialize(
        _select_airborne_fixes(flights)
        .groupBy(
            "fetch_time",
            grid.own_block(),
            "icao24",
            F.pmod(F.hash(fix), _NUM_BUCKETS).alias("bundle"),
        )
        .agg(F.collect_set(fix).alias("fixes"))
    )
    fixes = buckets.select("fetch_time", "icao24", F.inline("fixes")).select(
        "*", *Vector.at().columns()
    )
    joined = grid.search(fixes, _add_column_suffix(buckets, "_b", *_BLOCK_KEY))
    pairs = joined.filter(F.col("icao24") != F.col("icao24_b")).withColumn(
        "b", F.explode("fixes_b")
    )
    separations = pairs.select(
        "fetch_time",
        F.least("icao24", "icao24_b").alias("icao24_a"),
        F.greatest("icao24", "icao24_b").alias("icao24_b"),
        distance_m(*POSITION, "b.longitude", "b.latitude").alias("distance_m"),
        F.abs(F.col("b.baro_altitude") - F.col("baro_altitude")).alias("vertical_m"),
    )
    close_pairs = separations.filter(
        (F.col("vertical_m") < threshold.vertical_m)
        & (F.col("distance_m") <= threshold.horizontal_m)
    )
    min_separations = (F.min(name).alias(name) for name in ("distance_m", "vertical_m"))
    return close_pairs.groupBy("fetch_time", "icao24_a", "icao24_b").agg(
        *min_separations
    )


def find_encounter_groups(
    flights: DataFrame, threshold: SeparationThreshold = SeparationThreshold()
) -> DataFrame:
    """Find the connected components of close addresses in each snapshot, with each group's leader and size."""
    members = materialize(
        connected_components(
            _build_spanning_edges(_select_airborne_fixes(flights), threshold),
            ["fetch_time"],
        )
    )
    sizes = members.groupBy("fetch_time", "leader").agg(
        F.count("*").alias("group_size")
    )
    with_sizes = Lookup(sizes, "fetch_time", "leader").join_to(members)
    return with_sizes.withColumnsRenamed({"node": "icao24", "leader": "group_leader"})


def _build_spanning_edges(
    fixes: DataFrame, threshold: SeparationThreshold
) -> DataFrame:
    """Build a sparse edge list (fetch_time, a, b) with the same connected components as the set of all close pairs.

    Grid cells are small enough that all fixes in a cell are close. Each fix gets an edge to the minimum address of
    every cell containing one of its neighbours, including its own cell. The bounding box of a cell's fixes usually
    decides this; otherwise a semi-join checks for a neighbour and stops at the first match. Each fix has a bounded
    number of nearby cells, so the edge count is linear in the number of aircraft regardless of traffic density.
    """
    grid = _SpatialGrid(fixes, threshold)
    cell_cols = _fine_grid_cell(threshold)
    fixes = fixes.select("fetch_time", "icao24", *_AXES).distinct()
    bboxes = fixes.groupBy("fetch_time", grid.own_block(), *cell_cols).agg(
        F.min("icao24").alias("leader"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    joined = grid.search(fixes, bboxes)
    nearby = joined.filter(
        (F.col("icao24") != F.col("leader")) & threshold.is_undercut(_min_axis_distance)
    )
    is_definite_match = threshold.is_undercut(_max_axis_distance).alias("certain")
    candidates = materialize(
        nearby.select(*fixes.columns, *_CELL_COLUMNS, "leader", is_definite_match)
    )

    confirmed = _filter_with_neighbor_in_cell(
        candidates.filter(~F.col("certain")), fixes.select("*", *cell_cols), threshold
    )
    matches = candidates.filter("certain").union(confirmed)
    return matches.select(
        "fetch_time", F.col("icao24").alias("a"), F.col("leader").alias("b")
    )


def _fine_grid_cell(threshold: SeparationThreshold) -> list[Column]:
    """Return a fix's cell index columns in a grid whose cell diagonal is just within the threshold."""
    cell_sizes = [threshold.reach / math.sqrt(3)] * 3 + [threshold.vertical_m]
    return [
        F.floor(F.col(axis) * (_TOLERANCE_FACTOR / size)).alias(name)
        for axis, size, name in zip(_AXES, cell_sizes, _CELL_COLUMNS)
    ]


def _min_axis_distance(axis: str) -> Column:
    return F.greatest(
        F.col(f"min_{axis}") - F.col(axis),
        F.col(axis) - F.col(f"max_{axis}"),
        F.lit(0.0),
    )


def _max_axis_distance(axis: str) -> Column:
    return F.greatest(
        F.col(f"max_{axis}") - F.col(axis), F.col(axis) - F.col(f"min_{axis}")
    )


def _filter_with_neighbor_in_cell(
    candidates: DataFrame, fixes: DataFrame, threshold: SeparationThreshold
) -> DataFrame:
    """Keep the candidates that are close to at least one fix in their target cell."""
    cell_key = ["fetch_time", *_CELL_COLUMNS]
    target_cells = Lookup(candidates.select(*cell_key).distinct(), *cell_key)
    target_fixes = _add_column_suffix(target_cells.join_to(fixes, "left_semi"), "_b")
    join_conditions = [F.col(name) == F.col(f"{name}_b") for name in cell_key]
    join_conditions.append(
        threshold.is_undercut(lambda axis: F.abs(F.col(axis) - F.col(f"{axis}_b")))
    )
    return candidates.join(target_fixes.hint("merge"), join_conditions, "left_semi")
